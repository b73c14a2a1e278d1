"""Randomly projected and shifted Hilbert curves, on which vectors with a large inner product tend to get nearby keys."""

from dataclasses import dataclass

import numpy as np

CURVE_DIMENSIONS = 12
BITS_PER_DIMENSION = 5


def compute_hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Convert each row of grid coordinates to its distance along the Hilbert curve (Skilling, 2004)."""
    axes = cells.T.astype(np.int64, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = axis >> level & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - is_set)
            axes[0] ^= swap_mask | low_mask * is_set
            axis ^= swap_mask
    keys = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            # The interleaved bits are a Gray code, so decode each one by XORing it with the key's last bit.
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys


@dataclass(frozen=True)
class Curves:
    """A set of Hilbert curves, each defining a different ordering of the same vector space.

    An extra coordinate lifts all rows onto a sphere of radius ``largest_norm``, which reduces maximum inner product
    search to nearest neighbour search (Bachrach et al., 2014).
    """

    largest_norm: float
    centre: np.ndarray
    projection: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, largest_norm: float, n_curves: int, seed: int
    ) -> "Curves":
        """Fit a random projection for each curve, biased towards the sample's high-variance directions."""
        rng = np.random.default_rng(seed)
        points = _lift_to_unit_sphere(sample / largest_norm)
        centre = points.mean(axis=0)
        points -= centre
        directions = points.T @ rng.standard_normal(
            (len(points), n_curves * CURVE_DIMENSIONS)
        )
        std_devs = np.maximum((points @ directions).std(axis=0), 1e-12)
        return cls(
            largest_norm,
            centre,
            directions / std_devs,
            rng.uniform(0, 0.25, n_curves * CURVE_DIMENSIONS),
        )

    def row_keys(self, vectors: np.ndarray) -> np.ndarray:
        return self._keys(vectors / self.largest_norm)

    def query_keys(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        return self._keys(scaled / np.linalg.norm(scaled, axis=1, keepdims=True))

    def _keys(self, scaled_vectors: np.ndarray) -> np.ndarray:
        """Return one key per curve for vectors in the unit ball, using tanh to spread projections evenly over the grid."""
        uniform_coords = 0.5 + 0.5 * np.tanh(
            0.8 * (_lift_to_unit_sphere(scaled_vectors) - self.centre) @ self.projection
        )
        cells = np.floor(
            (0.75 * uniform_coords + self.shifts) * (1 << BITS_PER_DIMENSION)
        )
        return compute_hilbert_keys(
            cells.reshape(-1, CURVE_DIMENSIONS), BITS_PER_DIMENSION
        ).reshape(len(cells), -1)


def _lift_to_unit_sphere(points: np.ndarray) -> np.ndarray:
    return np.column_stack(
        (points, np.sqrt(np.maximum(1 - (points**2).sum(axis=1), 0)))
    )
