"""Locality-sensitive hashing for edit distance, using the embedding of Chakraborty, Goldenberg and Koucký (2016).

The embedding is a random walk over a sequence: each step emits the current symbol, and a random function of the step
and symbol decides whether to advance. Walks over similar sequences resynchronise after an edit, so their outputs have
a small Hamming distance. Each hash key is built from a few sampled positions of the output.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np

from pricewright.llm.arrays import GOLDEN_GAMMA, mix64

_KEYS_PER_WALK = 8
_POSITIONS_PER_KEY = 3
_TRIALS = 2_000


@dataclass(frozen=True)
class WalkHash:
    """Computes LSH keys for windows of ``size`` symbols. Each walk is determined by the window size and walk index."""

    size: int
    n_walks: int

    @classmethod
    def for_recall(cls, size: int, n_edits: int, recall: float) -> "WalkHash":
        """Return a hasher with enough walks to reach ``recall`` on simulated windows with ``n_edits`` random edits."""
        rng = np.random.default_rng(size)
        originals = rng.integers(1, 1 << 63, (_TRIALS, size + n_edits), np.uint64)
        pairs = np.vstack(
            (originals[:, :size], _apply_random_edits(originals, size, n_edits, rng))
        )
        is_matched = np.zeros(_TRIALS, bool)
        for walk_idx in count():
            keys = _compute_walk_keys(pairs[np.tile(~is_matched, 2)], walk_idx)
            is_matched[~is_matched] = np.equal(*np.hsplit(keys, 2)).any(axis=0)
            if is_matched.mean() >= recall:
                return cls(size, walk_idx + 1)

    def keys(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """Yield one matrix of keys per walk, with a column for each window."""
        return (
            _compute_walk_keys(windows, walk_idx) for walk_idx in range(self.n_walks)
        )


def _compute_walk_keys(windows: np.ndarray, walk_idx: int) -> np.ndarray:
    n_windows, size = windows.shape
    rng = np.random.default_rng((size, walk_idx))
    # A walk advances every other step on average, so few reach the end of the window within this many steps.
    n_steps = max(3 * size // 2, _POSITIONS_PER_KEY)
    symbols = windows.ravel()
    positions = np.arange(n_windows) * size
    last_positions = positions + size - 1
    embedding = np.empty((n_steps, n_windows), np.uint64)
    for step, multiplier in enumerate(rng.integers(0, 1 << 64, n_steps, np.uint64) | 1):
        embedding[step] = symbols[positions]
        positions += (embedding[step] * multiplier >> 63).view(np.int64)
        np.minimum(positions, last_positions, out=positions)
    keys = rng.integers(0, 1 << 64, (_KEYS_PER_WALK, 1), np.uint64)
    for sampled_steps in (
        rng.random((_KEYS_PER_WALK, n_steps)).argsort()[:, :_POSITIONS_PER_KEY].T
    ):
        keys = keys * GOLDEN_GAMMA + embedding[sampled_steps]
    return mix64(keys)


def _apply_random_edits(
    originals: np.ndarray, size: int, n_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the first ``size`` symbols of each row after random deletions, substitutions and insertions in that range."""
    rows = originals
    columns = np.arange(originals.shape[1])
    for _ in range(n_edits):
        positions = rng.integers(0, size, (len(rows), 1))
        shifts = rng.integers(-1, 2, (len(rows), 1))
        rows = np.take_along_axis(
            rows,
            np.clip(columns + shifts * (columns >= positions), 0, columns[-1]),
            axis=1,
        )
        rows = np.where(
            (columns == positions) & (shifts < 1),
            rng.integers(1, 1 << 63, positions.shape, np.uint64),
            rows,
        )
    return rows[:, :size]
