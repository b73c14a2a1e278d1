"""NumPy helpers for ragged arrays: many short segments stored contiguously in one flat array."""

from functools import cached_property

import numpy as np

GOLDEN_GAMMA = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def hash_ngrams(values: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each window of ``ngram_size`` consecutive values in O(log ngram_size) passes."""
    hashes, current_size = values.astype(np.uint64), 1
    while current_size < ngram_size:
        step = min(current_size, ngram_size - current_size)
        combined = hashes[:-step] * pow(GOLDEN_GAMMA, current_size, 1 << 64)
        combined += hashes[step:]
        hashes = combined
        current_size = current_size + step
    return mix64(hashes)


def sliding_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size = current_size + step
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the total size."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment ID of each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of integers or booleans. Unsigned sums wrap on overflow."""
    prefix_sums = np.cumsum(values)
    return np.diff(
        np.concatenate((np.zeros(1, prefix_sums.dtype), prefix_sums))[offsets]
    )


def changes(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of run starts: true for the first element and wherever any key differs from its previous value."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return is_run_start


def is_singleton_run(is_run_start: np.ndarray) -> np.ndarray:
    """Return a mask of single-element runs, given the run-start mask from ``changes``."""
    return is_run_start & np.roll(is_run_start, -1)


def merge_spans(
    segment_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans per segment. The result is sorted by segment ID and start."""
    stride = int(ends.max(initial=0)) + 1
    base = segment_ids.astype(np.int64) * stride
    sorted_starts = np.sort(base + starts)
    sorted_ends = np.sort(base + ends)
    is_first = np.ones(len(sorted_starts), bool)
    is_first[1:] = sorted_starts[1:] > sorted_ends[:-1]
    return (
        sorted_starts[is_first] // stride,
        sorted_starts[is_first] % stride,
        sorted_ends[np.roll(is_first, -1)] % stride,
    )


class HashIndex:
    """Lookup index over a fixed array of hashes. A prefix bitmap filters out most misses before the binary search."""

    def __init__(self, hashes: np.ndarray):
        self._order = np.argsort(hashes, kind="stable")
        self._sorted = hashes[self._order]
        self._shift = 64 - min(len(hashes).bit_length() + 6, 23)

    @cached_property
    def _leads(self) -> np.ndarray:
        """Bitmap of hash prefixes, built lazily to avoid serializing it with the tasks."""
        prefix_bitmap = np.zeros(1 << (64 - self._shift), bool)
        prefix_bitmap[self._sorted >> self._shift] = True
        return prefix_bitmap

    def __len__(self) -> int:
        return len(self._order)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all matches as indices into ``hashes`` (ascending) and indices into the original indexed array."""
        candidate_indices = np.flatnonzero(
            self._leads[(hashes >> self._shift).view(np.int64)]
        )
        candidate_hashes = hashes[candidate_indices]
        match_starts = np.searchsorted(self._sorted, candidate_hashes)
        match_counts = (
            np.searchsorted(self._sorted, candidate_hashes, "right") - match_starts
        )
        return (
            np.repeat(candidate_indices, match_counts),
            self._order[concat_ranges(match_starts, match_counts)],
        )
