"""An FM-index over one shard's sequences, with search vectorised across queries."""

import numpy as np

from pricewright.llm.arrays import changes, sizes_to_offsets


class WaveletTree:
    """A sequence stored as one bit vector per symbol bit, in the level-wise (wavelet matrix) layout.

    Levels start from the least significant bit, so the symbols are stably sorted after the last level.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for bit in range(int(symbols.max(initial=0)).bit_length()):
            is_one = symbols & (1 << bit) != 0
            bits = np.packbits(
                np.append(is_one, np.zeros(32 - len(is_one) % 32, bool)),
                bitorder="little",
            ).view("<u4")
            ones_before = sizes_to_offsets(np.bitwise_count(bits))
            # Each block packs the count of preceding ones (high half) with 32 data bits, so a rank query needs one load.
            self._levels.append(
                (ones_before[:-1] << 32 | bits, len(symbols) - int(ones_before[-1]))
            )
            symbols = np.concatenate(
                (symbols.compress(~is_one), symbols.compress(is_one))
            )

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """For each symbol, count the smaller symbols in the sequence plus the equal ones before its position."""
        for bit, (blocks, n_zeros) in enumerate(self._levels):
            block = blocks.take(positions >> 5)
            ones = (block >> 32) + np.bitwise_count(
                block & ((1 << (positions & 31)) - 1)
            )
            zeros = positions - ones
            positions = zeros + (n_zeros + ones - zeros) * (symbols >> bit & 1)
        return positions


class RangeMinimum:
    """Answers range minimum queries using a bottom-up segment tree."""

    def __init__(self, values: np.ndarray):
        self._none = np.iinfo(values.dtype).max
        self._levels = [values]
        while len(values) > 1:
            values = np.minimum(values[:-1:2], values[1::2])
            self._levels.append(values)

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the minimum of each half-open range, or the dtype's maximum value if the range is empty."""
        minima = np.full(len(starts), self._none)
        query_idx = np.arange(len(starts))
        for values in self._levels:
            active = np.flatnonzero(starts < ends)
            if not len(active):
                break
            query_idx = query_idx[active]
            starts = starts[active]
            ends = ends[active]
            minima[query_idx] = np.minimum(
                minima[query_idx], np.minimum(values[starts], values[ends - 1])
            )
            starts, ends = (starts + 1) >> 1, ends >> 1
        return minima


class FmIndex:
    """The Burrows-Wheeler transform of the sequences in a wavelet tree, with a minimum owner id lookup by suffix range.

    Neither the sequences nor their suffix array are stored.
    """

    def __init__(self, symbols: np.ndarray, bounds: np.ndarray, owner_ids: np.ndarray):
        # Terminate each sequence with a zero sentinel so that matches cannot cross sequence boundaries.
        text = np.insert(symbols.astype(np.int32) + 1, bounds[1:], 0)
        suffix_array = _build_suffix_array(text)
        self._size, self._largest = len(text), text.max()
        self._transform = WaveletTree(text[suffix_array - 1])
        self._owners = RangeMinimum(
            np.repeat(owner_ids, np.diff(bounds) + 1)[suffix_array]
        )

    def matching_statistics(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        owner_limits: np.ndarray,
    ) -> np.ndarray:
        """For each query, return the length of the longest suffix of ``symbols[start:end]`` found in the index.

        Only sequences with an owner id below the query's entry in ``owner_limits`` are considered.
        """
        lengths = np.zeros(len(ends), np.int64)
        query_idx = np.flatnonzero(starts < ends)
        suffix_range = np.repeat([[0], [self._size]], len(query_idx), axis=1)
        length = 0
        while len(query_idx):
            length += 1
            positions = ends[query_idx] - length
            symbol = symbols[positions].astype(np.int64) + 1
            suffix_range = self._transform.sorted_rank(symbol, suffix_range)
            is_match = (symbol <= self._largest) & (
                self._owners.between(*suffix_range) < owner_limits[query_idx]
            )
            lengths[query_idx[is_match]] = length
            active = np.flatnonzero(is_match & (positions > starts[query_idx]))
            query_idx = query_idx[active]
            suffix_range = suffix_range.take(active, axis=1)
        return lengths


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling.

    Sentinels are ranked by position, so the longest sequence bounds the number of passes.
    """
    size = len(text)
    rank = np.where(text == 0, np.arange(size), text.astype(np.int64) + size)
    prefix_length = 1
    while True:
        sort_key = rank << 32 | np.roll(rank, -prefix_length)
        order = np.argsort(sort_key)
        is_new_key = changes(sort_key[order])
        if is_new_key.all():
            return order
        rank[order] = np.cumsum(is_new_key)
        prefix_length *= 2
