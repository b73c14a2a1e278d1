"""Removes every passage that occurs more than once, using a suffix sort limited to the minimum passage length."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pricewright.llm.arrays import (
    changes,
    is_singleton_run,
    merge_spans,
    sizes_to_segment_ids,
    concat_ranges,
)
from pricewright.llm.repeats import FIRST_ID, SHARD_BYTES, remove_repeats
from pricewright.llm.tokens import Bytes, Words

_UNITS = {"bytes": Bytes, "words": Words}


def remove_repeated_passages(
    docs: DataFrame,
    min_tokens: int = 400,
    unit: str = "bytes",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove every sequence of ``min_tokens`` tokens that also occurs elsewhere, in the same or another document.

    Tokens are UTF-8 ``bytes`` or ``words``. Adds ``n_tokens``, ``n_removed``, the maximal ``removed`` spans
    (zero-based, half-open token offsets) and the remaining bytes as ``kept``. That column is binary because removing
    bytes may split a character. All occurrences are removed, including overlapping ones, and matches are computed on
    the original input.

    Nothing is removed from null, empty or short texts, and null becomes empty text. Texts are never truncated. Each
    row is a separate document regardless of its id, even if null, so duplicate rows match each other.
    ``shard_bytes`` controls per-task memory and never affects the result.
    """
    if unit not in _UNITS:
        raise ValueError(f"The unit must be one of {list(_UNITS)}, not {unit!r}.")
    return remove_repeats(
        docs, _UNITS[unit], min_tokens, _find_repeated_spans, shard_bytes
    )


def find_tied_suffixes(
    symbols: np.ndarray, suffixes: np.ndarray, depth_limit: int
) -> np.ndarray:
    """Return the suffixes that share their first ``depth_limit`` symbols with another suffix, in sorted order.

    Uses a most-significant-digit radix sort. Each pass sorts all unresolved groups at once, using a key with the group
    id in the high bits and the next digit in the low bits. Suffixes in singleton groups are unique and are dropped.
    """
    symbol_bits = max(int(symbols.max(initial=0)).bit_length(), 1)
    width = min((63 - len(suffixes).bit_length()) // symbol_bits, depth_limit)
    digits = np.zeros(max(len(symbols) - width + 1, 0), np.int64)
    for offset in range(width):
        digits <<= symbol_bits
        digits |= symbols[offset : offset + len(digits)]

    groups = np.zeros(len(suffixes), np.int64)
    for n_passes, depth in enumerate(range(0, depth_limit, width)):
        # The last digit overlaps the previous one so that it ends exactly at the depth limit.
        keys = groups | digits[min(depth, depth_limit - width) :].take(suffixes)
        # Few groups split after the first passes, and merge sort runs in linear time on nearly sorted keys.
        order = np.argsort(keys, kind="quicksort" if n_passes < 2 else "stable")
        is_first = changes(keys.take(order))
        is_tied = ~is_singleton_run(is_first)
        suffixes = suffixes.take(order[is_tied])
        groups = np.cumsum(is_first[is_tied]) << width * symbol_bits
    return suffixes


def _find_repeated_spans(
    tokens: Bytes | Words, pieces: pa.RecordBatch, window: int
) -> tuple[np.ndarray, ...]:
    """Return the merged spans of windows that match another window or belong to a piece with multiple copies."""
    n_windows = tokens.counts - window + 1
    piece_ids = sizes_to_segment_ids(n_windows)
    suffixes = concat_ranges(tokens.bounds[:-1], n_windows)
    is_tied = np.zeros(len(tokens.symbols), bool)
    is_tied[find_tied_suffixes(tokens.symbols, suffixes, window)] = True
    is_repeat = is_tied[suffixes] + pieces["copies"].to_numpy()[piece_ids] > 1
    starts = (suffixes - tokens.bounds[piece_ids])[is_repeat]
    piece_ids, starts, ends = merge_spans(piece_ids[is_repeat], starts, starts + window)
    return piece_ids, starts, ends, np.full(len(piece_ids), FIRST_ID)
