"""Finds benchmark items in documents, including approximate matches with substituted, deleted or inserted words.

Items are bucketed by length. For each bucket, every sliding window of that many words in every document

1. is prefiltered on how many of the bucket's short n-grams it contains, which never drops a true match;
2. is embedded and hashed (see ``cgk``) to look up candidate items;
3. is verified against those candidates by exact edit distance.

Windows are never shuffled. The benchmark is shipped to the executors instead, in blocks of bounded size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from pricewright.llm.arrays import (
    HashIndex,
    hash_ngrams,
    merge_spans,
    sizes_to_segment_ids,
    concat_ranges,
)
from pricewright.llm.batches import (
    Columns,
    apply_text_udf,
    build_struct_lists,
    with_struct_fields,
)
from pricewright.llm.cgk import WalkHash
from pricewright.llm.tokens import Words
from pricewright.runtime.joins import lookup_join
from pricewright.runtime.layout import repartition_if_small, unique_column_name
from pricewright.runtime.storage import materialize

_MATCHES_SCHEMA = (
    "array<struct<item_id: long, passage: int, start: int, end: int, edits: int>>"
)
_LENGTH_BUCKET_RATIO = 1.25
_MAX_CELLS_PER_BATCH = 1 << 18
_BATCH_BYTES = 2 << 20


@dataclass(frozen=True)
class LeakSearchConfig:
    """Settings for finding leaks: spans within ``max_edit_share`` edits per word of an item, ignoring case and punctuation.

    Exact copies are always found, and copies at the edit limit are found with probability ``target_recall``. Items
    shorter than ``min_words`` are skipped as too short to prove a leak. Items longer than ``max_passage_words`` are
    split evenly into passages that match independently. At most ``block_bytes`` of the benchmark, plus one item, is
    held in memory at a time.
    """

    max_edit_share: float = 0.2
    target_recall: float = 0.99
    min_words: int = 5
    max_passage_words: int = 100
    block_bytes: int = 4 << 20

    def allowed_edits(self, n_words: np.ndarray) -> np.ndarray:
        return np.floor(n_words * self.max_edit_share + 1e-9).astype(np.int64)


def find_benchmark_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Add ``contaminated`` and ``matches`` columns by searching for the ``benchmark`` items (``item_id``, ``text``).

    Each matched item and passage is listed once, with the minimum ``edits`` found and the first span that achieves it
    (zero-based, half-open, in code points). A null or empty text, or an empty benchmark, matches nothing. Each row is
    searched independently and in full. Benchmark items are deduplicated, and ``item_id`` may be null.
    """
    if not 0 <= config.max_edit_share <= 0.5:
        raise ValueError("The share of edits must lie between 0 and 0.5.")
    block_results = (
        _with_matches(docs, items, config)
        for items in _iter_benchmark_blocks(benchmark, config.block_bytes)
    )
    result = next(
        block_results, docs.withColumn("matches", F.array().cast(_MATCHES_SCHEMA))
    )
    # Each remaining block runs in a separate pass that materializes only its matches, so a task never holds two blocks.
    join_key = unique_column_name(docs, "key")
    extra_matches_col = unique_column_name(docs, "more")
    text_hash = F.md5("text")
    block_matches = [
        materialize(df.select(text_hash.alias(join_key), F.explode("matches")), "leaks")
        for df in block_results
    ]
    if block_matches:
        extra_matches = (
            reduce(DataFrame.union, block_matches)
            .groupBy(join_key)
            .agg(F.collect_set("col").alias(extra_matches_col))
        )
        result = lookup_join(
            result.withColumn(join_key, text_hash),
            materialize(extra_matches, "leaks"),
            [join_key],
        )
        result = result.withColumn(
            "matches", F.coalesce(F.concat("matches", extra_matches_col), "matches")
        ).drop(join_key, extra_matches_col)
    return result.withColumns(
        {"matches": F.sort_array("matches"), "contaminated": F.size("matches") > 0}
    )


def _with_matches(
    docs: DataFrame, items: list[Row], config: LeakSearchConfig
) -> DataFrame:
    match_fn = partial(_find_matches, list(_build_length_buckets(items, config)))
    text = F.make_valid_utf8("text")
    return with_struct_fields(
        repartition_if_small(docs),
        apply_text_udf(
            match_fn, f"matches {_MATCHES_SCHEMA}", text, batch_bytes=_BATCH_BYTES
        ),
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[list[Row]]:
    items = benchmark.select(
        F.col("item_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    block, n_bytes = [], 0
    for item in items.filter(F.col("text") != "").distinct().toLocalIterator():
        block.append(item)
        n_bytes += len(item.text.encode())
        if n_bytes >= block_bytes:
            yield block
            block, n_bytes = [], 0
    if block:
        yield block


@dataclass(frozen=True)
class _LengthBucket:
    """Passages of similar length, stored as rows of word hashes, with their n-gram and LSH indexes."""

    item_ids: list[int | None]
    numbers: np.ndarray
    passages: np.ndarray
    lengths: np.ndarray
    max_edits: np.ndarray
    gram_size: int
    min_grams: int
    grams: HashIndex
    hasher: WalkHash
    keys: HashIndex

    def matches(self, words: Words, ngrams: np.ndarray) -> Iterator[tuple]:
        """Yield each match as (text index, item id, passage number, edits, start word, end word)."""
        starts, passage_idx = self._candidates(words, self._plausible_starts(ngrams))
        # Group the starts into bins of one window length, so neighbouring candidates are verified in a single region.
        window_size = self.hasher.size
        text_idx = words.text_of(starts)
        bin_starts, passage_idx = np.unique(
            np.stack(
                (starts - (starts - words.bounds[text_idx]) % window_size, passage_idx)
            ),
            axis=1,
        )
        text_idx = words.text_of(bin_starts)
        margin = self.max_edits.max()
        region_starts = np.maximum(bin_starts - margin, words.bounds[text_idx])
        width = window_size + self.lengths.max() + 2 * margin
        for batch in _make_batch_slices(len(bin_starts), width):
            regions = _extract_windows(words, region_starts[batch], width)
            edits, match_starts, match_ends = _find_best_alignments(
                self.passages[passage_idx[batch]],
                self.lengths[passage_idx[batch]],
                regions,
            )
            for i in np.flatnonzero(edits <= self.max_edits[passage_idx[batch]]):
                matched_passage = passage_idx[batch][i]
                region_start = region_starts[batch][i]
                span = region_start + match_starts[i], region_start + match_ends[i]
                yield text_idx[batch][i], self.item_ids[matched_passage], self.numbers[
                    matched_passage
                ], edits[i], *span

    def _plausible_starts(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the window starts that pass the n-gram count filter.

        An edit changes at most ``gram_size`` n-grams, so the rest must occur shortly after the start of a match.
        """
        hits = self.grams.find(ngrams)[0]
        max_distance = self.hasher.size + self.max_edits.max() - self.gram_size
        last_hits = hits[self.min_grams - 1 :]
        first_hits = hits[: len(last_hits)]
        is_dense = last_hits - first_hits <= max_distance
        min_starts = np.maximum(last_hits[is_dense] - max_distance, 0)
        max_starts = first_hits[is_dense]
        _, starts, ends = merge_spans(
            np.zeros_like(max_starts), min_starts, max_starts + 1
        )
        return concat_ranges(starts, ends - starts)

    def _candidates(
        self, words: Words, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (window start, passage index) pairs that share an LSH key."""
        pairs = [np.zeros(0, np.int64)]
        for batch in _make_batch_slices(len(starts), self.hasher.size):
            batch_pairs = []
            for keys in self.hasher.keys(
                _extract_windows(words, starts[batch], self.hasher.size)
            ):
                window_hits, passage_hits = self.keys.find(keys.ravel())
                batch_pairs.append(
                    starts[batch][window_hits % keys.shape[1]] << 32
                    | passage_hits % len(self.lengths)
                )
            pairs.append(np.unique(np.concatenate(batch_pairs)))
        return np.divmod(np.concatenate(pairs), 1 << 32)


def _build_length_buckets(
    items: list[Row], config: LeakSearchConfig
) -> Iterator[_LengthBucket]:
    words = Words.terms(pa.array([item.text for item in items]))
    n_passages = np.where(
        words.counts >= config.min_words,
        -(-words.counts // config.max_passage_words),
        0,
    )
    item_idx = sizes_to_segment_ids(n_passages)
    passage_numbers = concat_ranges(0, n_passages)
    starts, ends = (
        words.bounds[item_idx]
        + words.counts[item_idx] * boundary // n_passages[item_idx]
        for boundary in (passage_numbers, passage_numbers + 1)
    )
    window_size = 1
    while (is_unassigned := ends - starts >= window_size).any():
        window_size = int((ends - starts)[is_unassigned].min())
        passage_idx = np.flatnonzero(
            is_unassigned & (ends - starts <= window_size * _LENGTH_BUCKET_RATIO)
        )
        lengths = ends[passage_idx] - starts[passage_idx]
        max_edits = config.allowed_edits(lengths)
        bucket_max_edits = int(max_edits.max())
        gram_size = min(window_size // (bucket_max_edits + 1), 3)
        ngrams = hash_ngrams(words.hashes, gram_size)[
            starts[passage_idx, None] + np.arange(window_size - gram_size + 1)
        ]
        hasher = WalkHash.for_recall(
            window_size, bucket_max_edits, config.target_recall
        )
        yield _LengthBucket(
            item_ids=[items[i].item_id for i in item_idx[passage_idx]],
            numbers=passage_numbers[passage_idx],
            passages=_extract_windows(words, starts[passage_idx], lengths.max()),
            lengths=lengths,
            max_edits=max_edits,
            gram_size=gram_size,
            min_grams=window_size + 1 - gram_size * (bucket_max_edits + 1),
            grams=HashIndex(np.unique(ngrams)),
            hasher=hasher,
            keys=HashIndex(
                np.concatenate(
                    list(
                        hasher.keys(
                            _extract_windows(words, starts[passage_idx], window_size)
                        )
                    ),
                    axis=None,
                )
            ),
        )
        window_size = math.floor(window_size * _LENGTH_BUCKET_RATIO) + 1


def _find_matches(classes: list[_LengthBucket], texts: pa.Array) -> Columns:
    words = Words.terms(texts)
    ngrams_by_size = {
        size: hash_ngrams(words.hashes, size)
        for size in {bucket.gram_size for bucket in classes}
    }
    best_matches = {}
    for bucket in classes:
        for match in bucket.matches(words, ngrams_by_size[bucket.gram_size]):
            best_matches[match[:3]] = min(match, best_matches.get(match[:3], match))
    matches = sorted(best_matches.values(), key=lambda match: match[0])
    text_idx, passage_numbers, edits, word_starts, ends = (
        np.array([match[i] for match in matches], np.int64) for i in (0, 2, 3, 4, 5)
    )
    starts, ends = words.character_spans(word_starts, ends)
    item_ids = pa.array([match[1] for match in matches], pa.int64())
    fields = {
        "item_id": item_ids,
        "passage": passage_numbers,
        "start": starts,
        "end": ends,
        "edits": edits,
    }
    return {"matches": build_struct_lists(text_idx, len(texts), **fields)}


def _make_batch_slices(n_rows: int, width: int) -> list[slice]:
    batch_size = max(_MAX_CELLS_PER_BATCH // width, 1)
    return [slice(start, start + batch_size) for start in range(0, n_rows, batch_size)]


def _extract_windows(words: Words, starts: np.ndarray, width: int) -> np.ndarray:
    """Return a row of ``width`` word hashes for each start, zero-padded past the end of its text."""
    positions = starts[:, None] + np.arange(width)
    return words.hashes.take(positions, mode="clip") * (
        positions < words.bounds[words.text_of(starts) + 1, None]
    )


def _find_best_alignments(
    patterns: np.ndarray, lengths: np.ndarray, regions: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the edit distance, start and end of the substring of each region that best matches its pattern.

    This is Sellers' algorithm, vectorised over all rows. Each cell is encoded as ``edits * edit_cost + start``.
    """
    edit_cost = regions.shape[1] + 1
    columns = np.arange(edit_cost)
    cells = np.tile(columns, (len(regions), 1))
    final_cells = np.empty_like(cells)
    for position in range(lengths.max()):
        previous_cells, cells = cells, cells + edit_cost
        np.minimum(
            cells[:, 1:],
            previous_cells[:, :-1]
            + edit_cost * (regions != patterns[:, position, None]),
            out=cells[:, 1:],
        )
        cells = (
            np.minimum.accumulate(cells - edit_cost * columns, axis=1)
            + edit_cost * columns
        )
        final_cells[lengths == position + 1] = cells[lengths == position + 1]
    ends = (final_cells // edit_cost).argmin(axis=1)
    return *np.divmod(final_cells[np.arange(len(ends)), ends], edit_cost), ends
