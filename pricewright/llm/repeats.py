"""Removes repeated token windows, sharding the corpus by content so that equal windows share one small index.

A window's *anchor* is its minimizer: the smallest hash among its first few long n-grams. Equal windows therefore have
equal anchors. Adjacent windows usually share an anchor and are shuffled together as one *piece* of text.

1. Count the anchors. A window whose anchor occurs only once cannot repeat, so it is never indexed.
2. Extract the remaining pieces and combine duplicates before the shuffle, however many copies there are.
3. Replace skewed anchors (those with too many distinct pieces, e.g. at the edge of a very common passage) with longer
   anchors. The longest anchor is the window itself, so shard size is bounded and no window is lost.
4. Index and search each shard, then join the resulting spans back to the documents.

Hashes only determine a window's shard. The index checks equality on the tokens themselves.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.llm.arrays import (
    changes,
    hash_ngrams,
    is_singleton_run,
    merge_spans,
    mix64,
    sizes_to_segment_ids,
    concat_ranges,
    sliding_min,
)
from pricewright.llm.batches import (
    Columns,
    map_groups,
    map_texts,
    apply_text_udf,
    build_struct_lists,
    with_struct_fields,
)
from pricewright.llm.tokens import Bytes, Words
from pricewright.runtime.layout import repartition_if_small, unique_column_name
from pricewright.runtime.storage import materialize, materialize_steps, temporary_table

SHARD_BYTES = 1 << 20
FIRST_ID, LAST_ID = -(1 << 63), (1 << 63) - 1

# Takes a shard's distinct pieces with their ``first_id``, ``last_id`` and ``copies``. Returns four arrays: the piece
# index, the start and end of a repeated span in it, and the smallest doc_id for which that span counts as repeated.
ShardSearch = Callable[
    [Bytes | Words, pa.RecordBatch, int],
    tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray],
]

_PIECE_KEY = ["anchor", "piece_hash"]
_REPEATED_SPAN_SCHEMA = (
    "anchor long, piece_hash long, span_start int, span_end int, from_id long"
)
_OCCURRENCE_DTYPE = np.dtype([("mark", np.int32), ("row_hash", np.int64)])
_OCCURRENCES_PER_BUCKET = 200_000
_WINDOWS_PER_PASS = 1 << 15
_ANCHOR_BATCH_BYTES = 2 << 20


class PieceSpans(NamedTuple):
    """Token spans of pieces. A periodic piece may contain its anchor more than once, and so repeat within itself."""

    anchors: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    is_periodic: np.ndarray


@dataclass(frozen=True)
class AnchorSelector:
    """Selects an anchor for each window of ``window`` tokens from the n-grams at ``choices`` positions within it."""

    unit: type[Bytes] | type[Words]
    window: int
    choices: int

    def _picks(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the windows where the selected n-gram changes, and its hash. Ties go to the leftmost n-gram.

        Periodic text selects the same hash repeatedly; two consecutive selections are enough to detect that.
        """
        position_mask = np.uint64(
            (1 << (_WINDOWS_PER_PASS + self.choices).bit_length()) - 1
        )
        chunk_results = [(np.zeros(0, np.int64),) * 3]
        for offset in range(0, len(hashes) - self.window + 1, _WINDOWS_PER_PASS):
            chunk = hashes[offset : offset + _WINDOWS_PER_PASS + self.window - 1]
            ngrams = hash_ngrams(chunk, self.window - self.choices + 1)
            minimizers = sliding_min(
                ngrams & ~position_mask | np.arange(len(ngrams), dtype=np.uint64),
                self.choices,
            )
            windows = np.flatnonzero(changes(minimizers))
            positions = (minimizers[windows] & position_mask).view(np.int64)
            is_new = changes(ngrams[positions])
            windows, positions = (
                values[is_new | np.roll(is_new, 1)] for values in (windows, positions)
            )
            chunk_results.append(
                (
                    offset + windows,
                    offset + positions,
                    mix64(ngrams[positions]).view(np.int64),
                )
            )
        windows, positions, anchors = map(
            np.concatenate, zip(*chunk_results, strict=True)
        )
        return windows[changes(positions)], anchors[changes(positions)]

    def runs(self, tokens: Bytes | Words) -> PieceSpans:
        """Split the texts into pieces so that each window belongs to exactly one piece."""
        n_windows = len(tokens.hashes) - self.window + 1
        change_points, anchors = self._picks(tokens.hashes)
        is_new = changes(anchors)
        change_points = change_points[is_new]
        anchors = anchors[is_new]
        is_periodic = ~is_singleton_run(is_new)[is_new]
        starts = np.sort(
            np.append(change_points, tokens.bounds[tokens.bounds < n_windows]),
            kind="stable",
        )
        text_stops = tokens.bounds[tokens.text_of(starts) + 1] - self.window + 1
        stops = np.minimum(np.append(starts, n_windows)[1:], text_stops)
        # Periodic text can keep the same anchor indefinitely, so cap each piece at ``choices`` windows.
        n_pieces = np.maximum(-((starts - stops) // self.choices), 0)
        run_ids = sizes_to_segment_ids(n_pieces)
        starts = starts[run_ids] + self.choices * concat_ranges(0, n_pieces)
        stops = np.minimum(starts + self.choices, stops[run_ids])
        anchor_indices = np.searchsorted(change_points, starts, "right") - 1
        return PieceSpans(
            anchors[anchor_indices],
            starts,
            stops + self.window - 1,
            is_periodic[anchor_indices],
        )

    def sightings(self, n_buckets: int, batch: pa.RecordBatch) -> Columns:
        """Return the anchor occurrences in a batch, packed by bucket.

        Each anchor is sent to its hash bucket once per batch. Occurrences that repeat within the batch go to a bucket
        chosen by the batch's salt instead, which avoids skew from the anchors of common passages.
        """
        tokens = self.unit.split(batch["text"])
        spans = self.runs(tokens)
        anchors, starts = (
            np.repeat(values, 1 + spans.is_periodic)
            for values in (spans.anchors, spans.starts)
        )
        order = np.argsort(anchors)
        is_first = changes(anchors[order])
        distinct_indices = order[is_first]
        salted_indices = order[~is_singleton_run(is_first)]
        row_hashes = batch["row_hash"].to_numpy()
        buckets = (
            np.append(
                anchors[distinct_indices] >> 32,
                np.full(len(salted_indices), batch["salt"][0].as_py()),
            )
            % n_buckets
        )
        bucket_order = np.argsort(buckets)
        indices = np.append(distinct_indices, salted_indices)[bucket_order]
        buckets = buckets[bucket_order]
        packed = np.empty(len(indices), _OCCURRENCE_DTYPE)
        packed["mark"], packed["row_hash"] = (
            anchors[indices].astype(np.int32),
            row_hashes[tokens.text_of(starts)][indices],
        )
        offsets = np.flatnonzero(changes(buckets))
        return {
            "bucket": buckets[offsets],
            "sightings": [part.tobytes() for part in np.split(packed, offsets)[1:]],
        }

    def pieces(self, batch: pa.RecordBatch) -> Columns:
        """Split texts or pieces into pieces that inherit the other columns, filtered by ``marks`` if present."""
        tokens = self.unit.split(batch["text"])
        anchors, starts, ends, _ = self.runs(tokens)
        if "marks" in batch.schema.names:
            is_candidate = pc.is_in(
                anchors.astype(np.int32), batch["marks"].flatten()
            ).to_numpy(zero_copy_only=False)
            anchors = anchors[is_candidate]
            starts = starts[is_candidate]
            ends = ends[is_candidate]
        row_ids = tokens.text_of(starts)
        return {
            **{
                name: batch[name].take(row_ids)
                for name in batch.schema.names
                if name not in ("text", "marks")
            },
            "start": starts - tokens.bounds[row_ids],
            "anchor": anchors,
            "text": pa.array(tokens.excerpts(starts, ends), pa.binary()),
        }


def remove_repeats(
    docs: DataFrame,
    unit: type[Bytes] | type[Words],
    window: int,
    search: ShardSearch,
    shard_bytes: int,
) -> DataFrame:
    """Add ``n_tokens``, ``n_removed``, the maximal ``removed`` token spans, and the remaining bytes as ``kept``."""
    if window < 1:
        raise ValueError("A window needs at least one token.")
    anchoring = AnchorSelector(unit, window, choices=max(window * 2 // 3, 1))
    texts = docs.select(_row_key().alias("key"), _text_bytes().alias("text")).select(
        "key.*", "text"
    )
    spans = materialize_steps(
        docs.sparkSession,
        "spans",
        lambda: _find_spans(texts, anchoring, search, shard_bytes),
    )
    key_col = unique_column_name(docs, "key")
    spans_col = unique_column_name(docs, "spans")
    joined = docs.join(
        spans.toDF(key_col, spans_col), _row_key() == F.col(key_col), "left"
    )
    schema = "n_tokens long, n_removed long, removed array<struct<start: int, end: int>>, kept binary"
    results = apply_text_udf(
        partial(_remove_spans, unit), schema, _text_bytes(), F.col(spans_col)
    )
    return with_struct_fields(repartition_if_small(joined, docs), results).drop(
        key_col, spans_col
    )


def _text_bytes() -> Column:
    return F.col("text").cast("binary")


def _row_key() -> Column:
    """Build the join key. Rows with equal keys get equal results, and null ids sort last."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID))
    return F.struct(doc_id.alias("doc_id"), F.xxhash64("text").alias("text_hash"))


def _find_spans(
    texts: DataFrame, anchoring: AnchorSelector, search: ShardSearch, shard_bytes: int
) -> DataFrame:
    """Collect repeated spans per row key, packed as ``start << 32 | end``. Text length bounds each array's size."""
    initial_stats = {
        "first_id": F.col("doc_id"),
        "last_id": F.col("doc_id"),
        "copies": F.lit(1),
    }
    pieces = _split_into_pieces(
        _find_texts_with_repeated_anchors(texts, anchoring), anchoring
    ).withColumns(initial_stats)
    packed_span = F.shiftleft(F.col("span_start").cast("long"), 32) + F.col("span_end")
    return (
        _with_spans(pieces, anchoring, search, shard_bytes)
        .filter(F.col("doc_id") >= F.col("from_id"))
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set(packed_span).alias("spans"))
        .select(F.struct("doc_id", "text_hash").alias("key"), "spans")
    )


def _find_texts_with_repeated_anchors(
    texts: DataFrame, anchoring: AnchorSelector
) -> DataFrame:
    """Return the texts with anchors that occur more than once, adding the low bits of those anchors as ``marks``."""
    estimated_anchors = (
        (texts.agg(F.sum(F.length("text"))).first()[0] or 0) * 2 // anchoring.choices
    )
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(4 * n_partitions, estimated_anchors // _OCCURRENCES_PER_BUCKET)
    hashed = texts.withColumn("row_hash", F.xxhash64("doc_id", "text_hash"))
    salted = repartition_if_small(hashed).withColumn(
        "salt", F.xxhash64("row_hash", F.spark_partition_id())
    )
    occurrences = map_texts(
        salted,
        partial(anchoring.sightings, n_buckets),
        "bucket long, sightings binary",
        _ANCHOR_BATCH_BYTES,
    )
    # Bucket assignment depends on batch boundaries, which can change on task retry, so materialize occurrences first.
    with temporary_table(occurrences, "anchors") as occurrences:
        repeated = map_groups(
            occurrences,
            "bucket",
            "sightings",
            _find_repeated_anchors,
            "row_hash long, mark int",
        )
        anchors_by_row = materialize(
            repeated.groupBy("row_hash").agg(F.collect_set("mark").alias("marks")),
            "marks",
        )
    return repartition_if_small(
        hashed.join(anchors_by_row.hint("merge"), "row_hash"), hashed
    ).drop("row_hash")


def _find_repeated_anchors(buckets: pa.RecordBatch) -> Columns:
    occurrences = np.frombuffer(
        b"".join(buckets["sightings"].to_pylist()), _OCCURRENCE_DTYPE
    )
    order = np.argsort(occurrences["mark"].copy())
    repeated = occurrences[
        order[~is_singleton_run(changes(occurrences["mark"][order]))]
    ]
    return {name: repeated[name].copy() for name in _OCCURRENCE_DTYPE.names}


def _split_into_pieces(texts: DataFrame, anchoring: AnchorSelector) -> DataFrame:
    schema = f"{texts.drop('text', 'marks').schema.toNullable().toDDL()}, start int, anchor long, text binary"
    pieces = map_texts(texts, anchoring.pieces, schema)
    return materialize(pieces.withColumn("piece_hash", F.xxhash64("text")), "pieces")


def _with_spans(
    pieces: DataFrame, anchoring: AnchorSelector, search: ShardSearch, shard_bytes: int
) -> DataFrame:
    """Join each piece to its repeated spans, with offsets relative to its parent text or piece."""
    aggs = (
        F.min("first_id").alias("first_id"),
        F.max("last_id").alias("last_id"),
        F.sum("copies").alias("copies"),
    )
    deduped = materialize(
        pieces.groupBy(*_PIECE_KEY, "text").agg(*aggs, F.length("text").alias("size")),
        "pieces",
    )
    anchor_sizes = deduped.groupBy("anchor").agg(F.sum("size").alias("size"))
    skewed_anchors = materialize(
        anchor_sizes.filter(F.col("size") > shard_bytes).select("anchor"), "anchors"
    )

    def search_shards(df: DataFrame) -> DataFrame:
        return map_groups(
            df,
            "anchor",
            "text",
            partial(_search_shard, anchoring, search),
            _REPEATED_SPAN_SCHEMA,
            shard_bytes,
        )

    if anchoring.choices == 1 or skewed_anchors.isEmpty():
        spans = search_shards(deduped)
    else:
        child_anchoring = replace(anchoring, choices=max(anchoring.choices // 5, 1))
        parents = deduped.join(skewed_anchors, "anchor", "left_semi").withColumn(
            "parent", F.struct(_PIECE_KEY)
        )
        child_spans = _with_spans(
            _split_into_pieces(parents.drop(*_PIECE_KEY, "size"), child_anchoring),
            child_anchoring,
            search,
            shard_bytes,
        )
        spans = search_shards(deduped.join(skewed_anchors, "anchor", "left_anti"))
        spans = spans.unionByName(
            child_spans.select("parent.*", "span_start", "span_end", "from_id")
        )
    parent_offsets = {
        name: F.col("start") + F.col(name) for name in ("span_start", "span_end")
    }
    return pieces.join(spans.hint("merge"), _PIECE_KEY).withColumns(parent_offsets)


def _search_shard(
    anchoring: AnchorSelector, search: ShardSearch, pieces: pa.RecordBatch
) -> Columns:
    piece_ids, starts, ends, from_ids = search(
        anchoring.unit.split(pieces["text"]), pieces, anchoring.window
    )
    keys = {name: pieces[name].take(piece_ids) for name in _PIECE_KEY}
    return {**keys, "span_start": starts, "span_end": ends, "from_id": from_ids}


def _remove_spans(
    unit: type[Bytes] | type[Words], texts: pa.Array, spans: pa.Array
) -> Columns:
    tokens = unit.split(texts)
    packed_spans = spans.flatten().to_numpy()
    span_row_ids = sizes_to_segment_ids(spans.value_lengths().fill_null(0).to_numpy())
    row_ids, starts, ends = merge_spans(
        span_row_ids, packed_spans >> 32, packed_spans & 0xFFFFFFFF
    )
    return {
        "n_tokens": tokens.counts,
        "n_removed": np.bincount(row_ids, ends - starts, len(texts)),
        "removed": build_struct_lists(row_ids, len(texts), start=starts, end=ends),
        "kept": tokens.without(
            tokens.bounds[row_ids] + starts, tokens.bounds[row_ids] + ends
        ),
    }
