"""Removes passages that already occur in an earlier document, using one FM-index per shard."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.llm.arrays import merge_spans, sizes_to_segment_ids, concat_ranges
from pricewright.llm.fm_index import FmIndex
from pricewright.llm.repeats import SHARD_BYTES, remove_repeats
from pricewright.llm.tokens import Words


def remove_seen_passages(
    docs: DataFrame, min_words: int = 13, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also occurs in a document with a smaller ``doc_id``.

    Adds ``n_tokens`` (words), ``n_removed``, the ``removed`` spans (zero-based, half-open word offsets) and the
    ``kept`` text with its whitespace preserved. Matches are computed on the original input, and repeats within a
    single document are retained.

    Nothing is removed from null, empty or short texts, and null becomes the empty string. Texts are never truncated.
    Rows with the same id, including duplicate rows, are not deduplicated against each other, and null ids sort last.
    ``shard_bytes`` controls per-task memory and never affects the result.
    """
    deduped = remove_repeats(docs, Words, min_words, _find_seen_spans, shard_bytes)
    return deduped.withColumn("kept", F.col("kept").cast("string"))


def _find_seen_spans(
    words: Words, pieces: pa.RecordBatch, min_words: int
) -> tuple[np.ndarray, ...]:
    """Query the shard's index with each piece: once for its first document, and once for all later documents."""
    first_ids = pieces["first_id"].to_numpy()
    last_ids = pieces["last_id"].to_numpy()
    index = FmIndex(words.symbols, words.bounds, first_ids)
    duplicated = np.flatnonzero(last_ids > first_ids)
    piece_ids = np.append(np.arange(len(pieces)), duplicated)
    doc_ids = np.append(first_ids, first_ids[duplicated] + 1)
    starts = words.bounds[piece_ids]
    ends = words.bounds[piece_ids + 1]
    lengths = index.matching_statistics(words.symbols, starts, ends, doc_ids)

    # A backward match that covers the whole piece needs no further queries. Otherwise, query the end of every window.
    n_subqueries = np.where(lengths == ends - starts, 0, ends - starts - min_words)
    parent_ids = sizes_to_segment_ids(n_subqueries)
    window_ends = concat_ranges(starts + min_words, n_subqueries)
    lengths = np.append(
        lengths,
        index.matching_statistics(
            words.symbols, starts[parent_ids], window_ends, doc_ids[parent_ids]
        ),
    )
    query_ids = np.append(np.arange(len(piece_ids)), parent_ids)
    ends = np.append(ends, window_ends) - starts[query_ids]

    is_match = lengths >= min_words
    query_ids, span_starts, span_ends = merge_spans(
        query_ids[is_match], (ends - lengths)[is_match], ends[is_match]
    )
    return piece_ids[query_ids], span_starts, span_ends, doc_ids[query_ids]
