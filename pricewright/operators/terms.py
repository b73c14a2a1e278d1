"""Unigram and bigram extraction, term counting and vocabulary selection."""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions.text import normalize_for_tokenization, tokens, build_bigrams
from pricewright.operators.term_batches import bucket_totals, piece_counts
from pricewright.runtime.layout import collect_bounded, with_columns_once
from pricewright.runtime.storage import materialize

MAX_STOP_WORDS = 100_000

# Per vocabulary term: the minimum number of hash buckets, and how many of the largest buckets are counted first.
_BUCKETS_PER_TERM = 64
_CANDIDATES_PER_TERM = 3
_MAX_HASH_BUCKETS = 1 << 22

_TOKEN_TEXT_METADATA_KEY = "is_token_text"


def collect_stop_words(stop_words: DataFrame) -> list[str]:
    """Collect the ``word`` column into a sorted list."""
    return sorted(
        row.word
        for row in collect_bounded(
            stop_words.select("word"), MAX_STOP_WORDS, "stop words"
        )
    )


def with_terms(
    documents: DataFrame, text: Column, stop_words: Sequence[str], pairs: bool
) -> DataFrame:
    """Add ``terms``: the text's tokens and, if ``pairs`` is set, the bigrams formed after stop word removal."""
    token_list = F.col("_tokens")
    terms = F.concat(token_list, build_bigrams(token_list)) if pairs else token_list
    return with_columns_once(
        documents.withColumn("_tokens", tokens(text, stop_words)), terms=terms
    ).drop("_tokens")


def count_terms_per_document(documents: DataFrame) -> DataFrame:
    """Explode ``terms`` into one row per distinct ``term``, with its ``term_count`` in that document.

    Counts come from run-length encoding the sorted array, so a task holds one document at a time.
    """
    terms, ends = F.col("_sorted"), F.col("_ends")

    def encode_run(end: Column, run_idx: Column) -> Column:
        length = end - F.coalesce(F.get(ends, run_idx - 1), F.lit(0))
        return F.struct(
            F.get(terms, end - 1).alias("term"), length.cast("long").alias("term_count")
        )

    run_ends = F.transform(
        terms, lambda term, i: F.when(~term.eqNullSafe(F.get(terms, i + 1)), i + 1)
    )
    with_sorted_terms = with_columns_once(
        documents, _sorted=F.sort_array("terms")
    ).drop("terms")
    runs = with_columns_once(with_sorted_terms, _ends=F.array_compact(run_ends))
    return runs.select("*", F.inline(F.transform(ends, encode_run))).drop(
        "_sorted", "_ends"
    )


def with_token_text(documents: DataFrame, column: str) -> DataFrame:
    """Apply ``normalize_for_tokenization`` to a column and record this in its metadata.

    Once the result is materialized, later passes over its terms do not repeat the normalisation.
    """
    return documents.withColumn(
        column, normalize_for_tokenization(F.col(column))
    ).withMetadata(column, {_TOKEN_TEXT_METADATA_KEY: True})


def get_token_text(documents: DataFrame, text: Column) -> Column:
    """Apply ``normalize_for_tokenization`` to a column, unless ``with_token_text`` has already done so."""
    return (
        text
        if _TOKEN_TEXT_METADATA_KEY in documents.select(text).schema[0].metadata
        else normalize_for_tokenization(text)
    )


def count_terms(
    documents: DataFrame,
    text: Column,
    stop_words: Sequence[str],
    pairs: bool,
    buckets: np.ndarray | None = None,
) -> DataFrame:
    """Compute ``total_count`` and ``doc_count`` for each ``term`` that ``with_terms`` would produce.

    Tasks pre-aggregate batches of documents, so the aggregation sums partial counts instead of single occurrences.
    If the ``buckets`` mask is given, only terms in the selected hash buckets are returned.
    """
    texts = documents.select(get_token_text(documents, text).alias("text"))
    count_batch_terms = partial(piece_counts, list(stop_words), pairs, buckets=buckets)
    partial_counts = texts.mapInArrow(
        count_batch_terms, "term string, total_count long, doc_count long"
    )
    return partial_counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in ("total_count", "doc_count"))
    )


def count_top_term_candidates(
    documents: DataFrame,
    text: Column,
    stop_words: Sequence[str],
    pairs: bool,
    size: int,
) -> DataFrame:
    """Return ``count_terms`` rows guaranteed to include the ``size`` most frequent terms and any ties.

    Most bigrams are rare and need not be shuffled. The first pass sums occurrences per hash bucket, and the second
    counts the terms in the largest buckets. A bucket's total is an upper bound on its terms' counts, so buckets whose
    total is below the ``size``-th highest count are pruned. If uncounted buckets remain, a third pass includes them.
    """
    if not pairs:
        return count_terms(documents, text, stop_words, pairs)
    n_buckets = min(1 << (size * _BUCKETS_PER_TERM).bit_length(), _MAX_HASH_BUCKETS)
    texts = documents.select(get_token_text(documents, text).alias("text"))
    packed_totals = texts.mapInArrow(
        partial(bucket_totals, list(stop_words), n_buckets), "totals binary"
    )
    partial_totals = packed_totals.rdd.map(
        lambda row: np.frombuffer(row.totals, np.int64)
    )
    totals = np.broadcast_to(
        partial_totals.treeAggregate(0, np.add, np.add, depth=3), n_buckets
    )

    top_mask = totals >= np.sort(totals)[-size * _CANDIDATES_PER_TERM :][0]
    counts = count_terms(documents, text, stop_words, pairs, top_mask)
    if not totals[~top_mask].any():
        return counts
    counts = materialize(counts, "terms")
    top_counts = counts.select("total_count").orderBy(F.desc("total_count")).take(size)
    required_mask = totals >= (
        top_counts[-1].total_count if 0 < size == len(top_counts) else 1
    )
    return (
        count_terms(documents, text, stop_words, pairs, required_mask)
        if required_mask[~top_mask].any()
        else counts
    )


def top_terms(counts: DataFrame, size: int, n_documents: int) -> DataFrame:
    """Select the ``size`` most frequent terms from the output of ``count_terms``.

    Adds a smoothed ``idf`` and a ``column_no`` assigned in code-point order.
    """
    top_counts = counts.orderBy(F.desc("total_count"), "term").limit(size)
    sorted_entries = top_counts.agg(
        F.sort_array(
            F.collect_list(F.struct("term", "total_count", "doc_count"))
        ).alias("entries")
    )
    return sorted_entries.select(
        F.posexplode("entries").alias("column_no", "entry")
    ).select(
        "entry.term",
        "column_no",
        "entry.total_count",
        "entry.doc_count",
        (F.log((1 + n_documents) / (1 + F.col("entry.doc_count"))) + 1).alias("idf"),
    )
