"""Tests that the vocabulary is exact even though most rare bigrams are pruned without being counted individually."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricewright.functions.text import normalize_for_tokenization, tokens
from pricewright.ml import sparse
from pricewright.operators import terms
from tests.compare import assert_rows


def _make_documents(make_frame, skew: float):
    word_ids = np.random.default_rng(5).zipf(skew, (400, 30)) % 3_000
    return make_frame(
        [(" ".join(f"w{n}" for n in row),) for row in word_ids] + [(None,)],
        "text string",
    ).repartition(3)


def _assert_exact_vocabulary(documents_df, vocab_size: int) -> None:
    counts_df = terms.count_terms(documents_df, F.col("text"), ["w2"], True)
    expected = [
        tuple(row)
        for row in terms.top_terms(
            counts_df, vocab_size, documents_df.count()
        ).collect()
    ]
    assert_rows(
        sparse.TfIdf("text", ["w2"], vocab_size, pairs=True).vocabulary(documents_df),
        expected,
    )


def test_rare_terms_are_pruned_before_shuffle(make_frame, monkeypatch):
    documents_df = _make_documents(make_frame, skew=1.3)
    candidate_counts = []

    def spy_top_terms(counts_df, *args):
        candidate_counts.append(counts_df.count())
        return terms.top_terms(counts_df, *args)

    monkeypatch.setattr(sparse, "top_terms", spy_top_terms)
    _assert_exact_vocabulary(documents_df, 20)
    assert (
        20
        <= candidate_counts[0]
        < terms.count_terms(documents_df, F.col("text"), ["w2"], True).count() / 10
    )


@pytest.mark.parametrize("size, skew", [(20, 1.001), (200, 1.3)])
def test_bucket_collisions_do_not_drop_frequent_terms(
    make_frame, monkeypatch, size, skew
):
    monkeypatch.setattr(terms, "_BUCKETS_PER_TERM", 4)
    monkeypatch.setattr(terms, "_CANDIDATES_PER_TERM", 1)
    _assert_exact_vocabulary(_make_documents(make_frame, skew), size)


@pytest.mark.parametrize("texts", [[], [None, "", "w2"], ["red tea", "tea"]])
def test_all_terms_are_kept_when_fewer_than_vocab_size(make_frame, texts):
    _assert_exact_vocabulary(make_frame([(text,) for text in texts], "text string"), 20)


def test_normalization_preserves_tokens_in_long_non_ascii_text(make_frame):
    texts_df = make_frame(
        [("绿a" * 100_000 + "— tea\x85cup",), ("é—" * 50_000 + "éé",)], "text string"
    )
    tokens_match = tokens(normalize_for_tokenization(F.col("text")), []) == tokens(
        F.col("text"), []
    )
    assert_rows(
        texts_df.select(
            tokens_match.alias("same"),
            normalize_for_tokenization(F.col("text")).rlike("[— \x85]"),
        ),
        [(True, False)] * 2,
    )
