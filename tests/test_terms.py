"""Tests for per-document term counts."""

from collections import Counter

from pricewright.operators.terms import count_terms_per_document
from pricewright.queries.tabular_features import ngram_counts
from tests.compare import assert_rows
from tests.plans import shuffled_columns


def test_counts_terms_per_document(make_frame):
    documents = list(
        enumerate([["tea", "é", "tea tea", "tea", "tea tea", "tea"], ["tea"], [], None])
    )
    expected = [
        (sample_id, *term_count)
        for sample_id, terms in documents
        for term_count in Counter(terms).items()
    ]
    assert_rows(
        count_terms_per_document(
            make_frame(documents, "sample_id long, terms array<string>")
        ),
        expected,
    )


def test_ngram_counts_does_not_shuffle_terms(spark, shop_dir):
    assert "term" not in shuffled_columns(ngram_counts(spark, shop_dir))
