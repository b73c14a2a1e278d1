"""Batched term counting matches the terms produced by ``with_terms``."""

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pricewright.operators.terms import count_terms, with_terms
from tests.compare import assert_rows
from tests.plans import get_physical_plan

STOP_WORDS = ["the", "für", "Green"]


def edge_case_documents(make_frame):
    # Synthetic test data, including intentionally invalid UTF-8.
    texts = [
        "Green tea, the GREEN tea & a green_tea 12 x 5",
        "",
        "the a",
        "tea",
        "Tee für İstanbul ΟΔΟΣ straße é éé ½½ 茶 绿茶 𝒜 𝒜𝒜",
        "no break—dash line cafés tea🍵cup nul\x00byte\x1fend\x7fdel",
    ]
    encoded_texts = [
        None,
        *(text.encode() for text in texts),
        b"bad\xffbyte cut\xe8\x8c",
        b"last\xc3",
        b"mid\x80dle",
    ]
    df = make_frame(list(enumerate(encoded_texts)), "sample_id long, text binary")
    return df.withColumn("text", F.col("text").cast("string")).coalesce(2)


@pytest.mark.parametrize("pairs", [False, True])
def test_count_terms_matches_with_terms_without_explode(make_frame, pairs):
    documents = edge_case_documents(make_frame)
    term_lists = [
        row.terms
        for row in with_terms(documents, F.col("text"), STOP_WORDS, pairs)
        .select("terms")
        .collect()
    ]
    totals = Counter(term for terms in term_lists for term in terms)
    counts = count_terms(documents, F.col("text"), STOP_WORDS, pairs)
    assert_rows(
        counts,
        [
            (term, total, sum(term in terms for terms in term_lists))
            for term, total in totals.items()
        ],
    )
    assert "Generate" not in get_physical_plan(counts)
