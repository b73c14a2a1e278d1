"""Test the predefined queries against the sample tables."""

import hashlib
import zlib
from collections import Counter

import pytest

from pricewright.llm import queries
from tests.compare import assert_matches_sql, assert_rows, read_table_rows
from tests.llm.test_repeats import expected_remove_all_results
from tests.plans import (
    assert_scalable,
    get_physical_plan,
    recorded_plans,
    watching_actions,
)


@pytest.fixture(autouse=True)
def only_scalable_plans():
    with watching_actions(assert_scalable):
        yield


def format_leading_columns(df, n_columns: int) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes[:n_columns])


def test_substring_dedup(spark, sample_dir):
    assert_matches_sql(
        queries.substring_dedup(spark, sample_dir),
        queries.SUBSTRING_DEDUP_SQL,
        sample_dir,
    )


def test_minhash_near_dedup(spark, sample_dir):
    assert_matches_sql(
        queries.minhash_near_dedup(spark, sample_dir),
        queries.MINHASH_NEAR_DEDUP_SQL,
        sample_dir,
    )


def test_suffix_array_dedup(spark, sample_dir):
    docs = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    n_repeated_words = {
        row[0]: row[2]
        for row in expected_remove_all_results(
            docs, 50, lambda text: tuple(text.encode().split())
        )
    }
    expected = [
        (
            *counts,
            len(spans),
            hashlib.sha256(bytes(kept_bytes)).hexdigest(),
            n_repeated_words[counts[0]],
        )
        for *counts, spans, kept_bytes in expected_remove_all_results(
            docs, 400, str.encode
        )
    ]
    assert_rows(queries.suffix_array_dedup(spark, sample_dir), expected)


def test_duplicate_passage_under_400_bytes_is_counted_but_not_removed(
    spark, make_frame, tmp_path
):
    passage = " ".join(f"w{i}" for i in range(60))
    docs = [(1, f"one {passage}"), (2, f"{passage} two"), (3, "three"), (4, None)]
    make_frame(docs, "doc_id long, text string").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    counts = queries.suffix_array_dedup(spark, str(tmp_path)).select(
        "doc_id", "n_removed", "n_repeated_words"
    )
    assert_rows(counts, [(1, 0, 60), (2, 0, 60), (3, 0, 0), (4, 0, 0)])


def test_html_main_text(spark, sample_dir):
    pages = queries.html_main_text(spark, sample_dir)
    assert (
        format_leading_columns(pages, 4)
        == "page_id bigint, url string, text string, n_chars bigint"
    )
    rows = pages.collect()
    assert len(rows) == len(read_table_rows(sample_dir, "pages"))
    assert all(row.n_chars == len(row.text) > 0 and "©" not in row.text for row in rows)


def test_toxicity_scores(spark, sample_dir):
    scores = queries.toxicity_scores(spark, sample_dir)
    assert (
        format_leading_columns(scores, 4)
        == "doc_id bigint, held_out boolean, score double, predicted int"
    )
    rows = scores.collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
    training_ids = {
        row.doc_id for row in queries.read_training_labels(spark, sample_dir).collect()
    }
    assert training_ids and not training_ids & {
        row.doc_id for row in rows if row.held_out
    }


def test_hilbert_neighbours(spark, sample_dir):
    pairs = queries.hilbert_neighbours(spark, sample_dir)
    assert (
        format_leading_columns(pairs, 4)
        == "query_id bigint, rank int, vec_id bigint, score double"
    )
    query_ids = [
        row["vec_id"]
        for row in read_table_rows(sample_dir, "embeddings")
        if row["vec_id"] % 20 == 0
    ]
    assert_rows(
        pairs.select("query_id", "rank"),
        [(query_id, rank) for query_id in query_ids for rank in range(1, 21)],
    )


def test_source_mix_uses_only_native_operators(spark, sample_dir):
    with recorded_plans() as recorded_dfs:
        result = queries.source_mix(spark, sample_dir)
        rows = result.collect()
    assert not any(
        keyword in get_physical_plan(df)
        for df in recorded_dfs
        for keyword in ("Python", "Arrow", "RDD")
    )
    assert (
        format_leading_columns(result, 5)
        == "doc_id bigint, size bigint, source_size bigint, target double, taken bigint"
    )
    sampled_sizes = Counter()
    for row in rows:
        sampled_sizes[row.source, row.target] += row.taken
    assert sum(target for _, target in sampled_sizes) == pytest.approx(
        sum(row.size for row in rows)
    )
    assert all(
        2 * abs(total - target) <= max(row.size for row in rows) + 1
        for (_, target), total in sampled_sizes.items()
    )


def test_token_counts(spark, sample_dir):
    counts = queries.token_counts(spark, sample_dir)
    assert (
        format_leading_columns(counts, 4)
        == "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean"
    )
    assert {(row.n_tokens > 1024, row.over_limit) for row in counts.collect()} == {
        (True, True),
        (False, False),
    }


def test_quality_grades(spark, sample_dir):
    kept_by_doc_id = {
        row.doc_id: row.kept
        for row in queries.quality_grades(spark, sample_dir).collect()
    }
    labels = read_table_rows(sample_dir, "labels")
    assert sum(
        kept_by_doc_id[row["doc_id"]] == row["quality"] for row in labels
    ) >= 0.95 * len(labels)


def test_benchmark_leaks(spark, sample_dir):
    benchmark_texts = [row["text"] for row in read_table_rows(sample_dir, "benchmark")]
    docs = read_table_rows(sample_dir, "documents")
    expected = [
        (row["doc_id"], any(text in row["text"] for text in benchmark_texts))
        for row in docs
    ]
    assert_rows(
        queries.benchmark_leaks(spark, sample_dir).select("doc_id", "contaminated"),
        expected,
    )
