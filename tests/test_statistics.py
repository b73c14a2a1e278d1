"""Tests for row numbering, approximate quantiles, sketches and early stopping."""

import math
import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pricewright.operators import sketches
from pricewright.operators.evaluation import find_early_stopping_point
from pricewright.operators.ranking import with_row_number
from pricewright.queries import evaluation, profiling
from pricewright.queries import sql_parts as sql
from tests.compare import assert_rows, collect_rows, sql_rows
from tests.shop import write_tables


@pytest.fixture
def many_slices(spark):
    """Disable AQE partition coalescing so small inputs span many partitions, as large inputs do."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_row_numbers_are_consecutive_across_partitions(make_frame, many_slices):
    ids = random.Random(1).sample(range(-(10**15), 10**15), 1_000)
    numbered_df = with_row_number(
        make_frame(zip(ids), "id long"), [F.desc("id")], "number"
    )
    assert_rows(numbered_df, zip(sorted(ids, reverse=True), range(len(ids))))


def test_quantile_estimates_are_within_rank_error_bound(spark, shop_dir):
    rows = sql_rows(
        f"SELECT value, price FROM {sql.with_line_fields('catalog_train')}", shop_dir
    )
    estimates = collect_rows(profiling.approx_outlier_cutoffs(spark, shop_dir))
    assert len(estimates) == 14
    for measure, probability, n_rows, estimate in estimates:
        values = [row[measure == "price"] for row in rows]
        values = sorted(
            value for value in values if value is not None and math.isfinite(value)
        )
        ranks = [rank for rank, value in enumerate(values, 1) if value == estimate]
        assert n_rows == len(values)
        assert (
            min(abs(rank - probability * n_rows) for rank in ranks)
            <= 0.0005 * n_rows + 1
        )


def _get_exact_term_counts(data_dir: str) -> Counter:
    documents_sql = (
        "(SELECT row_number() OVER () AS sample_id, catalog_content FROM catalog_train)"
    )
    terms_sql = sql.term_occurrences(sql.cleaned_texts(documents_sql), pairs=True)
    return Counter(
        dict(
            sql_rows(f"SELECT term, count(*) FROM {terms_sql} GROUP BY term", data_dir)
        )
    )


def test_cardinality_estimates_are_within_tolerance(spark, shop_dir):
    select_clause = f"SELECT count(DISTINCT sample_id), count(DISTINCT image_link), count(DISTINCT {sql.BRAND})"
    exact_counts = dict(
        zip(
            ("product", "image_link", "brand"),
            *sql_rows(f"{select_clause} FROM catalog_train", shop_dir),
        )
    )
    exact_counts |= Counter(
        "word_pair" if " " in term else "word"
        for term in _get_exact_term_counts(shop_dir)
    )
    assert dict(
        collect_rows(profiling.approx_cardinalities(spark, shop_dir))
    ) == pytest.approx(exact_counts, rel=0.01)


def test_empty_string_counts_as_distinct_value(make_frame):
    links_df = make_frame([("",), ("a",), (None,)], "link string")
    assert_rows(
        sketches.approximate_cardinalities(links_df, {"link": F.array("link")}),
        [("link", 2)],
    )


def _assert_frequent_terms_within_bounds(
    rows: list[tuple], exact_counts: Counter, min_share: float
) -> None:
    n_total = exact_counts.total()
    estimates = {term: estimate for term, estimate, _ in rows}
    assert {total for _, _, total in rows} == {n_total}
    assert {
        term for term, count in exact_counts.items() if count >= min_share * n_total
    } <= set(estimates)
    for term, estimate in estimates.items():
        assert exact_counts[term] >= min_share / 2 * n_total
        assert abs(estimate - exact_counts[term]) <= min_share / 2 * n_total


def test_catalog_frequent_terms_are_within_error_bounds(spark, shop_dir, many_slices):
    _assert_frequent_terms_within_bounds(
        collect_rows(profiling.approx_frequent_terms(spark, shop_dir)),
        _get_exact_term_counts(shop_dir),
        1e-4,
    )


def test_frequent_terms_are_within_error_bounds_when_sketch_overflows(make_frame):
    documents = np.random.default_rng(3).zipf(1.1, (2_000, 100)).astype(str).tolist()
    df = make_frame(zip(documents), "terms array<string>").repartition(6)
    exact_counts = Counter(term for terms in documents for term in terms)
    assert len(exact_counts) > 50_000
    _assert_frequent_terms_within_bounds(
        collect_rows(sketches.approximate_frequent_terms(df, min_share=0.005)),
        exact_counts,
        0.005,
    )


def test_sketches_handle_empty_catalog(spark, tmp_path):
    empty_data_dir = write_tables(tmp_path, {})
    assert [
        estimate
        for _, estimate in collect_rows(
            profiling.approx_cardinalities(spark, empty_data_dir)
        )
    ] == [0] * 5
    assert collect_rows(profiling.approx_frequent_terms(spark, empty_data_dir)) == []
    assert collect_rows(profiling.approx_outlier_cutoffs(spark, empty_data_dir)) == []


def test_early_stopping_matches_hand_computed_cases(make_frame):
    curves = {
        "ends first": ([5, 4, 4], (2, 4.0, 3, False)),
        "ignores what follows a stop": ([5, 4, 6, 6, 1], (2, 4.0, 4, True)),
        "is saved in the last round of patience": ([5, 6, 4, 4], (3, 4.0, 4, False)),
        "adds up gains too small alone": ([5, 4.7, 4.4, 4.2, 4.0], (3, 4.4, 5, True)),
        "takes NaN as no gain": ([5, math.nan, math.nan], (1, 5.0, 3, True)),
    }
    rows = [
        (name, round_no, float(s))
        for name, (scores, _) in curves.items()
        for round_no, s in enumerate(scores, 1)
    ]
    stopping_point = find_early_stopping_point(
        F.col("score"), patience=2, min_gain=0.5
    ).alias("stop")
    result_df = (
        make_frame(rows, "curve string, round_no int, score double")
        .groupBy("curve")
        .agg(stopping_point)
    )
    assert_rows(
        result_df.select("curve", "stop.*"),
        [(name, *expected) for name, (_, expected) in curves.items()],
    )


def test_early_stopping_matches_reference_on_logged_runs(spark, shop_dir):
    curves, expected = defaultdict(list), []
    for run_name, _, _, smape, rmse_log in sorted(
        sql_rows(evaluation.VALIDATION_CURVE_SQL, shop_dir)
    ):
        curves[run_name, "smape"].append(smape)
        curves[run_name, "rmse_log"].append(rmse_log)
    for key, scores in curves.items():
        best_round = 1
        for last_round, score in enumerate(scores, 1):
            best_round = (
                last_round if score < scores[best_round - 1] - 1e-9 else best_round
            )
            if last_round - best_round == 100:
                break
        expected.append(
            (
                *key,
                best_round,
                scores[best_round - 1],
                last_round,
                last_round - best_round == 100,
            )
        )
    assert {row[-1] for row in expected} == {True, False}
    assert_rows(evaluation.early_stopping(spark, shop_dir), expected)
