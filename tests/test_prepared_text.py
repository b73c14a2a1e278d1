"""Tests that the tabular baseline preprocesses each text once and does not materialize single-use features."""

import pytest

from pricewright.ml.sparse import TfIdf
from pricewright.operators.terms import with_token_text
from pricewright.queries.training import score_unlabelled_baseline
from pricewright.runtime.storage import materialize
from pricewright.sources.tables import SCHEMAS
from tests.compare import assert_rows
from tests.plans import get_physical_plan, recorded_plans
from tests.test_term_counts import STOP_WORDS, edge_case_documents


@pytest.mark.parametrize("pairs", [False, True])
def test_tfidf_weights_match_for_raw_and_preprocessed_text(make_frame, pairs):
    raw_df = edge_case_documents(make_frame)
    estimator = TfIdf("text", STOP_WORDS, 100, pairs)
    preprocessed_df = materialize(with_token_text(raw_df, "text"), "texts")
    expected_model = estimator.fit(raw_df)
    model = estimator.fit(preprocessed_df)
    assert (model.terms, model.idf) == (expected_model.terms, expected_model.idf)
    expected_weights = dict(
        expected_model.transform(raw_df).select("sample_id", "term_weights").collect()
    )
    for documents_df in raw_df, preprocessed_df:
        weights_df = model.transform(documents_df).select("sample_id", "term_weights")
        assert dict(weights_df.collect()) == expected_weights
        assert ("lower(" in get_physical_plan(weights_df)) == (documents_df is raw_df)


def test_scoring_preprocesses_each_catalog_once_without_materializing_features(
    spark, make_frame, tmp_path
):
    products = [("Süßer—SAFFRON", 90.0), ("Salt", 3.0)] * 40
    train_rows = [
        (f"Item Name: {name}\nValue: 1\nUnit: Jar", None, price)
        for name, price in products
    ]
    tables = {
        "catalog_train": [
            (sample_id, *row) for sample_id, row in enumerate(train_rows)
        ],
        "catalog_test": [
            (0, "Item Name: SÜßER—Saffron", None),
            (1, "Item Name: SALT", None),
        ],
        "unit_aliases": [("Jar", "jar")],
        "stop_words": [("the",)],
    }
    for name, rows in tables.items():
        make_frame(rows, SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    with recorded_plans() as recorded_dfs:
        prices_df = score_unlabelled_baseline(spark, str(tmp_path), rounds=1)
    assert_rows(prices_df, [(0, 90.0), (1, 3.0)])
    assert sum("lower(" in get_physical_plan(df) for df in recorded_dfs) == 2
    assert not any("features" in df.columns for df in recorded_dfs)
