"""Tests that price models generalize to holdout data and give the same predictions after being saved and reloaded."""

import shutil
from collections.abc import Callable
from concurrent.futures import Future
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import GBTRegressor

from pricewright.ml.boosting import BoostingSettings
from pricewright.operators.cleaning import clean_listings, filter_trainable_rows
from pricewright.plans import multimodal
from pricewright.queries import pictures, training
from pricewright.queries import sql_parts as sql
from tests.compare import sql_rows
from tests.expected import smape
from tests.shop import BASE_PRICES, TRAINING_ROUNDS, write_tables

VALID_PRICES_SUBQUERY = (
    "(SELECT * FROM catalog_train WHERE isfinite(price) AND price > -1)"
)

TRAINING_QUERIES = (
    training.catalog_to_prices,
    training.compare_models,
    training.train_multimodal,
    training.train_sparse_text,
    training.train_sparse_text_brand,
    training.train_tabular_text_leafwise,
    training.train_tabular_text_depthwise,
    training.boosting_history,
    training.reloaded_predictions,
    training.score_unlabelled,
    training.score_unlabelled_baseline,
    training.modality_ablation,
    training.score_unlabelled_text,
    training.cross_validate_prices,
)


@pytest.fixture(scope="module")
def results(spark, pool, shop_dir) -> dict[Callable, Future]:
    return {
        query: pool.submit(
            lambda fn: fn(spark, shop_dir, TRAINING_ROUNDS).toPandas(), query
        )
        for query in TRAINING_QUERIES
    }


def _split_report_by_role(
    report: pd.DataFrame, products_sql: str, holdout_percent: int, data_dir: str
) -> tuple[pd.DataFrame, pd.DataFrame]:
    expected = sql_rows(
        f"SELECT DISTINCT sample_id, price FROM {products_sql}", data_dir
    )
    train = report[report.role == "train"]
    holdout = report[report.role == "holdout"]
    assert sorted(zip(report.sample_id, report.price)) == sorted(expected)
    assert (
        len(holdout)
        == -(-holdout_percent * len(expected) // 100)
        == len(expected) - len(train)
    )
    assert np.isfinite(report.prediction).all()
    return train, holdout


def _assert_learned_log_price(
    train: pd.DataFrame, holdout: pd.DataFrame, addend: float
) -> None:
    assert list(holdout.holdout_smape.unique()) == [
        pytest.approx(smape(holdout.price, holdout.prediction, addend))
    ]
    assert holdout.holdout_smape.iloc[0] < 0.7 * smape(
        holdout.price, train.price.median()
    )
    assert (
        np.corrcoef(np.log1p(holdout.price), np.log1p(holdout.prediction))[0, 1] > 0.65
    )
    assert 1 <= holdout.rounds.iloc[0] <= TRAINING_ROUNDS


def _assert_all_products_priced(predictions: pd.DataFrame, shop) -> None:
    assert sorted(predictions.sample_id) == sorted(
        sample_id for split, sample_id in shop.products if split == "test"
    )
    assert np.isfinite(predictions.price).all()


def _correlate_with_expected_prices(predictions: pd.DataFrame, shop) -> float:
    return np.corrcoef(
        predictions.price,
        [shop.usual_price("test", sample_id) for sample_id in predictions.sample_id],
    )[0, 1]


def test_multimodal_model_generalizes_to_holdout(results, shop_dir):
    report = results[training.train_multimodal].result()
    _assert_learned_log_price(
        *_split_report_by_role(report, VALID_PRICES_SUBQUERY, 15, shop_dir), addend=0
    )
    assert (report.prediction >= 0).all()


@pytest.mark.parametrize(
    "query", [training.train_sparse_text, training.train_sparse_text_brand]
)
def test_text_baselines_generalize_to_holdout(results, shop_dir, query):
    _assert_learned_log_price(
        *_split_report_by_role(
            results[query].result(), VALID_PRICES_SUBQUERY, 20, shop_dir
        ),
        addend=1e-8,
    )


@pytest.mark.parametrize(
    "query",
    [training.train_tabular_text_leafwise, training.train_tabular_text_depthwise],
)
def test_tabular_baselines_generalize_to_holdout(results, shop_dir, query):
    train, holdout = _split_report_by_role(
        results[query].result(), sql.TRAINABLE, 20, shop_dir
    )
    residuals = holdout.price - holdout.prediction
    metrics = holdout.iloc[0]
    assert metrics.holdout_mae == pytest.approx(residuals.abs().mean())
    assert metrics.holdout_rmse**2 == pytest.approx(residuals.pow(2).mean())
    assert metrics.holdout_rmse**2 < (holdout.price - train.price.mean()).pow(2).mean()
    assert np.corrcoef(holdout.price, holdout.prediction)[0, 1] > 0.65
    assert metrics.rounds == TRAINING_ROUNDS


def test_multimodal_training_stops_early_and_limits_extra_trees(data, tmp_path):
    round_limits = []

    class SpyBoostingSettings(BoostingSettings):
        def regressor(self, rounds: int) -> GBTRegressor:
            round_limits.append(rounds)
            return super().regressor(rounds)

    catalog_df = data.table("catalog_train")
    settings = SpyBoostingSettings(rounds=5_000, rate=1.0, depth=3, patience=2)
    trees = multimodal.train_multimodal(
        catalog_df, data.vector_stores(), str(tmp_path), settings
    ).trees
    assert (
        trees.rounds
        == np.argmin(trees.scores) + 1
        == len(trees.scores) - settings.patience
    )
    assert sum(round_limits) <= 5 * len(trees.scores)


def test_round_limit_uses_model_default_unless_overridden(monkeypatch):
    with monkeypatch.context() as patch:
        patch.delenv(training.ROUNDS_ENV_VAR, raising=False)
        assert (
            multimodal.MULTIMODAL_SETTINGS.with_rounds(
                training.resolve_round_limit(None)
            ).rounds
            == 5_000
        )
        patch.setenv(training.ROUNDS_ENV_VAR, "12")
        assert (
            training.resolve_round_limit(None),
            training.resolve_round_limit(30),
        ) == (12, 30)


def test_reloaded_multimodal_model_reproduces_predictions(results, shop_dir):
    report = results[training.reloaded_predictions].result()
    _split_report_by_role(report, VALID_PRICES_SUBQUERY, 15, shop_dir)
    assert report.prediction.equals(report.reloaded_prediction)


def test_training_raises_on_empty_training_set(spark, tmp_path):
    with pytest.raises(ValueError, match="no products to train on"):
        training.train_sparse_text(
            spark, write_tables(tmp_path, {"catalog_train": [{"sample_id": 1}]})
        )


@pytest.mark.parametrize(
    "query", [training.score_unlabelled, training.score_unlabelled_baseline]
)
def test_scoring_predicts_plausible_prices_for_all_unlabelled_products(
    results, shop, query
):
    predictions = results[query].result()
    _assert_all_products_priced(predictions, shop)
    assert _correlate_with_expected_prices(predictions, shop) > 0.7


def test_text_baseline_scores_all_unlabelled_products(results, shop):
    predictions = results[training.score_unlabelled_text].result()
    _assert_all_products_priced(predictions, shop)
    assert _correlate_with_expected_prices(predictions, shop) > 0.6


def test_cross_validation_scores_all_products_in_balanced_folds(results, shop_dir):
    report = results[training.cross_validate_prices].result()
    expected = sql_rows(
        f"SELECT DISTINCT sample_id, price FROM {VALID_PRICES_SUBQUERY}", shop_dir
    )
    assert sorted(zip(report.sample_id, report.price)) == sorted(expected)
    fold_sizes = report.fold.value_counts()
    assert (
        sorted(fold_sizes.index) == [1, 2, 3, 4, 5]
        and fold_sizes.max() - fold_sizes.min() <= 1
    )
    for _, fold in report.groupby("fold"):
        assert list(fold.fold_smape.unique()) == [
            pytest.approx(smape(fold.price, fold.prediction))
        ]
    assert list(report.overall_smape.unique()) == [
        pytest.approx(smape(report.price, report.prediction))
    ]
    assert np.corrcoef(np.log1p(report.price), np.log1p(report.prediction))[0, 1] > 0.65


def test_all_models_beat_median_baseline_on_shared_holdout(results, shop_dir):
    scores = results[training.compare_models].result().set_index("model")
    ((n_products,),) = sql_rows(
        f"SELECT count(DISTINCT sample_id) FROM {sql.CLEANED}", shop_dir
    )
    n_holdout = -(-n_products // 5)
    assert len(scores) == 6 and set(zip(scores.n_train, scores.n_holdout)) == {
        (n_products - n_holdout, n_holdout)
    }
    assert (scores.mae <= scores.rmse).all()
    assert (scores.smape.drop("median") < scores.smape["median"]).all()


def test_embeddings_improve_smape_over_listing_fields_alone(results):
    scores = results[training.modality_ablation].result().set_index("feature_set")
    assert scores.n_features.to_dict() == {
        "fields": 3,
        "fields_image": 67,
        "fields_text": 131,
        "all": 195,
    }
    assert (scores.holdout_smape.drop("fields") < scores.holdout_smape["fields"]).all()
    assert scores.n_train.nunique() == scores.n_holdout.nunique() == 1


def test_pipeline_scores_all_products_despite_download_and_encoding_failures(
    results, shop, shop_dir
):
    predictions = results[training.catalog_to_prices].result()
    _assert_all_products_priced(predictions, shop)
    # The pipeline computes its own embeddings and the images are noise, so only listings that name the product type carry signal.
    texts = [
        shop.products["test", sample_id]["catalog_content"] or ""
        for sample_id in predictions.sample_id
    ]
    assert (
        _correlate_with_expected_prices(
            predictions[
                [
                    any(f" {product_type} , " in text for product_type in BASE_PRICES)
                    for text in texts
                ]
            ],
            shop,
        )
        > 0.8
    )

    downloads = sql_rows(
        f"SELECT * EXCLUDE (split) FROM ({pictures.FETCH_IMAGES_SQL}) WHERE split = 'test'",
        shop_dir,
    )
    bodies_by_url = {
        response["url"]: response["body"] for response in shop.tables["image_responses"]
    }
    files = {
        file["file_name"]: file["content"]
        for file in shop.tables["image_files"]
        if file["split"] == "test"
    }
    for sample_id, file_name, status, _ in downloads:
        if status == "ok":
            files[file_name] = bodies_by_url[
                shop.products["test", sample_id]["image_link"]
            ]
    expected = []
    for sample_id, _, status, _ in downloads:
        _, text, link, _ = shop.products["test", sample_id].values()
        has_image = (
            link is not None and files.get(link.rpartition("/")[2]) in shop.pixels
        )
        expected.append((sample_id, status, bool(text and text.strip()), has_image))
    assert sorted(predictions.drop(columns="price").itertuples(index=False)) == sorted(
        expected
    )
