"""Queries for training, comparing and scoring with the price models.

By default, each model uses its own maximum number of boosting rounds. For a trial run, lower the limit with
``rounds``, or set the ``PRICEWRIGHT_ROUNDS`` environment variable to lower it for all of these queries.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.metrics import mae, rmse, smape, smape_additive
from pricewright.ml.boosting import BoostingSettings
from pricewright.ml.price_model import TrainedModel
from pricewright.ml.stage import load_model, save_model
from pricewright.operators.encoders import TokenMeanEncoder, colour_histogram_encoder
from pricewright.operators.terms import collect_stop_words
from pricewright.plans import comparison, multimodal, sparse_text, tabular
from pricewright.plans.cleaning import write_cleaned_labelled, write_cleaned_unlabelled
from pricewright.plans.multimodal import MULTIMODAL_SETTINGS, model_path
from pricewright.plans.pricing import price_catalog
from pricewright.runtime.storage import create_scratch_folder
from pricewright.sources.tables import TRAIN, DataFolder
from pricewright.sources.transports import RecordedTransport

ROUNDS_ENV_VAR = "PRICEWRIGHT_ROUNDS"


def resolve_round_limit(rounds: int | None) -> int | None:
    """Return ``rounds``, falling back to the environment variable. None means each model uses its default limit."""
    return (
        int(os.environ[ROUNDS_ENV_VAR])
        if rounds is None and ROUNDS_ENV_VAR in os.environ
        else rounds
    )


def train_main_model(
    data: DataFolder, work_dir: str, rounds: int | None
) -> TrainedModel:
    """Train the main model on a data folder and save it in ``work_dir``."""
    catalog = data.table("catalog_train")
    vector_stores = data.vector_stores()
    return multimodal.train_multimodal(
        catalog,
        vector_stores,
        work_dir,
        MULTIMODAL_SETTINGS.with_rounds(resolve_round_limit(rounds)),
    )


def train_multimodal(
    spark: SparkSession, data_dir: str, rounds: int | None = None
) -> DataFrame:
    """Train and save the main model, and return its predictions with the holdout SMAPE."""
    trained = train_main_model(
        DataFolder(spark, data_dir), create_scratch_folder(spark, "training"), rounds
    )
    return trained.report(holdout_smape=smape)


def boosting_history(
    spark: SparkSession, data_dir: str, rounds: int | None = None
) -> DataFrame:
    """Return the main model's training and holdout error per boosting round, for tuning the number of rounds."""
    trained = train_main_model(
        DataFolder(spark, data_dir), create_scratch_folder(spark, "training"), rounds
    )
    return trained.history().withColumnRenamed("score", "holdout_smape")


def reloaded_predictions(
    spark: SparkSession, data_dir: str, rounds: int | None = None
) -> DataFrame:
    """Join training-time predictions to the reloaded model's predictions on the raw listings. They must match."""
    data = DataFolder(spark, data_dir)
    work_dir = create_scratch_folder(spark, "training")
    predictions_df = train_main_model(data, work_dir, rounds).predictions()
    model = load_model(model_path(work_dir))
    reloaded_df = multimodal.predict_prices(
        model, data.table("catalog_train"), data.vector_stores(), TRAIN
    )
    return predictions_df.join(
        reloaded_df.select("sample_id", F.col("price").alias("reloaded_prediction")),
        "sample_id",
    )


def score_unlabelled(
    spark: SparkSession, data_dir: str, rounds: int | None = None
) -> DataFrame:
    """Train, save and reload the main model, then write a predicted price for every unlabelled product."""
    data = DataFolder(spark, data_dir)
    work_dir = create_scratch_folder(spark, "scoring")
    train_main_model(data, work_dir, rounds)
    return multimodal.score_catalog(
        model_path(work_dir), data.table("catalog_test"), data.vector_stores(), work_dir
    )


def _train_tabular(
    data: DataFolder, work_dir: str, settings: BoostingSettings, keep_rows: bool = True
) -> TrainedModel:
    cleaned_csv = write_cleaned_labelled(
        data.table("catalog_train"), data.table("unit_aliases"), work_dir
    )
    stop_words = collect_stop_words(data.table("stop_words"))
    save_path = model_path(work_dir)
    return tabular.train_tabular(
        data.spark, cleaned_csv, stop_words, save_path, settings, keep_rows=keep_rows
    )


def _report_tabular(
    spark: SparkSession, data_dir: str, settings: BoostingSettings
) -> DataFrame:
    trained = _train_tabular(
        DataFolder(spark, data_dir), create_scratch_folder(spark, "training"), settings
    )
    return trained.report(holdout_mae=mae, holdout_rmse=rmse)


def train_tabular_text_leafwise(
    spark: SparkSession, data_dir: str, rounds: int | None = None
) -> DataFrame:
    """Train and save the tabular baseline with at most 32 leaves per tree, and return its predictions and metrics."""
    return _report_tabular(
        spark, data_dir, tabular.LEAFWISE.with_rounds(resolve_round_limit(rounds))
    )


def train_tabular_text_depthwise(
    spark: SparkSession, data_dir: str, rounds: int | None = None
) -> DataFrame:
    """Train and save the tabular baseline with trees of depth 6, and return its predictions and metrics."""
    return _report_tabular(
        spark, data_dir, tabular.DEPTHWISE.with_rounds(resolve_round_limit(rounds))
    )


def score_unlabelled_baseline(
    spark: SparkSession, data_dir: str, rounds: int | None = None
) -> DataFrame:
    """Train, save and reload the tabular baseline, then score the unfiltered unlabelled catalog."""
    data = DataFolder(spark, data_dir)
    work_dir = create_scratch_folder(spark, "scoring")
    _train_tabular(
        data,
        work_dir,
        tabular.LEAFWISE.with_rounds(resolve_round_limit(rounds)),
        keep_rows=False,
    )
    cleaned_csv = write_cleaned_unlabelled(
        data.table("catalog_test"), data.table("unit_aliases"), work_dir
    )
    return tabular.score_cleaned_catalog(
        spark, model_path(work_dir), cleaned_csv, work_dir
    )


def _train_text_model(data: DataFolder, recipe: sparse_text.TextRecipe) -> TrainedModel:
    return sparse_text.train_text_model(
        data.table("catalog_train"),
        collect_stop_words(data.table("stop_words")),
        recipe,
    )


def _report_text_model(
    spark: SparkSession, data_dir: str, recipe: sparse_text.TextRecipe
) -> DataFrame:
    return _train_text_model(DataFolder(spark, data_dir), recipe).report(
        holdout_smape=smape_additive
    )


def train_sparse_text(
    spark: SparkSession, data_dir: str, rounds: int | None = None
) -> DataFrame:
    """Train the text baseline on unigrams, pack quantity and ounces, and return its predictions and holdout SMAPE."""
    return _report_text_model(
        spark, data_dir, sparse_text.WORDS.with_rounds(resolve_round_limit(rounds))
    )


def train_sparse_text_brand(
    spark: SparkSession, data_dir: str, rounds: int | None = None
) -> DataFrame:
    """Like ``train_sparse_text``, but add bigrams and the encoded brand, and use a lower learning rate."""
    return _report_text_model(
        spark,
        data_dir,
        sparse_text.WORDS_AND_BRAND.with_rounds(resolve_round_limit(rounds)),
    )


def score_unlabelled_text(
    spark: SparkSession, data_dir: str, rounds: int | None = None
) -> DataFrame:
    """Train, save and reload the text-and-brand baseline, then score the unlabelled catalog from its raw text only."""
    data = DataFolder(spark, data_dir)
    work_dir = create_scratch_folder(spark, "scoring")
    trained = _train_text_model(
        data, sparse_text.WORDS_AND_BRAND.with_rounds(resolve_round_limit(rounds))
    )
    save_model(spark, trained.model, model_path(work_dir))
    return sparse_text.score_raw_catalog(
        model_path(work_dir), data.table("catalog_test"), work_dir
    )


def cross_validate_prices(
    spark: SparkSession, data_dir: str, rounds: int | None = None
) -> DataFrame:
    """Return the main model's out-of-fold predictions over five folds, with per-fold and overall error metrics."""
    data = DataFolder(spark, data_dir)
    work_dir = create_scratch_folder(spark, "folds")
    settings = MULTIMODAL_SETTINGS.with_rounds(resolve_round_limit(rounds))
    return comparison.cross_validate(
        data.table("catalog_train"), data.vector_stores(), work_dir, settings
    )


def compare_models(
    spark: SparkSession, data_dir: str, rounds: int | None = None
) -> DataFrame:
    """Evaluate the five price models and a constant baseline on the same holdout set."""
    data = DataFolder(spark, data_dir)
    return comparison.compare_models(
        data.table("catalog_train"),
        data.vector_stores(),
        data.table("unit_aliases"),
        collect_stop_words(data.table("stop_words")),
        create_scratch_folder(spark, "features"),
        resolve_round_limit(rounds),
    )


def modality_ablation(
    spark: SparkSession, data_dir: str, rounds: int | None = None
) -> DataFrame:
    """Return the main model's holdout error with and without each embedding modality."""
    data = DataFolder(spark, data_dir)
    cache_dir = create_scratch_folder(spark, "features")
    catalog = data.table("catalog_train")
    vector_stores = data.vector_stores()
    return comparison.ablate_modalities(
        catalog,
        vector_stores,
        cache_dir,
        MULTIMODAL_SETTINGS.with_rounds(resolve_round_limit(rounds)),
    )


def catalog_to_prices(
    spark: SparkSession, data_dir: str, rounds: int | None = None
) -> DataFrame:
    """Run the full pipeline from empty vector stores: download, encode, train and score the unlabelled catalog."""
    data = DataFolder(spark, data_dir)
    return price_catalog(
        data.table("catalog_train"),
        data.table("catalog_test"),
        create_scratch_folder(spark, "pricing"),
        RecordedTransport(data.table("image_responses")),
        TokenMeanEncoder(data.table("token_vectors")),
        colour_histogram_encoder(),
        MULTIMODAL_SETTINGS.with_rounds(resolve_round_limit(rounds)),
        data.table("image_files"),
    )
