"""The main price model: predicts log price from listing fields and PCA-reduced image and text embeddings."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.functions.metrics import has_log_price, smape_of_logs
from pricewright.ml.boosting import BoostingSettings
from pricewright.ml.codes import FirstSeenIndexerModel
from pricewright.ml.price_model import Target, TrainedModel, TrainingSet
from pricewright.ml.reduction import DenseAssembler, VectorReducer, fit_reducers
from pricewright.ml.stage import load_model, save_model
from pricewright.operators.embeddings import attach_embeddings
from pricewright.operators.sampling import (
    TRAINING,
    filter_by_role,
    sample_products,
    with_role,
)
from pricewright.plans.feature_cache import (
    FIELDS,
    FeatureTable,
    cached_features,
    listing_fields,
)
from pricewright.runtime.storage import join_path
from pricewright.sources.csv_files import write_prices
from pricewright.sources.tables import (
    IMAGE,
    TEST,
    TEXT,
    EMBEDDING_DIMS,
    require_columns,
)

MULTIMODAL_SETTINGS = BoostingSettings(
    rounds=5_000, rate=0.03, depth=7, column_sample=0.8
)
PCA_COMPONENTS = {IMAGE: 64, TEXT: 128}
HOLDOUT_FRACTION = 0.15

_TARGET = Target(log_scale=True, floored=True, stop_metric=smape_of_logs)


def model_path(work_dir: str) -> str:
    return join_path(work_dir, "model")


@dataclass(frozen=True)
class ReducedFeatures:
    """Labelled rows with ``role``, listing fields and ``<model>_scores``, plus the fitted stages that produced them."""

    rows: DataFrame
    unit_codes: FirstSeenIndexerModel
    reducers: list[VectorReducer]


def build_labelled_blocks(
    table: FeatureTable,
    settings: BoostingSettings = MULTIMODAL_SETTINGS,
    holdout_fraction: float = HOLDOUT_FRACTION,
) -> DataFrame:
    """Return the feature blocks of products with a valid log price, assigning each a ``role``."""
    labelled = table.blocks().filter(has_log_price(F.col("price")))
    return with_role(
        labelled, holdout_fraction, settings.seed, settings.validation_fraction
    )


def reduce_blocks(
    blocks: DataFrame, unit_codes: FirstSeenIndexerModel
) -> ReducedFeatures:
    """Apply scaling and PCA to all rows, fitting on the training rows only to avoid holdout leakage."""
    reducers = fit_reducers(
        filter_by_role(blocks, TRAINING), EMBEDDING_DIMS, PCA_COMPONENTS
    )
    reduced = (
        PipelineModel(reducers)
        .transform(blocks)
        .drop(*(f"{model}_embedding" for model in EMBEDDING_DIMS))
    )
    return ReducedFeatures(reduced, unit_codes, reducers)


def fit_multimodal(
    reduced: ReducedFeatures,
    settings: BoostingSettings = MULTIMODAL_SETTINGS,
    embedding_models: Sequence[str] = (IMAGE, TEXT),
    keep_rows: bool = True,
) -> TrainedModel:
    """Fit boosted trees on the listing fields and the PCA scores of the given embedding models."""
    reducers = [
        reducer for reducer in reduced.reducers if reducer.model in embedding_models
    ]
    assembler = DenseAssembler(
        list(FIELDS), [f"{reducer.model}_scores" for reducer in reducers]
    )
    n_features = len(FIELDS) + sum(len(reducer.components) for reducer in reducers)
    stages = [reduced.unit_codes, *reducers, assembler]
    return TrainingSet.store(
        assembler.transform(reduced.rows), stages, n_features, _TARGET, keep_rows
    ).fit(settings)


def train_on_feature_table(
    table: FeatureTable,
    work_dir: str,
    settings: BoostingSettings = MULTIMODAL_SETTINGS,
    holdout_fraction: float = HOLDOUT_FRACTION,
    keep_rows: bool = True,
) -> TrainedModel:
    """Fit scaling, PCA and boosted trees on a feature table's labelled rows, and save the model in ``work_dir``."""
    blocks = build_labelled_blocks(table, settings, holdout_fraction)
    trained = fit_multimodal(
        reduce_blocks(blocks, table.unit_codes), settings, keep_rows=keep_rows
    )
    save_model(table.rows.sparkSession, trained.model, model_path(work_dir))
    return trained


def train_multimodal(
    catalog: DataFrame,
    stores: Mapping[str, DataFrame],
    work_dir: str,
    settings: BoostingSettings = MULTIMODAL_SETTINGS,
    sample_size: int | None = None,
    holdout_fraction: float = HOLDOUT_FRACTION,
    keep_rows: bool = True,
) -> TrainedModel:
    """Train on the labelled products, or on a sample for a trial run, and save the model in ``work_dir``.

    The feature table is cached there too, and is reused while the inputs are unchanged. ``keep_rows`` also persists the
    reduced features, which speeds up reports on the training products; disable it if only the model is needed.
    """
    require_columns(
        catalog, ["sample_id", "catalog_content", "price"], "the labelled catalog"
    )
    if sample_size is not None:
        catalog = sample_products(catalog, sample_size, settings.seed)
    table = cached_features(catalog, stores, join_path(work_dir, "features"))
    return train_on_feature_table(
        table, work_dir, settings, holdout_fraction, keep_rows
    )


def predict_prices(
    model: PipelineModel,
    catalog: DataFrame,
    stores: Mapping[str, DataFrame],
    split: str = TEST,
) -> DataFrame:
    """Predict ``price`` for each distinct product from its listing text and the embeddings stored under ``split``."""
    unit_codes, *remaining_stages = model.stages
    fields = unit_codes.transform(listing_fields(catalog, split))
    predictions = PipelineModel(remaining_stages).transform(
        attach_embeddings(fields, stores)
    )
    return predictions.select("sample_id", F.col("prediction").alias("price"))


def score_catalog(
    model_dir: str, catalog: DataFrame, stores: Mapping[str, DataFrame], output_dir: str
) -> DataFrame:
    """Score an unlabelled catalog with a saved model, overwrite the ``prices`` CSV and return its rows."""
    require_columns(catalog, ["sample_id", "catalog_content"], "the unlabelled catalog")
    return write_prices(
        predict_prices(load_model(model_dir), catalog, stores), output_dir
    )
