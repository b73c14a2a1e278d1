"""Queries for the main model's features: the cached feature table, scaled embeddings and PCA scores."""

from itertools import accumulate

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.vectors import constant_array
from pricewright.ml.reduction import VectorReducer, fit_reducers, fit_scalers
from pricewright.ml.stage import save_model
from pricewright.plans.feature_cache import FIELDS, FeatureTable, cached_features
from pricewright.plans.multimodal import PCA_COMPONENTS, build_labelled_blocks
from pricewright.queries import sql_parts as sql
from pricewright.queries.embeddings import ATTACH_EMBEDDINGS_SQL, attach_embeddings
from pricewright.runtime.layout import listed
from pricewright.runtime.storage import join_path, materialize, create_scratch_folder
from pricewright.sources.tables import (
    PRODUCT_KEY,
    TRAIN,
    EMBEDDING_DIMS,
    DataFolder,
    union_with_label,
)


def _load_feature_table(spark: SparkSession, data_dir: str) -> FeatureTable:
    data = DataFolder(spark, data_dir)
    return cached_features(
        data.table("catalog_train"),
        data.vector_stores(),
        create_scratch_folder(spark, "features"),
    )


def build_feature_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cached table of 1,411 features and the log price per labelled product, and return its rows."""
    return _load_feature_table(spark, data_dir).rows.drop("price")


BUILD_FEATURE_CACHE_SQL = f"""
SELECT sample_id, [pack_qty::FLOAT, value::FLOAT, unit_code::FLOAT] || image_embedding || text_embedding AS features,
    CASE WHEN isfinite(price) AND price > -1 THEN ln(1 + price) END AS log_price
FROM (
    SELECT sample_id, price, {sql.PRIORITY_PACK_QTY} AS pack_qty, {sql.SEARCHED_VALUE} AS value, {sql.SEARCHED_UNIT} AS unit
    FROM {sql.products("catalog_train")}
)
JOIN {sql.first_seen_codes(sql.SEARCHED_UNIT, "unit")} USING (unit)
JOIN (SELECT * FROM ({ATTACH_EMBEDDINGS_SQL}) WHERE split = 'train') USING (sample_id)
"""


def feature_table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and feature dimensions of the main model's input for each role."""
    dims = [
        F.max(F.size(f"{model}_embedding")).alias(f"{model}_width")
        for model in EMBEDDING_DIMS
    ]
    shapes = (
        build_labelled_blocks(_load_feature_table(spark, data_dir))
        .groupBy("role")
        .agg(F.count("*").alias("n_rows"), *dims)
    )
    return shapes.withColumn(
        "width", len(FIELDS) + F.col("image_width") + F.col("text_width")
    )


FEATURE_TABLE_SHAPE_SQL = """
SELECT *, 384 AS image_width, 1024 AS text_width, 1411 AS width
FROM (
    SELECT unnest(['holdout', 'train']) AS role, unnest([(15 * n + 99) // 100, n - (15 * n + 99) // 100]) AS n_rows
    FROM (SELECT count(DISTINCT sample_id) AS n FROM catalog_train WHERE isfinite(price) AND price > -1)
)
WHERE n_rows > 0
"""


def _materialize_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize all products with both embeddings, so the wide joins run only once across fit and transform."""
    return materialize(attach_embeddings(spark, data_dir), "vectors")


def _filter_labelled(vectors: DataFrame) -> DataFrame:
    return vectors.filter(F.col("split") == TRAIN)


def _save_and_reload_pipeline(spark: SparkSession, stages: list) -> PipelineModel:
    model = PipelineModel(stages)
    save_model(
        spark, model, join_path(create_scratch_folder(spark, "vectors"), "stages")
    )
    return model


def scale_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise each product's embeddings per dimension, using statistics from the labelled products."""
    vectors = _materialize_vectors(spark, data_dir)
    scalers = _save_and_reload_pipeline(
        spark, fit_scalers(_filter_labelled(vectors), EMBEDDING_DIMS)
    )
    return scalers.transform(vectors).select(
        "split", "sample_id", "image_scaled", "text_scaled"
    )


SCALE_EMBEDDINGS_SQL = f"""
WITH entries AS (
    SELECT split, sample_id, unnest(range(1408)) AS place, unnest(image_embedding || text_embedding)::DOUBLE AS x
    FROM ({ATTACH_EMBEDDINGS_SQL})
),
statistics AS (
    SELECT place, avg(x) AS mean, CASE WHEN min(x) = max(x) THEN 1 ELSE stddev_pop(x) END AS deviation
    FROM entries WHERE split = 'train' GROUP BY place
)
SELECT split, sample_id, scaled[:384] AS image_scaled, scaled[385:] AS text_scaled
FROM (
    SELECT split, sample_id, list((x - mean) / deviation ORDER BY place) AS scaled
    FROM entries JOIN statistics USING (place) GROUP BY split, sample_id
)
"""


def pca_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's 64 image and 128 text PCA scores, with components fitted on the labelled products."""
    vectors = _materialize_vectors(spark, data_dir)
    reduced = _save_and_reload_pipeline(
        spark, fit_reducers(_filter_labelled(vectors), EMBEDDING_DIMS, PCA_COMPONENTS)
    ).transform(vectors)
    scores = [
        F.struct(F.lit(model).alias("model"), F.col(f"{model}_scores").alias("scores"))
        for model in PCA_COMPONENTS
    ]
    return reduced.select(*PRODUCT_KEY, F.inline(F.array(*scores))).select(
        "split", "model", "sample_id", "scores"
    )


def _explained_variance_rows(spark: SparkSession, reducer: VectorReducer) -> DataFrame:
    variances = reducer.variances.tolist() if reducer.n_rows > 1 else []
    variance_ratios = [
        variance / reducer.total_variance if reducer.total_variance else 0.0
        for variance in variances
    ]
    columns = {
        "component_no": constant_array(range(1, len(variances) + 1), "int"),
        "component_variance": constant_array(variances, "double"),
        "variance_share": constant_array(variance_ratios, "double"),
        "cumulative_share": constant_array(
            [min(total, 1.0) for total in accumulate(variance_ratios)], "double"
        ),
    }
    return listed(spark).select(
        F.inline(
            F.arrays_zip(*(values.alias(name) for name, values in columns.items()))
        )
    )


def pca_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the explained variance of each retained principal component, fitted on the labelled products."""
    reducers = fit_reducers(
        _filter_labelled(attach_embeddings(spark, data_dir)),
        EMBEDDING_DIMS,
        PCA_COMPONENTS,
    )
    return union_with_label(
        "model",
        {
            reducer.model: _explained_variance_rows(spark, reducer)
            for reducer in reducers
        },
    )


def reduced_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce the feature table to the main model's 195 features, with PCA fitted on all of its rows."""
    blocks = _load_feature_table(spark, data_dir).blocks()
    reduced = PipelineModel(
        fit_reducers(blocks, EMBEDDING_DIMS, PCA_COMPONENTS)
    ).transform(blocks)
    features = F.concat(
        F.array(*FIELDS), *(f"{model}_scores" for model in PCA_COMPONENTS)
    )
    return reduced.select("sample_id", *FIELDS, features.alias("features"))
