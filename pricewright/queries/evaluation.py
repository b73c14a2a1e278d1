"""Queries that evaluate previous training runs from their logged holdout predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions import listing
from pricewright.functions.metrics import (
    floor_at_zero,
    has_log_price,
    log_price,
    mae,
    price_from_log,
    rmse,
    smape,
    smape_additive,
    smape_of_logs,
)
from pricewright.operators.cleaning import with_unit
from pricewright.operators.evaluation import (
    compute_error_curves,
    top_k_per_group,
    find_early_stopping_point,
    get_distinct_finite_predictions,
)
from pricewright.queries import sql_parts as sql
from pricewright.runtime.joins import lookup_join, materialize_if_large
from pricewright.runtime.layout import deduplicate_by_key, repartition_if_small
from pricewright.sources.tables import PREDICTION_KEY, DataFolder

WORST_PREDICTIONS_PER_RUN = 20

# Improvements below this threshold in a logged error curve are rounding noise.
MIN_GAIN = 1e-9


def _load_usable_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_distinct_finite_predictions(
        DataFolder(spark, data_dir).table("holdout_predictions")
    )


def _load_clipped_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    predicted = floor_at_zero(F.col("predicted")).alias("predicted")
    return _load_usable_predictions(spark, data_dir).select(
        "run_name", "sample_id", "actual", predicted
    )


def smape_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's SMAPE with predictions clipped at zero, unclipped, and with an epsilon in the denominator."""
    actual = F.col("actual")
    predicted = F.col("predicted")
    return (
        _load_usable_predictions(spark, data_dir)
        .groupBy("run_name")
        .agg(
            F.count("*").alias("n_rows"),
            smape(actual, floor_at_zero(predicted)).alias("smape"),
            smape(actual, predicted).alias("smape_unclipped"),
            smape_additive(actual, predicted).alias("smape_additive"),
        )
    )


SMAPE_BY_RUN_SQL = f"""
SELECT run_name, count(*) AS n_rows, {sql.smape("y", "floored")} AS smape, {sql.smape("y", "p")} AS smape_unclipped,
    100 * avg(abs(y - p) / ((abs(y) + abs(p)) / 2 + 1e-8)) AS smape_additive
FROM {sql.USABLE_PREDICTIONS} GROUP BY run_name
"""


def training_smape_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's early stopping SMAPE from log prices, skipping rows where the log price is undefined."""
    labelled = _load_usable_predictions(spark, data_dir).filter(
        has_log_price(F.col("actual"))
    )
    score = smape_of_logs(log_price(F.col("actual")), F.col("log_prediction"))
    return labelled.groupBy("run_name").agg(
        F.count("*").alias("n_rows"), score.alias("smape_log")
    )


TRAINING_SMAPE_BY_RUN_SQL = f"""
SELECT run_name, count(*) AS n_rows, {sql.smape("y", "p")} AS smape_log
FROM {sql.USABLE_PREDICTIONS} WHERE y > -1 GROUP BY run_name
"""


def regression_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's MAE, RMSE and log-price RMSE."""
    actual = F.col("actual")
    predicted = F.col("predicted")
    return (
        _load_usable_predictions(spark, data_dir)
        .groupBy("run_name")
        .agg(
            F.count("*").alias("n_rows"),
            mae(actual, predicted).alias("mae"),
            rmse(actual, predicted).alias("rmse"),
            rmse(log_price(actual), F.col("log_prediction")).alias("rmse_log"),
        )
    )


REGRESSION_ERRORS_SQL = f"""
SELECT run_name, count(*) AS n_rows, avg(abs(y - p)) AS mae, sqrt(avg(pow(y - p, 2))) AS rmse,
    sqrt(avg(CASE WHEN y > -1 THEN pow(ln(1 + y) - log_prediction, 2) END)) AS rmse_log
FROM {sql.USABLE_PREDICTIONS} GROUP BY run_name
"""


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's actual vs. predicted scatter plot points, with the endpoints of the identity line."""
    points = _load_usable_predictions(spark, data_dir).select(
        "run_name", "sample_id", "actual", "predicted"
    )
    bounds = points.groupBy("run_name").agg(
        F.min("actual").alias("actual_min"), F.max("actual").alias("actual_max")
    )
    return lookup_join(points, materialize_if_large(bounds), ["run_name"])


ACTUAL_VS_PREDICTED_SQL = f"""
SELECT run_name, sample_id, y AS actual, p AS predicted, min(y) OVER run AS actual_min, max(y) OVER run AS actual_max
FROM {sql.USABLE_PREDICTIONS} WINDOW run AS (PARTITION BY run_name)
"""


def error_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's SMAPE and MAE by the product's unit of measure."""
    data = DataFolder(spark, data_dir)
    actual = F.col("actual")
    predicted = F.col("predicted")
    spelling = listing.line_unit(F.col("catalog_content")).alias("spelling")
    spellings = (
        repartition_if_small(data.table("catalog_train"))
        .select("sample_id", spelling)
        .dropDuplicates(["sample_id"])
    )
    joined = _load_clipped_predictions(spark, data_dir).join(
        spellings, "sample_id", "left"
    )
    unit = F.coalesce(F.nullif("unit", F.lit("")), F.lit("missing")).alias("unit")
    return (
        with_unit(joined, data.table("unit_aliases"))
        .groupBy("run_name", unit)
        .agg(
            F.count("*").alias("n_rows"),
            smape(actual, predicted).alias("smape"),
            mae(actual, predicted).alias("mae"),
        )
    )


ERROR_BY_UNIT_SQL = f"""
SELECT run_name, coalesce(nullif(listed.unit, ''), 'missing') AS unit, count(*) AS n_rows,
    {sql.smape("y", "floored")} AS smape, avg(abs(y - floored)) AS mae
FROM {sql.USABLE_PREDICTIONS} LEFT JOIN {sql.parse_catalog(sql.products("catalog_train"))} listed USING (sample_id)
GROUP BY 1, 2
"""


def worst_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's top 20 products by absolute error, with their names. Only those listings are parsed."""
    errors = _load_clipped_predictions(spark, data_dir).withColumn(
        "abs_error", F.abs(F.col("actual") - F.col("predicted"))
    )
    top_errors = materialize_if_large(
        top_k_per_group(errors, "run_name", "abs_error", WORST_PREDICTIONS_PER_RUN)
    )
    listings = (
        DataFolder(spark, data_dir)
        .table("catalog_train")
        .join(top_errors, "sample_id", "left_semi")
    )
    item_names = listings.select(
        "sample_id", listing.item_name(F.col("catalog_content")).alias("item_name")
    ).distinct()
    return top_errors.join(item_names, "sample_id", "left").select(
        "run_name",
        "place",
        "sample_id",
        "item_name",
        "actual",
        "predicted",
        "abs_error",
    )


WORST_PREDICTIONS_SQL = f"""
SELECT run_name, (row_number() OVER (PARTITION BY run_name ORDER BY abs(y - floored) DESC, sample_id))::INT AS place,
    sample_id, item_name, y AS actual, floored AS predicted, abs(y - floored) AS abs_error
FROM {sql.USABLE_PREDICTIONS} LEFT JOIN {sql.with_line_fields(sql.products("catalog_train"))} USING (sample_id)
QUALIFY place <= 20
"""


def validation_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's holdout error after every boosting round."""
    predictions = (
        DataFolder(spark, data_dir)
        .table("holdout_predictions")
        .filter(has_log_price(F.col("price")))
    )
    deduplicated = deduplicate_by_key(predictions, PREDICTION_KEY).withColumn(
        "label", log_price(F.col("price"))
    )
    metrics = {
        "smape": (smape, F.col("price"), price_from_log(F.col("output"))),
        "rmse_log": (rmse, F.col("label"), F.col("output")),
    }
    return compute_error_curves(deduplicated, "run_name", metrics)


VALIDATION_CURVE_SQL = f"""
WITH used AS (
    SELECT *, max(len(tree_outputs)) OVER (PARTITION BY run_name) AS n_rounds
    FROM (SELECT DISTINCT * FROM holdout_predictions) WHERE isfinite(price) AND price > -1 AND len(tree_outputs) > 0
),
staged AS (
    SELECT run_name, round_no, price,
        sum(CASE WHEN isfinite(step) THEN step::DOUBLE ELSE 0 END)
            OVER (PARTITION BY run_name, sample_id ORDER BY round_no) AS s
    FROM (SELECT *, unnest(range(1, n_rounds + 1)) AS round_no, unnest(tree_outputs) AS step FROM used)
)
SELECT run_name, round_no::INT AS round_no, count(*) AS n_rows, {sql.smape("price", "(exp(s) - 1)")} AS smape,
    sqrt(avg(pow(ln(1 + price) - s, 2))) AS rmse_log
FROM staged GROUP BY 1, 2
"""


def early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the early stopping round and the best round for each run and metric, with a patience of 100 rounds."""
    round_metrics = validation_curve(spark, data_dir)
    curves = round_metrics.unpivot(
        ["run_name", "round_no"], ["smape", "rmse_log"], "metric", "score"
    )
    stopping_points = curves.groupBy("run_name", "metric").agg(
        find_early_stopping_point(F.col("score"), min_gain=MIN_GAIN).alias("stop")
    )
    return stopping_points.select("run_name", "metric", "stop.*")
