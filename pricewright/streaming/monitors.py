"""Streaming aggregations for monitoring. No watermark is set, so late rows still count toward their day or hour."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.functions.metrics import floor_at_zero, smape
from pricewright.functions.times import utc_date, utc_hour
from pricewright.operators.cleaning import OutlierLimits, clean_listings
from pricewright.operators.evaluation import filter_finite_predictions
from pricewright.operators.products import get_latest_versions
from pricewright.runtime.storage import join_path
from pricewright.sources.pictures import has_png_signature
from pricewright.sources.stores import AppendOnlyTable
from pricewright.sources.tables import PREDICTION_KEY
from pricewright.streaming.runner import StreamJob, deduplicate_stream


def _build_totals_job(
    totals: DataFrame, key_cols: Sequence[str], folder: str
) -> StreamJob:
    """Build a job that appends updated totals and reads the latest per key. Replays only add identical rows."""
    spark = totals.sparkSession
    table = AppendOnlyTable(
        spark,
        join_path(folder, "totals"),
        f"{totals.schema.toNullable().toDDL()}, batch_no long",
        key_cols,
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(batch_df.withColumn("batch_no", F.lit(batch_id)))

    writer = totals.writeStream.outputMode("update").foreachBatch(append_batch)
    return StreamJob(
        spark,
        writer,
        folder,
        lambda: get_latest_versions(table.read(), key_cols, ["batch_no"]).drop(
            "batch_no"
        ),
    )


def build_unit_totals_job(
    listings: DataFrame,
    aliases: DataFrame,
    folder: str,
    limits: OutlierLimits = OutlierLimits(),
) -> StreamJob:
    """Build a job that computes the count and mean price of cleaned, deduplicated products per unit."""
    cleaned = clean_listings(listings, aliases, limits).select(
        "sample_id", "unit", "price"
    )
    products = deduplicate_stream(cleaned, ["sample_id"])
    totals = products.groupBy("unit").agg(
        F.count("*").alias("n_products"), F.avg("price").alias("mean_price")
    )
    return _build_totals_job(totals, ("unit",), folder)


def daily_errors(logged: DataFrame, folder: str) -> StreamJob:
    """Build a job that computes SMAPE per run and UTC day over deduplicated predictions."""
    valid_predictions = filter_finite_predictions(logged).select(
        *PREDICTION_KEY,
        "actual",
        "predicted",
        utc_date(F.col("scored_at")).alias("score_date"),
    )
    totals = (
        deduplicate_stream(valid_predictions, PREDICTION_KEY)
        .groupBy("run_name", "score_date")
        .agg(
            F.count("*").alias("n_rows"),
            smape(F.col("actual"), floor_at_zero(F.col("predicted"))).alias("smape"),
        )
    )
    return _build_totals_job(totals, ("run_name", "score_date"), folder)


def download_progress(files: DataFrame, folder: str) -> StreamJob:
    """Build a job that counts stored files, bytes and non-PNG files per split and UTC hour."""
    totals = files.groupBy(
        "split", utc_hour(F.col("modified_at")).alias("hour_start")
    ).agg(
        F.count("*").alias("n_files"),
        F.sum(F.length("content")).alias("n_bytes"),
        F.count_if(~has_png_signature(F.col("content"))).alias("n_not_png"),
    )
    return _build_totals_job(totals, ("split", "hour_start"), folder)
