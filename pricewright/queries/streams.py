"""Streaming queries that each read a table as a file stream and run until all input is processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.plans.multimodal import model_path
from pricewright.queries import sql_parts as sql
from pricewright.queries.embeddings import (
    EMBED_TEXT_INCREMENTAL_SQL,
    prepare_store_and_encoders,
)
from pricewright.queries.training import train_main_model
from pricewright.runtime.storage import join_path, create_scratch_folder
from pricewright.sources.stores import open_image_store
from pricewright.sources.tables import TEST, TEXT, TRAIN, DataFolder
from pricewright.sources.transports import RecordedTransport
from pricewright.streaming import catalog, listings, monitors


def stream_clean_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean labelled files as they arrive and return the valid records."""
    data = DataFolder(spark, data_dir)
    scratch_dir = create_scratch_folder(spark, "stream")
    return catalog.build_cleaning_job(
        data.stream("catalog_deliveries"), data.table("unit_aliases"), scratch_dir
    ).drain()


def stream_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of delivered files into the catalogs and return each product's latest version."""
    data = DataFolder(spark, data_dir)
    scratch_dir = create_scratch_folder(spark, "stream")
    return catalog.build_catalog_upsert_job(
        data.catalogs(), data.stream("catalog_deliveries"), scratch_dir
    ).drain()


def stream_unit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running count and mean price of cleaned products per unit."""
    data = DataFolder(spark, data_dir)
    scratch_dir = create_scratch_folder(spark, "stream")
    return monitors.build_unit_totals_job(
        data.stream("catalog_train"), data.table("unit_aliases"), scratch_dir
    ).drain()


STREAM_UNIT_COUNTS_SQL = f"""
SELECT unit, count(*) AS n_products, avg(price) AS mean_price FROM {sql.products(sql.CLEANED)} GROUP BY unit
"""


def stream_daily_smape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily SMAPE for each run from a stream of logged predictions."""
    predictions_df = DataFolder(spark, data_dir).stream("holdout_predictions")
    return monitors.daily_errors(
        predictions_df, create_scratch_folder(spark, "stream")
    ).drain()


STREAM_DAILY_SMAPE_SQL = f"""
SELECT run_name, make_timestamp(epoch_us(scored_at))::DATE AS score_date, count(*) AS n_rows,
    {sql.smape("y", "floored")} AS smape
FROM {sql.USABLE_PREDICTIONS} GROUP BY 1, 2
"""


def stream_download_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly download progress from a stream of files written to the image store."""
    files_df = DataFolder(spark, data_dir).stream("image_files")
    return monitors.download_progress(
        files_df, create_scratch_folder(spark, "stream")
    ).drain()


STREAM_DOWNLOAD_PROGRESS_SQL = """
SELECT split, date_trunc('hour', make_timestamp(epoch_us(modified_at))) AS hour_start, count(*) AS n_files,
    sum(octet_length(content))::BIGINT AS n_bytes,
    count(*) FILTER (hex(content) NOT LIKE '89504E470D0A1A0A%') AS n_not_png
FROM image_files GROUP BY 1, 2
"""


def stream_fetch_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download images for a stream of labelled listings and return the newly stored files."""
    data = DataFolder(spark, data_dir)
    scratch_dir = create_scratch_folder(spark, "stream")
    store = open_image_store(
        spark, join_path(scratch_dir, "pictures"), data.table("image_files")
    )
    transport = RecordedTransport(data.table("image_responses"))
    downloaded_df = listings.build_image_download_job(
        data.stream("catalog_train"), TRAIN, store, transport, scratch_dir
    ).drain()
    return downloaded_df.select(
        "file_name", "url", F.col("n_bytes").alias("stored_bytes")
    )


def stream_embed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode a stream of unlabelled listings and return the new text embeddings."""
    data = DataFolder(spark, data_dir)
    scratch_dir = create_scratch_folder(spark, "stream")
    store, encoders = prepare_store_and_encoders(data, scratch_dir)
    new_embeddings_df = listings.text_vectors(
        data.stream("catalog_test"), TEST, store, encoders[TEXT], scratch_dir
    ).drain()
    return new_embeddings_df.select(
        "sample_id", F.col("source_length").alias("n_tokens"), "embedding"
    )


STREAM_EMBED_TEXT_SQL = f"""
SELECT sample_id, n_tokens, embedding FROM ({EMBED_TEXT_INCREMENTAL_SQL}) WHERE split = 'test' AND status = 'ok'
"""


def stream_score_unlabelled(
    spark: SparkSession, data_dir: str, rounds: int | None = None
) -> DataFrame:
    """Train and save the main model once, then predict prices for a stream of unlabelled listings."""
    data = DataFolder(spark, data_dir)
    scratch_dir = create_scratch_folder(spark, "stream")
    train_main_model(data, scratch_dir, rounds)
    return listings.prices(
        data.stream("catalog_test"),
        model_path(scratch_dir),
        data.vector_stores(),
        scratch_dir,
    ).drain()
