"""Streaming jobs that ingest delivered CSV files into the cleaned table and the current catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.operators.cleaning import (
    CLEANED_COLUMNS,
    OutlierLimits,
    clean_listings,
)
from pricewright.operators.products import (
    LISTING_FIELDS,
    VERSION_ORDER,
    get_latest_versions,
    get_stored_listings,
)
from pricewright.runtime.joins import anti_join, prefilter_by_keys
from pricewright.runtime.storage import is_write_complete, join_path
from pricewright.sources.deliveries import RECORD_SCHEMA, good_records
from pricewright.sources.stores import AppendOnlyTable, write_report
from pricewright.sources.tables import PRODUCT_KEY, TRAIN
from pricewright.streaming.runner import StreamJob, foreach_batch


def build_cleaning_job(
    deliveries: DataFrame,
    aliases: DataFrame,
    folder: str,
    limits: OutlierLimits = OutlierLimits(),
) -> StreamJob:
    """Build a job that appends cleaned training records to a table. The file sink's log makes this exactly-once."""
    spark = deliveries.sparkSession
    path = join_path(folder, "cleaned")
    train_records = good_records(deliveries).filter(F.col("split") == TRAIN)
    cleaned = clean_listings(train_records, aliases, limits).select(
        "file_name", "record_no", *CLEANED_COLUMNS
    )
    writer = cleaned.writeStream.format("parquet").option("path", path)
    return StreamJob(
        spark, writer, folder, lambda: spark.read.schema(cleaned.schema).parquet(path)
    )


def build_catalog_upsert_job(
    catalogs: DataFrame, deliveries: DataFrame, folder: str
) -> StreamJob:
    """Build a job that upserts each product's latest delivered version into a stored copy of the catalogs.

    The base snapshot is written once. Each batch appends only records newer than the product's stored version, so the
    table is never rewritten and stale or replayed records are ignored. Versions are merged on read.
    """
    spark = catalogs.sparkSession
    base_path = join_path(folder, "base")
    if not is_write_complete(spark, base_path):
        write_report(get_stored_listings(catalogs), base_path)
    changelog = AppendOnlyTable(
        spark,
        join_path(folder, "changes"),
        RECORD_SCHEMA,
        (*PRODUCT_KEY, *VERSION_ORDER),
    )
    version = F.struct(*VERSION_ORDER)

    def upsert_batch(batch_df: DataFrame) -> None:
        latest = get_latest_versions(good_records(batch_df), PRODUCT_KEY, VERSION_ORDER)
        stored = (
            prefilter_by_keys(changelog.read(), latest, PRODUCT_KEY)
            .groupBy(*PRODUCT_KEY)
            .agg(F.max(version).alias("held"))
        )
        joined = latest.join(stored, PRODUCT_KEY, "left")
        changelog.append(
            joined.filter(F.col("held").isNull() | (version > F.col("held")))
        )

    def read_current_catalog() -> DataFrame:
        changed = get_latest_versions(changelog.read(), PRODUCT_KEY, VERSION_ORDER)
        unchanged = anti_join(spark.read.parquet(base_path), changed, PRODUCT_KEY)
        merged = changed.unionByName(unchanged, allowMissingColumns=True)
        return merged.select("split", "sample_id", *LISTING_FIELDS, "delivered_at")

    return StreamJob(
        spark, foreach_batch(deliveries, upsert_batch), folder, read_current_catalog
    )
