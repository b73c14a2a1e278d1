"""Product deduplication and listing upserts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.functions.numbers import null_if_nan
from pricewright.runtime.layout import deduplicate_by_key
from pricewright.sources.tables import PRODUCT_KEY

LISTING_FIELDS = ("catalog_content", "image_link", "price")
VERSION_ORDER = ("delivered_at", "file_name", "record_no")


def deduplicate_products(catalog: DataFrame) -> DataFrame:
    """Keep one row per product, assuming that rows with the same product key are identical."""
    return deduplicate_by_key(
        catalog, [name for name in PRODUCT_KEY if name in catalog.columns]
    )


def get_latest_versions(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordered by ``order_cols``. Nulls sort as the oldest."""
    value_cols = [name for name in df.columns if name not in key_cols]
    return (
        df.groupBy(*key_cols)
        .agg(F.max_by(F.struct(*value_cols), F.struct(*order_cols)).alias("row"))
        .select(*key_cols, "row.*")
    )


def get_stored_listings(catalogs: DataFrame) -> DataFrame:
    """Deduplicate the unioned catalogs by product key, replacing NaN prices with null."""
    return catalogs.withColumn("price", null_if_nan(F.col("price"))).dropDuplicates(
        PRODUCT_KEY
    )


def upsert_listings(catalogs: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert each product's latest delivered version, and set ``outcome`` to inserted, updated or unchanged.

    The result is unaffected by the order of the updates or by duplicate deliveries.
    """
    fields = F.struct(*LISTING_FIELDS)
    stored = get_stored_listings(catalogs).select(*PRODUCT_KEY, fields.alias("stored"))
    delivered = get_latest_versions(updates, PRODUCT_KEY, VERSION_ORDER).select(
        *PRODUCT_KEY, fields.alias("delivered"), "delivered_at"
    )
    outcome = (
        F.when(F.col("stored").isNull(), "inserted")
        .when(F.col("delivered") != F.col("stored"), "updated")
        .otherwise("unchanged")
    )
    return (
        stored.join(delivered, PRODUCT_KEY, "full")
        .withColumn("current", F.coalesce("delivered", "stored"))
        .select(
            "split", "sample_id", "current.*", outcome.alias("outcome"), "delivered_at"
        )
    )


def find_changed_fields(
    catalogs: DataFrame, updates: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Return one row per stored product and text ``field`` changed by its latest update, with ``delivered_at``.

    Only SHA-256 digests of the texts are shuffled.
    """
    digests = F.struct(*(F.unhex(F.sha2(name, 256)).alias(name) for name in fields))
    stored = catalogs.select(*PRODUCT_KEY, digests.alias("stored")).dropDuplicates(
        PRODUCT_KEY
    )
    versions = updates.select(*PRODUCT_KEY, *VERSION_ORDER, digests.alias("delivered"))
    changes = [
        F.when(~F.col("stored")[name].eqNullSafe(F.col("delivered")[name]), name)
        for name in fields
    ]
    return stored.join(
        get_latest_versions(versions, PRODUCT_KEY, VERSION_ORDER), PRODUCT_KEY
    ).select(
        *PRODUCT_KEY,
        "delivered_at",
        F.explode(F.array_compact(F.array(*changes))).alias("field")
    )
