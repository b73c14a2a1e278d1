"""Join products to their stored embeddings, and check embedding coverage and staleness.

``stores`` maps a model, ``image`` or ``text``, to a table with one ``embedding`` per ``split`` and ``sample_id``.
"""

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.vectors import sanitize_vector
from pricewright.operators.products import find_changed_fields
from pricewright.runtime.joins import anti_join, fits_broadcast, prefilter_by_keys
from pricewright.runtime.layout import listed
from pricewright.sources.tables import (
    IMAGE,
    PRODUCT_KEY,
    TEST,
    TEXT,
    TRAIN,
    VECTOR_KEY,
    EMBEDDING_DIMS,
    embedding_dim,
    union_with_label,
)

ENCODED_FIELDS = {IMAGE: "image_link", TEXT: "catalog_content"}

VECTOR_BYTES_PER_TASK = 128 << 20


def _estimate_join_partitions(
    spark: SparkSession, vectors: Mapping[str, DataFrame]
) -> int | None:
    """Estimate the partitions needed to sort the vectors without spilling, or None if the session setting suffices."""
    if all(map(fits_broadcast, vectors.values())):
        return None
    n_bytes = sum(
        4 * EMBEDDING_DIMS[model] * table.count() for model, table in vectors.items()
    )
    n_partitions = math.ceil(n_bytes / VECTOR_BYTES_PER_TASK)
    return (
        n_partitions
        if n_partitions > int(spark.conf.get("spark.sql.shuffle.partitions"))
        else None
    )


def attach_embeddings(
    catalogs: DataFrame, stores: Mapping[str, DataFrame]
) -> DataFrame:
    """Deduplicate products and add ``has_MODEL`` and a sanitized, fixed-size ``MODEL_embedding`` (zeros if missing)."""
    columns = [*PRODUCT_KEY, "embedding"]
    filtered = {
        model: prefilter_by_keys(store.select(columns), catalogs, PRODUCT_KEY)
        for model, store in stores.items()
    }
    products = catalogs.dropDuplicates(PRODUCT_KEY)
    if n_partitions := _estimate_join_partitions(catalogs.sparkSession, filtered):
        products = products.repartition(n_partitions, *PRODUCT_KEY)
        filtered = {
            model: vectors.repartition(n_partitions, *PRODUCT_KEY)
            for model, vectors in filtered.items()
        }
    for model, vectors in filtered.items():
        # Force a sort-merge join: vectors are far larger in memory than in Parquet, so auto-broadcast is unsafe.
        products = products.join(vectors.hint("merge"), PRODUCT_KEY, "left")
        products = products.withColumns(
            {
                f"has_{model}": F.col("embedding").isNotNull(),
                f"{model}_embedding": sanitize_vector(
                    F.col("embedding"), EMBEDDING_DIMS[model]
                ),
            }
        ).drop("embedding")
    return products


def get_required_embeddings(catalogs: DataFrame, models: Iterable[str]) -> DataFrame:
    """Return one row per product and ``model``."""
    return catalogs.select(
        *PRODUCT_KEY, F.explode(F.lit(list(models))).alias("model")
    ).distinct()


def find_pending_embeddings(
    catalogs: DataFrame, stores: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the ``split``, ``model`` and ``sample_id`` of each required embedding that has no stored row yet."""
    pending = anti_join(
        get_required_embeddings(catalogs, stores),
        union_with_label("model", stores),
        VECTOR_KEY,
    )
    return pending.select("split", "model", "sample_id")


def compute_embedding_coverage(
    catalogs: DataFrame, stores: Mapping[str, DataFrame]
) -> DataFrame:
    """Count products by embedding status, along with orphaned embeddings, for each split and model."""
    required = get_required_embeddings(catalogs, stores).withColumn(
        "wanted", F.lit(True)
    )
    stored = union_with_label("model", stores).select(
        *VECTOR_KEY,
        F.lit(True).alias("stored"),
        (F.array_size("embedding") - embedding_dim(F.col("model"))).alias("surplus"),
    )
    is_required = F.col("wanted").isNotNull()
    is_stored = F.col("stored").isNotNull()
    dim_diff = F.col("surplus")
    conditions = {
        "n_products": is_required,
        "n_missing": ~is_stored,
        "n_unreadable": is_required & is_stored & dim_diff.isNull(),
        "n_short": is_required & (dim_diff < 0),
        "n_long": is_required & (dim_diff > 0),
        "n_exact": is_required & (dim_diff == 0),
        "n_orphans": ~is_required,
    }
    counts = (
        required.join(
            stored.filter(F.col("split").isin(TRAIN, TEST)), VECTOR_KEY, "full"
        )
        .groupBy("split", "model")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    all_groups = listed(catalogs.sparkSession, split=[TRAIN, TEST], model=list(stores))
    return all_groups.join(F.broadcast(counts), ["split", "model"], "left").fillna(0)


def find_stale_embeddings(
    catalogs: DataFrame, records: DataFrame, stores: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the stored embeddings that were written before a delivery changed their source field."""
    changes = find_changed_fields(
        catalogs, records, [ENCODED_FIELDS[model] for model in stores]
    )
    model = F.coalesce(
        *(
            F.when(F.col("field") == field, name)
            for name, field in ENCODED_FIELDS.items()
        )
    )
    stored = union_with_label("model", stores).select(*VECTOR_KEY, "modified_at")
    return (
        stored.join(changes.withColumn("model", model), VECTOR_KEY)
        .filter(F.col("modified_at") < F.col("delivered_at"))
        .select("split", "model", "sample_id", "modified_at", "delivered_at")
    )
