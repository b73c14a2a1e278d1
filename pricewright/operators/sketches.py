"""Single-pass estimates for catalogs too large to count exactly. Only fixed-size sketches are shuffled."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions.numbers import is_finite
from pricewright.runtime.layout import listed

# 2^16 HyperLogLog registers give distinct counts a standard error of about 0.4%.
_REGISTER_BITS = 16

# The count error of a frequent-items sketch that tracks k items is at most this factor * total occurrences / k.
_FREQUENT_ITEMS_ERROR = 3.5

# Each task builds one sketch and a single task merges them all, so the number of input tasks is capped. The much
# larger frequent-items sketches are merged in groups first.
_MAX_SKETCHING_TASKS = 10_000
_MERGE_GROUPS = 256


def approximate_quantiles(
    df: DataFrame,
    measures: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float = 1e-4,
) -> DataFrame:
    """Return a quantile ``estimate`` per measure and ``probability``, accurate to ``rank_error * n_rows`` ranks."""
    values = df.unpivot([], list(measures), "measure", "x").filter(
        is_finite(F.col("x"))
    )
    quantiles = (
        values.coalesce(_MAX_SKETCHING_TASKS)
        .groupBy("measure")
        .agg(
            F.count("*").alias("n_rows"),
            F.percentile_approx(
                "x", list(probabilities), math.ceil(1 / rank_error)
            ).alias("estimate"),
        )
    )
    zipped = F.arrays_zip(F.lit(list(probabilities)).alias("probability"), "estimate")
    return quantiles.select("measure", "n_rows", F.inline(zipped)).select(
        "measure", "probability", "n_rows", "estimate"
    )


def approximate_cardinalities(
    df: DataFrame, array_cols: Mapping[str, Column]
) -> DataFrame:
    """Return an ``estimate`` of the number of distinct non-null elements per array column, named in ``subject``."""

    def hash_values(values: Column) -> Column:
        # Hashing gives all arrays the same type and preserves empty strings, which the sketch would otherwise ignore.
        return F.transform(
            values, lambda value: F.when(value.isNotNull(), F.xxhash64(value))
        )

    hash_arrays = df.select(
        F.posexplode(F.array(*map(hash_values, array_cols.values()))).alias(
            "subject_no", "hashes"
        )
    )
    values = hash_arrays.select(
        "subject_no", F.explode("hashes").alias("hash")
    ).coalesce(_MAX_SKETCHING_TASKS)
    sketches = [
        F.hll_sketch_agg(
            F.when(F.col("subject_no") == i, F.col("hash")), _REGISTER_BITS
        )
        for i in range(len(array_cols))
    ]
    estimates = values.agg(
        *(
            F.hll_sketch_estimate(sketch).alias(name)
            for name, sketch in zip(array_cols, sketches)
        )
    )
    return estimates.unpivot([], list(array_cols), "subject", "estimate")


def approximate_frequent_terms(
    documents: DataFrame, min_share: float = 1e-4
) -> DataFrame:
    """Find terms that account for at least ``min_share`` of all ``n_total`` occurrences, with a count ``estimate``.

    The error is at most a quarter of that threshold, so no term that reaches the threshold is missed and no term
    below half of it is reported.
    """
    max_error = min_share / 4
    max_tracked = math.ceil(_FREQUENT_ITEMS_ERROR / max_error)
    max_reported = math.ceil(2 / min_share)
    # Merging fails in any task that has no sketch, so always append a null row to the terms and move the groups'
    # sketches to a single partition before merging.
    null_row = listed(documents.sparkSession).select(
        F.lit(None).cast("string").alias("term")
    )
    terms = documents.select(F.explode("terms").alias("term")).union(null_row)
    sketches = terms.groupBy(F.spark_partition_id() % _MERGE_GROUPS).agg(
        F.call_function(
            "approx_top_k_accumulate", F.col("term"), F.lit(max_tracked)
        ).alias("sketch"),
        F.count("term").alias("n_terms"),
    )
    merged = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(max_tracked)
    )
    top_items = (
        sketches.repartition(1)
        .agg(merged.alias("sketch"), F.sum("n_terms").alias("n_total"))
        .select(
            F.inline(
                F.call_function(
                    "approx_top_k_estimate", F.col("sketch"), F.lit(max_reported)
                )
            ),
            "n_total",
        )
    )
    is_frequent = F.col("item").isNotNull() & (
        F.col("count") >= (min_share - max_error) * F.col("n_total")
    )
    return top_items.filter(is_frequent).select(
        F.col("item").alias("term"), F.col("count").alias("estimate"), "n_total"
    )
