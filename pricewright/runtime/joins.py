"""Join helpers that check size estimates before broadcasting and handle skewed join keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions.vectors import constant_array
from pricewright.runtime.layout import estimate_size_bytes, unique_column_name
from pricewright.runtime.storage import materialize

ROWS_PER_TASK = 500_000

# Any key outside the 1,000 most frequent holds under 0.1% of the rows and is joined without salting.
_MAX_SALTED_KEYS = 1_000


def fits_broadcast(frame: DataFrame, growth: int = 1) -> bool:
    """Return True if the estimated size times ``growth`` (in-memory expansion) is within the broadcast threshold."""
    threshold = (
        frame.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(frame) * growth <= threshold


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize a narrow, derived DataFrame unless its size estimate is already within the broadcast threshold.

    This avoids recomputing it for each join and gives Spark its actual size, which may allow a broadcast join.
    """
    return df if fits_broadcast(df) else materialize(df, "digest")


def prefilter_by_keys(
    df: DataFrame, filter_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join a large ``df`` to the keys of ``filter_df``, if they can be broadcast, to reduce a later shuffle."""
    keys_df = filter_df.select(*keys).distinct()
    if fits_broadcast(df) or not fits_broadcast(keys_df):
        return df
    return df.join(F.broadcast(keys_df), list(keys), "left_semi")


def anti_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left_df`` whose key is not in ``right_df``. Expects at most one left row per key."""
    return left_df.join(
        prefilter_by_keys(right_df.select(*keys), left_df, keys),
        list(keys),
        "left_anti",
    )


def anti_join_wide(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like ``anti_join``, but for wide rows that contain text or file contents.

    The key columns are anti-joined first. When few keys are new, as in a daily run, the wide rows are not shuffled.
    """
    if fits_broadcast(right_df.select(*keys)):
        return anti_join(left_df, right_df, keys)
    return left_df.join(
        materialize_if_large(
            anti_join(left_df.select(*keys).distinct(), right_df, keys)
        ),
        list(keys),
        "left_semi",
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    rows_per_task: int = ROWS_PER_TASK,
    growth: int = 1,
) -> DataFrame:
    """Left-join ``df`` to ``lookup_df``, which must have at most one row per key.

    The lookup table is broadcast if it fits the threshold. Otherwise both sides are shuffled: each hot key is salted
    in proportion to its row count, and only the lookup rows for hot keys are replicated. ``growth`` is the maximum
    expected ratio of the lookup table's in-memory size to its on-disk size.
    """
    keys = list(keys)
    if fits_broadcast(lookup_df, growth):
        return df.join(F.broadcast(lookup_df), keys, "left")
    if growth > 1:
        lookup_df = lookup_df.hint("merge")
    salt_counts = (
        {} if df.isStreaming else _compute_salt_counts(df, keys, rows_per_task)
    )
    if not salt_counts:
        return df.join(lookup_df, keys, "left")
    n_salts = _salt_count_for_key(keys, salt_counts)
    # Salts are deterministic, as a retried task has the same partition ID and rows. Map columns cannot be hashed.
    hashable_cols = [
        f"`{name.replace('`', '``')}`"
        for name, dtype in df.dtypes
        if "map<" not in dtype
    ]
    salt_col = unique_column_name(df, "salt")
    salted_df = df.withColumn(
        salt_col,
        F.pmod(F.xxhash64(F.spark_partition_id(), *hashable_cols), n_salts).cast("int"),
    )
    replicated_df = lookup_df.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, salt_col], "left").drop(salt_col)


def _compute_salt_counts(
    df: DataFrame, keys: list[str], rows_per_task: int
) -> dict[int, int]:
    """Map each hot key's hash to its number of salts. Null keys are counted like any other key."""
    key_counts_df = df.groupBy(F.xxhash64(*keys).alias("key_hash")).agg(
        F.count("*").alias("n_rows")
    )
    hot_keys = (
        key_counts_df.filter(F.col("n_rows") > rows_per_task)
        .orderBy(F.desc("n_rows"))
        .take(_MAX_SALTED_KEYS)
    )
    return {row.key_hash: math.ceil(row.n_rows / rows_per_task) for row in hot_keys}


def _salt_count_for_key(keys: list[str], salt_counts: dict[int, int]) -> Column:
    key_hash = F.xxhash64(*keys)
    salt_count_map = F.map_from_arrays(
        constant_array(salt_counts, "long"), constant_array(salt_counts.values(), "int")
    )
    return F.when(key_hash.isin(*salt_counts), salt_count_map[key_hash]).otherwise(1)
