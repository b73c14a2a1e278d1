"""Helpers for estimating DataFrame sizes and controlling partitioning and evaluation."""

import re
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

# Bytes per core below which Spark leaves cores idle: a scan assigns each Parquet row group to a single task, and
# shuffle partitions are coalesced up to 1 MB.
_SCAN_BYTES_PER_CORE = 16 << 20
_SHUFFLE_BYTES_PER_CORE = 1 << 20
_MIN_BYTES_PER_TASK = 128 << 10


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and does not trigger a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_simple_parquet_scan(df: DataFrame) -> bool:
    """Return True if the plan only filters and projects a single Parquet table, with no computed columns."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return " AS " not in plan and bool(
        re.fullmatch(r"([ +-]*(Project|Filter) .*\n)*[ +-]*Relation .* parquet\n", plan)
    )


def repartition_if_small(
    df: DataFrame,
    part_of: DataFrame | None = None,
    min_bytes_per_core: int = _SCAN_BYTES_PER_CORE,
) -> DataFrame:
    """Repartition a small input across cores before expensive per-row work. A large input is not shuffled.

    Spark greatly overestimates the size of a join, so pass a source table as ``part_of`` to use its size instead.
    """
    if df.isStreaming:
        return df
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df if part_of is None else part_of)
    n_partitions = min(n_cores, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(n_partitions)
        if n_partitions > 1 and size_bytes < n_cores * min_bytes_per_core
        else df
    )


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key and repartition small results for per-row work. Duplicates are combined map-side first."""
    return repartition_if_small(
        df.dropDuplicates(list(keys)), df, _SHUFFLE_BYTES_PER_CORE
    )


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that they are evaluated only once per row.

    Catalyst inlines a plain projection's expression into every filter that references it, but it does not push
    those filters through a generator.
    """
    struct_col = F.struct(*(column.alias(name) for name, column in columns.items()))
    return (
        df.withColumn("_once", struct_col)
        .select("*", F.inline(F.array("_once")))
        .drop("_once")
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name.lower() in existing_names:
        name += "_"
    return name


def listed(spark: SparkSession, **columns: Sequence) -> DataFrame:
    """Build the Cartesian product of the given values in the JVM, so reports can include rows for empty groups."""
    df = spark.range(0, 1, 1, 1).drop("id")
    for name, values in columns.items():
        df = df.withColumn(name, F.explode(F.lit(list(values))))
    return df


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small table, such as a word list. Raise ValueError instead of truncating if it exceeds ``max_rows``."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(f"There are more than {max_rows:,} {description}.")
    return rows


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to use cores that would otherwise be idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
