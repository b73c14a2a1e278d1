"""Row numbers and exact medians without sorting a whole table or group in one task.

Both range-partition the rows evenly, count each partition, and then process the partitions in parallel.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewright.functions.vectors import constant_array
from pricewright.runtime.storage import materialize

# monotonically_increasing_id stores the row offset in this many low bits and the partition id in the upper bits.
_ROW_OFFSET_BITS = 33


def with_row_number(
    df: DataFrame, order_cols: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a column of consecutive zero-based row numbers. ``order_cols`` must order the rows without ties."""
    # A sort resamples its partition boundaries on every run, so materialize the sorted rows before counting them.
    sorted_df = materialize(
        df.orderBy(*order_cols).withColumn("_id", F.monotonically_increasing_id()),
        "numbered",
    )
    partition_id = F.shiftright("_id", _ROW_OFFSET_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    row_offset = F.col("_id").bitwiseAND((1 << _ROW_OFFSET_BITS) - 1)
    return sorted_df.withColumn(
        output_col, constant_array(offsets, "long")[partition_id] + row_offset
    ).drop("_id")


def range_partition_counts(
    counts: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Range-partition and materialize ``n_rows`` counts by group and value. A large group spans many partitions."""
    return materialize(
        counts.repartitionByRange(*group_cols, value_col).withColumn(
            "slice_no", F.spark_partition_id()
        ),
        "counts",
    )


def compute_medians_from_counts(
    counts: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the exact ``median`` per group from the output of ``range_partition_counts``.

    For an even number of rows, this is the mean of the two middle values.
    """
    group_window = Window.partitionBy(*group_cols)
    partition_stats = (
        counts.groupBy(*group_cols, "slice_no")
        .agg(F.sum("n_rows").alias("in_slice"))
        .withColumn(
            "before_slice",
            F.sum("in_slice").over(group_window.orderBy("slice_no"))
            - F.col("in_slice"),
        )
        .withColumn("in_group", F.sum("in_slice").over(group_window))
    )

    def contains_midpoint(offset: Column, size: Column) -> Column:
        return (2 * offset <= F.col("in_group")) & (
            F.col("in_group") <= 2 * (offset + size)
        )

    median_partitions = partition_stats.filter(
        contains_midpoint(F.col("before_slice"), F.col("in_slice"))
    )
    running_count = F.sum("n_rows").over(
        Window.partitionBy(*group_cols, "slice_no").orderBy(value_col)
    )
    return (
        counts.join(median_partitions, [*group_cols, "slice_no"])
        .withColumn("before", F.col("before_slice") + running_count - F.col("n_rows"))
        .filter(contains_midpoint(F.col("before"), F.col("n_rows")))
        .groupBy(*group_cols)
        .agg(F.avg(value_col).alias("median"))
    )
