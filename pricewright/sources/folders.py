"""Read whole files as rows, including the empty and hidden files that Spark's file sources skip."""

from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.runtime.storage import (
    StoredFile,
    exists,
    find_files,
    join_path,
    materialize,
    read_bytes,
)

# File names that Spark treats as metadata or in-progress copies and excludes from listings.
HIDDEN_FILES_GLOB = "{_*,.*,*._COPYING_}"

_FILES_SCHEMA = "path string, modified_at timestamp, content binary"
_HIDDEN_FILE_BATCH_BYTES = 64 << 20


def read_whole_files(
    spark: SparkSession, folder: str, depth: int, suffix: str = ""
) -> DataFrame:
    """Return the relative ``file_path``, ``modified_at`` and ``content`` of each file at ``depth`` under ``folder``.

    Spark's scan skips empty files, so they are added from its file listing with a null ``modified_at``. Spark cannot
    read hidden files at all, so they are first copied to scratch tables in size-limited batches.
    """
    if not exists(spark, folder):
        raise FileNotFoundError(f"There is no folder at {folder}.")
    parent_glob = join_path(folder, *["*"] * (depth - 1))
    scan_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{suffix}")
        .load(parent_glob)
    )
    hidden_files = [
        file
        for file in find_files(spark, join_path(parent_glob, HIDDEN_FILES_GLOB))
        if _is_skipped_by_spark(file, suffix)
    ]
    dfs = [
        scan_df.select(
            "path", F.col("modificationTime").alias("modified_at"), "content"
        ),
        *_read_file_batches(spark, hidden_files),
    ]
    file_path = F.substring_index("path", "/", -depth).alias("file_path")
    empty_files_df = (
        _listing(scan_df)
        .select(file_path)
        .join(scan_df.select(file_path), "file_path", "left_anti")
    )
    files_df = reduce(DataFrame.union, dfs).select(file_path, "modified_at", "content")
    return files_df.unionByName(
        empty_files_df.withColumn("content", F.lit(b"")), allowMissingColumns=True
    )


def _is_skipped_by_spark(file: StoredFile, suffix: str) -> bool:
    """Return True for a hidden file with ``suffix``, except names like ``_a=b``, which Spark lists as partition-like."""
    is_listed = (
        file.name.startswith("_")
        and "=" in file.name
        and not file.name.endswith("._COPYING_")
    )
    return file.name.endswith(suffix) and not is_listed


def _listing(scan_df: DataFrame) -> DataFrame:
    """Return a scan's input file paths as a DataFrame, built in the JVM because the paths are already there."""
    spark = scan_df.sparkSession
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    jdf = spark._jsparkSession.createDataset(
        uris, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    ).toDF()
    return DataFrame(jdf, spark).select(
        F.url_decode(F.replace("value", F.lit("+"), F.lit("%2B"))).alias("path")
    )


def _read_file_batches(
    spark: SparkSession, files: Sequence[StoredFile]
) -> Iterator[DataFrame]:
    batch, batch_bytes = [], 0
    for file_number, file in enumerate(files, 1):
        batch.append(
            {
                "path": file.path,
                "modified_at": file.modified_at,
                "content": read_bytes(spark, file.path),
            }
        )
        batch_bytes += len(batch[-1]["content"])
        if batch_bytes >= _HIDDEN_FILE_BATCH_BYTES or file_number == len(files):
            yield materialize(
                spark.createDataFrame(pa.Table.from_pylist(batch), _FILES_SCHEMA),
                "files",
            )
            batch, batch_bytes = [], 0
