"""Read and decode individual vector files, stored as one NPY array per product at ``SPLIT/MODEL/ID.npy``."""

import io

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.vectors import resize
from pricewright.sources.folders import read_whole_files
from pricewright.sources.tables import TEST, TRAIN, EMBEDDING_DIMS, embedding_dim

_VECTOR_PATH_PATTERN = (
    rf"\A({TRAIN}|{TEST})/({'|'.join(EMBEDDING_DIMS)})/(0|-?[1-9][0-9]*+)\.npy\z"
)


def read_vector_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``file_path`` and ``content`` of the vector files under ``folder``."""
    return read_whole_files(spark, folder, 3, ".npy").drop("modified_at")


def parse_file_keys(files: DataFrame) -> DataFrame:
    """Parse ``split``, ``model`` and ``sample_id`` from each path, keeping ``content``. Malformed paths are dropped."""
    return files.select(
        F.regexp_extract("file_path", _VECTOR_PATH_PATTERN, 1).alias("split"),
        F.regexp_extract("file_path", _VECTOR_PATH_PATTERN, 2).alias("model"),
        F.regexp_extract("file_path", _VECTOR_PATH_PATTERN, 3)
        .try_cast("long")
        .alias("sample_id"),
        "content",
    ).filter(F.col("sample_id").isNotNull())


def _decode_npy(content: bytes) -> np.ndarray | None:
    try:
        values = np.lib.format.read_array(io.BytesIO(content), allow_pickle=False)
    except Exception:
        # The header is parsed as a Python literal, so a corrupt one can raise almost any exception.
        return None
    if values.dtype.kind != "f" or values.dtype.itemsize > 8:
        return None
    with np.errstate(over="ignore", invalid="ignore"):
        return values.astype(np.float32).ravel(order="C")


def decode_vector_files(keyed_files: DataFrame) -> DataFrame:
    """Decode ``content`` into an ``embedding`` of the model's dimension and its ``source_length``, or an ``error``."""

    @F.arrow_udf("array<float>")
    def decode_npy(contents: pa.Array) -> pa.Array:
        return pa.array(
            [_decode_npy(content) for content in contents.to_pylist()],
            pa.list_(pa.float32()),
        )

    values = F.col("values")
    return keyed_files.withColumn("values", decode_npy("content")).select(
        "split",
        "model",
        "sample_id",
        resize(values, embedding_dim(F.col("model"))).alias("embedding"),
        F.array_size(values).alias("source_length"),
        F.when(values.isNull(), "not a complete NPY array of floats").alias("error"),
    )


def import_status(model: Column, source_length: Column) -> Column:
    """Return how a vector was resized to its model's dimension: ``exact``, ``cut``, ``padded`` or ``unreadable``."""
    dim_diff = source_length - embedding_dim(model)
    return (
        F.when(dim_diff == 0, "exact")
        .when(dim_diff > 0, "cut")
        .when(dim_diff < 0, "padded")
        .otherwise("unreadable")
    )
