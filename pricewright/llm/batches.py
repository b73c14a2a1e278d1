"""Helpers for running NumPy functions on size-limited Arrow batches and returning the results to Spark."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricewright.llm.arrays import changes, sizes_to_offsets
from pricewright.runtime.layout import unique_column_name

Columns = Mapping[str, Any]

# Sized so that the arrays derived from one batch of text fit in a CPU core's cache.
BATCH_BYTES = 1 << 19

_ARROW_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BYTES = 8 << 20


def _limit_arrow_batches(df: DataFrame) -> None:
    """Cap the Arrow batch size unless already configured, since several copies of each batch are held off-heap."""
    conf = df.sparkSession.conf
    if conf.get(_ARROW_BYTES_SETTING, None) is None:
        conf.set(_ARROW_BYTES_SETTING, _ARROW_BYTES)


def _compute_byte_offsets(values: pa.Array) -> np.ndarray:
    return sizes_to_offsets(pc.binary_length(values).fill_null(0).to_numpy())[:-1]


def _slices(values: pa.Array, batch_bytes: int) -> list[slice]:
    batch_starts = np.flatnonzero(
        changes(_compute_byte_offsets(values) // batch_bytes)
    ).tolist()
    return [slice(start, end) for start, end in pairwise([*batch_starts, len(values)])]


def _make_batch_builder(schema: str) -> Callable[[Columns], pa.RecordBatch]:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.record_batch(
        [columns[name] for name in arrow_schema.names], arrow_schema.names
    ).cast(arrow_schema)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(offsets, values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return to_list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())


def build_struct_lists(
    segment_ids: np.ndarray, n_segments: int, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Build one list of structs per segment. The inputs must be sorted by segment ID."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return to_list_array(
        np.searchsorted(segment_ids, np.arange(n_segments + 1)), structs
    )


def apply_text_udf(
    batch_fn: Callable[..., Columns],
    schema: str,
    text: Column,
    *extra_cols: Column,
    batch_bytes: int = BATCH_BYTES
) -> Column:
    """Apply ``batch_fn`` to batches of texts as an Arrow UDF, returning a struct column with the given ``schema``.

    A text is never split across batches. Only the argument columns are sent to the Python worker.
    """
    make_batch = _make_batch_builder(schema)

    def apply(*arrays: pa.Array) -> pa.Array:
        chunks = _slices(arrays[0], batch_bytes)
        results = [
            make_batch(batch_fn(*(array[chunk] for array in arrays)))
            for chunk in chunks
        ]
        return pa.concat_batches(results).to_struct_array()

    return F.arrow_udf(apply, schema)(text, *extra_cols)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct returned by ``apply_text_udf`` as top-level columns.

    The struct is passed through ``explode`` as an optimizer barrier. Otherwise, a downstream filter on one of its
    fields would evaluate the UDF again, in a second Python worker per task.
    """
    _limit_arrow_batches(df)
    temp_col = unique_column_name(df, "record")
    struct_df = df.withColumn(temp_col, struct_col).withColumn(
        temp_col, F.explode(F.array(temp_col))
    )
    return struct_df.withColumns(
        {
            field: F.col(temp_col)[field]
            for field in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def map_texts(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``batch_fn`` to batches with about ``batch_bytes`` of ``text``. It may return any number of rows."""
    make_batch = _make_batch_builder(schema)

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _slices(batch["text"], batch_bytes):
                yield make_batch(batch_fn(batch[chunk]))

    _limit_arrow_batches(df)
    return df.mapInArrow(apply, schema)


def map_groups(
    df: DataFrame,
    key_col: str,
    payload_col: str,
    batch_fn: Callable[[pa.RecordBatch], Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Repartition by an integer key and apply ``batch_fn`` to batches of complete groups.

    Each batch holds about ``batch_bytes`` of payload, so millions of small groups need only a few calls. The caller
    must bound the size of each group.
    """
    make_batch = _make_batch_builder(schema)

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in filter(len, batches):
            rows = pa.concat_batches([*pending, batch])
            group_starts = np.flatnonzero(changes(rows[key_col].to_numpy()))
            batch_starts = group_starts[
                changes(
                    _compute_byte_offsets(rows[payload_col])[group_starts]
                    // batch_bytes
                )
            ].tolist()
            for start, end in pairwise(batch_starts):
                yield make_batch(batch_fn(rows[start:end]))
            pending = [rows[batch_starts[-1] :]]
        for rows in pending:
            yield make_batch(batch_fn(rows))

    _limit_arrow_batches(df)
    return (
        df.repartition(key_col).sortWithinPartitions(key_col).mapInArrow(apply, schema)
    )
