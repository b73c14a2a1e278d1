"""Helpers for comparing a DataFrame with expected rows, ignoring row order and allowing a float tolerance."""

import math
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_rows(df: DataFrame) -> list[tuple]:
    return _to_tuples(df.toArrow())


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _is_vector(value) -> bool:
    return isinstance(value, list) and any(
        isinstance(element, float) for element in value
    )


def _order(row: tuple) -> tuple:
    exact_values = [
        repr(value)
        for value in row
        if not isinstance(value, float) and not _is_vector(value)
    ]
    return exact_values, [f"{value:.6e}" for value in row if isinstance(value, float)]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    if _is_vector(actual) and _is_vector(expected):
        return len(actual) == len(expected) and np.allclose(
            actual, expected, rtol=2e-7, atol=1e-9, equal_nan=True
        )
    return type(actual) is type(expected) and actual == expected


def _sorted(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted((tuple(map(_normalize_value, row)) for row in rows), key=_order)


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    actual = _sorted(collect_rows(df))
    expected = _sorted(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"\n{actual_row!r:.900}\nis not\n{expected_row!r:.900}"
    assert len(actual) == len(expected)


def _run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(query).to_arrow_table()


def sql_rows(query: str, data_dir: str) -> list[tuple]:
    return _to_tuples(_run_sql(query, data_dir))


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the DuckDB result of ``query`` over ``data_dir``."""
    expected = _run_sql(query, data_dir)
    assert df.dtypes == [
        (field.name, field.dataType.simpleString())
        for field in from_arrow_schema(expected.schema)
    ]
    assert_rows(df, _to_tuples(expected))
