"""Read and write raw and cleaned catalogs as standard CSV: a header, quoted multi-line fields and doubled quotes."""

import re
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from pricewright.functions.listing import bullets_from_json, bullets_to_json
from pricewright.functions.numbers import null_if_nan, parse_amount, parse_integer
from pricewright.functions.text import null_if_missing_marker
from pricewright.runtime.storage import (
    list_child_names,
    exists,
    find_files,
    join_path,
    materialize,
    read_head,
    require_safe_to_overwrite,
)
from pricewright.sources.folders import HIDDEN_FILES_GLOB
from pricewright.sources.tables import SCHEMAS, require_columns

CLEANED_SCHEMA = (
    "sample_id long, item_name string, bullet_points array<string>, value double, unit string, image_link string, "
    "price double"
)
PRICES_SCHEMA = "sample_id long, price double"

# Multi-line CSV files are not splittable and are each read by a single task, so cap the rows per output file.
ROWS_PER_FILE = 200_000

_HEADER_BYTES = 1 << 16
_MAX_CONCURRENT_HEADER_READS = 32

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Without charToEscapeQuoteEscaping, the parser defaults it to NUL and drops NUL characters from the text.
_CSV_READ_OPTIONS = {
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
    "charToEscapeQuoteEscaping": '"',
}


def _serialize_field(field: StructField) -> Column:
    column = F.col(field.name)
    if isinstance(field.dataType, ArrayType):
        return bullets_to_json(column)
    return null_if_nan(column) if isinstance(field.dataType, DoubleType) else column


def _deserialize_field(field: StructField) -> Column:
    column = F.col(field.name)
    if isinstance(field.dataType, LongType):
        error_message = F.concat_ws(
            ": ", F.lit(f"{field.name} is not a 64-bit integer"), column
        )
        return F.coalesce(parse_integer(column), F.raise_error(error_message))
    if isinstance(field.dataType, DoubleType):
        return parse_amount(column)
    return (
        bullets_from_json(null_if_missing_marker(column))
        if isinstance(field.dataType, ArrayType)
        else null_if_missing_marker(column)
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite a folder of CSV files. Arrays are written as JSON and NaN as an empty field."""
    serialized_df = df.select(
        *(_serialize_field(field).alias(field.name) for field in df.schema)
    )
    writer = serialized_df.write.mode("overwrite").options(
        **_CSV_OPTIONS, quoteAll=True, maxRecordsPerFile=ROWS_PER_FILE
    )
    writer.csv(require_safe_to_overwrite(df.sparkSession, path))


def _detect_line_ending(spark: SparkSession, file: str) -> str:
    match = re.search(rb"\r\n?|\n", read_head(spark, file, _HEADER_BYTES))
    return match[0].decode() if match else "\n"


def _group_paths_by_line_ending(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Group paths by line ending to set ``lineSep`` explicitly. Auto-detection also rewrites line endings in fields."""
    files = [
        unquote(uri) for uri in spark.read.format("binaryFile").load(path).inputFiles()
    ]
    with ThreadPoolExecutor(_MAX_CONCURRENT_HEADER_READS) as pool:
        line_endings = dict(
            zip(files, pool.map(partial(_detect_line_ending, spark), files))
        )
    paths_by_ending = {
        ending: [file for file in files if line_endings[file] == ending]
        for ending in set(line_endings.values())
    }
    return (
        paths_by_ending
        if len(paths_by_ending) > 1
        else {next(iter(paths_by_ending), "\n"): [path]}
    )


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Load a CSV file or folder with the given schema, matching columns by name. Missing-value markers become null.

    Text is preserved exactly, and each file's line ending is detected from its header. A missing column, malformed
    record, invalid ID or hidden file that Spark would skip fails the job; ``deliveries`` quarantines such input instead.
    """
    if not exists(spark, path):
        raise FileNotFoundError(f"There is no CSV file or folder at {path}.")
    hidden_names = [
        file.name
        for file in find_files(spark, join_path(path, HIDDEN_FILES_GLOB))
        if _is_csv(file.name)
    ]
    if hidden_names:
        raise ValueError(
            f"Spark does not read files named like {hidden_names[0]!r}. Rename it, or take it out of {path}."
        )
    expected_schema = StructType.fromDDL(schema)
    dfs = []
    for ending, paths in _group_paths_by_line_ending(spark, path).items():
        raw_df = spark.read.options(
            **_CSV_OPTIONS, **_CSV_READ_OPTIONS, lineSep=ending
        ).csv(paths)
        require_columns(raw_df, expected_schema.names, path)
        dfs.append(
            raw_df.select(
                *(
                    _deserialize_field(field).alias(field.name)
                    for field in expected_schema
                )
            )
        )
    return reduce(DataFrame.union, dfs)


def _is_csv(name: str) -> bool:
    return "csv" in name.lower().split(".")[1:] and not name.endswith(".crc")


def read_catalog(spark: SparkSession, path: str, split: str) -> DataFrame:
    """Load the raw catalog for a split from CSV or Parquet, detecting the format from the file names.

    CSV is materialized to a scratch Parquet table once, so later scans are splittable and can prune columns.
    """
    schema = SCHEMAS[f"catalog_{split}"]
    if not exists(spark, path):
        raise FileNotFoundError(f"There is no catalog at {path}.")
    if any(map(_is_csv, list_child_names(spark, path))):
        return materialize(read_csv(spark, path, schema), "catalog")
    expected_schema = StructType.fromDDL(schema)
    return require_columns(spark.read.parquet(path), expected_schema.names, path).to(
        expected_schema
    )


def read_cleaned_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Load a catalog written by the cleaning job."""
    if not exists(spark, path):
        raise FileNotFoundError(
            f"There is no cleaned catalog at {path}. Run the cleaning job first."
        )
    return read_csv(spark, path, CLEANED_SCHEMA)


def write_prices(prices_df: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the ``prices`` CSV folder under ``output_dir`` and read it back."""
    path = join_path(output_dir, "prices")
    write_csv(prices_df, path)
    return read_csv(prices_df.sparkSession, path, PRICES_SCHEMA)
