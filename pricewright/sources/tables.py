"""Input table schemas, and readers for a directory that stores each table as ``NAME.parquet``."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.runtime.storage import join_path

TRAIN, TEST = "train", "test"
IMAGE, TEXT = "image", "text"
EMBEDDING_DIMS = {IMAGE: 384, TEXT: 1024}

# The most selective column comes first, because Spark's fast sort prefix comparison only uses the first column.
PRODUCT_KEY = ["sample_id", "split"]
VECTOR_KEY = ["sample_id", "split", "model"]
FILE_KEY = ["file_name", "split"]
PREDICTION_KEY = ["sample_id", "run_name"]

_VECTOR_STORE_SCHEMA = (
    "sample_id long, split string, embedding array<float>, modified_at timestamp"
)
SCHEMAS = {
    "catalog_train": "sample_id long, catalog_content string, image_link string, price double",
    "catalog_test": "sample_id long, catalog_content string, image_link string",
    "catalog_deliveries": "file_name string, delivered_at timestamp, content string",
    "image_files": "file_name string, split string, content binary, modified_at timestamp",
    "image_responses": "url string, status_code int, delay_ms int, body binary",
    "text_vectors": _VECTOR_STORE_SCHEMA,
    "image_vectors": _VECTOR_STORE_SCHEMA,
    "vector_files": "file_path string, content binary, modified_at timestamp",
    "holdout_predictions": (
        "sample_id long, run_name string, price double, log_prediction double, tree_outputs array<float>, "
        "scored_at timestamp"
    ),
    "unit_aliases": "spelling string, unit string",
    "stop_words": "word string",
    "token_vectors": "token string, embedding array<float>",
}


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(
    df: DataFrame, required: Iterable[str], source: str = "the input"
) -> DataFrame:
    """Fail fast if a required column is missing. Column names must match exactly."""
    found = df.columns
    missing = [name for name in required if name not in found]
    if missing:
        raise MissingColumnsError(
            f"Columns {missing} are missing from {source}; found {found}."
        )
    return df


def embedding_dim(model: Column) -> Column:
    """Return the embedding dimension of the given model."""
    return F.coalesce(
        *(F.when(model == name, dim) for name, dim in EMBEDDING_DIMS.items())
    )


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames by name, tagging each with its mapping key in a leading column named ``label_col``."""
    tagged_dfs = [
        df.select(F.lit(key).alias(label_col), "*") for key, df in dfs.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def union_splits(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union the train and test catalogs, adding a ``split`` column. Test rows have a null price."""
    return union_with_label("split", {TRAIN: train_df, TEST: test_df})


@dataclass(frozen=True)
class DataFolder:
    """A directory of input tables, each stored as a Parquet file or a directory of Parquet files."""

    spark: SparkSession
    path: str

    def table_path(self, name: str) -> str:
        return join_path(self.path, f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.table_path(name))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The streaming file source rejects a path to a single file, but accepts a glob that matches it.
        return reader.parquet(self.table_path(f"{{{name}}}"))

    def catalogs(self) -> DataFrame:
        return union_splits(self.table("catalog_train"), self.table("catalog_test"))

    def vector_stores(self) -> dict[str, DataFrame]:
        return {model: self.table(f"{model}_vectors") for model in EMBEDDING_DIMS}
