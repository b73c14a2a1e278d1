"""Parquet-backed stores that let a job resume after an interrupted write. Each supports one writer at a time."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricewright.runtime.joins import anti_join, anti_join_wide
from pricewright.runtime.storage import (
    list_child_names,
    exists,
    is_write_complete,
    join_path,
    require_safe_to_overwrite,
)
from pricewright.sources.tables import (
    FILE_KEY,
    VECTOR_KEY,
    EMBEDDING_DIMS,
    union_with_label,
)

# Default encoder name for imported vectors when the caller does not specify one.
UNKNOWN_ENCODER = "unknown"

# Vectors make up most of the stored data, and Parquet's default codec compresses them poorly.
_CODEC = "zstd"


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only Parquet table. Reads return an empty DataFrame until the first append."""

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    partition_by: Sequence[str] = ()

    def read(self) -> DataFrame:
        schema = StructType.fromDDL(self.schema)
        if not exists(self.spark, self.path):
            return self.spark.range(0).to(schema)
        df = self.spark.read.schema(schema).parquet(self.path).select(*schema.names)
        # Partition paths do not distinguish empty strings from null, and partition values are never null here.
        return df.fillna("", subset=list(self.partition_by))

    def append(self, df: DataFrame) -> None:
        """Append rows, filling missing columns with null.

        Each task commits its files on completion, using file names that a retry reuses. An interrupted job therefore
        keeps the output of its completed tasks and leaves no partial commits for the next job to duplicate.
        """
        writer = (
            df.to(StructType.fromDDL(self.schema))
            .write.mode("append")
            .partitionBy(*self.partition_by)
        )
        writer.option("mapreduce.fileoutputcommitter.algorithm.version", "2").parquet(
            self.path, compression=_CODEC
        )

    def insert_missing(self, df: DataFrame) -> None:
        """Idempotently append the rows whose key is not yet in the table. Expects at most one row per key."""
        self.append(anti_join(df, self.read(), self.key))


class ResultStore:
    """A store for results of expensive per-row work, computed once per key and retried only on failure.

    A run writes successes and failures in one pass to the ``state=done`` and ``state=failed`` partitions, so reports
    can read them without recomputing. ``existing_df`` supplies read-only results that are included in reads without
    being copied. Results are only ever soft-deleted, by writing a tombstone row to ``state=retired``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        partition_by: Sequence[str],
        existing_df: DataFrame | None = None,
    ):
        schema += ", error string, run_id string, modified_at timestamp, state string"
        self._table = AppendOnlyTable(
            spark, path, schema, key, ("state", *partition_by)
        )
        self._earlier = existing_df

    def added(self) -> DataFrame:
        """Return the active, successful results written to this store."""
        return self._in_use(self._in_state("done").drop("error"))

    def finished(self) -> DataFrame:
        """Return all active, successful results, including the existing read-only ones."""
        if self._earlier is None:
            return self.added()
        return self._in_use(
            self._in_state("done")
            .drop("error")
            .unionByName(self._earlier, allowMissingColumns=True)
        )

    def pending(self, df: DataFrame) -> DataFrame:
        """Return the rows that have no result yet. Expects at most one row per key."""
        return anti_join(df, self.finished(), self._table.key)

    def pending_inputs(self, df: DataFrame) -> DataFrame:
        """Like ``pending``, but for wide rows that contain text or file contents."""
        return anti_join_wide(df, self.finished(), self._table.key)

    def record(self, results_df: DataFrame, run_id: str | None = None) -> str:
        """Append results, marking rows with a non-null ``error`` as failed, and return the run ID."""
        run_id = run_id or uuid.uuid4().hex
        state = F.when(F.col("error").isNull(), "done").otherwise("failed")
        metadata_cols = {
            "run_id": F.lit(run_id),
            "modified_at": F.current_timestamp(),
            "state": state,
        }
        self._table.append(results_df.withColumns(metadata_cols))
        return run_id

    def outcomes(self, run_id: str) -> DataFrame:
        """Return the successes and failures of the given run."""
        return self._table.read().filter(F.col("run_id") == run_id).drop("state")

    def unresolved_failures(self) -> DataFrame:
        """Return the keys that failed in any run and are still pending."""
        return self.pending(
            self._in_state("failed").select(*self._table.key).distinct()
        )

    def retire(self, results_df: DataFrame) -> None:
        """Soft-delete results, identified by key and ``modified_at``, so their keys become pending again."""
        self._table.append(
            results_df.withColumns(
                {"state": F.lit("retired"), "run_id": F.lit(None).cast("string")}
            )
        )

    def retired(self) -> DataFrame:
        """Return the tombstone rows, with the column values that were passed to ``retire``."""
        return self._in_state("retired")

    def _in_state(self, state: str) -> DataFrame:
        return self._table.read().filter(F.col("state") == state).drop("state")

    def _in_use(self, results_df: DataFrame) -> DataFrame:
        if not exists(self._table.spark, join_path(self._table.path, "state=retired")):
            return results_df
        version_key = F.struct(*self._table.key, "modified_at")
        return results_df.join(
            self.retired().select(version_key.alias("retired")),
            version_key == F.col("retired"),
            "left_anti",
        )


def open_image_store(
    spark: SparkSession, path: str, existing_df: DataFrame | None = None
) -> ResultStore:
    """Open the image store, keyed by ``split`` and ``file_name``, with each image's source URL and product ID."""
    schema = "split string, file_name string, content binary, n_bytes long, url string, first_sample_id long"
    return ResultStore(
        spark, path, f"{schema}, status_code int", FILE_KEY, ["split"], existing_df
    )


def encoder_for_model(encoders: Mapping[str, str] | None) -> Column:
    """Map each row's ``model`` to its encoder name, defaulting to ``UNKNOWN_ENCODER``."""
    when_exprs = (
        F.when(F.col("model") == model, name)
        for model, name in (encoders or {}).items()
    )
    return F.coalesce(*when_exprs, F.lit(UNKNOWN_ENCODER))


def open_vector_store(
    spark: SparkSession,
    path: str,
    existing_vectors: Mapping[str, DataFrame] | None = None,
    existing_encoders: Mapping[str, str] | None = None,
) -> ResultStore:
    """Open the vector store, keyed by ``split``, ``model``, ``encoder`` and ``sample_id``.

    ``existing_vectors`` maps each model to its precomputed vectors, and ``existing_encoders`` to their encoder name.
    ``source_length`` is the number of input tokens, pixels or values for a vector, ``file_name`` is its source
    image, and ``origin`` records whether it came from an ``encoder``, a standalone ``file`` or another ``store``.
    """
    schema = (
        "split string, model string, encoder string, sample_id long, embedding array<float>, source_length int, "
        "file_name string, origin string"
    )
    encoder = encoder_for_model(existing_encoders)
    existing_df = (
        union_with_label("model", existing_vectors).withColumn("encoder", encoder)
        if existing_vectors
        else None
    )
    return ResultStore(
        spark,
        path,
        schema,
        [*VECTOR_KEY, "encoder"],
        ["split", "model", "encoder"],
        existing_df,
    )


def resolve_encoders(
    store: ResultStore, requested_encoders: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Return each model's requested or only stored encoder. Raise if ambiguous or a requested one has no vectors."""
    stored_encoders = store.finished().select("model", "encoder").distinct().collect()
    resolved = dict(requested_encoders or {})
    for model in EMBEDDING_DIMS:
        encoder_names = sorted(
            row.encoder for row in stored_encoders if row.model == model
        )
        is_resolvable = (
            resolved[model] in encoder_names
            if model in resolved
            else len(encoder_names) <= 1
        )
        if not is_resolvable:
            raise ValueError(
                f"The store has {model} vectors of the encoders {encoder_names}; name one of them."
            )
        resolved.setdefault(
            model, encoder_names[0] if encoder_names else UNKNOWN_ENCODER
        )
    return resolved


def vectors_by_model(
    store: ResultStore, encoders: Mapping[str, str]
) -> dict[str, DataFrame]:
    """Return each model's vectors from its selected encoder, in the format expected by training and scoring."""
    vectors_df = store.finished()
    return {
        model: vectors_df.filter(
            (F.col("model") == model) & (F.col("encoder") == encoders[model])
        ).drop("model")
        for model in EMBEDDING_DIMS
    }


def write_failed_ids(failures_df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the failed sample IDs as text, one per line, partitioned by split."""
    ids_df = failures_df.select("split", F.col("sample_id").cast("string"))
    ids_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy("split").text(
        require_safe_to_overwrite(failures_df.sparkSession, path, ("split=",))
    )


def read_failed_ids(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.schema("sample_id long, split string")
        .csv(path)
        .select("split", "sample_id")
    )


def write_report(report_df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table with the report and read it back."""
    spark = report_df.sparkSession
    report_df.write.mode("overwrite").parquet(
        require_safe_to_overwrite(spark, path), compression=_CODEC
    )
    return spark.read.schema(report_df.schema).parquet(path)


def _list_versions(spark: SparkSession, path: str) -> list[int]:
    return sorted(
        int(name[1:])
        for name in list_child_names(spark, path)
        if name[0] == "v" and name[1:].isdigit()
    )


def write_snapshot(df: DataFrame, path: str) -> None:
    """Write a new snapshot version of a table. Previous versions remain intact even if this write fails."""
    version = max(_list_versions(df.sparkSession, path), default=0) + 1
    df.write.parquet(join_path(path, f"v{version}"))


def read_latest_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest successfully written snapshot version."""
    for version in reversed(_list_versions(spark, path)):
        folder = join_path(path, f"v{version}")
        if is_write_complete(spark, folder):
            return spark.read.parquet(folder)
    raise FileNotFoundError(f"There is no complete version of the table at {path}.")
