"""Utilities for Hadoop-compatible file systems and the scratch storage shared by all executors."""

import json
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, closing, contextmanager
from contextvars import ContextVar
from datetime import UTC, datetime
from typing import Any, NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_WRITE_MARKER_PREFIXES = ("_SUCCESS", "_temporary", ".spark-staging")

_active_scratch_scope: ContextVar[ExitStack | None] = ContextVar(
    "scratch_scope", default=None
)


class StoredFile(NamedTuple):
    path: str
    modified_at: datetime

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]


def join_path(folder: str, *parts: str) -> str:
    return "/".join([str(folder).rstrip("/"), *parts])


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return True if the folder contains the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, join_path(folder, "_SUCCESS"))


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def find_files(spark: SparkSession, pattern: str) -> list[StoredFile]:
    """Return the distinct files that match a Hadoop glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    matches = (
        status
        for status in file_system.globStatus(hadoop_path) or ()
        if status.isFile()
    )
    mtime_by_path = {
        status.getPath().toString(): status.getModificationTime() / 1000
        for status in matches
    }
    return [
        StoredFile(path, datetime.fromtimestamp(mtime, UTC))
        for path, mtime in mtime_by_path.items()
    ]


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a single small file, such as fitted statistics."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(f"{path} is absent.")
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes()


def read_head(spark: SparkSession, path: str, n_bytes: int) -> bytes:
    """Read the first ``n_bytes`` of a file, decompressing it if its extension matches a compression codec."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    codec = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        file_system.getConf()
    ).getCodec(hadoop_path)
    with closing(file_system.open(hadoop_path)) as stream:
        if codec is None:
            return stream.readNBytes(n_bytes)
        with closing(codec.createInputStream(stream)) as decompressed_stream:
            return decompressed_stream.readNBytes(n_bytes)


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    write_bytes(spark, path, json.dumps(value).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_bytes(spark, path))


def require_safe_to_overwrite(
    spark: SparkSession, folder: str, output_prefixes: tuple[str, ...] = ("part-",)
) -> str:
    """Return the folder if it contains only write markers and previous output matching ``output_prefixes``.

    Overwrite mode deletes everything in the target, so a mistyped path must raise here before any data is lost.
    """
    unexpected_names = [
        name
        for name in list_child_names(spark, folder)
        if not name.startswith((*output_prefixes, *_WRITE_MARKER_PREFIXES))
    ]
    if unexpected_names:
        raise FileExistsError(
            f"Will not overwrite {folder}: it holds {unexpected_names[0]!r}, which is no earlier output."
        )
    return folder


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which also becomes the context's checkpoint folder.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="pricewright-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def _create_folder(
    spark: SparkSession, purpose: str, cleanup_stack: ExitStack | None
) -> str:
    folder = join_path(get_checkpoint_dir(spark), f"{purpose}-{uuid.uuid4().hex}")
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    if cleanup_stack:
        cleanup_stack.callback(file_system.cancelDeleteOnExit, hadoop_path)
        cleanup_stack.callback(file_system.delete, hadoop_path, True)
    return folder


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder under the checkpoint directory, deleted when its ``scratch_scope`` or the application exits."""
    return _create_folder(spark, purpose, _active_scratch_scope.get())


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders this thread created in the block, so streaming jobs do not leak them."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(
            _active_scratch_scope.reset, _active_scratch_scope.set(cleanup_stack)
        )
        yield


def _write_and_read(frame: DataFrame, folder: str) -> DataFrame:
    path = join_path(folder, "rows")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back, so it is computed only once.

    The table survives executor loss, supports column pruning for each reader and has a known size.
    """
    return _write_and_read(frame, create_scratch_folder(frame.sparkSession, purpose))


def materialize_steps(
    spark: SparkSession, purpose: str, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and clean up its intermediate scratch tables and shuffle files."""
    folder = create_scratch_folder(spark, purpose)
    with scratch_scope(), releasing_shuffles(spark):
        return _write_and_read(build_df(), folder)


@contextmanager
def temporary_table(frame: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the scratch folder when the block exits."""
    with ExitStack() as cleanup_stack:
        yield _write_and_read(
            frame, _create_folder(frame.sparkSession, purpose, cleanup_stack)
        )


@contextmanager
def cached_on_disk(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame to executor disks, not shared storage, within the block. Lost partitions are recomputed."""
    try:
        yield frame.persist(StorageLevel.DISK_ONLY)
    finally:
        frame.unpersist()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action within the block.

    A job that materializes its intermediate results then only needs enough local disk for its largest shuffle.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
