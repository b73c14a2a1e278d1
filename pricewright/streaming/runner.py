"""Streaming job runner and shared streaming helpers."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pricewright.runtime.storage import join_path, scratch_scope

# State never expires, since duplicates and late rows must be handled however late they arrive. Use RocksDB to keep it
# on disk rather than on the heap, unless the session is already configured otherwise.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming query that is ready to start. It checkpoints under ``folder`` and resumes from that checkpoint.

    ``read`` returns the results so far and can be called while the query is running.
    """

    spark: SparkSession
    writer: DataStreamWriter
    folder: str
    read: Callable[[], DataFrame]

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval``, e.g. ``1 minute``. If None, process available input and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        conf = self.spark.conf
        missing_keys = [
            key for key in _STATE_STORE_SETTINGS if conf.get(key, None) is None
        ]
        for key in missing_keys:
            conf.set(key, _STATE_STORE_SETTINGS[key])
        try:
            return self.writer.trigger(**trigger).start(
                checkpointLocation=join_path(self.folder, "checkpoint")
            )
        finally:
            # A started query has its own copy of the config, so the session's can be restored.
            for key in missing_keys:
                conf.unset(key)

    def drain(self) -> DataFrame:
        """Process all available input and return the results."""
        self.start().awaitTermination()
        return self.read()


def foreach_batch(
    stream: DataFrame, process_batch: Callable[[DataFrame], object]
) -> DataStreamWriter:
    """Run ``process_batch`` on every micro-batch. It must be idempotent, as a batch may be replayed after a restart."""

    def run_batch(batch_df: DataFrame, _: int) -> None:
        with scratch_scope():
            process_batch(batch_df)

    return stream.writeStream.foreachBatch(run_batch)


def deduplicate_stream(stream: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Deduplicate rows by key over the lifetime of the stream.

    Streaming deduplication has no map-side combine before its shuffle. Each task therefore first deduplicates its own
    Arrow batches statelessly, so a hot key reaches the state store only once per Arrow batch.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.table({name: batch[name] for name in key_cols}).append_column(
                "_row", pa.array(np.arange(len(batch)))
            )
            first_indices = keys.group_by(list(key_cols), use_threads=False).aggregate(
                [("_row", "min")]
            )["_row_min"]
            yield batch.take(first_indices.combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(key_cols)
    )
