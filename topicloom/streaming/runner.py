"""Shared streaming utilities: the file source, triggers and exactly-once writes to the store.

Streams set no watermark by default, because rows can arrive days late and must still be processed.
State then grows with the number of distinct keys, so it is kept in RocksDB and can spill to disk.
"""

import threading
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from time import monotonic

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_seconds
from pyspark.sql.streaming import StreamingQuery

from topicloom.functions.times import epoch_seconds
from topicloom.operators.scaling import SHUFFLE_PARTITIONS
from topicloom.plans.outcome import log_report
from topicloom.sources.scratch import checkpoint
from topicloom.sources.store import Draft, Store
from topicloom.sources.tables import TableSpec

# Default state store settings for all streams. Values set on the session take precedence.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_stream_start_lock = threading.Lock()


@dataclass(frozen=True)
class FileStreamSource:
    """A streaming source that reads Parquet files as they arrive in a directory.

    With a trigger ``interval`` such as '5 minutes', the stream runs until stopped. Without one, it
    processes the available files and terminates. ``state_partitions`` overrides the session's
    shuffle partition count; the count is fixed on a stream's first run and cannot be changed.
    """

    folder: str
    interval: str | None = None
    files_per_batch: int | None = None
    state_partitions: int | None = None

    def read(self, spark: SparkSession, table: TableSpec) -> DataFrame:
        options = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        return (
            spark.readStream.schema(table.schema)
            .options(**options)
            .parquet(self.folder)
        )


def deduplicate_stream(
    df: DataFrame, key: str, time_column: str, max_delay: str | None
) -> DataFrame:
    """Keep the first row for each ``key``, assuming rows with the same key are exact duplicates.

    A ``max_delay`` such as '30 days' sets a watermark on ``time_column`` to bound the state. Keys
    older than the watermark are evicted and late rows are dropped.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    # Streaming dropDuplicates runs only after the shuffle, where a hot key would overload one task.
    # Deduplicate each Arrow batch first to reduce that skew.
    prededuped_df = df.mapInArrow(deduplicate_batches, df.schema)
    if max_delay is None:
        return prededuped_df.dropDuplicates([key])
    # Watermarks require a TIMESTAMP column; TIMESTAMP_NTZ is not supported.
    timestamped_df = prededuped_df.withColumn(
        "_instant", timestamp_seconds(epoch_seconds(col(time_column)))
    )
    watermarked_df = timestamped_df.withWatermark("_instant", max_delay)
    return watermarked_df.dropDuplicates([key, "_instant"]).drop("_instant")


def start_foreach_batch(
    df: DataFrame,
    feed: FileStreamSource,
    store: Store,
    name: str,
    batch_handler: Callable[[DataFrame, int], None],
    output_mode: str,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query that checkpoints to the store under ``name``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        start_time = monotonic()
        store.spark.sparkContext.setLocalProperty("spark.scheduler.pool", name)
        # Materialise the batch once; otherwise each action would update the stream's state again.
        batch_handler(_rebind_to_session(store.spark, checkpoint(batch_df)), batch_id)
        log_report(f"stream {name}", {"batch": batch_id}, start_time)

    trigger = (
        {"processingTime": feed.interval} if feed.interval else {"availableNow": True}
    )
    writer = (
        df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{store.root}/_streams/{name}")
        .trigger(**trigger)
    )
    with _stream_start_lock, _temporary_state_conf(store.spark, feed):
        return writer.start()


def publish_batches(
    df: DataFrame,
    feed: FileStreamSource,
    store: Store,
    name: str,
    write_batch: Callable[[Draft, DataFrame], None],
    output_mode: str = "update",
) -> StreamingQuery:
    """Start a stream that publishes one release per micro-batch.

    Writes are idempotent: the batch ID is committed with the tables, so a batch replayed after a
    restart is detected and skipped.
    """
    last_batch_key = f"{name}.last_batch"

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        with store.update() as draft:
            if batch_id > draft.notes.get(last_batch_key, -1):
                write_batch(draft, batch_df)
                draft.notes[last_batch_key] = batch_id

    return start_foreach_batch(df, feed, store, name, publish_batch, output_mode)


@contextmanager
def _temporary_state_conf(
    spark: SparkSession, feed: FileStreamSource
) -> Iterator[None]:
    """Temporarily apply state settings, which a stream reads only from the session at startup."""
    overrides = {
        name: spark.conf.get(name, default) for name, default in STATE_DEFAULTS.items()
    }
    if feed.state_partitions:
        overrides[SHUFFLE_PARTITIONS] = feed.state_partitions
    previous_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _rebind_to_session(spark: SparkSession, batch_df: DataFrame) -> DataFrame:
    """Rebind a micro-batch to ``spark``, because AQE is disabled in the stream's own session."""
    empty_df = spark.range(0).limit(0).select()
    return empty_df.unionByName(batch_df, allowMissingColumns=True)
