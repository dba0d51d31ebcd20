"""Helpers for starting streaming queries and writing to common sinks."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickstream.session import cached, scoped_settings
from tickstream.sources.filesystem import Folder
from tickstream.sources.workspace import (
    validate_shared_path,
    create_work_dir,
    work_scope,
)
from tickstream.store.commits import CommitLog
from tickstream.store.keyed import KeyedTable

logger = logging.getLogger(__name__)

# Takes a micro-batch and its label, an idempotency key that is stable across retries.
BatchWriter = Callable[[DataFrame, str], object]

# Applied unless the session overrides them: state on disk rather than on the heap, changelog
# checkpointing, no lookup per write just to count rows, and sessions merged before the shuffle
# to reduce skew from hot keys.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


@dataclass(frozen=True)
class SinkConfig:
    """Output path, checkpoint location and trigger settings for a streaming job.

    With ``drain`` the job processes the input available at startup and then stops.
    Otherwise ``every`` sets the trigger interval; by default a batch runs as soon as there is
    input. Restarting with the same config resumes from the checkpoint. ``around_write`` decorates
    the job's batch writer, for example to time or repeat its writes.
    """

    output: str
    checkpoint: str
    drain: bool = False
    every: str | None = None
    around_write: Callable[[BatchWriter], BatchWriter] | None = None

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str, drain: bool = True) -> SinkConfig:
        """Create a config with its output and checkpoint in a new work directory."""
        folder = create_work_dir(spark, purpose)
        return cls(folder.child("output"), folder.child("checkpoint"), drain)


@dataclass(frozen=True)
class RunningJob:
    """A started query and a function that can read its output at any time."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return its output, or raise its error."""
        self.query.awaitTermination()
        return self.read()


def await_all(*jobs: RunningJob) -> None:
    """Wait until all jobs have stopped. If one fails, stop the others and raise its error."""
    try:
        while not all([job.query.awaitTermination(1) for job in jobs]):
            pass
    finally:
        for job in jobs:
            job.query.stop()


def start(
    spark: SparkSession, writer: DataStreamWriter, name: str, target: SinkConfig
) -> StreamingQuery:
    """Start a query with its own copy of the Spark config, leaving the session's unchanged."""
    validate_shared_path(spark, target.checkpoint)
    defaults = {
        key: value
        for key, value in _STATE_STORE_DEFAULTS.items()
        if not spark.conf.get(key, None)
    }
    if target.drain:
        writer = writer.trigger(availableNow=True)
    elif target.every:
        writer = writer.trigger(processingTime=target.every)
    unique_name = f"{name}-{uuid.uuid5(uuid.NAMESPACE_URL, target.checkpoint).hex[:8]}"
    with scoped_settings(spark, defaults):
        return (
            writer.queryName(unique_name)
            .option("checkpointLocation", target.checkpoint)
            .start()
        )


def start_foreach_batch(
    stream: DataFrame,
    output_mode: str,
    write_batch: BatchWriter,
    name: str,
    target: SinkConfig,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``write_batch``.

    A batch's label includes the query ID, so batch IDs that reset with a new
    checkpoint are not mistaken for retries.
    """
    spark = stream.sparkSession
    if target.around_write is not None:
        write_batch = target.around_write(write_batch)

    @cache
    def get_query_id() -> str:
        return json.loads(Folder(spark, target.checkpoint).read_note("metadata"))["id"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with work_scope():
            write_batch(batch_df, f"{get_query_id()}-{batch_id}")

    return start(
        spark,
        stream.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        name,
        target,
    )


def start_stateful_query(
    stream: DataFrame,
    output_mode: str,
    write_batch: BatchWriter,
    name: str,
    target: SinkConfig,
) -> StreamingQuery:
    """Start a stateful ``foreachBatch`` query that logs row counts and skips empty batches.

    Evaluating a batch is what updates the state store, so each is evaluated in full and exactly
    once, regardless of what ``write_batch`` does with it.
    """

    def count_and_write(batch_df: DataFrame, label: str) -> None:
        with cached(batch_df):
            row_count = batch_df.count()
            logger.info(
                "%s: batch %s has %d rows", name, label.rpartition("-")[2], row_count
            )
            if row_count:
                write_batch(batch_df, label)

    return start_foreach_batch(stream, output_mode, count_and_write, name, target)


def start_upserts(
    stream: DataFrame, keys: Sequence[str], name: str, target: SinkConfig
) -> RunningJob:
    """Upsert a streaming aggregate into a keyed table, writing only each batch's changed rows."""
    table = KeyedTable(stream.sparkSession, target.output, stream.schema, keys)
    return RunningJob(
        start_stateful_query(stream, "update", table.upsert, name, target), table.read
    )


def start_snapshots(
    stream: DataFrame, name: str, target: SinkConfig, order: Sequence[str] = ()
) -> RunningJob:
    """Publish a full snapshot of a streaming aggregate per batch, sorted by ``order`` if given."""
    snapshots = CommitLog(stream.sparkSession, target.output, stream.schema)

    def publish_snapshot(batch_df: DataFrame, label: str) -> None:
        snapshots.replace(batch_df.orderBy(*order) if order else batch_df, label)

    return RunningJob(
        start_stateful_query(stream, "complete", publish_snapshot, name, target),
        snapshots.read,
    )


def start_appends(stream: DataFrame, name: str, target: SinkConfig) -> RunningJob:
    """Append a stream to a Parquet directory with exactly-once semantics."""
    spark = stream.sparkSession
    writer = stream.writeStream.format("parquet").option("path", target.output)
    query = start(spark, writer, name, target)
    return RunningJob(
        query, lambda: spark.read.schema(stream.schema).parquet(target.output)
    )


def apply_watermark(
    stream: DataFrame, time_col: str, lateness: str | None
) -> DataFrame:
    """Add a watermark that evicts window state ``lateness`` after window end. None disables it."""
    return stream if lateness is None else stream.withWatermark(time_col, lateness)
