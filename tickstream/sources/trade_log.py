"""The trade log between ingestion and the metrics job: a Parquet directory or a Kafka topic.

In both backends a record has a ``record_key``, a ``record_value``, a ``log_partition`` derived from
its key, and a ``log_offset``. Kafka requires the ``spark-sql-kafka`` package on the classpath.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.settings import Settings
from tickstream.sources.filesystem import Folder, OwnedFolder
from tickstream.sources.tables import stream_parquet
from tickstream.sources.workspace import materialize, validate_shared_path

# Spark puts partition columns last. A stream started on an empty log must use the same order.
_FOLDER_SCHEMA = (
    "log_offset bigint, logged_at timestamp, record_key string, record_value string, "
    "batch string, log_partition bigint"
)
_LOG_ORDER = ("log_partition", "logged_at", "frame_id", "element_no")

# Stored in each batch directory. Holds the next available offset of every log partition.
_END_OFFSETS_FILE = "_ends.json"

# Producer options that trade a few milliseconds of latency for larger, compressed requests.
_PRODUCER_OPTIONS = {
    "kafka.acks": "1",
    "kafka.linger.ms": "5",
    "kafka.batch.size": "32768",
    "kafka.compression.type": "lz4",
}


@dataclass(frozen=True)
class FolderLog:
    """A single-writer Parquet log, partitioned by batch and log partition."""

    path: str
    partitions: int
    batch_bytes: int | None = None

    def create(self, spark: SparkSession) -> None:
        validate_shared_path(spark, self.path)
        Folder(spark, self.path).create()

    def stream(self, spark: SparkSession) -> DataFrame:
        return stream_parquet(spark, self.path, _FOLDER_SCHEMA, self.batch_bytes).drop(
            "batch"
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records. Columns that the log's writer did not supply are null."""
        return spark.read.schema(_FOLDER_SCHEMA).parquet(self.path).drop("batch")

    def append(self, records: DataFrame, label: str) -> None:
        """Append a batch in feed order at the next offsets, unless the latest batch has ``label``.

        The batch is published with a single rename, which must be atomic on the file system.
        Extra columns, such as source metadata, are preserved in the files.
        """
        spark = records.sparkSession
        log_dir = Folder(spark, self.path)
        latest = max(
            (name for name in log_dir.names() if name.startswith("batch=")), default=""
        )
        latest_number, _, latest_label = latest.removeprefix("batch=").partition("-")
        if label == latest_label:
            return
        end_offsets = Counter(
            json.loads(log_dir.read_note(f"{latest}/{_END_OFFSETS_FILE}"))
            if latest
            else {}
        )
        partition = F.pmod(F.xxhash64("record_key"), F.lit(self.partitions))
        with_offsets_df = _assign_offsets(
            records.withColumn("log_partition", partition), end_offsets
        )

        staging_dir = OwnedFolder(spark, log_dir.child(f"_staging-{uuid.uuid4().hex}"))
        batch_dir = Folder(spark, staging_dir.child("batch"))
        try:
            if with_offsets_df is None:
                # Write an empty file so readers' micro-batches stay aligned with the log's batches.
                records.limit(0).write.parquet(batch_dir.child("log_partition=0"))
            else:
                with_offsets_df.write.partitionBy("log_partition").parquet(
                    batch_dir.path
                )
            batch_dir.write_note(_END_OFFSETS_FILE, json.dumps(end_offsets))
            staging_dir.move(
                "batch",
                log_dir.child(f"batch={int(latest_number or 0) + 1:010d}-{label}"),
            )
        finally:
            staging_dir.remove()


def _assign_offsets(records: DataFrame, end_offsets: Counter[str]) -> DataFrame | None:
    """Assign each log partition's next offsets to its records, updating ``end_offsets`` in place.

    Records are range-partitioned, then sorted and numbered in parallel, so a skewed log partition
    spreads over many tasks. Only per-range aggregates are collected. Returns None for empty input.
    """
    sorted_df = records.repartitionByRange(*_LOG_ORDER).sortWithinPartitions(
        *_LOG_ORDER
    )
    index_cols = {
        "range_no": F.spark_partition_id(),
        "place": F.monotonically_increasing_id(),
    }
    indexed_df = materialize(sorted_df.withColumns(index_cols))
    range_stats = indexed_df.groupBy("log_partition", "range_no").agg(
        F.min("place"), F.count("*")
    )
    shifts = []
    for partition, range_no, first_row_id, row_count in sorted(range_stats.collect()):
        shift = end_offsets[str(partition)] - first_row_id
        shifts.append(
            {"log_partition": partition, "range_no": range_no, "shift": shift}
        )
        end_offsets[str(partition)] += row_count
    if not shifts:
        return None
    shifts_df = F.broadcast(
        records.sparkSession.createDataFrame(pa.Table.from_pylist(shifts))
    )
    offset = (F.col("place") + F.col("shift")).alias("log_offset")
    return indexed_df.join(shifts_df, ["log_partition", "range_no"]).select(
        *records.columns, offset
    )


@dataclass(frozen=True)
class KafkaLog:
    """A Kafka topic, read from its earliest offset. Expired offsets are skipped."""

    servers: str
    topic: str
    batch_offsets: int | None = None

    def create(self, spark: SparkSession) -> None:
        """Do nothing, since the brokers auto-create topics."""

    def stream(self, spark: SparkSession) -> DataFrame:
        limit = (
            {"maxOffsetsPerTrigger": self.batch_offsets} if self.batch_offsets else {}
        )
        return self.as_records(
            spark.readStream.load(format="kafka", **self.read_options, **limit)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self.as_records(
            spark.read.format("kafka").options(**self.read_options).load()
        )

    def append(self, records: DataFrame, label: str) -> None:
        """Publish a batch. The brokers assign offsets, and a retried batch produces duplicates."""
        messages = records.selectExpr("record_key AS key", "record_value AS value")
        messages.write.save(format="kafka", **self.write_options)

    @property
    def read_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
        }

    @property
    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.topic,
            **_PRODUCER_OPTIONS,
        }

    @staticmethod
    def as_records(messages: DataFrame) -> DataFrame:
        """Convert rows from Spark's Kafka source to the trade log schema."""
        return messages.select(
            F.col("offset").alias("log_offset"),
            F.col("partition").cast("bigint").alias("log_partition"),
            F.col("timestamp").alias("logged_at"),
            F.col("key").cast("string").alias("record_key"),
            F.col("value").cast("string").alias("record_value"),
        )


def open_trade_log(settings: Settings) -> FolderLog | KafkaLog:
    """Return a ``KafkaLog`` if Kafka servers are configured, otherwise a ``FolderLog``."""
    if settings.kafka_servers:
        return KafkaLog(
            settings.kafka_servers, settings.kafka_topic, settings.batch_offsets
        )
    return FolderLog(settings.trade_log, settings.log_partitions, settings.batch_bytes)
