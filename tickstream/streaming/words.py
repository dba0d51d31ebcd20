"""Running word counts and word sessions over a stream of ``arrived_at`` and ``line``."""

from __future__ import annotations

import time
from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.functions.times import duration_ms, window_bounds
from tickstream.operators.words import explode_words
from tickstream.store.commits import CommitLog
from tickstream.streaming.runner import (
    RunningJob,
    SinkConfig,
    apply_watermark,
    start_appends,
    start_snapshots,
    start_upserts,
)


def stream_counts(lines: DataFrame, target: SinkConfig) -> RunningJob:
    """Write a full snapshot of the word counts after each batch."""
    counts = (
        lines.select(explode_words())
        .groupBy("word")
        .agg(F.count("*").alias("occurrences"))
    )
    return start_snapshots(counts, "word-counts", target)


def stream_windowed_counts(
    lines: DataFrame,
    target: SinkConfig,
    window: str = "10 seconds",
    slide: str = "5 seconds",
) -> RunningJob:
    """Write a full snapshot of sliding-window word counts, sorted by window, after each batch."""
    counts = (
        lines.select("arrived_at", explode_words())
        .groupBy(F.window("arrived_at", window, slide), "word")
        .agg(F.count("*").alias("occurrences"))
        .select(*window_bounds(), "word", "occurrences")
    )
    return start_snapshots(
        counts, "windowed-word-counts", target, ["window_start", "word"]
    )


def stream_running_counts(
    lines: DataFrame, initial_counts: DataFrame | Mapping[str, int], target: SinkConfig
) -> RunningJob:
    """Maintain running word counts seeded from ``initial_counts``.

    ``initial_counts`` is a mapping or a DataFrame with ``word`` and ``running_count`` columns.
    The first run saves it under the checkpoint directory and reads it as a second streaming
    source, so the counts are added to state exactly once.
    """
    spark = lines.sparkSession
    words = lines.select(explode_words(), F.lit(1).cast("long").alias("running_count"))
    if isinstance(initial_counts, Mapping):
        counts_map = F.create_map(
            *[F.lit(item) for pair in initial_counts.items() for item in pair]
        )
        initial_counts = spark.range(1).select(
            F.explode(counts_map).alias(*words.columns)
        )
    seed_log = CommitLog(spark, f"{target.checkpoint}/initial", words.schema)
    seed_log.append(
        initial_counts.select(*[F.col(f.name).cast(f.dataType) for f in words.schema]),
        "initial",
    )
    seed_stream = spark.readStream.schema(words.schema).parquet(
        f"{seed_log.path}/{seed_log.live()[0].name}"
    )
    totals = (
        words.union(seed_stream)
        .groupBy("word")
        .agg(F.sum("running_count").alias("running_count"))
    )
    return start_upserts(totals, ["word"], "running-word-counts", target)


def stream_sessions(
    lines: DataFrame,
    target: SinkConfig,
    gap: str = "10 seconds",
    lateness: str | None = None,
) -> RunningJob:
    """Group each word's occurrences into sessions that close after more than ``gap`` of inactivity.

    If ``lateness`` is set, each session is appended and evicted from state once it closes.
    Otherwise, a snapshot of all sessions, including open ones, is written after each batch.
    """
    words = apply_watermark(
        lines.select("arrived_at", explode_words()), "arrived_at", lateness
    )
    session_start = F.col("session_window.start")
    session_end = F.col("session_window.end")
    sessions = (
        words.groupBy("word", F.session_window("arrived_at", gap))
        .agg(F.count("*").alias("event_count"))
        .select(
            "word",
            session_start.alias("session_start"),
            session_end.alias("session_end"),
            (F.unix_seconds(session_end) - F.unix_seconds(session_start)).alias(
                "duration_seconds"
            ),
            "event_count",
        )
    )
    start_job = start_snapshots if lateness is None else start_appends
    return start_job(sessions, "word-sessions", target)


def stream_idle_sessions(
    lines: DataFrame, target: SinkConfig, idle: str = "10 seconds"
) -> RunningJob:
    """Append each word's count and first and last arrival times once its ``idle`` timeout expires.

    Sessions are windowed by processing time. A rate source acts as a heartbeat that advances the
    watermark when no lines arrive. All occurrences in a batch share one timestamp, so they are
    combined before the shuffle. In drain mode, the job processes the backlog, waits for the idle
    timeout, and runs once more to emit the remaining sessions.
    """
    spark = lines.sparkSession
    heartbeats = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    sessions = (
        lines.select("arrived_at", explode_words())
        .unionByName(heartbeats.select(), allowMissingColumns=True)
        .withColumn("clock", F.current_timestamp())
        .withWatermark("clock", "0 seconds")
        .groupBy("word", F.session_window("clock", idle))
        .agg(
            F.count("word").alias("event_count"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
        .filter(F.col("event_count") > 0)
        .drop("session_window")
    )
    target = replace(target, every=target.every or "1 second")
    if target.drain:
        backlog_query = start_appends(sessions, "idle-sessions", target).query
        backlog_query.awaitTermination()
        watermark_seconds = datetime.fromisoformat(
            backlog_query.lastProgress.eventTime["watermark"]
        ).timestamp()
        time.sleep(max(watermark_seconds + duration_ms(idle) / 1_000 - time.time(), 0))
    return start_appends(sessions, "idle-sessions", target)
