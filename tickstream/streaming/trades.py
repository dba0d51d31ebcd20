"""Streaming trade jobs: ingest feed frames into the trade log, then derive metrics and alerts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickstream.functions.times import window_bounds
from tickstream.operators.assets import asset_details, with_assets
from tickstream.operators.cells import typed_rows
from tickstream.operators.frames import (
    filter_accepted_records,
    count_outcomes,
    explode_frames,
)
from tickstream.operators.metrics import window_metrics, with_anomaly_flag
from tickstream.operators.trades import TRADE_DEDUP_KEYS, parse_valid_trades
from tickstream.session import cached
from tickstream.settings import DEFAULT_LATENESS, DEFAULT_RULE, Settings, WindowRule
from tickstream.sources.assets import read_asset_csv
from tickstream.sources.filesystem import Folder
from tickstream.sources.lines import stream_lines
from tickstream.sources.tables import SCHEMAS, stream_parquet
from tickstream.sources.trade_log import open_trade_log
from tickstream.sources.workspace import materialize
from tickstream.store.commits import CommitLog
from tickstream.store.keyed import KeyedTable
from tickstream.store.metric_table import MetricTable
from tickstream.streaming.runner import (
    RunningJob,
    SinkConfig,
    apply_watermark,
    start_stateful_query,
    start_foreach_batch,
)

logger = logging.getLogger(__name__)

_TRACE_SCHEMA = (
    "first_arrival timestamp, frames long, unreadable_frames long, rejected_frames long, "
    "published_records long, rejected_candidates long"
)

# Start of the year 10000 in epoch milliseconds. Later timestamps were sent in the wrong unit.
_TIMESTAMP_UPPER_BOUND_MS = 253_402_300_800_000


def start_ingest(
    spark: SparkSession,
    settings: Settings,
    drain: bool = False,
    frames: DataFrame | None = None,
) -> RunningJob:
    """Publish trade messages from the landed ``frames`` to the trade log, keyed by symbol.

    Each batch logs its published and skipped counts and appends them to the ingest trace, if
    one is configured.
    """
    log = open_trade_log(settings)
    log.create(spark)
    trace_log = (
        ingest_trace(spark, settings.ingest_trace) if settings.ingest_trace else None
    )

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        if "origin" in batch_df.columns:
            frame_id = F.struct("origin", F.monotonically_increasing_id().alias("line"))
            batch_df = batch_df.withColumn("frame_id", frame_id).drop("origin")
        with cached(explode_frames(batch_df)) as exploded_df:
            counts = count_outcomes(exploded_df)
            batch_stats = counts.drop("first_arrival").first().asDict()
            records = filter_accepted_records(exploded_df).withColumnRenamed(
                "arrived_at", "logged_at"
            )
            log.append(records, batch_label)
            logger.info(
                "ingest: batch %s has %s", batch_label.rpartition("-")[2], batch_stats
            )
            if trace_log is not None:
                trace_log.append(counts, batch_label)

    frames = _read_landing_stream(spark, settings) if frames is None else frames
    target = SinkConfig(settings.trade_log, settings.checkpoint("ingest"), drain)
    query = start_foreach_batch(frames, "append", write_batch, "ingest", target)
    return RunningJob(query, lambda: log.read(spark))


def ingest_trace(spark: SparkSession, path: str) -> CommitLog:
    """Open the commit log that stores one row of ingestion counts per batch."""
    return CommitLog(spark, path, StructType.fromDDL(_TRACE_SCHEMA))


def _read_landing_stream(spark: SparkSession, settings: Settings) -> DataFrame:
    source = settings.frame_source
    if settings.frames_as_text:
        return stream_lines(spark, source, with_origin=True).withColumnRenamed(
            "line", "frame_text"
        )
    return stream_parquet(spark, source, SCHEMAS["feed_frames"], settings.batch_bytes)


def start_metrics(
    spark: SparkSession, settings: Settings, drain: bool = False
) -> RunningJob:
    """Start the job that updates the metric table from the trade log."""
    return stream_metrics(
        open_trade_log(settings).stream(spark),
        SinkConfig(settings.metric_table, settings.checkpoint("metrics"), drain),
        load_asset_details(spark, settings),
        settings.rule,
        settings.lateness,
    )


def start_ingest_and_metrics(
    spark: SparkSession,
    settings: Settings,
    drain: bool = False,
    frames: DataFrame | None = None,
) -> tuple[RunningJob, RunningJob]:
    """Start the ingest and metrics jobs. In drain mode, metrics start after ingestion finishes."""
    ingest_job = start_ingest(spark, settings, drain, frames)
    try:
        if drain:
            ingest_job.query.awaitTermination()
        return ingest_job, start_metrics(spark, settings, drain)
    except BaseException:
        ingest_job.query.stop()
        raise


def start_alerts(
    spark: SparkSession, settings: Settings, drain: bool = False
) -> RunningJob:
    """Append each anomalous window to the alert log once the watermark finalizes it."""
    if settings.lateness is None:
        raise ValueError(
            "alerts need a lateness limit; without one no window is ever final"
        )
    trades = _get_watermarked_trades(
        open_trade_log(settings).stream(spark), settings.lateness
    )
    metrics = window_metrics(trades, settings.rule)
    alerts = metrics.filter("anomaly").select(
        "symbol", "window_end", "trade_count", "price_range_pct"
    )
    details = load_asset_details(spark, settings)

    def enrich_with_assets(df: DataFrame) -> DataFrame:
        return df if details is None else with_assets(df, details)

    alert_log = CommitLog(spark, settings.alert_log, enrich_with_assets(alerts).schema)

    # Join per batch so skewed symbols can be salted if the details are too large to broadcast.
    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        alert_log.append(enrich_with_assets(batch_df), batch_label)

    target = SinkConfig(settings.alert_log, settings.checkpoint("alerts"), drain)
    return RunningJob(
        start_stateful_query(alerts, "append", write_batch, "alerts", target),
        alert_log.read,
    )


def load_asset_details(spark: SparkSession, settings: Settings) -> DataFrame | None:
    """Snapshot each symbol's name and tier from the asset CSV, or return None if disabled."""
    if settings.skip_assets:
        return None
    return materialize(asset_details(read_asset_csv(spark, settings.asset_csv)))


def stream_metrics(
    log: DataFrame,
    target: SinkConfig,
    details: DataFrame | None = None,
    rule: WindowRule = DEFAULT_RULE,
    lateness: str | None = DEFAULT_LATENESS,
) -> RunningJob:
    """Upsert the windows updated by each batch of ``log`` into the metric table at ``target``.

    Asset details are joined after aggregation. A window is evicted from state once it is
    ``lateness`` behind the latest trade, but its row remains in the table.
    """
    spark = log.sparkSession
    table = MetricTable(spark, Folder(spark, target.output).create().path)
    metrics = window_metrics(_get_watermarked_trades(log, lateness), rule)

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        table.upsert_metrics(
            batch_df if details is None else with_assets(batch_df, details), batch_label
        )

    query = start_stateful_query(metrics, "update", write_batch, "metrics", target)
    return RunningJob(query, lambda: typed_rows(table.read()))


def stream_distinct_metrics(
    log: DataFrame,
    target: SinkConfig,
    rule: WindowRule = DEFAULT_RULE,
    lateness: str | None = DEFAULT_LATENESS,
) -> RunningJob:
    """Maintain window metrics over deduplicated trades.

    The only state is the set of trades in each open window, so a late trade counts in the same
    windows as it does in ``stream_metrics``. Each batch merges the aggregates of its new trades
    into the table.
    """
    new_trades = _deduplicate_trades(_get_watermarked_trades(log, lateness), rule)

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        totals = batch_df.groupBy("window", "symbol").agg(
            F.sum("price").alias("price_total"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.count("*").alias("trade_count"),
        )
        return totals.select(*window_bounds(), *totals.columns[1:])

    keys = ["symbol", "window_start", "window_end"]
    merge_rules = {
        "price_total": F.sum,
        "min_price": F.min,
        "max_price": F.max,
        "trade_count": F.sum,
    }
    table = KeyedTable(
        log.sparkSession,
        target.output,
        aggregate_batch(new_trades).schema,
        keys,
        merge_rules,
    )

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        table.upsert(aggregate_batch(batch_df), batch_label)

    def read_metrics() -> DataFrame:
        avg_price = (F.col("price_total") / F.col("trade_count")).alias("avg_price")
        metrics = table.read().select(
            *keys, avg_price, "min_price", "max_price", "trade_count"
        )
        return with_anomaly_flag(metrics, rule.threshold_pct)

    query = start_stateful_query(
        new_trades, "update", write_batch, "distinct-metrics", target
    )
    return RunningJob(query, read_metrics)


def _get_watermarked_trades(log: DataFrame, lateness: str | None) -> DataFrame:
    """Parse valid trades and apply a watermark if ``lateness`` is set.

    A single out-of-range timestamp would advance the watermark and permanently close every
    window, so such trades are filtered out and left for a backfill.
    """
    trades = parse_valid_trades(log)
    if lateness is not None:
        trades = trades.filter(F.unix_millis("event_time") < _TIMESTAMP_UPPER_BOUND_MS)
    return apply_watermark(trades, "event_time", lateness)


def _deduplicate_trades(trades: DataFrame, rule: WindowRule) -> DataFrame:
    """Emit each trade once per ``window``, in the batch where it first appears (update mode).

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so a heavily
    repeated message does not overload one task. In a streaming query, ``current_timestamp``
    identifies the batch.
    """
    flagged_trades = (
        trades.withColumn("batch_time", F.current_timestamp())
        .groupBy(F.window("event_time", rule.duration, rule.slide), *TRADE_DEDUP_KEYS)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    )
    return flagged_trades.filter("is_new").select("window", *TRADE_DEDUP_KEYS)
