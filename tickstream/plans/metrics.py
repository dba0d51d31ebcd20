"""Batch queries and streaming jobs that compute windowed metrics from the trade log."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickstream.functions.times import HOUR_MS, floor_to
from tickstream.jobs.dashboard import Dashboard
from tickstream.operators import metrics
from tickstream.operators.assets import ASSET_CELLS, with_assets
from tickstream.plans.inputs import (
    write_asset_csv,
    load_asset_details,
    build_hourly_frame_replay,
    build_job_settings,
    listings,
    load_valid_trades,
    create_trade_log_path,
)
from tickstream.settings import DEFAULT_RULE, Settings, WindowRule
from tickstream.sources.tables import read_table, stream_table
from tickstream.sources.workspace import create_work_dir
from tickstream.store.commits import CommitLog
from tickstream.store.metric_table import MetricTable
from tickstream.streaming import trades as jobs
from tickstream.streaming.replay import ReplayStream, redelivering
from tickstream.streaming.runner import SinkConfig

_MEASURES = (
    "avg_price",
    "min_price",
    "max_price",
    "trade_count",
    "price_range_pct",
    "anomaly",
)
_KEYED_MEASURES = ("row_key", "symbol", "window_end_ms", *_MEASURES)

_REFRESHED_ROW = (
    "refreshed_at timestamp, row_key string, avg_price double, trade_count long, anomaly boolean, "
    "risk_tier string, price_change double, tracked_symbols long, age_seconds long, "
    "stored_rows long"
)


def sliding_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average price, range and anomaly flag per symbol in 30s windows with a 10s slide."""
    return metrics.window_metrics(load_valid_trades(spark, data_dir))


def tumbling_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price metrics in tumbling windows so that counts are additive."""
    rule = WindowRule(slide=DEFAULT_RULE.duration)
    return metrics.window_metrics(load_valid_trades(spark, data_dir), rule)


def enriched_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich sliding metrics with asset name and risk tier, with one row per matching listing."""
    return with_assets(sliding_metrics(spark, data_dir), listings(spark, data_dir))


def anomaly_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the windows whose price range exceeds the threshold, with asset details."""
    anomalies_df = sliding_metrics(spark, data_dir).filter("anomaly")
    projected_df = anomalies_df.select(
        "symbol", "window_end", "avg_price", "trade_count", "price_range_pct"
    )
    return with_assets(projected_df, load_asset_details(spark, data_dir))


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive anomalous windows so that each price swing is reported once."""
    return metrics.merge_anomaly_episodes(sliding_metrics(spark, data_dir))


def risk_tier_anomaly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly rate of anomalous windows per risk tier."""
    return metrics.compute_anomaly_rates_by_tier(
        sliding_metrics(spark, data_dir), load_asset_details(spark, data_dir)
    )


def anomaly_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    thresholds_pct: Sequence[float] = (0.1, 0.2, 0.3, 0.5, 1, 2),
) -> DataFrame:
    """Count the windows and symbols that each candidate anomaly threshold would flag."""
    return metrics.count_flagged_by_threshold(
        sliding_metrics(spark, data_dir), thresholds_pct
    )


def trade_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the metrics job over the whole trade log and return the metric table."""
    settings = build_job_settings(
        spark, data_dir, METADATA_CSV=write_asset_csv(spark, data_dir)
    )
    metrics_df = jobs.start_metrics(spark, settings, drain=True).result()
    return metrics_df.select(*_KEYED_MEASURES, *ASSET_CELLS)


def trade_metrics_configured_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the metrics job with longer windows, a higher threshold and no asset metadata join."""
    settings = build_job_settings(
        spark,
        data_dir,
        SKIP_METADATA_JOIN="true",
        WINDOW_DURATION="1 minute",
        WINDOW_SLIDE="20 seconds",
        ANOMALY_THRESHOLD_PCT="0.5",
        WATERMARK_DELAY="",
    )
    return (
        jobs.start_metrics(spark, settings, drain=True)
        .result()
        .select(*_KEYED_MEASURES)
    )


def frames_to_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion and metrics end to end, from feed frames via a new log to the metric table."""
    _, metrics_job = jobs.start_ingest_and_metrics(
        spark, _build_feed_settings(spark, data_dir), True
    )
    return metrics_job.result().select(*_KEYED_MEASURES, *ASSET_CELLS)


def feed_to_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming ingestion and metrics, and return a dashboard snapshot per replayed hour."""
    settings = _build_feed_settings(spark, data_dir)
    metric_table = MetricTable(spark, settings.metric_table)
    work_dir = create_work_dir(spark, "dashboard")
    snapshot_log = CommitLog(
        spark, work_dir.child("pages"), StructType.fromDDL(_REFRESHED_ROW)
    )

    def refresh_dashboard(hour_ms: int) -> None:
        now = datetime.fromtimestamp((hour_ms + HOUR_MS) / 1_000, timezone.utc)
        dashboard = Dashboard(metric_table.last_rows(settings.row_limit), now=now)
        dashboard.publish(work_dir.child(f"panels-{hour_ms}"))
        metadata_cols = {
            "refreshed_at": F.lit(now),
            "stored_rows": metric_table.read().agg(F.count("*")).scalar(),
        }
        snapshot_df = dashboard.annotated_rows().withColumns(metadata_cols)
        snapshot_log.append(
            snapshot_df.select(*snapshot_log.schema.names), str(hour_ms)
        )

    build_hourly_frame_replay(spark, data_dir).play_stages(
        lambda stream: jobs.start_ingest_and_metrics(spark, settings, frames=stream),
        refresh_dashboard,
    )
    return snapshot_log.read()


def trade_metrics_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery: stop halfway, resume with a duplicate write, then restart again.

    The resulting table must match that of an uninterrupted run.
    """
    log_df = read_table(spark, data_dir, "trade_log").select(
        "logged_at", "record_value"
    )
    replay = ReplayStream.in_equal_parts(log_df, F.unix_millis("logged_at"), 2)
    sink_config = SinkConfig.fresh(spark, "metrics")
    assets_df = load_asset_details(spark, data_dir)
    for run_config in (
        sink_config,
        replace(sink_config, around_write=redelivering),
        sink_config,
    ):
        replay.release()
        metrics_df = jobs.stream_metrics(
            replay.stream, run_config, assets_df, lateness=None
        ).result()
    return metrics_df.select(*_KEYED_MEASURES, *ASSET_CELLS)


def trade_metrics_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log in hourly micro-batches and compute metrics with a watermark for late data."""
    log_df = read_table(spark, data_dir, "trade_log").select(
        "logged_at", "record_value"
    )
    replay = ReplayStream(log_df, floor_to(F.unix_millis("logged_at"), HOUR_MS))
    sink_config = SinkConfig.fresh(spark, "metrics", drain=False)
    metrics_df = replay.play(lambda stream: jobs.stream_metrics(stream, sink_config))
    end_ms = F.col("window_end_ms")
    return metrics_df.select(
        "symbol",
        F.timestamp_millis(end_ms - DEFAULT_RULE.duration_ms).alias("window_start"),
        F.timestamp_millis(end_ms).alias("window_end"),
        *_MEASURES,
    )


def stream_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the alert job over the whole trade log and return the alert log."""
    settings = build_job_settings(
        spark, data_dir, METADATA_CSV=write_asset_csv(spark, data_dir)
    )
    return jobs.start_alerts(spark, settings, drain=True).result()


def stream_deduplicated_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sliding-window metrics over the deduplicated trade stream."""
    log_stream = stream_table(spark, data_dir, "trade_log")
    return jobs.stream_distinct_metrics(
        log_stream, SinkConfig.fresh(spark, "distinct-metrics")
    ).result()


def _build_feed_settings(spark: SparkSession, data_dir: str) -> Settings:
    asset_csv_path = write_asset_csv(spark, data_dir)
    return build_job_settings(
        spark,
        data_dir,
        TRADE_LOG=create_trade_log_path(spark),
        METADATA_CSV=asset_csv_path,
    )
