"""Queries on the raw feed, the asset list and trade log data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.functions.times import HOUR_MS, period_start
from tickstream.jobs.audit import quarantine_rejects
from tickstream.operators import assets, frames, log_health
from tickstream.plans.inputs import (
    write_asset_csv,
    build_hourly_frame_replay,
    build_job_settings,
    listings,
    load_valid_trades,
    create_trade_log_path,
    trade_log,
)
from tickstream.sources.assets import LISTING_COLUMNS, read_asset_csv, read_lines
from tickstream.sources.tables import read_table
from tickstream.sources.workspace import create_work_dir
from tickstream.streaming.replay import ReplayStream
from tickstream.streaming.trades import ingest_trace, start_ingest

_INGESTED = (
    "frame_id bigint, element_no int, record_key string, record_value string, "
    "event_ms bigint, price_text string, log_offset bigint, batch string, log_partition bigint"
)


def frame_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed frames into a new trade log and return the records written."""
    settings = build_job_settings(
        spark, data_dir, TRADE_LOG=create_trade_log_path(spark)
    )
    start_ingest(spark, settings, drain=True).query.awaitTermination()
    ingested_df = spark.read.schema(_INGESTED).parquet(settings.trade_log)
    return ingested_df.drop("log_offset", "batch", "log_partition")


def ordered_trade_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed with a restart halfway and return each record's partition and offset."""
    settings = build_job_settings(
        spark, data_dir, TRADE_LOG=create_trade_log_path(spark)
    )
    frames_df = read_table(spark, data_dir, "feed_frames")
    replay = ReplayStream.in_equal_parts(frames_df, F.unix_micros("arrived_at"), 2)
    while replay.release():
        start_ingest(
            spark, settings, drain=True, frames=replay.stream
        ).query.awaitTermination()
    ingested_df = spark.read.schema(_INGESTED).parquet(settings.trade_log)
    return log_health.with_key_position(
        ingested_df.select(
            "frame_id", "element_no", "record_key", "log_partition", "log_offset"
        )
    )


def stream_ingest_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed in hourly micro-batches and return the published and rejected counts."""
    trace_path = create_work_dir(spark, "trace").path
    settings = build_job_settings(
        spark, data_dir, TRADE_LOG=create_trade_log_path(spark), INGEST_TRACE=trace_path
    )
    build_hourly_frame_replay(spark, data_dir).play(
        lambda stream: start_ingest(spark, settings, frames=stream)
    )
    batch_stats_df = ingest_trace(spark, trace_path).read()
    hour_start = period_start("first_arrival", HOUR_MS).alias("hour_start")
    return batch_stats_df.select(hour_start, *batch_stats_df.columns[1:])


def frame_shape_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count frames, candidate messages and accepted messages per frame shape."""
    return frames.count_by_shape(read_table(spark, data_dir, "feed_frames"))


def feed_subscription_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the combined feed subscription for all symbols in the asset file."""
    return assets.subscription(
        assets.feed_symbols(read_lines(spark, write_asset_csv(spark, data_dir)))
    )


def asset_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the asset list from its CSV file."""
    return read_asset_csv(spark, write_asset_csv(spark, data_dir)).select(
        *LISTING_COLUMNS
    )


def parse_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid trades into typed columns, keeping their log partition and offset."""
    return load_valid_trades(spark, data_dir).select(
        "log_partition", "log_offset", "symbol", "event_time", "price", "qty"
    )


def trade_reject_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected records and count all records by hour and validation result."""
    quarantine_path = create_work_dir(spark, "quarantine").child("records")
    return quarantine_rejects(trade_log(spark, data_dir), quarantine_path)


def symbol_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each symbol as unlisted, listed more than once, never traded or covered."""
    return assets.coverage(
        load_valid_trades(spark, data_dir), listings(spark, data_dir)
    )


def log_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges in the trade log."""
    return log_health.find_offset_gaps(read_table(spark, data_dir, "trade_log"))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly quantiles of trade arrival delay to help choose the watermark delay."""
    return log_health.estimate_delay_quantiles(load_valid_trades(spark, data_dir))


def resent_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbols whose trade counts are inflated by duplicate messages."""
    return log_health.count_duplicate_trades(load_valid_trades(spark, data_dir))


def skewed_key_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure trade log volume per record key to identify skew."""
    return log_health.compute_key_distribution(read_table(spark, data_dir, "trade_log"))
