"""Shared query inputs loaded from the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.functions.times import HOUR_MS, floor_to
from tickstream.operators import serving
from tickstream.operators.assets import asset_details
from tickstream.operators.trades import parse_finite_trades, parse_valid_trades
from tickstream.settings import Settings
from tickstream.sources.assets import parse_asset_lines, write_lines
from tickstream.sources.tables import read_table, table_path
from tickstream.sources.workspace import materialize, create_work_dir
from tickstream.streaming.replay import ReplayStream


def trade_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trade_log")


def load_valid_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_valid_trades(trade_log(spark, data_dir))


def load_finite_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid trades that have a finite price."""
    return parse_finite_trades(trade_log(spark, data_dir))


def build_hourly_frame_replay(spark: SparkSession, data_dir: str) -> ReplayStream:
    """Build a feed replay with one batch per arrival hour, keyed by hour start in epoch ms."""
    frames = read_table(spark, data_dir, "feed_frames")
    return ReplayStream(frames, floor_to(F.unix_millis("arrived_at"), HOUR_MS))


def create_trade_log_path(spark: SparkSession) -> str:
    """Return the path for a new trade log."""
    return create_work_dir(spark, "trade-log").path


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_asset_lines(read_table(spark, data_dir, "asset_lines"))


def load_asset_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load asset name and risk tier per symbol, materialized for accurate join size estimates."""
    return materialize(asset_details(listings(spark, data_dir)))


def stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the metric table written by previous runs."""
    return read_table(spark, data_dir, "metric_store")


def load_stored_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored metric rows with a non-null symbol, event time and price."""
    return serving.filter_symbol_points(
        serving.to_display_rows(stored(spark, data_dir))
    )


def write_asset_csv(spark: SparkSession, data_dir: str) -> str:
    """Write the ``asset_lines`` table to a CSV file and return its path."""
    lines = read_table(spark, data_dir, "asset_lines")
    return write_lines(lines, create_work_dir(spark, "assets").child("assets.csv"))


def build_job_settings(
    spark: SparkSession, data_dir: str, **overrides: str
) -> Settings:
    """Build settings for jobs that read from ``data_dir`` and write to a new work directory."""
    work_dir = create_work_dir(spark, "job")
    default_paths = {
        "FRAME_SOURCE": table_path(data_dir, "feed_frames"),
        "TRADE_LOG": table_path(data_dir, "trade_log"),
        "METRIC_TABLE": work_dir.child("metrics"),
        "ALERT_LOG": work_dir.child("alerts"),
        "CHECKPOINT_DIR": work_dir.child("checkpoints"),
    }
    return Settings.from_env({**default_paths, **overrides})
