"""Jobs that update, export or audit the metric table."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.functions.numbers import cell_flag, cell_integer, cell_number
from tickstream.jobs import maintenance
from tickstream.operators import store_health
from tickstream.operators.assets import ASSET_CELLS, with_assets
from tickstream.operators.cells import stored_rows
from tickstream.operators.metrics import window_metrics
from tickstream.plans.inputs import (
    load_asset_details,
    load_valid_trades,
    stored,
    trade_log,
)
from tickstream.sources.tables import read_table
from tickstream.sources.workspace import create_work_dir
from tickstream.streaming.puts import stream_puts
from tickstream.streaming.replay import ReplayStream, redelivering
from tickstream.streaming.runner import SinkConfig


def store_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all trade log windows into a copy of the metric table and return every row."""
    merged_df = maintenance.backfill(
        stored(spark, data_dir),
        trade_log(spark, data_dir),
        load_asset_details(spark, data_dir),
        create_work_dir(spark, "backfill").path,
    )
    is_nan = F.trim("avg_price") == "NaN"
    return merged_df.select(
        "row_key",
        "outcome",
        F.when(is_nan, float("nan"))
        .otherwise(cell_number("avg_price"))
        .alias("avg_price"),
        cell_integer("trade_count").alias("trade_count"),
        cell_flag("anomaly").alias("anomaly"),
        *ASSET_CELLS,
    )


def store_reenrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the asset details in a copy of the metric table and flag the changed rows."""
    updated_df = maintenance.reenrich(
        stored(spark, data_dir),
        load_asset_details(spark, data_dir),
        create_work_dir(spark, "reenrich").path,
    )
    return updated_df.select("row_key", "symbol", *ASSET_CELLS, "changed")


def store_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the pending puts into a copy of the metric table and return that copy.

    The puts arrive in three micro-batches with a restart after each. The second is applied twice.
    """
    replay = ReplayStream.in_equal_parts(
        read_table(spark, data_dir, "metric_puts"), F.col("put_id"), 3
    )
    sink_config = SinkConfig.fresh(spark, "puts")
    for run_config in (
        sink_config,
        replace(sink_config, around_write=redelivering),
        sink_config,
    ):
        replay.release()
        result_df = stream_puts(
            replay.stream, stored(spark, data_dir), run_config
        ).result()
    return result_df


def store_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the write log to the latest version of each cell and return the resulting table."""
    puts_df = read_table(spark, data_dir, "metric_puts")
    return maintenance.compact_puts(puts_df, create_work_dir(spark, "cells").path)


def metric_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export enriched metrics as sparse string cells and return them with prices cast to double."""
    metrics_df = with_assets(
        window_metrics(load_valid_trades(spark, data_dir)),
        load_asset_details(spark, data_dir),
    )
    exported_df = maintenance.export_cells(
        stored_rows(metrics_df), create_work_dir(spark, "export").path
    )
    is_price = F.col("cell_name").contains("price")
    return exported_df.select("row_key", F.inline("cells")).select(
        "row_key",
        "cell_name",
        F.when(~is_price, F.col("cell_text")).alias("cell_text"),
        F.when(is_price, F.col("cell_text").cast("double")).alias("cell_number"),
    )


def store_cell_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, empty, unparseable and valid cells in each column of the metric table."""
    return store_health.count_cell_states(stored(spark, data_dir))


def store_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trade log windows that are missing or miscounted in the metric table, per hour."""
    expected_df = window_metrics(load_valid_trades(spark, data_dir))
    return store_health.compute_drift(stored(spark, data_dir), expected_df)
