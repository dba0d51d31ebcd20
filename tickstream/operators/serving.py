"""Serving queries on the metric table: typed rows, pagination, KPIs and symbol shares."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.functions.numbers import cell_integer, cell_number
from tickstream.functions.times import from_epoch_ms
from tickstream.operators.cells import CELL_TYPES
from tickstream.operators.ordered import filter_top_n_values, get_top_n

UNKNOWN_SYMBOL = "UNKNOWN"

# Column headings of the dashboard's row table.
DISPLAY_LABELS = {
    "row_key": "Row Key",
    "symbol": "Symbol",
    "window_end_ms": "Window End (ms)",
    "event_time": "Event Time (UTC)",
    "avg_price": "Avg Price",
    "min_price": "Min Price",
    "max_price": "Max Price",
    "trade_count": "Trade Count",
    "price_range_pct": "Price Range (%)",
    "anomaly": "Anomaly",
    "asset_name": "Asset Name",
    "risk_tier": "Risk Tier",
}

_MAX_FRESHNESS = 100
_MIN_BAR_PCT = 6


def to_display_rows(stored_df: DataFrame) -> DataFrame:
    """Parse ``window_end_ms`` and ``avg_price`` and add ``event_time``, keeping all rows.

    Unparseable cells become null, and missing columns are added as null.
    """
    missing_cols = {
        name: F.lit(None).cast("string")
        for name in CELL_TYPES
        if name not in stored_df.columns
    }
    return stored_df.withColumns(missing_cols).withColumns(
        {
            "window_end_ms": cell_integer("window_end_ms"),
            "event_time": from_epoch_ms(cell_integer("window_end_ms")),
            "avg_price": cell_number("avg_price"),
        }
    )


def with_default_symbol(df: DataFrame) -> DataFrame:
    """Set ``symbol`` to ``UNKNOWN`` if it is null in every row."""
    has_any_symbol = df.filter(F.col("symbol").isNotNull()).exists()
    return df.withColumn(
        "symbol", F.when(has_any_symbol, F.col("symbol")).otherwise(UNKNOWN_SYMBOL)
    )


def is_plottable() -> Column:
    """Return a predicate for display rows that have the time and price needed for charting."""
    return F.col("window_end_ms").isNotNull() & F.col("avg_price").isNotNull()


def filter_symbol_points(df: DataFrame) -> DataFrame:
    """Select chart points from the display rows that have a symbol, a time and a price."""
    return df.filter(F.col("symbol").isNotNull() & is_plottable()).select(
        "row_key", "symbol", "event_time", "avg_price"
    )


def get_page_by_key(df: DataFrame, limit: int, below: str | None = None) -> DataFrame:
    """Return a page in descending key order; pass its last key as ``below`` for the next page.

    Keys are prefixed with the symbol, so one symbol may fill the page.
    """
    if below is not None:
        df = df.filter(F.col("row_key") < below)
    return get_top_n(
        filter_top_n_values(df, "row_key", limit), [F.desc("row_key")], limit
    )


def get_page_by_time(stored_df: DataFrame, limit: int) -> DataFrame:
    """Return the stored rows with the latest window end times across all symbols."""
    end_ms = cell_integer("window_end_ms")
    return get_top_n(
        stored_df.filter(end_ms.isNotNull()), [end_ms.desc(), F.desc("row_key")], limit
    )


def apply_display_labels(df: DataFrame) -> DataFrame:
    """Select the display columns and rename them to their labels."""
    return df.select(
        *[F.col(name).alias(label) for name, label in DISPLAY_LABELS.items()]
    )


def key_figures(df: DataFrame, now: datetime) -> DataFrame:
    """Return one KPI row: row, symbol and point counts, latest event time, age and freshness."""
    per_symbol_df = df.groupBy("symbol").agg(
        F.count("*").alias("rows"),
        F.count_if(is_plottable()).alias("points"),
        F.max(F.when(is_plottable(), F.col("event_time"))).alias("latest"),
    )
    totals_df = per_symbol_df.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows_loaded"),
        F.count("symbol").alias("tracked_symbols"),
        F.coalesce(F.sum("points"), F.lit(0)).alias("chart_points"),
        F.coalesce(F.max("latest"), F.lit(now)).alias("latest_event"),
    )
    return _with_freshness(totals_df, now)


def compute_freshness_by_symbol(points_df: DataFrame, now: datetime) -> DataFrame:
    """Return each symbol's latest point with its age and freshness."""
    latest_df = points_df.groupBy("symbol").agg(
        F.max("event_time").alias("latest_event"),
        F.max_by("avg_price", F.struct("event_time", "row_key")).alias("latest_price"),
    )
    return _with_freshness(latest_df, now)


def symbol_shares(df: DataFrame, count: int = 5) -> DataFrame:
    """Return the most frequent symbols with their integer percentage of all rows and bar length."""
    counts_df = (
        df.filter(F.col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(F.count("*").alias("row_count"))
    )
    share_pct = F.col("row_count") / df.agg(F.count("*")).scalar() * 100
    return (
        get_top_n(counts_df, [F.desc("row_count"), F.asc("symbol")], count)
        .withColumn("share_pct", share_pct.cast("int"))
        .withColumn("bar_pct", F.greatest("share_pct", F.lit(_MIN_BAR_PCT)))
    )


def _with_freshness(df: DataFrame, now: datetime) -> DataFrame:
    """Add age and a freshness score that drops by 1 per full second (null for future windows)."""
    age_seconds = (
        (F.unix_micros(F.lit(now)) - F.unix_micros("latest_event")) / 1e6
    ).cast("bigint")
    freshness = F.greatest(_MAX_FRESHNESS - age_seconds, F.lit(0)).cast("int")
    return df.withColumns(
        {
            "age_seconds": F.greatest(age_seconds, F.lit(0)),
            "freshness": F.when(age_seconds >= 0, freshness),
        }
    )
