"""Dashboard panels and other reports on the stored metric table.

Queries that compute an age take the current time as ``now``. It defaults to a fixed timestamp
a few seconds from the end of the recorded history, so results are reproducible.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickstream.jobs.dashboard import Dashboard
from tickstream.operators import history, series, serving
from tickstream.plans.inputs import stored, load_stored_points
from tickstream.settings import Settings

JUST_AFTER_LAST_WINDOW = datetime.fromisoformat("2025-03-10 22:00:07.600+00:00")
JUST_BEFORE_LAST_WINDOWS = datetime.fromisoformat("2025-03-10 21:59:49.600+00:00")

WATCH_LIST = ("VELKOQZD", "DRUMIQZD", "OSKALQZD", "TIRVUQZD", "MAZEBQZD")


def dashboard_refresh_job(
    spark: SparkSession,
    data_dir: str,
    limit: int = Settings.row_limit,
    horizon_seconds: int = Settings.horizon_seconds,
    now: datetime = JUST_AFTER_LAST_WINDOW,
) -> DataFrame:
    """Refresh the dashboard once and return its loaded rows with price changes and KPIs."""
    annotated_df = Dashboard(
        stored(spark, data_dir), limit, horizon_seconds, now
    ).annotated_rows()
    return annotated_df.drop("trade_count", "anomaly", "risk_tier")


def dashboard_row_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's loaded rows with display labels as column names."""
    return Dashboard(stored(spark, data_dir)).table()


def serving_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plottable stored rows with typed columns."""
    display_df = serving.with_default_symbol(
        serving.to_display_rows(stored(spark, data_dir))
    )
    return display_df.filter(serving.is_plottable()).select(
        "row_key", "symbol", "window_end_ms", "event_time", "avg_price"
    )


def latest_rows_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of the metric table in descending row key order."""
    page_df = serving.get_page_by_key(stored(spark, data_dir), Settings.row_limit)
    return serving.to_display_rows(page_df).select("place", *serving.DISPLAY_LABELS)


def latest_rows_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored windows across all symbols."""
    page_df = serving.to_display_rows(
        serving.get_page_by_time(stored(spark, data_dir), Settings.row_limit)
    )
    return page_df.select("place", "row_key", "symbol", "event_time", "avg_price")


def store_kpis(
    spark: SparkSession, data_dir: str, now: datetime = JUST_AFTER_LAST_WINDOW
) -> DataFrame:
    """Compute size, symbol count, latest event, age and freshness for the whole metric table."""
    return serving.key_figures(serving.to_display_rows(stored(spark, data_dir)), now)


def symbol_freshness(
    spark: SparkSession, data_dir: str, now: datetime = JUST_BEFORE_LAST_WINDOWS
) -> DataFrame:
    """Return each symbol's latest price with its age and freshness."""
    return serving.compute_freshness_by_symbol(load_stored_points(spark, data_dir), now)


def symbol_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five symbols with the most stored windows and their shares of all rows."""
    return serving.symbol_shares(stored(spark, data_dir))


def price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one price per symbol and event time for the last two minutes of stored data."""
    return series.deduplicate_points(_recent_points(spark, data_dir)).drop("row_key")


def price_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute changes from each symbol's first price in the last two minutes of stored data."""
    changes_df = series.compute_price_changes(_recent_points(spark, data_dir))
    return changes_df.dropna(subset=["price_change"]).drop("row_key")


def price_wide(
    spark: SparkSession, data_dir: str, watch_list: Sequence[str] | None = WATCH_LIST
) -> DataFrame:
    """Pivot recent prices to one column per symbol in ``watch_list`` (all if None)."""
    return series.pivot_by_symbol(price_trend(spark, data_dir), "avg_price", watch_list)


def price_delta_wide(
    spark: SparkSession, data_dir: str, watch_list: Sequence[str] | None = WATCH_LIST
) -> DataFrame:
    """Pivot recent price changes to one column per symbol in ``watch_list`` (all if None)."""
    changes_df = series.compute_price_changes(_recent_points(spark, data_dir))
    return series.pivot_by_symbol(changes_df, "price_change", watch_list)


def store_prices_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot stored windows to one row each for the average, minimum and maximum price."""
    return history.unpivot_prices(stored(spark, data_dir))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five symbols with the largest price moves in each stored hour."""
    return history.rank_hourly_movers(load_stored_points(spark, data_dir))


def daily_symbol_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily means of price range and trade count per symbol."""
    return history.compute_daily_means(stored(spark, data_dir))


def approx_range_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price range quantiles per symbol, as a basis for the anomaly threshold."""
    return history.estimate_range_quantiles(stored(spark, data_dir))


def _recent_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.filter_within_horizon(
        load_stored_points(spark, data_dir), Settings.horizon_seconds
    )
