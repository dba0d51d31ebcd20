"""Reports over the full history of the metrics table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.functions.numbers import (
    parse_finite_cell,
    cell_integer,
    cell_number,
    is_finite,
)
from tickstream.functions.quantiles import quantile_columns
from tickstream.functions.times import HOUR_MS, from_epoch_ms, period_start, utc_date
from tickstream.operators.ordered import get_top_n_per_group
from tickstream.settings import DEFAULT_RULE

PRICE_MEASURES = ("avg_price", "min_price", "max_price")


def unpivot_prices(stored_metrics: DataFrame) -> DataFrame:
    """Unpivot to one row per stored window and parseable price cell, labelled by ``measure``."""
    parsed = _filter_valid_window_end(stored_metrics).select(
        "row_key",
        "symbol",
        from_epoch_ms(cell_integer("window_end_ms")).alias("event_time"),
        *[cell_number(name).alias(name) for name in PRICE_MEASURES],
    )
    return (
        parsed.unpivot(
            ["row_key", "symbol", "event_time"],
            list(PRICE_MEASURES),
            "measure",
            "price",
        )
        .filter(F.col("price").isNotNull())
        .select("row_key", "measure", "symbol", "event_time", "price")
    )


def rank_hourly_movers(prices: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top symbols per UTC hour by absolute percent change from first to last price."""
    sort_key = F.struct("event_time", "row_key")
    change_pct = (
        (F.col("last_price") - F.col("first_price")) / F.col("first_price") * 100
    )
    hourly_changes = (
        prices.filter(is_finite(F.col("avg_price")) & (F.col("avg_price") > 0))
        .groupBy(period_start("event_time", HOUR_MS).alias("hour_start"), "symbol")
        .agg(
            F.min_by("avg_price", sort_key).alias("first_price"),
            F.max_by("avg_price", sort_key).alias("last_price"),
            F.count("*").alias("points"),
        )
        .filter(F.col("points") > 1)
        .withColumn("change_pct", change_pct)
    )
    order_by = [F.abs("change_pct").desc(), F.asc("symbol")]
    return get_top_n_per_group(hourly_changes, ["hour_start"], order_by, top_n).select(
        "hour_start", "place", "symbol", "first_price", "last_price", "change_pct"
    )


def compute_daily_means(stored_metrics: DataFrame) -> DataFrame:
    """Average the price range and trade count per symbol and UTC day, ignoring invalid cells."""
    day = utc_date(from_epoch_ms(cell_integer("window_end_ms")))
    return (
        _filter_valid_window_end(stored_metrics)
        .filter(F.col("symbol").isNotNull())
        .groupBy("symbol", day.alias("window_date"))
        .agg(
            F.count("*").alias("window_count"),
            F.avg(parse_finite_cell("price_range_pct")).alias("avg_range_pct"),
            F.avg(cell_integer("trade_count")).alias("avg_trade_count"),
        )
    )


def estimate_range_quantiles(
    stored_metrics: DataFrame, threshold_pct: float = DEFAULT_RULE.threshold_pct
) -> DataFrame:
    """Estimate quantiles of finite price ranges per symbol and count those above the threshold."""
    ranges = stored_metrics.select(
        "symbol", parse_finite_cell("price_range_pct").alias("range_pct")
    ).dropna()
    return ranges.groupBy("symbol").agg(
        F.count("*").alias("window_count"),
        F.count_if(F.col("range_pct") > threshold_pct).alias("above_threshold"),
        *quantile_columns(F.col("range_pct"), "pct", rank_error=0.001),
    )


def _filter_valid_window_end(stored_metrics: DataFrame) -> DataFrame:
    return stored_metrics.filter(cell_integer("window_end_ms").isNotNull())
