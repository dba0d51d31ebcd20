"""Price metrics per symbol and time window, in batch and on streams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.functions.times import HOUR_MS, period_start, window_bounds
from tickstream.operators.assets import with_assets
from tickstream.operators.ordered import merge_runs
from tickstream.settings import DEFAULT_RULE, WindowRule

# How many consecutive windows of a symbol one task puts in order.
WINDOWS_PER_BLOCK = 1_024


def window_metrics(trades: DataFrame, rule: WindowRule = DEFAULT_RULE) -> DataFrame:
    """Mean, lowest and highest price, count, range and anomaly flag per symbol and window.

    Trades are combined before the single shuffle, whose key includes the window, so a busy
    symbol spreads over all tasks.
    """
    prices = {
        "avg_price": F.avg("price"),
        "min_price": F.min("price"),
        "max_price": F.max("price"),
        "trade_count": F.count("*"),
    }
    windows = (
        trades.groupBy(F.window("event_time", rule.duration, rule.slide), "symbol")
        .agg(*[value.alias(name) for name, value in prices.items()])
        .select("symbol", *window_bounds(), *prices)
    )
    return with_anomaly_flag(windows, rule.threshold_pct)


def with_anomaly_flag(windows: DataFrame, threshold_pct: float) -> DataFrame:
    """Add the price range in percent of the mean, and whether it is above the threshold.

    A NaN or infinite price makes the range NaN, which is above every threshold.
    """
    relative_range = (
        (F.col("max_price") - F.col("min_price")) / F.col("avg_price") * 100.0
    )
    return windows.withColumn(
        "price_range_pct", F.when(F.col("avg_price") > 0, relative_range).otherwise(0.0)
    ).withColumn("anomaly", F.col("price_range_pct") > threshold_pct)


def merge_anomaly_episodes(
    metrics: DataFrame, rule: WindowRule = DEFAULT_RULE
) -> DataFrame:
    """Merge each symbol's directly consecutive anomalous windows into one row."""
    end_ms = F.unix_millis("window_end")
    pieces = metrics.filter("anomaly").select(
        "symbol",
        end_ms.alias("start"),
        (end_ms + rule.slide_ms + 1).alias("reach"),
        F.col("window_start").alias("episode_start"),
        F.col("window_end").alias("episode_end"),
        F.lit(1).alias("window_count"),
        F.col("price_range_pct").alias("peak_range_pct"),
    )
    totals = {
        "episode_start": F.min,
        "episode_end": F.max,
        "window_count": F.sum,
        "peak_range_pct": F.max,
    }
    runs = merge_runs(pieces, ["symbol"], totals, WINDOWS_PER_BLOCK * rule.slide_ms)
    return runs.select("symbol", *totals)


def compute_anomaly_rates_by_tier(metrics: DataFrame, details: DataFrame) -> DataFrame:
    """The share of anomalous windows per UTC hour of window end and risk tier."""
    per_symbol = metrics.groupBy(
        period_start("window_end", HOUR_MS).alias("hour_start"), "symbol"
    ).agg(F.count("*").alias("windows"), F.count_if("anomaly").alias("anomalies"))
    return (
        with_assets(per_symbol, details)
        .groupBy("hour_start", "risk_tier")
        .agg(
            F.count("*").alias("symbol_count"),
            F.sum("windows").alias("window_count"),
            F.sum("anomalies").alias("anomaly_count"),
        )
        .withColumn("anomaly_rate", F.col("anomaly_count") / F.col("window_count"))
    )


def count_flagged_by_threshold(
    metrics: DataFrame, thresholds_pct: Sequence[float]
) -> DataFrame:
    """For each candidate threshold, how many windows it would flag and of how many symbols."""
    candidates = F.lit(sorted({float(threshold) for threshold in thresholds_pct}))
    is_flagged = F.col("price_range_pct") > F.col("threshold_pct")
    return (
        metrics.withColumn("threshold_pct", F.explode(candidates))
        .groupBy("threshold_pct", "symbol")
        .agg(F.count("*").alias("windows"), F.count_if(is_flagged).alias("flagged"))
        .groupBy("threshold_pct")
        .agg(
            F.sum("flagged").alias("flagged_windows"),
            F.count_if(F.col("flagged") > 0).alias("flagged_symbols"),
            (F.sum("flagged") / F.sum("windows")).alias("flagged_share"),
        )
    )
