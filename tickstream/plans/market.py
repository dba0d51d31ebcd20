"""Market analytics queries on the trade log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.functions.numbers import is_finite
from tickstream.operators import market, series
from tickstream.operators.assets import with_assets
from tickstream.plans.inputs import (
    load_asset_details,
    load_valid_trades,
    load_finite_trades,
    load_stored_points,
)


def price_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-minute OHLC candles per symbol, with volume and VWAP."""
    return market.candles(load_finite_trades(spark, data_dir))


def trade_burst_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each symbol's trades, splitting on gaps longer than ten seconds."""
    return market.bursts(load_valid_trades(spark, data_dir))


def trades_against_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each trade with the latest complete moving average to detect off-market prices."""
    return market.join_moving_average(load_finite_trades(spark, data_dir))


def demeaned_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtract the symbol's mean price from each trade price."""
    return market.demean_prices(load_finite_trades(spark, data_dir))


def ordered_series_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge stored prices and trade counts into one numbered time series per symbol."""
    points = load_stored_points(spark, data_dir).filter(is_finite(F.col("avg_price")))
    return market.merge_series(
        series.deduplicate_points(points), load_valid_trades(spark, data_dir)
    )


def approx_active_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct symbols traded per minute, per hour and overall."""
    return market.active_symbol_estimates(load_valid_trades(spark, data_dir))


def symbol_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's realised volatility, maximum drawdown and listed risk tier."""
    profiles = market.risk_profiles(load_valid_trades(spark, data_dir))
    enriched_profiles = with_assets(profiles, load_asset_details(spark, data_dir))
    return enriched_profiles.select("symbol", "risk_tier", *profiles.columns[1:])
