"""Asset list operations: enrichment, feed subscription and reconciliation with trades."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.operators.joins import lookup_join
from tickstream.sources.assets import drop_header

ASSET_CELLS = ("asset_name", "risk_tier")


def asset_details(listings: DataFrame) -> DataFrame:
    """Return one row per listed symbol with its last non-empty name and last non-empty tier."""

    def last_non_empty(col_name: str) -> Column:
        return F.max_by(
            col_name, F.when(F.col(col_name) != "", F.col("line_no"))
        ).alias(col_name)

    valid_df = listings.filter(F.col("symbol").isNotNull())
    return valid_df.groupBy("symbol").agg(*map(last_non_empty, ASSET_CELLS))


def with_assets(df: DataFrame, assets: DataFrame) -> DataFrame:
    """Left join asset name and risk tier on ``symbol``: one row per match, nulls if unmatched."""
    return lookup_join(df, assets.select("symbol", *ASSET_CELLS), ["symbol"], "left")


def feed_symbols(lines: DataFrame) -> DataFrame:
    """Return the asset file's distinct symbols, each with the ``line_no`` of its first occurrence.

    A symbol is the trimmed text before a line's first comma; CSV quoting is not interpreted.
    """
    first_field = F.substring_index("line", ",", 1)
    symbol = F.regexp_replace(first_field, r"\A[\x00-\x20]+|[\x00-\x20]+\z", "")
    return (
        drop_header(lines)
        .select(symbol.alias("symbol"), "line_no")
        .filter(F.col("symbol") != "")
        .groupBy("symbol")
        .agg(F.min("line_no").alias("line_no"))
    )


def subscription(symbols: DataFrame) -> DataFrame:
    """Return one row with ``symbol_count`` and ``streams``, the stream names joined in file order."""
    if symbols.isEmpty():
        raise ValueError("the asset list holds no symbol to subscribe to")
    streams = symbols.withColumn("stream", F.concat(F.lower("symbol"), F.lit("@trade")))
    sorted_streams = F.sort_array(F.collect_list(F.struct("line_no", "stream")))
    return streams.agg(
        F.count("*").alias("symbol_count"),
        F.array_join(sorted_streams["stream"], "/").alias("streams"),
    )


def coverage(trades: DataFrame, listings: DataFrame) -> DataFrame:
    """Classify each traded or listed symbol as unlisted, silent, ambiguous or covered."""
    trade_stats = trades.groupBy("symbol").agg(
        F.count("*").alias("trade_count"), F.max("event_time").alias("last_trade")
    )
    listing_counts = (
        listings.filter(F.col("symbol") != "")
        .groupBy("symbol")
        .agg(F.count("*").alias("listings"))
    )
    return (
        listing_counts.join(trade_stats, "symbol", "full")
        .fillna(0, ["listings", "trade_count"])
        .withColumn(
            "coverage",
            F.when(F.col("listings") == 0, "unlisted")
            .when(F.col("trade_count") == 0, "silent")
            .when(F.col("listings") > 1, "ambiguous")
            .otherwise("covered"),
        )
    )
