"""Build chart series from points with ``row_key``, ``symbol``, ``event_time`` and ``avg_price``."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstream.functions.numbers import nan_as_null


def filter_within_horizon(
    points_df: DataFrame, seconds: int, now: datetime | None = None
) -> DataFrame:
    """Keep points at most ``seconds`` older than ``now`` (default: the latest event time)."""
    end_time = (
        points_df.agg(F.max("event_time")).scalar() if now is None else F.lit(now)
    )
    return points_df.filter(
        F.unix_micros("event_time") >= F.unix_micros(end_time) - seconds * 1_000_000
    )


def deduplicate_points(points_df: DataFrame) -> DataFrame:
    """Deduplicate points by symbol and event time, keeping the highest row key."""
    return _aggregate_by_symbol_and_time(points_df).drop("first_price")


def compute_price_changes(points_df: DataFrame) -> DataFrame:
    """Deduplicate points and add ``base_price`` (the symbol's first price) and ``price_change``.

    The change from the base price is null where undefined, i.e. between two infinite prices. Pass
    the points of a single horizon, which limits each symbol's sort to one row per millisecond.
    """
    base_price = F.first("first_price").over(
        Window.partitionBy("symbol").orderBy("event_time")
    )
    return (
        _aggregate_by_symbol_and_time(points_df)
        .withColumn("base_price", base_price)
        .withColumn(
            "price_change", nan_as_null(F.col("avg_price") - F.col("base_price"))
        )
        .drop("first_price")
    )


def pivot_by_symbol(
    series_df: DataFrame, value_col: str, symbols: Sequence[str] | None = None
) -> DataFrame:
    """Pivot ``value_col`` to one row per event time and one column for each of ``symbols``.

    If ``symbols`` is None, every symbol gets a column, subject to ``spark.sql.pivotMaxValues``.
    Column names are lowercased, and name collisions are resolved with the suffixes ``_2``,
    ``_3`` and so on.
    """
    pivot_values = None if symbols is None else list(dict.fromkeys(symbols))
    wide_df = (
        series_df.groupBy("event_time")
        .pivot("symbol", pivot_values)
        .agg(F.max(value_col))
    )
    return wide_df.toDF(*_make_unique_names(wide_df.columns))


def _aggregate_by_symbol_and_time(points_df: DataFrame) -> DataFrame:
    return points_df.groupBy("symbol", "event_time").agg(
        F.max("row_key").alias("row_key"),
        F.max_by("avg_price", "row_key").alias("avg_price"),
        F.min_by("avg_price", "row_key").alias("first_price"),
    )


def _make_unique_names(names: Sequence[str]) -> list[str]:
    unique_names: dict[str, None] = {}
    for name in names:
        candidate, suffix = name.lower(), 1
        while candidate in unique_names:
            suffix += 1
            candidate = f"{name.lower()}_{suffix}"
        unique_names[candidate] = None
    return list(unique_names)
