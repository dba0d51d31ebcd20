"""Market analytics on parsed trades: candles, sessions and comparisons to symbol averages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstream.functions.numbers import is_finite
from tickstream.functions.times import (
    HOUR_MS,
    MINUTE_MS,
    SECOND_MS,
    floor_to,
    period_start,
)
from tickstream.operators.joins import lookup_join
from tickstream.operators.metrics import WINDOWS_PER_BLOCK
from tickstream.operators.ordered import merge_runs, with_previous, with_running_total
from tickstream.settings import DEFAULT_RULE, WindowRule
from tickstream.sources.workspace import materialize

LOG_POSITION_COLUMNS = ("log_partition", "log_offset")

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14

# Differences below this fraction of the mean are floating-point noise.
_EPSILON = 1e-9

# Segments are merged in time blocks of about 4 seconds, 9 hours and 17 years, then globally.
_SEGMENT_BITS = (12, 25, 39)


def candles(trades: DataFrame) -> DataFrame:
    """Build one-minute OHLCV candles with the volume-weighted average price (VWAP).

    Trades in the same millisecond are ordered by log partition and offset. Only finite, positive
    quantities count towards the volume. Within a log partition the sort key is a single number,
    which allows hash aggregation, so only one row per partition and minute is sorted.
    """
    sort_key = F.expr(
        f"pmod(event_ms, {MINUTE_MS}) * {2**64}BD + coalesce(log_offset, 0)"
    )
    valid_qty = F.when(is_finite(F.col("qty")) & (F.col("qty") > 0), F.col("qty"))
    minute = period_start("event_time", MINUTE_MS).alias("minute_start")
    partial_candles = trades.groupBy("symbol", minute, "log_partition").agg(
        F.min("event_ms").alias("first_ms"),
        F.max("event_ms").alias("last_ms"),
        F.min_by("price", sort_key).alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max_by("price", sort_key).alias("close_price"),
        F.count("*").alias("trade_count"),
        F.sum(valid_qty).alias("volume"),
        F.sum(F.col("price") * valid_qty).alias("turnover"),
    )
    return partial_candles.groupBy("symbol", "minute_start").agg(
        F.min_by("open_price", F.struct("first_ms", "log_partition")).alias(
            "open_price"
        ),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", F.struct("last_ms", "log_partition")).alias(
            "close_price"
        ),
        F.sum("trade_count").alias("trade_count"),
        F.coalesce(F.sum("volume"), F.lit(0.0)).alias("volume"),
        (F.sum("turnover") / F.sum("volume")).alias("weighted_price"),
    )


def bursts(trades: DataFrame, gap_ms: int = 10 * SECOND_MS) -> DataFrame:
    """Sessionize each symbol's trades, splitting on inactivity gaps longer than ``gap_ms``.

    Trades in the same ``gap_ms``-wide time bucket always share a session, so each bucket is
    pre-aggregated to one row before sorting.
    """
    time_buckets = (
        _drop_null_event_times(trades)
        .groupBy("symbol", floor_to(F.col("event_ms"), gap_ms))
        .agg(
            F.min("event_ms").alias("start"),
            (F.max("event_ms") + gap_ms + 1).alias("reach"),
            F.count("*").alias("trade_count"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
    )
    aggs = {"trade_count": F.sum, "min_price": F.min, "max_price": F.max}
    return merge_runs(
        time_buckets, ["symbol"], aggs, WINDOWS_PER_BLOCK * gap_ms
    ).select(
        "symbol",
        F.timestamp_millis("start").alias("session_start"),
        F.timestamp_millis(F.col("reach") - 1).alias("session_end"),
        *aggs,
    )


def join_moving_average(
    trades: DataFrame, rule: WindowRule = DEFAULT_RULE
) -> DataFrame:
    """Join each trade to the mean price of its symbol's latest window completed by trade time.

    This as-of join is rewritten as an equi-join: the first window to end after a trade contains
    that trade, so it must exist, and the target window is its predecessor. Both the windows and
    the hot join keys are derived from one pre-aggregation per symbol and slide interval.
    """
    if rule.duration_ms % rule.slide_ms:
        raise ValueError("the window must last a whole number of slides")
    bucket_end = floor_to(F.unix_millis("event_time"), rule.slide_ms) + rule.slide_ms
    trades = trades.withColumn("end_ms", bucket_end)
    aggs = F.sum("price").alias("total"), F.count("*").alias("count")
    time_buckets = materialize(trades.groupBy("symbol", "end_ms").agg(*aggs))
    window_ends = F.array(
        *[F.col("end_ms") + ms for ms in range(0, rule.duration_ms, rule.slide_ms)]
    )
    windows = (
        time_buckets.dropna(subset=["end_ms"])
        .withColumn("end_ms", F.explode(window_ends))
        .groupBy("symbol", "end_ms")
        .agg((F.sum("total") / F.sum("count")).alias("moving_avg"))
    )
    lagged = with_previous(
        windows, ["symbol"], "end_ms", ["moving_avg"], WINDOWS_PER_BLOCK * rule.slide_ms
    )
    previous_windows = materialize(lagged.select("symbol", "end_ms", "previous"))
    return lookup_join(
        trades, previous_windows, ["symbol", "end_ms"], "left", time_buckets
    ).select(
        *LOG_POSITION_COLUMNS,
        "symbol",
        "event_time",
        "price",
        F.timestamp_millis("previous.end_ms").alias("window_end"),
        "previous.moving_avg",
        F.try_divide("price", "previous.moving_avg").alias("price_ratio"),
    )


def demean_prices(trades: DataFrame) -> DataFrame:
    """Return each trade with its symbol's overall mean price and its deviation from that mean."""
    trades = materialize(trades.select(*LOG_POSITION_COLUMNS, "symbol", "price"))
    means = materialize(
        trades.groupBy("symbol").agg(F.avg("price").alias("symbol_mean"))
    )
    deviation = F.col("price") - F.col("symbol_mean")
    centred = F.when(F.abs(deviation) < F.col("symbol_mean") * _EPSILON, 0.0).otherwise(
        deviation
    )
    return lookup_join(trades, means, ["symbol"]).select(
        *trades.columns, "symbol_mean", centred.alias("centred_price")
    )


def merge_series(
    prices: DataFrame, trades: DataFrame, bucket_ms: int = 10 * SECOND_MS
) -> DataFrame:
    """Merge stored prices and trade counts per time bucket into one numbered series per symbol.

    ``prices`` has one ``avg_price`` per ``symbol`` and ``event_time``. Each trade is assigned to
    the first bucket ending after it. Timestamps present on only one side get nulls for the other.
    """
    prices = _drop_null_event_times(prices)
    trades = _drop_null_event_times(trades)
    stored_prices = prices.select(
        "symbol", F.unix_millis("event_time").alias("end_ms"), "avg_price"
    )
    bucket_end = (floor_to(F.col("event_ms"), bucket_ms) + bucket_ms).alias("end_ms")
    trade_counts = trades.groupBy("symbol", bucket_end).agg(
        F.count("*").alias("trade_count")
    )
    merged = materialize(stored_prices.join(trade_counts, ["symbol", "end_ms"], "full"))
    block = floor_to(F.col("end_ms"), WINDOWS_PER_BLOCK * bucket_ms)
    return with_running_total(
        merged, ["symbol"], "end_ms", F.lit(1), block, "step_no"
    ).select(
        "symbol",
        F.timestamp_millis("end_ms").alias("slot_end"),
        "step_no",
        "avg_price",
        "trade_count",
    )


def active_symbol_estimates(trades: DataFrame) -> DataFrame:
    """Return exact trade counts and estimated distinct symbols per minute, per hour and overall.

    Trades are scanned once to build per-minute HLL sketches, which are merged for coarser grains.
    """
    # Hash the symbol first: sketches ignore the empty string, which is a valid symbol.
    minute_sketches = trades.groupBy(
        period_start("event_time", MINUTE_MS).alias("minute")
    ).agg(
        F.count("*").alias("trades"),
        F.hll_sketch_agg(F.xxhash64("symbol"), _SKETCH_BITS).alias("symbols"),
    )
    grain = F.element_at(
        F.lit(["minute", "hour", "all"]), F.bit_count(F.grouping_id()) + 1
    )
    rollups = (
        minute_sketches.withColumn("hour", period_start("minute", HOUR_MS))
        .rollup("hour", "minute")
        .agg(
            grain.alias("grain"),
            F.sum("trades").alias("trade_count"),
            F.hll_sketch_estimate(F.hll_union_agg("symbols")).alias("symbol_count"),
        )
    )
    start = F.coalesce("minute", "hour").alias("period_start")
    return rollups.select("grain", start, "trade_count", "symbol_count")


def risk_profiles(trades: DataFrame) -> DataFrame:
    """Compute realised volatility and maximum drawdown per symbol from finite, positive prices.

    Summaries of consecutive trade segments are mergeable. They are merged hierarchically over
    increasingly large time blocks, so no task sorts a hot symbol's entire history.
    """
    segments = trades.filter(is_finite(F.col("price")) & (F.col("price") > 0)).select(
        "symbol",
        "event_ms",
        *LOG_POSITION_COLUMNS,
        *[F.col("price").alias(name) for name in ("first", "last", "high", "low")],
        F.lit(1).alias("trade_count"),
        F.lit(0.0).alias("squares"),
        F.lit(0.0).alias("fall"),
    )
    for block in [
        *(F.shiftright("event_ms", bits) for bits in _SEGMENT_BITS),
        F.lit(0),
    ]:
        segments = _merge_segments(segments.withColumn("block", block))
    return segments.select(
        "symbol",
        "trade_count",
        (F.sqrt("squares") * 100).alias("volatility_pct"),
        (F.col("fall") * 100).alias("max_drawdown_pct"),
    )


def _merge_segments(segments: DataFrame) -> DataFrame:
    """Merge segments per symbol and ``block``, including cross-segment returns and drawdowns."""
    position_cols = [name for name in LOG_POSITION_COLUMNS if name in segments.columns]
    window_spec = Window.partitionBy("symbol", "block").orderBy(
        "event_ms", *position_cols
    )
    lagged = segments.withColumns(
        {
            "place": F.row_number().over(window_spec),
            "step": F.log(F.col("first") / F.lag("last").over(window_spec)),
            "peak": F.max("high").over(
                window_spec.rowsBetween(Window.unboundedPreceding, -1)
            ),
        }
    )
    return lagged.groupBy("symbol", "block").agg(
        F.min("event_ms").alias("event_ms"),
        F.min_by("first", "place").alias("first"),
        F.max_by("last", "place").alias("last"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.sum("trade_count").alias("trade_count"),
        F.expr("sum(squares + coalesce(step * step, 0))").alias("squares"),
        F.expr("max(greatest(fall, (peak - low) / peak))").alias("fall"),
    )


def _drop_null_event_times(df: DataFrame) -> DataFrame:
    return df.filter(F.col("event_time").isNotNull())
