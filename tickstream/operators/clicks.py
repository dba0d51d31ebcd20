"""Page view aggregations by arrival time. The counts and estimates also support streaming."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.functions.times import duration_ms, floor_to, window_bounds
from tickstream.operators.joins import lookup_join

HTTP_OK = 200

# 2^12 HyperLogLog registers give a standard error of 1.6%.
_SKETCH_BITS = 12

_MASK_BITS = 64


def page_counts(views: DataFrame, interval: str = "1 second") -> DataFrame:
    """Count views per ``url`` and interval."""
    return _count_per_interval(views, "url", interval)


def remainder_counts(
    views: DataFrame, shards: int = 10, interval: str = "1 second"
) -> DataFrame:
    """Count views per interval and non-negative ``remainder`` of member ID modulo ``shards``."""
    member_views = views.filter(F.col("member_id").isNotNull())
    remainder = F.pmod("member_id", F.lit(shards)).cast("int")
    return _count_per_interval(
        member_views.withColumn("remainder", remainder), "remainder", interval
    )


def sliding_page_counts(
    views: DataFrame, window: str = "10 seconds", slide: str = "2 seconds"
) -> DataFrame:
    """Count views per ``url`` and sliding window."""
    return _aggregate_by_window(views, window, slide, ["url"])


def zip_error_rates(
    views: DataFrame,
    window: str = "30 seconds",
    slide: str = "2 seconds",
    limit: float = 0.05,
) -> DataFrame:
    """Compute the non-200 status rate per zip code and window, flagging rates above ``limit``."""
    error_count = F.count_if(~F.col("status").eqNullSafe(HTTP_OK)).alias("error_count")
    return (
        _aggregate_by_window(views, window, slide, ["zip_code"], error_count)
        .withColumn("error_ratio", F.col("error_count") / F.col("view_count"))
        .withColumn("flagged", F.col("error_ratio") > limit)
    )


def estimated_active_members(
    views: DataFrame, window: str = "15 seconds", slide: str = "2 seconds"
) -> DataFrame:
    """Count views and estimate distinct members per window, using a few KB of state each."""
    member_estimate = F.hll_sketch_estimate(F.hll_sketch_agg("member_id", _SKETCH_BITS))
    return _aggregate_by_window(
        views, window, slide, [], member_estimate.alias("active_users")
    )


def active_members(
    views: DataFrame, window: str = "15 seconds", slide: str = "2 seconds"
) -> DataFrame:
    """Return the exact distinct member count for each non-empty sliding window.

    A plain distinct count shuffles one row per member and window. Encoding a member's windows
    as a bitmask, 64 per row, shrinks the shuffle by a factor of roughly the windows per view.
    """
    window_ms = duration_ms(window)
    slide_ms = duration_ms(slide)
    arrival_ms = F.unix_millis("arrived_at")
    window_ranges = views.select(
        "member_id",
        (F.floor((arrival_ms - window_ms) / slide_ms) + 1).alias("first"),
        F.floor(arrival_ms / slide_ms).alias("last"),
    )
    first = F.col("first")
    last = F.col("last")
    base = F.col("base")
    bases = F.sequence(
        floor_to(first, _MASK_BITS), floor_to(last, _MASK_BITS), F.lit(_MASK_BITS)
    )
    masks = (
        window_ranges.withColumn("base", F.explode(bases))
        .groupBy("member_id", "base")
        .agg(
            F.bit_or(_bit_range_mask(first - base, last - base)).alias("mask"),
            F.greatest(F.min(first - base), F.lit(0)).cast("int").alias("lowest"),
            F.least(F.max(last - base), F.lit(_MASK_BITS - 1))
            .cast("int")
            .alias("highest"),
        )
    )
    start_ms = (base + F.col("bit")) * slide_ms
    return (
        masks.withColumn("bit", F.explode(F.sequence("lowest", "highest")))
        .filter(F.getbit("mask", "bit") == 1)
        .groupBy(
            F.timestamp_millis(start_ms).alias("window_start"),
            F.timestamp_millis(start_ms + window_ms).alias("window_end"),
        )
        .agg(F.count("member_id").alias("active_users"))
    )


def member_summary(views: DataFrame) -> DataFrame:
    """Return the view count, distinct page count and latest view time per member and status."""
    # Grouping by plain columns would scan a member-bucketed table with one task per bucket,
    # sending all of a crawler's views to one task. A struct key keeps size-based input splits.
    page_key = F.struct("member_id", "status", "url").alias("page")
    page_stats = views.groupBy(page_key).agg(
        F.count("*").alias("views"), F.max("viewed_at").alias("last")
    )
    return page_stats.groupBy("page.member_id", "page.status").agg(
        F.sum("views").alias("view_count"),
        F.count("page.url").alias("page_count"),
        F.max("last").alias("last_viewed_at"),
    )


def counts_by_status_and_zip(views: DataFrame) -> DataFrame:
    """Count views per HTTP status and zip code."""
    return views.groupBy("status", "zip_code").agg(F.count("*").alias("view_count"))


def sightings(views: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return views by registered members, enriched with their handle and name."""
    view_events = views.select(
        "view_id", "member_id", F.col("arrived_at").alias("seen_at")
    )
    member_names = profiles.select("member_id", "handle", "full_name")
    return lookup_join(view_events, member_names, ["member_id"]).select(
        *view_events.columns, "handle", "full_name"
    )


def _aggregate_by_window(
    views: DataFrame, window: str, slide: str, keys: list[str], *extra_aggs: Column
) -> DataFrame:
    aggregated = views.groupBy(F.window("arrived_at", window, slide), *keys).agg(
        F.count("*").alias("view_count"), *extra_aggs
    )
    return aggregated.select(*window_bounds(), *aggregated.columns[1:])


def _count_per_interval(views: DataFrame, key: str, interval: str) -> DataFrame:
    return _aggregate_by_window(views, interval, interval, [key]).select(
        F.col("window_start").alias("interval_start"), key, "view_count"
    )


def _bit_range_mask(low: Column, high: Column) -> Column:
    """Return a 64-bit mask with bits ``low`` through ``high`` set, ignoring out-of-range bits."""
    all_ones = F.lit(-1).cast("bigint")
    left_shift = F.greatest(low, F.lit(0)).cast("int")
    right_shift = F.greatest(_MASK_BITS - 1 - high, F.lit(0)).cast("int")
    return F.call_function("shiftleft", all_ones, left_shift).bitwiseAND(
        F.call_function("shiftrightunsigned", all_ones, right_shift)
    )
