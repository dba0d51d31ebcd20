"""Trade log health checks: offset gaps, late arrivals, duplicate trades and hot keys."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.functions.quantiles import quantile_columns
from tickstream.functions.times import HOUR_MS, duration_ms, floor_to, period_start
from tickstream.operators.ordered import with_previous, with_running_total
from tickstream.operators.trades import TRADE_DEDUP_KEYS
from tickstream.settings import DEFAULT_LATENESS
from tickstream.sources.workspace import materialize

_OFFSETS_PER_BLOCK = 1 << 16

# Sentinel for a delay that overflows 64 bits.
_LONGEST_DELAY = 2**63 - 1

_STRETCH = (
    "log_partition long, first long, first_at timestamp, last long, last_at timestamp"
)


def find_offset_gaps(log: DataFrame) -> DataFrame:
    """Return missing offset ranges per log partition, with the arrival times before and after.

    Each task collapses its records locally into contiguous offset ranges, and only those ranges
    are shuffled and sorted. Any row order gives the same result; log order is fastest.
    """

    def to_offset_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            rows = batch.sort_by(
                [("log_partition", "ascending"), ("log_offset", "ascending")]
            )
            is_boundary = (np.diff(rows["log_partition"]) != 0) | (
                np.diff(rows["log_offset"]) != 1
            )
            starts = rows.filter(np.r_[True, is_boundary])
            ends = rows.filter(np.r_[is_boundary, True])
            yield pa.record_batch(
                {
                    "log_partition": starts["log_partition"],
                    "first": starts["log_offset"],
                    "first_at": starts["logged_at"],
                    "last": ends["log_offset"],
                    "last_at": ends["logged_at"],
                }
            )

    offsets = log.select("log_partition", "log_offset", "logged_at")
    offset_ranges = materialize(offsets.mapInArrow(to_offset_ranges, _STRETCH))
    lagged = with_previous(
        offset_ranges, ["log_partition"], "last", ["last_at"], _OFFSETS_PER_BLOCK
    )
    first_missing = F.col("previous.last") + 1
    return lagged.filter(F.col("first") > first_missing).select(
        "log_partition",
        first_missing.alias("first_missing"),
        (F.col("first") - 1).alias("last_missing"),
        (F.col("first") - first_missing).alias("missing_count"),
        F.col("previous.last_at").alias("logged_before"),
        F.col("first_at").alias("logged_after"),
    )


def with_key_position(log: DataFrame) -> DataFrame:
    """Add ``key_position``, a 1-based row number per record key in offset order."""
    block = floor_to(F.col("log_offset"), _OFFSETS_PER_BLOCK)
    return with_running_total(
        log, ["record_key"], "log_offset", F.lit(1), block, "key_position"
    )


def estimate_delay_quantiles(
    trades: DataFrame, lateness: str = DEFAULT_LATENESS
) -> DataFrame:
    """Estimate delay quantiles and count trades exceeding ``lateness`` per UTC arrival hour."""
    raw_delay = F.try_subtract(F.unix_millis("logged_at"), "event_ms")
    delay = F.coalesce(raw_delay, F.lit(_LONGEST_DELAY))
    return trades.groupBy(period_start("logged_at", HOUR_MS).alias("hour_start")).agg(
        F.count("*").alias("trade_count"),
        F.count_if(delay > duration_ms(lateness)).alias("late_count"),
        F.max(delay).alias("max_delay_ms"),
        *quantile_columns(delay, "ms", rank_error=0.0001),
    )


def count_duplicate_trades(trades: DataFrame) -> DataFrame:
    """Count duplicated trades and redundant messages for each symbol that has duplicates.

    The first shuffle is keyed by trade, which distributes hot symbols and combines duplicates
    map-side.
    """
    copies = F.col("copies")
    return (
        trades.groupBy(*TRADE_DEDUP_KEYS)
        .agg(F.count("*").alias("copies"))
        .groupBy("symbol")
        .agg(
            F.count("*").alias("distinct_trades"),
            F.count_if(copies > 1).alias("resent_trades"),
            F.sum(copies - 1).alias("surplus_messages"),
        )
        .filter(F.col("resent_trades") > 0)
    )


def compute_key_distribution(log: DataFrame) -> DataFrame:
    """Compute message count, distinct payloads, bytes and share of log rows per record key.

    The first shuffle is by key and payload, which distributes a hot key across all tasks.
    """
    payload_counts = log.groupBy("record_key", "record_value").agg(
        F.count("*").alias("copies")
    )
    payload_bytes = F.coalesce(F.octet_length("record_value"), F.lit(0))
    return (
        payload_counts.groupBy("record_key")
        .agg(
            F.sum("copies").alias("message_count"),
            F.count("record_value").alias("distinct_values"),
            F.sum(payload_bytes * F.col("copies")).alias("total_bytes"),
        )
        .withColumn(
            "row_share", F.col("message_count") / log.agg(F.count("*")).scalar()
        )
    )
