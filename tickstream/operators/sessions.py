"""Sessionize member events, ending sessions after an inactivity gap or at a close event.

Event times are encoded as integer positions, two per microsecond. Close events use the second,
so they sort after other events with the same timestamp. A regular event spans one gap and a close
event has zero length; ``merge_runs`` merges these intervals into sessions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.functions.times import SECOND_MS, floor_to
from tickstream.operators.ordered import merge_runs, replicate_rows, with_running_total
from tickstream.sources.workspace import materialize_and_measure

OPEN_EVENT = "NEW_EVENT"
CLOSE_EVENT = "CLOSE_SESSION"
DEFAULT_GAP_MS = 5 * SECOND_MS

POSITIONS_PER_MS = 2_000

_BLOCK_WIDTH = 10 * SECOND_MS * POSITIONS_PER_MS


def extract_session_events(views_df: DataFrame) -> DataFrame:
    """Return valid session events as ``member_id``, ``viewed_at`` and the position ``start``."""
    start = F.unix_micros("viewed_at") * 2 + (F.col("event_type") == CLOSE_EVENT).cast(
        "int"
    )
    return (
        views_df.dropna(subset=["member_id", "viewed_at"])
        .filter(F.col("event_type").isin(OPEN_EVENT, CLOSE_EVENT))
        .select("member_id", "viewed_at", start.alias("start"))
    )


def build_partial_sessions(
    counts_df: DataFrame, gap_ms: int = DEFAULT_GAP_MS
) -> DataFrame:
    """Build one partial session from the event ``count`` of each ``member_id`` and ``start``.

    When close events share a timestamp, the first ends the active session. Each of the others
    is a standalone session and is counted in ``lone_closes``.
    """
    start = F.col("start")
    event_count = F.col("count")
    return counts_df.select(
        "member_id",
        "start",
        _if_close("start", start, start + gap_ms * POSITIONS_PER_MS).alias("reach"),
        _if_close("start", F.lit(1), event_count).alias("event_count"),
        _if_close("start", event_count - 1, F.lit(0)).alias("lone_closes"),
    )


def merge_partial_sessions(
    partial_sessions_df: DataFrame,
) -> tuple[DataFrame, int | None]:
    """Merge partial sessions and return the result with the sum of ``lone_closes``.

    The result is materialized and can be merged again with later partial sessions.
    """
    aggregations = {"event_count": F.sum, "lone_closes": F.sum}
    merged_df = merge_runs(
        partial_sessions_df, ["member_id"], aggregations, _BLOCK_WIDTH
    )
    return materialize_and_measure(merged_df, F.sum("lone_closes"))


def finalize_sessions(
    merged_df: DataFrame, standalone_close_count: int | None
) -> DataFrame:
    """Expand merged sessions to one row per session; ``copy_no`` numbers the standalone closes."""
    sessions_df = replicate_rows(
        merged_df, F.col("lone_closes") + 1, "copy_no", standalone_close_count
    )
    is_standalone_close = F.col("copy_no") > 0
    end_us = F.shiftright("reach", 1)
    start_us = F.when(is_standalone_close, end_us).otherwise(F.shiftright("start", 1))
    return sessions_df.withColumns(
        {
            "session_start": F.timestamp_micros(start_us),
            "duration_ms": F.floor((end_us - start_us) / 1_000),
            "event_count": F.when(is_standalone_close, 1).otherwise(
                F.col("event_count")
            ),
            "closed": _if_close("reach", F.lit(True), F.lit(False)),
        }
    )


def sessionize(views_df: DataFrame, gap_ms: int = DEFAULT_GAP_MS) -> DataFrame:
    """Group page views into sessions, numbered from 1 for each member."""
    counts_df = extract_session_events(views_df).groupBy("member_id", "start").count()
    merged_df, standalone_close_count = merge_partial_sessions(
        build_partial_sessions(counts_df, gap_ms)
    )
    block = floor_to(F.col("start"), _BLOCK_WIDTH)
    running_totals_df = with_running_total(
        merged_df,
        ["member_id"],
        "start",
        F.col("lone_closes") + 1,
        block,
        "sessions_so_far",
    )
    session_no = F.col("sessions_so_far") - F.col("lone_closes") + F.col("copy_no")
    return finalize_sessions(running_totals_df, standalone_close_count).select(
        "member_id",
        session_no.alias("session_no"),
        "session_start",
        "duration_ms",
        "event_count",
        "closed",
    )


def _if_close(position: str, then: Column, otherwise: Column) -> Column:
    return F.when(F.col(position).bitwiseAND(1) == 1, then).otherwise(otherwise)
