"""Streaming jobs for clickstream data."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickstream.functions.times import duration_ms
from tickstream.operators import clicks, sessions
from tickstream.settings import DEFAULT_LATENESS
from tickstream.store.commits import CommitLog
from tickstream.streaming.runner import (
    RunningJob,
    SinkConfig,
    apply_watermark,
    start_stateful_query,
    start_foreach_batch,
    start_upserts,
)

# Maps each streaming counter to its aggregation function and key columns.
COUNTERS: dict[str, tuple[Callable[[DataFrame], DataFrame], list[str]]] = {
    "page-counts": (clicks.page_counts, ["interval_start", "url"]),
    "sliding-page-counts": (clicks.sliding_page_counts, ["window_start", "url"]),
    "zip-error-rates": (clicks.zip_error_rates, ["window_start", "zip_code"]),
    "active-members": (clicks.estimated_active_members, ["window_start"]),
    "remainder-counts": (clicks.remainder_counts, ["interval_start", "remainder"]),
}

_MEMBER_VIEW_SCHEMA = (
    "view_id long, member_id long, seen_at timestamp, handle string, full_name string"
)
_SESSION_SCHEMA = (
    "member_id long, session_start timestamp, duration_ms long, event_count long"
)


def stream_counter(
    name: str,
    views: DataFrame,
    target: SinkConfig,
    lateness: str | None = DEFAULT_LATENESS,
) -> RunningJob:
    """Upsert one of ``COUNTERS`` into a keyed table. Window state is evicted after ``lateness``."""
    aggregate, keys = COUNTERS[name]
    counts = aggregate(apply_watermark(views, "arrived_at", lateness))
    return start_upserts(counts, keys, name, target)


def stream_member_views(
    views: DataFrame, profiles: DataFrame, target: SinkConfig
) -> RunningJob:
    """Append each page view by a registered member, enriched with their name.

    The join runs per micro-batch, so hot member keys can be detected and spread across tasks.
    """
    output = CommitLog(
        views.sparkSession, target.output, StructType.fromDDL(_MEMBER_VIEW_SCHEMA)
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        output.append(clicks.sightings(batch_df, profiles), label)

    member_views = views.select("view_id", "member_id", "arrived_at").dropna(
        subset=["member_id"]
    )
    return RunningJob(
        start_foreach_batch(member_views, "append", write_batch, "sightings", target),
        output.read,
    )


def stream_closed_sessions(
    views: DataFrame,
    target: SinkConfig,
    gap_ms: int = sessions.DEFAULT_GAP_MS,
    lateness: str = "10 seconds",
) -> RunningJob:
    """Append each member session once its end is more than ``lateness`` behind the latest event.

    A streaming aggregate buffers events by member and timestamp until the watermark passes them.
    This emits them in order and spreads the state of a hot key, such as a crawler, across all
    tasks. Each batch is then sessionized. An open session is written with ``open_until``, hidden
    from readers, and carried over to the next batch.
    """
    schema = StructType.fromDDL(f"{_SESSION_SCHEMA}, open_until long")
    output = CommitLog(views.sparkSession, target.output, schema)
    events = sessions.extract_session_events(views)

    def add_due_time(delay_ms: int) -> DataFrame:
        due_time = F.timestamp_micros(F.unix_micros("viewed_at") + 1_000 * delay_ms + 1)
        watermark_delay = f"{duration_ms(lateness) + delay_ms} milliseconds"
        return events.withColumn("due", due_time).withWatermark("due", watermark_delay)

    # Timers are rows with a null member_id. They close idle sessions when no event is due.
    timers = add_due_time(gap_ms).select("due")
    pending_df = add_due_time(0).unionByName(timers, allowMissingColumns=True)
    emitted_df = pending_df.groupBy("due", "member_id", "start").count()

    def write_batch(batch_df: DataFrame, label: str) -> None:
        listing = output.listing()
        open_sessions = (
            output.scan(listing.live[-1:])
            .dropna()
            .selectExpr(
                "member_id",
                "unix_micros(session_start) * 2 AS start",
                "open_until AS reach",
                "event_count",
                "0L AS lone_closes",
            )
        )
        partial_sessions = sessions.build_partial_sessions(
            batch_df.dropna(), gap_ms
        ).unionByName(open_sessions)
        close_cutoff = batch_df.agg(F.max(F.unix_micros("due")) * 2).first()[0]
        df = sessions.finalize_sessions(
            *sessions.merge_partial_sessions(partial_sessions)
        )
        df = df.withColumn(
            "open_until", F.when(F.col("reach") >= close_cutoff, F.col("reach"))
        )
        output.append(df.select(*schema.names), label, listing=listing)

    def read_closed_sessions() -> DataFrame:
        return output.read().filter(F.col("open_until").isNull()).drop("open_until")

    return RunningJob(
        start_stateful_query(emitted_df, "append", write_batch, "sessions", target),
        read_closed_sessions,
    )
