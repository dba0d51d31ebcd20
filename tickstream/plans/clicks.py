"""Queries on the site's clickstream and web server access log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickstream.operators import access_log, clicks, sessions
from tickstream.sources.tables import read_table, stream_table
from tickstream.streaming import clicks as jobs
from tickstream.streaming.runner import SinkConfig


def stream_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per page in 1-second tumbling windows."""
    return _run_counter(spark, data_dir, "page-counts")


def stream_sliding_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per page in 10-second windows sliding every 2 seconds."""
    return _run_counter(spark, data_dir, "sliding-page-counts")


def stream_zip_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error rate per zip code in 30-second windows, flagging rates above 5%."""
    return _run_counter(spark, data_dir, "zip-error-rates")


def stream_approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct active member count in 15-second windows sliding every 2 seconds."""
    return _run_counter(spark, data_dir, "active-members")


def stream_remainder_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per second by member ID modulo 10 to show the load across ten shards."""
    return _run_counter(spark, data_dir, "remainder-counts")


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct active members exactly in 15-second windows sliding every 2 seconds."""
    return clicks.active_members(read_table(spark, data_dir, "page_views"))


def stream_known_members_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streamed page views by registered members, enriched with their names."""
    views_df = stream_table(spark, data_dir, "page_views")
    profiles_df = read_table(spark, data_dir, "member_profiles")
    return jobs.stream_member_views(
        views_df, profiles_df, SinkConfig.fresh(spark, "sightings")
    ).result()


def closing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build member sessions that end after 5 seconds of inactivity or at a close event."""
    return sessions.sessionize(read_table(spark, data_dir, "page_views"))


def stream_closing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the stream and return the sessions that ended before the 10-second watermark."""
    views_df = stream_table(spark, data_dir, "page_views")
    return jobs.stream_closed_sessions(
        views_df, SinkConfig.fresh(spark, "sessions")
    ).result()


def access_log_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate request counts and bytes by IP address, user and request."""
    return access_log.request_totals(read_table(spark, data_dir, "access_lines"))


def _run_counter(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Run a streaming counter over all recorded views without dropping late data."""
    views_df = stream_table(spark, data_dir, "page_views")
    return jobs.stream_counter(
        name, views_df, SinkConfig.fresh(spark, name), lateness=None
    ).result()
