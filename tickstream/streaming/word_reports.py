"""Streaming word reports over text lines, grouped by arrival-time interval.

A batch may contain lines from any interval. Each batch updates the affected reports, so the
results always match a single batch run over all lines received so far.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickstream.functions.times import utc_date
from tickstream.operators.joins import lookup_join
from tickstream.operators.ordered import replicate_rows, with_running_total
from tickstream.operators.words import count_words_per_interval, happiest_words
from tickstream.session import create_empty_df
from tickstream.sources.workspace import materialize, materialize_and_measure
from tickstream.store.commits import COMMIT_COLUMN, CommitLog
from tickstream.store.keyed import KeyedTable
from tickstream.streaming.runner import (
    RunningJob,
    SinkConfig,
    apply_watermark,
    start_foreach_batch,
    start_upserts,
)

logger = logging.getLogger(__name__)

_KEY_COLUMNS = ["interval_start", "word"]
_WORDS_SCHEMA = "interval_start timestamp, word string"


def stream_sql_report(
    lines: DataFrame, target: SinkConfig, statement: str, interval: str = "1 second"
) -> RunningJob:
    """Run ``statement`` on each batch's affected intervals and keep the latest report for each.

    The statement reads the full contents of those intervals as ``{words}``, with one row of
    ``interval_start`` and ``word`` per occurrence. Its result must include ``interval_start``.
    """
    spark = lines.sparkSession
    totals_table = _open_word_totals_table(spark, f"{target.output}/words")

    def build_report(words: DataFrame, intervals: DataFrame) -> DataFrame:
        """Run the SQL, adding a null ``row`` per interval so empty results supersede older ones."""
        results = words.sparkSession.sql(statement, words=words)
        report_rows = results.select("interval_start", F.struct("*").alias("row"))
        return intervals.unionByName(report_rows, allowMissingColumns=True)

    empty_df = create_empty_df(spark, StructType.fromDDL(_WORDS_SCHEMA))
    schema = build_report(empty_df, empty_df.drop("word")).schema
    report_log = CommitLog(spark, f"{target.output}/reports", schema)

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        batch_counts = materialize(count_words_per_interval(batch_df, interval))
        totals_table.upsert(batch_counts, batch_label)
        affected_intervals = materialize(
            batch_counts.select("interval_start").distinct()
        )
        min_start_us = affected_intervals.agg(
            F.min(F.unix_micros("interval_start"))
        ).first()[0]
        recent_totals = totals_table.read().filter(
            F.col("interval_start") >= F.timestamp_micros(F.lit(min_start_us))
        )
        occurrences = F.col("occurrences")
        counts, extra_row_count = materialize_and_measure(
            lookup_join(recent_totals, affected_intervals, ["interval_start"]),
            F.sum(occurrences - 1),
        )
        words = replicate_rows(counts, occurrences, "copy_no", extra_row_count).select(
            *_KEY_COLUMNS
        )
        report_log.append(build_report(words, affected_intervals), batch_label)

    def read_latest_reports() -> DataFrame:
        versions = report_log.scan(report_log.live())
        latest_commits = versions.groupBy("interval_start").agg(
            F.max(COMMIT_COLUMN).alias(COMMIT_COLUMN)
        )
        report_rows = versions.filter(F.col("row").isNotNull())
        return lookup_join(
            report_rows, materialize(latest_commits), latest_commits.columns
        ).select("row.*")

    return RunningJob(
        start_foreach_batch(lines, "append", write_batch, "word-report", target),
        read_latest_reports,
    )


def stream_happiest_words(
    lines: DataFrame,
    scores: DataFrame,
    target: SinkConfig,
    interval: str = "5 seconds",
    lateness: str | None = None,
) -> RunningJob:
    """Maintain word counts per interval and return each interval's five happiest words on read.

    ``scores`` has ``word`` and ``score`` columns. If ``lateness`` is set, intervals behind the
    watermark are evicted from state.
    """
    counts = count_words_per_interval(
        apply_watermark(lines, "arrived_at", lateness), interval
    )
    job = start_upserts(counts, _KEY_COLUMNS, "happiest-words", target)
    return RunningJob(job.query, lambda: happiest_words(job.read(), scores))


def stream_filtered_counts(
    lines: DataFrame,
    target: SinkConfig,
    excluded_words: Sequence[str],
    interval: str = "1 second",
) -> RunningJob:
    """Accumulate word counts per interval and filter out ``excluded_words`` on read.

    ``dropped_so_far`` is the running total of excluded occurrences through the end of each
    interval. Each batch logs the overall total.
    """
    totals_table = _open_word_totals_table(lines.sparkSession, target.output)
    is_excluded = F.col("word").isin(list(excluded_words))
    dropped_count_expr = F.sum(F.when(is_excluded, F.col("occurrences")).otherwise(0))

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        totals_table.upsert(count_words_per_interval(batch_df, interval), batch_label)
        total_dropped = (
            totals_table.read().filter(is_excluded).agg(dropped_count_expr).first()[0]
        )
        logger.info("%d excluded words dropped so far", total_dropped or 0)

    def read_filtered_counts() -> DataFrame:
        counts = totals_table.read()
        running_totals = with_running_total(
            counts.groupBy("interval_start").agg(dropped_count_expr.alias("dropped")),
            keys=[],
            position="interval_start",
            amount=F.col("dropped"),
            block=utc_date("interval_start"),
            name="dropped_so_far",
        )
        cumulative_dropped = materialize(running_totals.drop("dropped"))
        return lookup_join(
            counts.filter(~is_excluded), cumulative_dropped, ["interval_start"]
        )

    return RunningJob(
        start_foreach_batch(lines, "append", write_batch, "filtered-counts", target),
        read_filtered_counts,
    )


def _open_word_totals_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = StructType.fromDDL(f"{_WORDS_SCHEMA}, occurrences long")
    return KeyedTable(spark, path, schema, _KEY_COLUMNS, {"occurrences": F.sum})
