"""Word counts, sessions and reports over documents and the chat stream."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.operators.words import count_words, sort_integers
from tickstream.sources.tables import read_table, stream_table
from tickstream.streaming import word_reports, words
from tickstream.streaming.replay import ReplayStream
from tickstream.streaming.runner import SinkConfig

INITIAL_COUNTS = {"hello": 1, "world": 1}
EXCLUDED_WORDS = ("a", "b", "c")

_TOTALS_REPORT = """
    SELECT interval_start, word, count(*) AS total
    FROM {words}
    GROUP BY interval_start, word
"""


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in the documents."""
    return count_words(read_table(spark, data_dir, "documents"), "text")


def sort_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all integers from the chat lines and sort them globally by value."""
    return sort_integers(read_table(spark, data_dir, "chat_lines"))


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final word counts after processing the entire chat stream."""
    return words.stream_counts(
        _stream_chat_lines(spark, data_dir), SinkConfig.fresh(spark, "words")
    ).result()


def stream_windowed_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in the chat stream over 10-second windows that slide every 5 seconds."""
    sink_config = SinkConfig.fresh(spark, "windowed-words")
    return words.stream_windowed_counts(
        _stream_chat_lines(spark, data_dir), sink_config
    ).result()


def stream_running_word_count(
    spark: SparkSession, data_dir: str, initial: Mapping[str, int] = INITIAL_COUNTS
) -> DataFrame:
    """Compute running word counts over the chat stream, seeding the state with ``initial``."""
    sink_config = SinkConfig.fresh(spark, "running-words")
    return words.stream_running_counts(
        _stream_chat_lines(spark, data_dir), initial, sink_config
    ).result()


def stream_word_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session windows per word with a 10-second gap, including open sessions."""
    sink_config = SinkConfig.fresh(spark, "word-sessions")
    return words.stream_sessions(
        _stream_chat_lines(spark, data_dir), sink_config
    ).result()


def stream_idle_timeout_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's session, blocking until its 10-second processing-time timeout expires."""
    sink_config = SinkConfig.fresh(spark, "idle-sessions")
    return words.stream_idle_sessions(
        _stream_chat_lines(spark, data_dir), sink_config
    ).result()


def stream_happiest_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five words by happiness score in each 5-second window of the chat stream."""
    scores_df = read_table(spark, data_dir, "word_scores")
    sink_config = SinkConfig.fresh(spark, "happiest-words")
    return word_reports.stream_happiest_words(
        _stream_chat_lines(spark, data_dir), scores_df, sink_config
    ).result()


def stream_interval_word_report(
    spark: SparkSession, data_dir: str, statement: str = _TOTALS_REPORT
) -> DataFrame:
    """Run a SQL report (word totals by default) over each 1-second interval of the chat stream."""
    sink_config = SinkConfig.fresh(spark, "word-report")
    return word_reports.stream_sql_report(
        _stream_chat_lines(spark, data_dir), sink_config, statement
    ).result()


def recoverable_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-excluded words per second, restarting from the checkpoint halfway through."""
    lines_df = read_table(spark, data_dir, "chat_lines").select("arrived_at", "line")
    replay = ReplayStream.in_equal_parts(lines_df, F.unix_micros("arrived_at"), 2)
    sink_config = SinkConfig.fresh(spark, "filtered-words")
    for _ in range(2):
        replay.release()
        job = word_reports.stream_filtered_counts(
            replay.stream, sink_config, EXCLUDED_WORDS
        )
        job.query.awaitTermination()
    return job.result()


def _stream_chat_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "chat_lines").select("arrived_at", "line")
