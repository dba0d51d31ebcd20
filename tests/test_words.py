"""Tests for word counts, sessions and reports, using synthetic chat lines."""

import pyarrow.parquet as pq
import pytest

from tests.support import FileStreamSource, assert_rows, at, create_df, create_target
from tickstream.operators.words import count_words, sort_integers
from tickstream.streaming import word_reports, words


@pytest.fixture
def chat(spark, tmp_path):
    return FileStreamSource(
        spark, tmp_path / "chat", "arrived_at timestamp, line string"
    )


def test_count_words_splits_on_spaces_and_line_feeds(spark):
    texts_df = create_df(spark, "text string", [("a  A\na\tb ",), ("",), (None,)])
    assert_rows(
        count_words(texts_df, "text"), [("a", 1), ("A", 1), ("a\tb", 1), ("", 3)]
    )


def test_integers_are_sorted_numerically(spark):
    lines_df = create_df(
        spark, "line string", [("10 007 -3 1.5 x9",), (f"+7 {'9' * 19} ٣",), (None,)]
    )
    assert_rows(sort_integers(lines_df), [(1, -3), (2, 7), (3, 7), (4, 10)])


def test_complete_counts_are_published_after_each_batch(chat, tmp_path):
    chat.deliver([(at(0), "up up down")])
    words.stream_counts(chat.stream, create_target(tmp_path)).result()
    chat.deliver([(at(1), "up")])
    counts_df = words.stream_counts(chat.stream, create_target(tmp_path)).result()
    assert_rows(counts_df, [("up", 3), ("down", 1)])


def test_initial_state_is_applied_only_once(chat, tmp_path):
    for line in ("hello x", "hello"):
        chat.deliver([(at(0), line)])
        job = words.stream_running_counts(
            chat.stream, {"hello": 5, "idle": 1}, create_target(tmp_path)
        )
        counts_df = job.result()
    assert_rows(counts_df, [("hello", 7), ("idle", 1), ("x", 1)])


def test_late_event_merges_two_sessions(chat, tmp_path):
    for event_times in ((0, 20, 30.5), (10,)):
        chat.deliver([(at(event_time), "w") for event_time in event_times])
        sessions_df = words.stream_sessions(
            chat.stream, create_target(tmp_path)
        ).result()
    assert_rows(
        sessions_df, [("w", at(0), at(30), 30, 3), ("w", at(30.5), at(40.5), 10, 1)]
    )


def test_new_session_starts_after_idle_timeout(chat, tmp_path):
    for batch in ([(at(0), "w w"), (at(99), "w")], [(at(100), "w")]):
        chat.deliver(batch)
        sessions_df = words.stream_idle_sessions(
            chat.stream, create_target(tmp_path), "1 second"
        ).result()
    assert_rows(sessions_df, [("w", 3, at(0), at(99)), ("w", 1, at(100), at(100))])


def test_windowed_counts_are_published_in_window_order(chat, tmp_path):
    chat.deliver([(at(event_time), "b a") for event_time in (40, 0, 20)])
    words.stream_windowed_counts(chat.stream, create_target(tmp_path)).result()
    files = sorted(tmp_path.glob("output/*/*.parquet"))
    window_starts = [
        start
        for file in files
        for start in pq.read_table(file)["window_start"].to_pylist()
    ]
    assert len(window_starts) == 12 and window_starts == sorted(window_starts)


def test_interval_split_across_out_of_order_batches_is_reported_once(chat, tmp_path):
    statement = (
        "SELECT interval_start, count(*) AS n FROM {words} GROUP BY ALL HAVING n < 4"
    )
    first_batch = [(at(0), "a"), (at(1.2), "b c"), (at(2), "e"), (at(3), "f")]
    for batch in (first_batch, [(at(0), None)], [(at(1.7), "b"), (at(3.5), "f f f")]):
        chat.deliver(batch)
        job = word_reports.stream_sql_report(
            chat.stream, create_target(tmp_path), statement
        )
        report_df = job.result()
    assert_rows(report_df, [(at(0), 1), (at(1), 3), (at(2), 1)])


def test_dropped_word_count_accumulates_across_restarts_and_late_events(
    chat, tmp_path, caplog
):
    for batch in (
        [(at(0), "a x"), (at(2), "y"), (at(3), "z")],
        [(at(2.5), "y a"), (at(1), "a a")],
    ):
        chat.deliver(batch)
        with caplog.at_level("INFO", "tickstream"):
            job = word_reports.stream_filtered_counts(
                chat.stream, create_target(tmp_path), ["a"]
            )
            counts_df = job.result()
    assert_rows(counts_df, [(at(0), "x", 1, 1), (at(2), "y", 2, 4), (at(3), "z", 1, 4)])
    assert caplog.messages[-1] == "4 excluded words dropped so far"


def test_duplicate_words_in_score_table_are_ranked_separately(spark, chat, tmp_path):
    score_rows = [("up", 2), ("up", 1), ("down", -3), ("flat", None), (None, 5)]
    scores_df = create_df(spark, "word string, score int", score_rows)
    for batch in ([(at(1), "up down flat"), (at(5), "later")], [(at(4.9), "up")]):
        chat.deliver(batch)
        job = word_reports.stream_happiest_words(
            chat.stream, scores_df, create_target(tmp_path)
        )
        happiest_df = job.result()
    assert_rows(
        happiest_df.drop("interval_start"),
        [(1, "up", 2, 4), (2, "up", 2, 2), (3, "down", 1, -3)],
    )
