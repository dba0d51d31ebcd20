"""Tests for click counters, sessionization and access log parsing, using synthetic data."""

import random

import pytest

from tests.support import (
    FileStreamSource,
    assert_rows,
    at,
    create_df,
    table,
    create_target,
)
from tickstream.operators import clicks
from tickstream.operators.access_log import request_totals
from tickstream.operators.sessions import CLOSE_EVENT, OPEN_EVENT, sessionize
from tickstream.sources.tables import SCHEMAS
from tickstream.streaming.clicks import stream_closed_sessions, stream_counter


@pytest.fixture(scope="module")
def events():
    """Generate (member_id, second, is_close) events with many timestamp ties and repeated closes."""
    rng = random.Random(3)
    return [
        (rng.randrange(3), rng.randrange(90), rng.random() < 0.2) for _ in range(150)
    ]


def view(member_id, second, is_close):
    event_type = CLOSE_EVENT if is_close else OPEN_EVENT
    return {"member_id": member_id, "viewed_at": at(second), "event_type": event_type}


def expected_sessions(events):
    """Compute reference sessions as (member_id, start, end, event_count, is_closed) tuples."""
    sessions = []
    for member_id, second, is_close in sorted(events):
        end = second if is_close else second + 5
        if sessions and sessions[-1][0] == member_id and second < sessions[-1][2]:
            sessions[-1] = (
                member_id,
                sessions[-1][1],
                end,
                sessions[-1][3] + 1,
                is_close,
            )
        else:
            sessions.append((member_id, second, end, 1, is_close))
    return sessions


def test_sessionize_matches_brute_force(spark, events):
    events = [*events, *[(1, 40, True)] * 3]
    ignored_rows = [
        {"member_id": 1, "viewed_at": at(3), "event_type": "other"},
        view(None, 3, False),
    ]
    views = table(
        spark, "page_views", [view(*event) for event in events] + ignored_rows
    )
    expected, session_numbers = [], {}
    for member_id, start, end, count, is_closed in expected_sessions(events):
        session_numbers[member_id] = session_numbers.get(member_id, 0) + 1
        expected.append(
            (
                member_id,
                session_numbers[member_id],
                at(start),
                (end - start) * 1_000,
                count,
                is_closed,
            )
        )
    assert_rows(sessionize(views), expected)


def test_streaming_sessions_handle_out_of_order_events_and_evict_state(
    spark, events, tmp_path
):
    source = FileStreamSource(spark, tmp_path / "views", SCHEMAS["page_views"])
    rng = random.Random(4)
    arrivals = sorted(events, key=lambda event: event[1] + rng.uniform(0, 10))
    for batch in (arrivals[:50], arrivals[50:100], arrivals[100:] + [(7, 0, False)]):
        source.deliver([view(*event) for event in batch])
        job = stream_closed_sessions(source.stream, create_target(tmp_path))
        emitted = job.result()
    watermark = max(second for _, second, _ in events) - 10
    expected = [
        (member_id, at(start), (end - start) * 1_000, count)
        for member_id, start, end, count, _ in expected_sessions(events)
        if end < watermark
    ]
    assert_rows(emitted, expected)
    state_metrics = [
        progress.stateOperators[0] for progress in job.query.recentProgress
    ]
    late_event_and_timer_rows = 2
    assert (
        sum(state.numRowsDroppedByWatermark for state in state_metrics)
        == late_event_and_timer_rows
    )
    assert sum(state.numRowsRemoved for state in state_metrics) > 0
    latest_batch = spark.read.parquet(str(max((tmp_path / "output").iterdir())))
    assert latest_batch.filter("open_until IS NOT NULL").count() <= 3


def test_inactive_session_times_out_when_watermark_advances(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path / "views", SCHEMAS["page_views"])
    for batch, expected in (
        ([(1, 0), (2, 15)], []),
        ([(2, 15.001)], [(1, at(0), 5_000, 1)]),
    ):
        source.deliver([view(*event, False) for event in batch])
        assert_rows(
            stream_closed_sessions(source.stream, create_target(tmp_path)).result(),
            expected,
        )


def test_active_members_match_brute_force(spark):
    rng = random.Random(5)
    arrivals = [
        (rng.randrange(900) / 2, rng.choice([None, 1, 2, 3, -4])) for _ in range(80)
    ]
    views = table(
        spark,
        "page_views",
        [{"arrived_at": at(t), "member_id": m} for t, m in arrivals],
    )
    windows = {
        s: {m for t, m in arrivals if s <= t < s + 15} for s in range(-16, 450, 2)
    }
    assert_rows(
        clicks.active_members(views),
        [
            (at(s), at(s + 15), len(members - {None}))
            for s, members in windows.items()
            if members
        ],
    )


def test_error_rate_at_threshold_is_not_flagged(spark):
    statuses_by_zip = {1: [200] * 19 + [404], None: [200] * 18 + [None]}
    rows = [
        {"arrived_at": at(0), "zip_code": zip_code, "status": status}
        for zip_code, statuses in statuses_by_zip.items()
        for status in statuses
    ]
    rates = clicks.zip_error_rates(table(spark, "page_views", rows))
    assert_rows(
        rates.groupBy("zip_code", "error_count", "flagged").count(),
        [(1, 1, False, 15), (None, 1, True, 15)],
    )


def test_streaming_counter_accumulates_across_batches(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path / "views", SCHEMAS["page_views"])
    for member_ids in ([-3, 11, None], [7]):
        source.deliver(
            [
                {"arrived_at": at(0.5), "member_id": member_id}
                for member_id in member_ids
            ]
        )
        counts = stream_counter(
            "remainder-counts", source.stream, create_target(tmp_path)
        ).result()
    assert_rows(counts, [(at(0), 7, 2), (at(0), 1, 1)])


def test_malformed_and_anonymous_log_lines_group_under_null_key(spark):
    def build_log_line(user, size, suffix=""):
        request = f'"GET / HTTP/1.1" 200 {size} "http://site.test/" "agent"{suffix}'
        return f"192.0.2.1 - {user} [10/Mar/2025:21:00:00 +0000] {request}"

    lines = [
        build_log_line('"ann"', 5),
        build_log_line('"ann"', 2**40, ' "more"\nand more'),
        build_log_line("-", "-"),
        build_log_line("-", 2**70),
        build_log_line('"-"', 7),
        build_log_line('"ann"', 9)[:60],
        f" {build_log_line('-', 9)}",
        None,
    ]
    assert_rows(
        request_totals(create_df(spark, "line string", [(text,) for text in lines])),
        [
            ("192.0.2.1", '"ann"', "GET / HTTP/1.1", 2, 2**40 + 5),
            ("192.0.2.1", "-", "GET / HTTP/1.1", 2, 0),
            (None, None, None, 4, 7),
        ],
    )
