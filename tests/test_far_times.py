"""Tests that wrong-unit and out-of-range timestamps neither drop rows nor fail jobs."""

import pytest
from pyspark.sql import functions as F

from tests.support import (
    T0_MS,
    FileStreamSource,
    assert_rows,
    create_trade_log,
    trade_message,
    collect_sorted_rows,
    table,
    create_target,
)
from tickstream.operators import history, log_health, market, serving
from tickstream.operators.metrics import window_metrics
from tickstream.operators.trades import parse_valid_trades, with_verdict
from tickstream.sources.tables import SCHEMAS
from tickstream.streaming.trades import stream_metrics

T0_MICROS = T0_MS * 1_000
TIMES = [T0_MS, T0_MICROS, 2**62, 2**63 - 1, -(2**63)]


@pytest.fixture(scope="module")
def log(spark):
    return create_trade_log(spark, [trade_message(E=event_ms) for event_ms in TIMES])


def test_any_int64_event_time_passes_validation(log):
    assert_rows(with_verdict(log).groupBy("verdict").count(), [("valid", 5)])
    assert_rows(
        parse_valid_trades(log).select("event_ms", F.unix_millis("event_time")),
        [(event_ms, event_ms if event_ms in TIMES[:2] else None) for event_ms in TIMES],
    )
    delays = log_health.estimate_delay_quantiles(parse_valid_trades(log))
    assert_rows(
        delays.select("trade_count", "late_count", "max_delay_ms"), [(5, 1, 2**63 - 1)]
    )


def test_aggregations_count_all_eligible_trades(log):
    trades = parse_valid_trades(log)
    for aggregate, expected_count in (
        (window_metrics, 6),
        (market.bursts, 2),
        (market.candles, 5),
        (market.risk_profiles, 5),
        (market.active_symbol_estimates, 15),
    ):
        assert collect_sorted_rows(aggregate(trades).agg(F.sum("trade_count"))) == [
            (expected_count,)
        ]
    assert (
        len(
            collect_sorted_rows(market.join_moving_average(trades).select("moving_avg"))
        )
        == 5
    )


def test_stored_rows_with_out_of_range_timestamps_are_preserved(spark):
    rows = [(f"A#{end_ms}", "A", str(end_ms), "1.0") for end_ms in TIMES]
    metrics = table(spark, "metric_store", rows)
    assert (
        serving.to_display_rows(metrics)
        .filter(serving.is_plottable())
        .toArrow()
        .num_rows
        == 5
    )
    assert history.unpivot_prices(metrics).toArrow().num_rows == 5
    assert_rows(
        history.compute_daily_means(metrics).select("window_count"), [(1,), (1,), (3,)]
    )


def test_far_future_timestamp_does_not_close_windows(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path / "log", SCHEMAS["trade_log"])
    for event_times in (TIMES, [T0_MS]):
        source.deliver(
            [{"record_value": trade_message(E=event_ms)} for event_ms in event_times]
        )
        metrics = stream_metrics(source.stream, create_target(tmp_path)).result()
    assert_rows(metrics.select("trade_count"), [(2,)] * 3)
