"""Tests for window metrics and market analytics on parsed trades."""

import math
import random
import re

import pytest

from tests.support import (
    INF,
    NAN,
    assert_rows,
    at,
    create_trade_log,
    trade_message,
    physical_plan,
    table,
)
from tickstream.operators import log_health, market
from tickstream.operators.metrics import merge_anomaly_episodes, window_metrics
from tickstream.operators.trades import parse_valid_trades
from tickstream.settings import WindowRule


def create_trades_df(spark, messages):
    return parse_valid_trades(create_trade_log(spark, messages))


def test_trade_is_assigned_to_three_end_exclusive_windows(spark):
    metrics = window_metrics(
        create_trades_df(
            spark, [trade_message(0, price=10), trade_message(9.999, price=30)]
        )
    )
    assert_rows(
        metrics.select("window_start", "window_end", "avg_price", "trade_count"),
        [(at(start), at(start + 30), 20.0, 2) for start in (-20, -10, 0)],
    )


def test_price_range_and_anomaly_flag(spark):
    prices_by_symbol = {
        "calm": [100, 100.3],
        "wild": [100, 101],
        "zero": [0],
        "nan": ["NaN", 1],
        "infinite": ["Infinity", 1],
    }
    trades = create_trades_df(
        spark,
        [
            trade_message(0, s, p)
            for s, prices in prices_by_symbol.items()
            for p in prices
        ],
    )
    metrics = window_metrics(trades, WindowRule(slide="30 seconds"))
    assert_rows(
        metrics.select("symbol", "avg_price", "price_range_pct", "anomaly"),
        [
            ("calm", 100.15, 0.29955067398901364, False),
            ("wild", 100.5, 0.9950248756218906, True),
            ("zero", 0.0, 0.0, False),
            ("nan", NAN, NAN, True),
            ("infinite", INF, NAN, True),
        ],
    )


@pytest.mark.parametrize("length, slide", [(30, 10), (25, 10), (20, 20)])
def test_window_metrics_match_brute_force(spark, length, slide):
    rng = random.Random(1)
    trades = [
        (rng.randrange(120), rng.choice("AB"), rng.randint(1, 9)) for _ in range(60)
    ]
    expected = []
    for symbol in "AB":
        for start in range(-40, 120, slide):
            prices = [
                p for t, s, p in trades if s == symbol and start <= t < start + length
            ]
            if prices:
                mean = sum(prices) / len(prices)
                expected.append(
                    (symbol, at(start), at(start + length), mean, len(prices))
                )
    rule = WindowRule(f"{length} seconds", f"{slide} seconds")
    metrics = window_metrics(
        create_trades_df(spark, [trade_message(*trade) for trade in trades]), rule
    )
    columns = ["symbol", "window_start", "window_end", "avg_price", "trade_count"]
    assert_rows(metrics.select(*columns), expected)


def test_metrics_plan_has_one_shuffle_and_no_python_udfs(spark):
    plan = physical_plan(window_metrics(create_trades_df(spark, [trade_message()])))
    assert plan.count("hashpartitioning") == 1
    assert "partial_" in plan
    assert "Python" not in plan


def test_non_anomalous_window_ends_anomaly_episode(spark):
    messages = [
        trade_message(0, price=100),
        trade_message(1, price=110),
        trade_message(40),
        trade_message(41, price=102),
    ]
    episodes = merge_anomaly_episodes(window_metrics(create_trades_df(spark, messages)))
    assert_rows(
        episodes,
        [
            ("AAA", at(-20), at(30), 3, 10 / 105 * 100),
            ("AAA", at(20), at(70), 3, 2 / 101 * 100),
        ],
    )


def test_candles_break_ties_by_log_position_and_ignore_invalid_quantities(spark):
    messages = [
        trade_message(5, price=3, q="?"),
        trade_message(1, price=2, q=1),
        trade_message(1, price=9, q=3),
        trade_message(5, price=4, q=-1),
        trade_message(1, "BBB", 7, q="NaN"),
    ]
    assert_rows(
        market.candles(create_trades_df(spark, messages)),
        [
            ("AAA", at(-20), 2.0, 9.0, 2.0, 4.0, 4, 4.0, 29 / 4),
            ("BBB", at(-20), 7.0, 7.0, 7.0, 7.0, 1, 0.0, None),
        ],
    )


def test_candles_use_hash_aggregate_and_order_by_partition_then_offset(spark):
    records = [(0, 2**62, 1), (0, 2**62 + 1, 2), (1, -5, 3)]
    rows = [
        (offset, partition, at(0), None, trade_message(price=price))
        for partition, offset, price in records
    ]
    candles = market.candles(parse_valid_trades(table(spark, "trade_log", rows)))
    assert_rows(candles.select("open_price", "close_price"), [(1.0, 3.0)])
    assert (
        re.findall(r"\(\d+\) (\w*Aggregate|Sort)", physical_plan(candles))[0]
        == "HashAggregate"
    )


def test_drawdowns_and_returns_span_time_buckets(spark):
    prices = {0: 50, 0.001: 100, 9: 0, 10: 80, 40_000: 25, 10**9: 200}
    messages = [
        trade_message(seconds, price=price) for seconds, price in prices.items()
    ] + [trade_message(0, "B")]
    volatility = 100 * math.hypot(*map(math.log, (2, 0.8, 25 / 80, 8)))
    expected = [("AAA", 5, volatility, 75.0), ("B", 1, 0.0, 0.0)]
    assert_rows(market.risk_profiles(create_trades_df(spark, messages)), expected)


def test_trade_at_session_gap_boundary_extends_burst(spark):
    trades = create_trades_df(
        spark, [trade_message(seconds) for seconds in (0, 10, 15, 25, 35.001)]
    )
    assert_rows(
        market.bursts(trades).select("session_start", "session_end", "trade_count"),
        [(at(0), at(35), 4), (at(35.001), at(45.001), 1)],
    )


def test_asof_join_matches_latest_completed_window_regardless_of_age(spark, as_if_huge):
    messages = [
        trade_message(0, price=10),
        trade_message(10, price=20),
        trade_message(90_000, price=30),
    ]
    messages += [trade_message(0, "FREE", 0), trade_message(10, "FREE", 1)]
    joined = market.join_moving_average(create_trades_df(spark, messages))
    assert_rows(
        joined.select("log_offset", "window_end", "moving_avg", "price_ratio"),
        [
            (0, None, None, None),
            (1, at(10), 10.0, 2.0),
            (2, at(40), 20.0, 1.5),
            (3, None, None, None),
            (4, at(10), 0.0, None),
        ],
    )


def test_demean_prices_suppresses_floating_point_noise(spark, as_if_huge):
    messages = [trade_message(price=0.1)] * 30 + [
        trade_message(0, "B", 1),
        trade_message(0, "B", 3),
    ]
    demeaned = market.demean_prices(create_trades_df(spark, messages))
    assert sorted(row.centred_price for row in demeaned.collect()) == [
        -1.0,
        *[0.0] * 30,
        1.0,
    ]


def test_finds_offset_gaps_regardless_of_row_order(spark, monkeypatch):
    monkeypatch.setattr(log_health, "_OFFSETS_PER_BLOCK", 32)
    rng = random.Random(2)
    offsets_by_partition = {
        partition: [
            n for n in range(3, 400) if rng.random() < 0.9 and not 96 <= n < 200
        ]
        for partition in (0, 1)
    }
    log = table(
        spark,
        "trade_log",
        [(n, p, at(n)) for p, offsets in offsets_by_partition.items() for n in offsets],
    )
    expected = [
        (partition, low + 1, high - 1, high - low - 1, at(low), at(high))
        for partition, offsets in offsets_by_partition.items()
        for low, high in zip(offsets, offsets[1:])
        if high > low + 1
    ]
    assert_rows(log_health.find_offset_gaps(log), expected)
    assert_rows(log_health.find_offset_gaps(log.repartition(3, "logged_at")), expected)
