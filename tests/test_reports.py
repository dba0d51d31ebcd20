"""Report and audit tests using small inputs with hand-computed expected results."""

from tests.support import (
    T0_MS,
    assert_rows,
    at,
    create_df,
    create_trade_log,
    trade_message,
    table,
)
from tickstream.operators import (
    assets,
    history,
    log_health,
    market,
    metrics,
    store_health,
)
from tickstream.operators.trades import parse_valid_trades
from tickstream.plans.follows import named_subgraph_ranks
from tickstream.settings import WindowRule

POINTS_SCHEMA = "row_key string, symbol string, event_time timestamp, avg_price double"

# Start of the UTC hour containing ``at(0)``.
HOUR = at(-800)


def create_trades_df(spark, *messages):
    return parse_valid_trades(create_trade_log(spark, list(messages)))


def create_three_windows(spark):
    """Return window metrics with price ranges of 100% and 0% for symbol A, and 2% for B."""
    prices = [(0, "A", 1), (1, "A", 3), (10, "A", 2), (0, "B", 99), (1, "B", 101)]
    trades_df = create_trades_df(spark, *[trade_message(*trade) for trade in prices])
    return metrics.window_metrics(trades_df, WindowRule("10 seconds", "10 seconds"))


def test_movers_are_ranked_by_absolute_change(spark):
    prices = {
        "up": (10.0, 12.0),
        "down": (10.0, 0.0, 5.0),
        "flat": (1.0, 1.0),
        "lone": (7.0,),
    }
    rows = [
        ("", symbol, at(n), p)
        for symbol, series in prices.items()
        for n, p in enumerate(series)
    ]
    assert_rows(
        history.rank_hourly_movers(create_df(spark, POINTS_SCHEMA, rows), 2),
        [(HOUR, 1, "down", 10.0, 5.0, -50.0), (HOUR, 2, "up", 10.0, 12.0, 20.0)],
    )


def test_merge_series_keeps_timestamps_from_both_sides(spark):
    prices_df = create_df(
        spark, POINTS_SCHEMA, [("", "AAA", at(0), 1.0), ("", "AAA", at(10), 2.0)]
    )
    assert_rows(
        market.merge_series(
            prices_df,
            create_trades_df(
                spark, trade_message(0), trade_message(9), trade_message(10)
            ),
        ),
        [
            ("AAA", at(0), 1, 1.0, None),
            ("AAA", at(10), 2, 2.0, 2),
            ("AAA", at(20), 3, None, 1),
        ],
    )


def test_anomaly_rates_by_tier_and_by_threshold(spark):
    details_df = create_df(
        spark, "symbol string, risk_tier string, asset_name string", [("A", "High")]
    )
    assert_rows(
        metrics.compute_anomaly_rates_by_tier(create_three_windows(spark), details_df),
        [(HOUR, "High", 1, 2, 1, 0.5), (HOUR, None, 1, 1, 1, 1.0)],
    )
    assert_rows(
        metrics.count_flagged_by_threshold(create_three_windows(spark), [1, 2, 100]),
        [(1.0, 2, 2, 2 / 3), (2.0, 1, 1, 1 / 3), (100.0, 0, 0, 0.0)],
    )


def test_coverage_reports_each_status(spark):
    listings_df = create_df(
        spark, "symbol string", [(symbol,) for symbol in ("A", "B", "B", "C", "", None)]
    )
    coverage_df = assets.coverage(
        create_trades_df(spark, *[trade_message(0, symbol) for symbol in "ABD"]),
        listings_df,
    )
    expected = [
        ("A", "covered"),
        ("B", "ambiguous"),
        ("C", "silent"),
        ("D", "unlisted"),
    ]
    assert_rows(coverage_df.select("symbol", "coverage"), expected)


def test_only_identical_trades_count_as_duplicates(spark):
    trades_df = create_trades_df(
        spark, *[trade_message(t=1)] * 3, trade_message(t=2), trade_message(0, "B", t=1)
    )
    assert_rows(log_health.count_duplicate_trades(trades_df), [("AAA", 2, 1, 2)])


def test_store_audits_detect_invalid_cells_and_window_drift(spark):
    counts = {
        f"A#{T0_MS + 10_000}": "2",
        f"B#{T0_MS + 10_000}": "two",
        "x": "",
        "y": None,
    }
    rows = [{"row_key": key, "trade_count": count} for key, count in counts.items()]
    stored_df = table(spark, "metric_store", rows)
    states_df = store_health.count_cell_states(stored_df).filter(
        "column_name = 'trade_count'"
    )
    assert_rows(states_df, [("trade_count", 1, 1, 1, 1)])
    assert_rows(
        store_health.compute_drift(stored_df, create_three_windows(spark)),
        [(HOUR, 3, 1, 1)],
    )


def test_logs_top_five_named_members_by_rank(spark, tmp_path, caplog):
    edges = [(member_id, member_id + 1, 1.0) for member_id in range(7)]
    profiles = [
        (member_id, "handle", "Name" if member_id < 7 else "") for member_id in range(8)
    ]
    for name, rows in (("follow_edges", edges), ("member_profiles", profiles)):
        table(spark, name, rows).write.parquet(f"{tmp_path}/{name}.parquet")
    with caplog.at_level("INFO", "tickstream"):
        named_subgraph_ranks(spark, str(tmp_path))
    (top_members,) = caplog.records[-1].args
    assert [member["member_id"] for member in top_members] == [6, 5, 4, 3, 2]
