"""Tests for dashboard panels, using stored metrics with malformed and edge-case values."""

import pytest

from tests.support import INF, T0_MS, assert_rows, at, create_df, table
from tickstream.jobs.dashboard import Dashboard
from tickstream.operators import series, serving


def stored_row(symbol, seconds, price, suffix=""):
    end_ms = str(T0_MS + seconds * 1_000)
    return (f"{symbol}#{end_ms}{suffix}", symbol, end_ms, price)


@pytest.fixture(scope="module")
def stored(spark):
    rows = [
        stored_row("A", -130, "1.0"),
        stored_row("A", -120, "10.0"),
        stored_row("A", -120, "11.0", "#2"),
        stored_row("A", -10, " 1.5E1 "),
        stored_row("B", -20, "Infinity"),
        stored_row("B", 0, "NaN"),
        stored_row(None, -30, "3"),
        ("C#junk", "C", "12.5", "5d"),
    ]
    return table(spark, "metric_store", rows)


def test_refresh_computes_all_panels(stored):
    panels = Dashboard(stored, now=at(0)).panels()
    assert_rows(panels["key_figures"], [(8, 3, 6, at(-10), 10, 90, 120)])
    assert_rows(
        panels["price_trend"],
        [("A", at(-120), 11.0), ("A", at(-10), 15.0), ("B", at(-20), INF)],
    )
    assert_rows(panels["price_change"], [("A", at(-120), 1.0), ("A", at(-10), 5.0)])
    assert_rows(
        panels["symbol_shares"],
        [(1, "A", 4, 50, 50), (2, "B", 2, 25, 25), (3, "C", 1, 12, 12)],
    )
    assert panels["table"].columns == list(serving.DISPLAY_LABELS.values())
    assert panels["table"].count() == 8


def test_empty_table_returns_empty_panels(spark):
    dashboard = Dashboard(table(spark, "metric_store", []))
    assert all(panel.isEmpty() for panel in dashboard.panels().values())
    assert dashboard.annotated_rows().isEmpty()


def test_pagination_orders_by_row_key_not_timestamp(stored):
    first_page = serving.get_page_by_key(stored, 2)
    assert_rows(first_page.select("place", "symbol"), [(1, None), (2, "C")])
    second_page = serving.get_page_by_key(stored, 2, below="C#junk")
    assert_rows(second_page.select("place", "avg_price"), [(1, "NaN"), (2, "Infinity")])


@pytest.mark.parametrize(
    "now, age, freshness",
    [(-11, 0, None), (-10.4, 0, 100), (-2.4, 7, 93), (500, 510, 0)],
)
def test_age_is_truncated_toward_zero(stored, now, age, freshness):
    kpis = serving.key_figures(serving.to_display_rows(stored), at(now))
    assert_rows(kpis.select("age_seconds", "freshness"), [(age, freshness)])


def test_missing_columns_have_defaults(stored):
    display_rows = serving.with_default_symbol(
        serving.to_display_rows(stored.drop("symbol"))
    )
    assert_rows(display_rows.select("symbol").distinct(), [("UNKNOWN",)])
    assert (
        serving.to_display_rows(stored.drop("window_end_ms"))
        .filter(serving.is_plottable())
        .isEmpty()
    )


def test_shares_are_truncated_and_bars_have_minimum_length(spark):
    symbols = create_df(
        spark, "symbol string", [("A",)] * 29 + [("B",)] + [(None,)] * 70
    )
    assert_rows(
        serving.symbol_shares(symbols), [(1, "A", 29, 28, 28), (2, "B", 1, 1, 6)]
    )


def test_pivot_includes_all_symbols_without_watchlist(spark):
    points = [("A.x", at(0), 1.0), ("a.x", at(0), 2.0), ("B", at(10), 3.0)]
    prices = create_df(
        spark, "symbol string, event_time timestamp, price double", points
    )
    pivoted = series.pivot_by_symbol(prices, "price")
    assert pivoted.columns == ["event_time", "a.x", "b", "a.x_2"]
    assert_rows(pivoted, [(at(0), 1.0, None, 2.0), (at(10), None, 3.0, None)])
    assert_rows(
        series.pivot_by_symbol(prices, "price", ["B"]), [(at(0), None), (at(10), 3.0)]
    )
