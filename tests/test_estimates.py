"""Tests comparing approximate distinct counts and quantiles with exact DuckDB results."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support import connect_duckdb, collect_sorted_rows, sample_dir
from tickstream.plans import clicks, dashboard, feed, market
from tickstream.plans.inputs_sql import TRADES, cell_number, assign_sliding_windows


@pytest.fixture
def data_dir():
    return sample_dir("sf0.01")


def zip_with_exact_rows(estimates, data_dir, sql):
    return zip(
        collect_sorted_rows(estimates),
        collect_sorted_rows(connect_duckdb(data_dir).sql(sql).to_arrow_table()),
        strict=True,
    )


def assert_quantiles(estimates, sorted_values, rank_error):
    tolerance = rank_error * len(sorted_values) + 1
    for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= quantile * len(sorted_values)
            <= max_rank + tolerance
        )


def test_approx_active_symbols_within_tolerance(spark, data_dir):
    sql = f"""
        SELECT grain, CASE grain WHEN 'minute' THEN date_trunc('minute', event_time)
                                 WHEN 'hour' THEN date_trunc('hour', event_time) END,
               count(*), count(DISTINCT symbol)
        FROM (SELECT *, unnest(['minute', 'hour', 'all']) AS grain FROM {TRADES})
        GROUP BY ALL
    """
    for approx, exact in zip_with_exact_rows(
        market.approx_active_symbols(spark, data_dir), data_dir, sql
    ):
        assert approx[:3] == exact[:3]
        assert approx[3] == pytest.approx(exact[3], rel=0.05, abs=2)


def test_approx_active_members_within_tolerance(spark, data_dir):
    sql = f"""
        SELECT window_start, window_end, count(*), count(DISTINCT member_id)
        FROM {assign_sliding_windows("page_views", 15, 2)}
        GROUP BY ALL
    """
    estimates = clicks.stream_approx_active_users(spark, data_dir)
    for approx, exact in zip_with_exact_rows(estimates, data_dir, sql):
        assert approx[:3] == exact[:3]
        assert approx[3] == pytest.approx(exact[3], rel=0.1, abs=2)


def test_approx_delay_quantiles_within_rank_error(spark, data_dir):
    sql = f"""
        SELECT date_trunc('hour', logged_at), count(*), count(*) FILTER (delay > 120000),
               max(delay), list(delay ORDER BY delay)
        FROM (SELECT *, epoch_us(logged_at) // 1000 - event_ms AS delay FROM {TRADES})
        GROUP BY ALL
    """
    for approx, exact in zip_with_exact_rows(
        feed.approx_delay_quantiles(spark, data_dir), data_dir, sql
    ):
        assert approx[:4] == exact[:4]
        assert_quantiles(approx[4:], exact[4], rank_error=0.001)


def test_approx_range_quantiles_within_rank_error(spark, data_dir):
    sql = f"""
        SELECT symbol, count(*), count(*) FILTER (pct > 0.3::DOUBLE), list(pct ORDER BY pct)
        FROM (SELECT symbol, {cell_number("price_range_pct")} AS pct FROM metric_store)
        WHERE symbol IS NOT NULL AND isfinite(pct)
        GROUP BY ALL
    """
    estimates = dashboard.approx_range_quantiles(spark, data_dir)
    for approx, exact in zip_with_exact_rows(estimates, data_dir, sql):
        assert approx[:3] == exact[:3]
        assert_quantiles(approx[3:], exact[3], rank_error=0.01)
