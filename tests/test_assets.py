"""Tests for asset CSV parsing, enrichment and subscriptions, using synthetic data."""

import pytest

from tests.support import assert_rows, create_df, physical_plan
from tickstream.operators.assets import (
    asset_details,
    feed_symbols,
    subscription,
    with_assets,
)
from tickstream.sources.assets import LISTING_COLUMNS, read_asset_csv, read_lines

HEADER = "symbol,asset_name,category,risk_tier\n"
LINES = """BBB,"Bee, the coin",coin,Low
AAA,First,coin,High,surplus

\t
 AAA ,Padded
AAA,,coin,Medium
,Nameless,coin,Low
aaa
"""


@pytest.fixture
def asset_csv(tmp_path):
    path = tmp_path / "assets.csv"
    path.write_text(HEADER + LINES)
    return str(path)


def test_read_asset_csv_preserves_whitespace_and_duplicates(spark, asset_csv, caplog):
    with caplog.at_level("INFO", "tickstream"):
        listings = read_asset_csv(spark, asset_csv)
    assert "loaded 6 asset listings" in caplog.text
    assert_rows(
        listings.select(*LISTING_COLUMNS),
        [
            ("BBB", "Bee, the coin", "Low"),
            ("AAA", "First", "High"),
            (" AAA ", "Padded", None),
            ("AAA", None, "Medium"),
            (None, "Nameless", "Low"),
            ("aaa", None, None),
        ],
    )


def test_read_asset_csv_skips_unicode_whitespace_lines(spark, tmp_path):
    (tmp_path / "blank.csv").write_text(HEADER + "\xa0\u3000\n", encoding="utf-8")
    assert read_asset_csv(spark, str(tmp_path / "blank.csv")).isEmpty()


def test_enrichment_uses_last_non_null_value_per_column(spark, asset_csv):
    symbols = create_df(spark, "symbol string", [("AAA",), ("ZZZ",), (None,)])
    enriched = with_assets(symbols, asset_details(read_asset_csv(spark, asset_csv)))
    assert_rows(
        enriched, [("AAA", "First", "Medium"), ("ZZZ", None, None), (None, None, None)]
    )
    assert "BroadcastHashJoin" in physical_plan(enriched)


def test_subscription_orders_symbols_by_first_occurrence(spark, asset_csv):
    streams = subscription(feed_symbols(read_lines(spark, asset_csv)))
    assert_rows(streams, [(3, "bbb@trade/aaa@trade/aaa@trade")])


def test_subscription_raises_without_symbols(spark, tmp_path):
    (tmp_path / "empty.csv").write_text(HEADER + " ,Nameless\n")
    with pytest.raises(ValueError, match="no symbol"):
        subscription(feed_symbols(read_lines(spark, str(tmp_path / "empty.csv"))))
