"""Tests for the metric table, its underlying commit log and its maintenance jobs."""

import uuid
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import (
    T0_MS,
    assert_rows,
    at,
    create_df,
    create_trade_log,
    trade_message,
    collect_sorted_rows,
    table,
)
from tickstream.jobs import maintenance
from tickstream.operators import cells
from tickstream.operators.trades import parse_valid_trades
from tickstream.sources.filesystem import Folder
from tickstream.store import commits, keyed
from tickstream.store.archive import TradeArchive
from tickstream.store.metric_table import MetricTable

SCHEMA = "key string, price double, name string"
ASSET_DETAILS_SCHEMA = "symbol string, asset_name string, risk_tier string"


@pytest.fixture
def prices(spark, tmp_path):
    return keyed.KeyedTable(
        spark, str(tmp_path / "a, b"), StructType.fromDDL(SCHEMA), ["key"]
    )


def test_missing_table_reads_as_empty(prices):
    assert_rows(prices.read(), [])
    assert_rows(prices.last_rows(3), [])


def test_upsert_keeps_latest_non_null_values(spark, prices):
    prices.upsert(
        create_df(spark, SCHEMA, [("b", 1.0, "Bee"), ("e", 5.0, None)]), "first"
    )
    prices.upsert(
        create_df(spark, SCHEMA, [("b", 2.0, None), ("a", 3.0, None)]), "second"
    )
    assert_rows(prices.read(), [("a", 3.0, None), ("b", 2.0, "Bee"), ("e", 5.0, None)])
    assert_rows(prices.last_rows(2), [("b", 2.0, "Bee"), ("e", 5.0, None)])


def test_upsert_is_idempotent_per_commit_label(spark, prices):
    for price, label in ((1.0, "first"), (2.0, "second"), (1.0, "first")):
        prices.upsert(create_df(spark, SCHEMA, [("b", price)]), label)
    assert_rows(prices.read(), [("b", 2.0, None)])


def test_upsert_rejects_schema_mismatch(spark, prices):
    with pytest.raises(ValueError, match="takes the columns"):
        prices.upsert(
            create_df(spark, "key string, price string, name string", []), "batch"
        )


def test_failed_write_is_not_visible_and_can_be_retried(spark, prices):
    df = spark.range(1).selectExpr("'b' AS key", "1D AS price", "'Bee' AS name")
    with pytest.raises(PySparkException):
        prices.upsert(
            df.withColumn("name", F.raise_error("lost").cast("string")), "batch"
        )
    assert_rows(prices.read(), [])
    assert prices.upsert(df, "batch")
    assert_rows(prices.read(), [("b", 1.0, "Bee")])


def test_compaction_preserves_rows(spark, prices, monkeypatch):
    monkeypatch.setattr(keyed, "MOST_LIVE_COMMITS", 2)
    for batch_id in range(5):
        name = "kept" if batch_id == 0 else None
        prices.upsert(
            create_df(spark, SCHEMA, [("all", batch_id, name), (f"k{batch_id}", 0)]),
            f"b{batch_id}",
        )
        assert len(prices.commits.live()) <= 2
    expected = [
        ("all", 4.0, "kept"),
        *[(f"k{batch_id}", 0.0, None) for batch_id in range(5)],
    ]
    assert_rows(prices.read(), expected)
    prices.compact()
    assert len(prices.commits.live()) == 1
    assert_rows(prices.read(), expected)


def test_upsert_stays_idempotent_after_commit_cleanup(spark, prices, monkeypatch):
    monkeypatch.setattr(commits, "READER_GRACE_SECONDS", 0)
    stream_id = uuid.uuid4()
    labels = ["2025-03", f"{stream_id}-0", f"{stream_id}-1"]
    for price, label in enumerate(labels):
        prices.upsert(create_df(spark, SCHEMA, [("b", price)]), label)
        prices.compact()
    assert len(prices.commits.listing().started) == 1
    stale_df = create_df(spark, SCHEMA, [("b", -1.0)])
    assert not any(prices.upsert(stale_df, label) for label in labels)
    assert_rows(prices.read(), [("b", 2.0, None)])
    assert prices.upsert(stale_df, "2025-02")


def test_upsert_lists_directory_once(spark, prices, monkeypatch):
    list_calls, original_names = [], Folder.names
    monkeypatch.setattr(
        Folder,
        "names",
        lambda folder: list_calls.append(folder) or original_names(folder),
    )
    prices.upsert(create_df(spark, SCHEMA, [("b", 1.0)]), "first")
    assert len(list_calls) == 1


def test_rewrite_from_stale_snapshot_fails_without_losing_commits(spark, tmp_path):
    metric_table = MetricTable(spark, str(tmp_path))
    metric_table.upsert(table(spark, "metric_store", [("early",)]), "early")
    stale_df = metric_table.read()
    listing = metric_table.commits.listing()
    metric_table.upsert(table(spark, "metric_store", [("late",)]), "late")
    with pytest.raises(commits.ConcurrentWriteError):
        maintenance.reenrich(
            stale_df, create_df(spark, ASSET_DETAILS_SCHEMA, []), str(tmp_path)
        )
    with pytest.raises(commits.ConcurrentWriteError):
        metric_table.commits.append(stale_df, "overtaken", listing.live, listing)
    assert_rows(metric_table.read().select("row_key"), [("early",), ("late",)])


def test_append_fails_on_concurrent_rewrite_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    early_df, slow_df = (
        create_df(spark, SCHEMA, [(key,)]) for key in ("early", "slow")
    )
    writer, rewriter = (
        commits.CommitLog(spark, str(tmp_path), slow_df.schema) for _ in range(2)
    )
    writer.append(early_df, "early")

    def commit_after_rewrite(folder, name, text):
        monkeypatch.undo()
        snapshot_df = rewriter.read()
        rewriter.replace(snapshot_df, "rewrite", based_on=snapshot_df)
        folder.write_note(name, text)

    monkeypatch.setattr(Folder, "write_note", commit_after_rewrite)
    with pytest.raises(commits.ConcurrentWriteError):
        writer.append(slow_df, "slow")
    assert writer.append(slow_df, "slow")
    assert_rows(writer.read().select("key"), [("early",), ("slow",)])


def test_writer_deletes_only_its_own_obsolete_commits(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(commits, "READER_GRACE_SECONDS", 0)
    df = create_df(spark, SCHEMA, [("a", 1.0)])
    commits.CommitLog(spark, str(tmp_path), df.schema).replace(df, "earlier-run")
    commit_log = commits.CommitLog(spark, str(tmp_path), df.schema)
    commit_log.replace(df, "own")
    commit_log.replace(df, "newest")
    assert [path.name.split("-", 2)[2] for path in sorted(tmp_path.iterdir())] == [
        "earlier-run",
        "newest",
    ]
    assert [path.endswith("earlier-run") for path in commit_log.obsolete()] == [True]


def test_puts_serialize_cells_as_exact_strings_and_omit_nulls(spark):
    metrics_df = create_df(
        spark,
        "symbol string, event_time timestamp, avg_price double, max_price double, anomaly boolean",
        [("AAA", at(0), 100.0, 1e10, False)],
    )
    puts_df = cells.as_puts(cells.stored_rows(metrics_df)).select(
        "row_key", F.inline("cells")
    )
    expected_cells = {
        "m:symbol": "AAA",
        "m:window_end_ms": str(T0_MS),
        "m:avg_price": "100.0",
        "m:max_price": "1.0E10",
        "m:anomaly": "false",
    }
    assert_rows(
        puts_df,
        [(f"AAA#{T0_MS}", name, value) for name, value in expected_cells.items()],
    )


def test_latest_cells_orders_by_batch_then_put_then_position(spark):
    puts = [
        (
            1,
            2,
            "k",
            [("m:a", "early"), ("m:a", "late"), ("x:a", "other"), ("bare", "")],
        ),
        (2, 2, "k", [("m:a", None), (None, "nameless"), None, ("m:b:c", "two colons")]),
        (3, 1, "k", [("m:a", "replayed")]),
        (4, 9, "empty", []),
    ]
    assert_rows(
        cells.latest_cells(table(spark, "metric_puts", puts)),
        [
            ("k", "m:a", "a", "late", 2, 3),
            ("k", "x:a", "a", "other", 2, 1),
            ("k", "bare", "bare", "", 2, 1),
            ("k", "m:b:c", "b:c", "two colons", 2, 1),
        ],
    )


def test_backfill_replaces_counts_preserves_names_and_is_idempotent(spark, tmp_path):
    metric_table = MetricTable(spark, str(tmp_path))
    existing_values = {"trade_count": "99", "asset_name": "Stored", "risk_tier": "Low"}
    rows = [
        {"row_key": key, **existing_values}
        for key in (f"AAA#{T0_MS + 10_000}", "OLD#1")
    ]
    metric_table.upsert(table(spark, "metric_store", rows), "start")
    details_df = create_df(spark, ASSET_DETAILS_SCHEMA, [("AAA", None, "High")])

    def run_backfill():
        log_df = create_trade_log(spark, [trade_message()])
        return maintenance.backfill(
            metric_table.read(), log_df, details_df, str(tmp_path)
        )

    assert_rows(
        run_backfill().select("outcome", "trade_count", "asset_name", "risk_tier"),
        [
            ("updated", "1", "Stored", "High"),
            ("inserted", "1", None, "High"),
            ("inserted", "1", None, "High"),
            ("kept", "99", "Stored", "Low"),
        ],
    )
    after_first_run = collect_sorted_rows(metric_table.read())
    run_backfill()
    assert_rows(metric_table.read(), after_first_run)


def test_reenrichment_is_idempotent(spark, tmp_path):
    rows = [
        {"row_key": "1", "symbol": "AAA", "avg_price": "junk", "asset_name": "Known"},
        {"row_key": "2", "symbol": None, "risk_tier": "Low"},
    ]
    details_df = create_df(spark, ASSET_DETAILS_SCHEMA, [("AAA", None, "High")])
    columns = ["avg_price", "asset_name", "risk_tier", "changed"]
    first_run_df = maintenance.reenrich(
        table(spark, "metric_store", rows), details_df, str(tmp_path)
    )
    assert_rows(
        first_run_df.select(*columns),
        [("junk", "Known", "High", True), (None, None, "Low", False)],
    )
    second_run_df = maintenance.reenrich(
        MetricTable(spark, str(tmp_path)).read(), details_df, str(tmp_path)
    )
    assert_rows(second_run_df.select("changed"), [(False,), (False,)])


def test_archiving_twice_does_not_duplicate_trades(spark, tmp_path):
    archive = TradeArchive(spark, str(tmp_path))
    trades_df = parse_valid_trades(
        create_trade_log(spark, [trade_message(0, ""), trade_message(7_200, " A ")])
    )
    archive.replace(trades_df)
    archive.replace(trades_df)
    assert_rows(
        archive.read().select("symbol", "trade_date", "trade_hour"),
        [("", at(0).date(), 22), (" A ", at(7_200).date(), 0)],
    )
    assert list(Path(tmp_path).glob("*/trade_date=2023-11-15/trade_hour=0/*.parquet"))
