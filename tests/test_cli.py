"""End-to-end tests for the CLI commands."""

import pytest

from tests.support import FileStreamSource, assert_rows, at, trade_message, sample_dir
from tickstream.cli import main
from tickstream.sources.tables import SCHEMAS
from tickstream.store.metric_table import MetricTable


@pytest.fixture
def run(spark, tmp_path, monkeypatch, capsys):
    """Provide a CLI runner that uses paths under ``tmp_path`` and returns captured stdout."""
    for env_var in (
        "FRAME_SOURCE",
        "TRADE_LOG",
        "METADATA_CSV",
        "METRIC_TABLE",
        "CHECKPOINT_DIR",
    ):
        monkeypatch.setenv(env_var, str(tmp_path / env_var.lower()))

    def run_command(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


def test_pipeline_end_to_end(spark, run, tmp_path):
    assets_path = tmp_path / "metadata_csv"
    assets_path.write_text("symbol,asset_name,category,risk_tier\nAAA,Old,coin,Low\n")
    source = FileStreamSource(spark, tmp_path / "frame_source", SCHEMAS["feed_frames"])
    source.deliver(
        [
            (0, at(0), trade_message(0, price=10)),
            (1, at(1), trade_message(1, price="?")),
        ]
    )
    assert run("subscription") == "aaa@trade\n"
    run("run", "--drain")
    source.deliver([(2, at(2), trade_message(2, price=30))])
    run("run", "--drain")

    assert len(run("compact").split()) == 2
    assert "updated" in run("backfill")
    assets_path.write_text("symbol,asset_name,category,risk_tier\nAAA,New,coin,\n")
    run("reenrich")
    metrics = MetricTable(spark, str(tmp_path / "metric_table")).read()
    assert_rows(
        metrics.select("avg_price", "asset_name", "risk_tier"),
        [("20.0", "New", "Low")] * 3,
    )

    assert "Price Range (%)" in run("dashboard", "--now", at(30).isoformat())
    assert "bad_price" in run("audit", tmp_path / "rejects")
    run("archive", tmp_path / "archive")
    assert spark.read.parquet(str(tmp_path / "archive")).count() == 2


def test_ingests_frames_from_text_files(spark, run, tmp_path, monkeypatch):
    monkeypatch.setenv("FRAMES_AS_TEXT", "true")
    (tmp_path / "frame_source").mkdir()
    (tmp_path / "frame_source" / "frames.txt").write_text(
        f"[{trade_message()}]\nnot JSON\n"
    )
    run("ingest", "--drain")
    assert_rows(
        spark.read.parquet(str(tmp_path / "trade_log")).select("record_key"), [("AAA",)]
    )


def test_counts_words_in_text_files(spark, run, tmp_path):
    (tmp_path / "chat").mkdir()
    (tmp_path / "chat" / "today.txt").write_text("up down\nup\n")
    run("words", "counts", tmp_path / "chat", tmp_path / "counts", "--drain")
    counts = spark.read.parquet(str(tmp_path / "counts")).select("word", "occurrences")
    assert_rows(counts, [("up", 2), ("down", 1)])


def test_lists_named_queries_and_saves_results(spark, run, tmp_path):
    assert "symbol_distribution" in run("list")
    run("query", "store_kpis", sample_dir("sf0.001"), "--output", tmp_path / "result")
    assert spark.read.parquet(str(tmp_path / "result")).count() == 1


def test_invalid_setting_exits_with_error_message(run, monkeypatch, capsys):
    monkeypatch.setenv("WINDOW_SLIDE", "often")
    with pytest.raises(SystemExit):
        run("metrics")
    assert "WINDOW_SLIDE" in capsys.readouterr().err
