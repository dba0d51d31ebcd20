"""Tests for the streaming trade jobs across micro-batches, restarts and failures."""

import json
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import (
    T0_MS,
    FileStreamSource,
    assert_rows,
    at,
    create_df,
    trade_message,
    collect_sorted_rows,
    table,
    create_target,
)
from tickstream.operators.market import candles
from tickstream.operators.trades import parse_valid_trades
from tickstream.session import scoped_settings
from tickstream.settings import Settings, WindowRule
from tickstream.sources.tables import SCHEMAS
from tickstream.sources.trade_log import FolderLog
from tickstream.streaming import trades as jobs
from tickstream.streaming.puts import stream_puts
from tickstream.streaming.replay import ReplayStream

TUMBLING = WindowRule("10 seconds", "10 seconds")


@pytest.fixture
def log(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "log", SCHEMAS["trade_log"])


def records(*messages):
    return [{"record_value": message} for message in messages]


def crashing_after(write):
    def write_and_crash(batch_df, label):
        write(batch_df, label)
        raise OSError("made-up crash between the write and the checkpoint")

    return write_and_crash


def test_restart_resumes_open_windows_and_preserves_asset_names(spark, log, tmp_path):
    target = create_target(tmp_path)
    details_df = create_df(
        spark, "symbol string, asset_name string, risk_tier string", [("AAA", "Name")]
    )
    log.deliver(records(trade_message(0, price=10), "junk"))
    jobs.stream_metrics(log.stream, target, details_df, TUMBLING).result()
    log.deliver(records(trade_message(5, price=20)))
    stored_df = jobs.stream_metrics(log.stream, target, None, TUMBLING).result()
    assert_rows(
        stored_df.select("row_key", "avg_price", "trade_count", "asset_name"),
        [(f"AAA#{T0_MS + 10_000}", 15.0, 2, "Name")],
    )
    assert len(list((tmp_path / "output").iterdir())) == 2


@pytest.mark.parametrize("job", [jobs.stream_metrics, jobs.stream_distinct_metrics])
def test_crash_after_write_does_not_double_count(log, tmp_path, job):
    target = create_target(tmp_path)
    log.deliver(records(trade_message(0), trade_message(1)))
    with pytest.raises(StreamingQueryException):
        job(
            log.stream, replace(target, around_write=crashing_after), rule=TUMBLING
        ).result()
    log.deliver(records(trade_message(2)))
    assert_rows(
        job(log.stream, target, rule=TUMBLING).result().select("trade_count"), [(3,)]
    )


@pytest.mark.parametrize("job", [jobs.stream_metrics, jobs.stream_distinct_metrics])
def test_late_trade_is_dropped_only_from_closed_windows(spark, tmp_path, job):
    batches = [
        [(0, 100)],
        [(600, 200)],
        [(601, 201)],
        [(1, 999), (602, 202), (475, 50)],
    ]
    rows = [
        (batch_id, trade_message(t, price=p))
        for batch_id, batch in enumerate(batches)
        for t, p in batch
    ]
    replay = ReplayStream(
        create_df(spark, "batch int, record_value string", rows), F.col("batch")
    )
    target = replace(create_target(tmp_path), drain=False)
    stored_df = replay.play(lambda stream_df: job(stream_df, target))
    if "window_end" in stored_df.columns:
        stored_df = stored_df.withColumn("window_end_ms", F.unix_millis("window_end"))
    assert_rows(
        stored_df.select(F.col("window_end_ms") - T0_MS, "avg_price", "trade_count"),
        [
            *[(end * 1_000, 100.0, 1) for end in (10, 20, 30)],
            *[(end * 1_000, 50.0, 1) for end in (490, 500)],
            *[(end * 1_000, 201.0, 3) for end in (610, 620, 630)],
        ],
    )


def test_deduplicates_trades_within_and_across_batches(log, tmp_path):
    first_trade = trade_message(0, t=1)
    second_trade = trade_message(0, t=2)
    nan_trade = trade_message(0, "B", "NaN")
    for batch in (
        [first_trade, first_trade, nan_trade],
        [first_trade, second_trade, nan_trade],
    ):
        log.deliver(records(*batch))
        stored_df = jobs.stream_distinct_metrics(
            log.stream, create_target(tmp_path), TUMBLING
        ).result()
    assert_rows(stored_df.select("symbol", "trade_count"), [("AAA", 2), ("B", 1)])


def test_alerts_are_emitted_exactly_once_after_window_closes(spark, log, tmp_path):
    settings = Settings(
        trade_log=log.path,
        alert_log=str(tmp_path / "alerts"),
        checkpoint_dir=str(tmp_path / "checkpoints"),
        skip_assets=True,
        window="10 seconds",
    )

    def run_alert_job(*messages):
        log.deliver(records(*messages))
        return (
            jobs.start_alerts(spark, settings, drain=True)
            .result()
            .drop("price_range_pct")
        )

    assert_rows(
        run_alert_job(
            trade_message(0, price=1), trade_message(1, price=2), trade_message(129)
        ),
        [],
    )
    assert_rows(
        run_alert_job(trade_message(2, price=3), trade_message(130)),
        [("AAA", at(10), 3)],
    )
    assert_rows(run_alert_job(trade_message(3, price=4)), [("AAA", at(10), 3)])


def test_ingestion_keeps_each_key_in_one_partition(spark, tmp_path):
    frame_source = FileStreamSource(spark, tmp_path / "frames", SCHEMAS["feed_frames"])
    settings = Settings(
        frame_source=frame_source.path,
        trade_log=str(tmp_path / "log"),
        checkpoint_dir=str(tmp_path),
    )
    payload = json.dumps([{"e": "trade", "s": f"S{i}"} for i in range(20)])
    for frame_id in (0, 2):
        frame_source.deliver(
            [(frame_id, at(0), payload), (frame_id + 1, at(0), "{cut off")]
        )
        ingested_df = jobs.start_ingest(spark, settings, drain=True).result()
    key_partition_counts = collect_sorted_rows(
        ingested_df.groupBy("record_key", "log_partition").count()
    )
    assert [count for _, _, count in key_partition_counts] == [2] * 20
    assert {partition for _, partition, _ in key_partition_counts} == {0, 1, 2}


def test_ingestion_preserves_feed_order_across_restarts_and_logs_malformed_frames(
    spark, tmp_path, caplog
):
    frame_source = FileStreamSource(spark, tmp_path / "frames", SCHEMAS["feed_frames"])
    settings = Settings(
        frame_source=frame_source.path,
        trade_log=str(tmp_path / "log"),
        checkpoint_dir=str(tmp_path),
    )
    array_payload = f"[{trade_message(price=1)}, {trade_message(price=2)}]"
    for frame_id, payload in enumerate(
        [array_payload, "{cut off", trade_message(price=3)]
    ):
        frame_source.deliver([(frame_id, at(0), payload)])
        with caplog.at_level("INFO", "tickstream"):
            trades_df = parse_valid_trades(
                jobs.start_ingest(spark, settings, drain=True).result()
            )
    assert_rows(trades_df.select("log_offset", "price"), [(0, 1.0), (1, 2.0), (2, 3.0)])
    assert_rows(candles(trades_df).select("open_price", "close_price"), [(1.0, 3.0)])
    assert caplog.text.count("'unreadable_frames': 1") == 1


def test_hot_partition_append_assigns_offsets_in_parallel_and_is_idempotent(
    spark, tmp_path
):
    rows = [(n // 2, n % 2, at(0), "hot", str(n)) for n in reversed(range(200))]
    metadata_schema = "frame_id long, element_no int, logged_at timestamp"
    schema = f"{metadata_schema}, record_key string, record_value string"
    log = FolderLog(str(tmp_path), 3)
    with scoped_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        for _ in range(2):
            log.append(create_df(spark, schema, rows), "same-batch")
    log_df = log.read(spark)
    assert_rows(
        log_df.select("log_offset", "record_value"), [(n, str(n)) for n in range(200)]
    )
    assert len(log_df.inputFiles()) == 4


def test_rate_limit_splits_input_into_batches_with_logged_row_counts(
    spark, log, tmp_path, caplog
):
    for symbols in ("AB", "C"):
        log.deliver(records(*[trade_message(symbol=symbol) for symbol in symbols]))
    stream_df = FolderLog(log.path, 3, batch_bytes=1).stream(spark)
    with caplog.at_level("INFO", "tickstream"):
        jobs.stream_metrics(stream_df, create_target(tmp_path)).result()
    assert sorted(message[-6:] for message in caplog.messages) == ["3 rows", "6 rows"]


def test_ingest_and_metrics_streams_can_start_with_empty_source(spark, tmp_path):
    frame_source = FileStreamSource(spark, tmp_path / "frames", SCHEMAS["feed_frames"])
    settings = Settings(
        frame_source=frame_source.path,
        trade_log=str(tmp_path / "log"),
        metric_table=str(tmp_path / "table"),
        checkpoint_dir=str(tmp_path / "checkpoints"),
        skip_assets=True,
        window="10 seconds",
    )
    ingest_job, metrics_job = jobs.start_ingest_and_metrics(spark, settings)
    try:
        frame_source.deliver([(0, at(0), trade_message(price=5))])
        for job in (ingest_job, ingest_job, metrics_job, metrics_job):
            job.query.processAllAvailable()
    finally:
        ingest_job.query.stop()
        metrics_job.query.stop()
    assert_rows(metrics_job.read().select("symbol", "avg_price"), [("AAA", 5.0)])


def test_stream_puts_handles_out_of_order_batches(spark, tmp_path):
    put_source = FileStreamSource(spark, tmp_path / "puts", SCHEMAS["metric_puts"])
    stored_df = table(
        spark, "metric_store", [{"row_key": "k", "symbol": "AAA", "avg_price": "1"}]
    )
    batches = [
        [
            (1, 5, "k", [("m:avg_price", "5"), ("m:symbol", None)]),
            (2, 5, "ghost", [("x:y", "1")]),
        ],
        [],
        [
            (3, 4, "k", [("m:avg_price", "4"), ("m:anomaly", "")]),
            (4, 6, "n", [("m:symbol", "N")]),
        ],
    ]
    for batch in batches:
        put_source.deliver(batch)
        current_df = stream_puts(
            put_source.stream, stored_df, create_target(tmp_path)
        ).result()
    assert_rows(
        current_df.select("row_key", "symbol", "avg_price", "anomaly"),
        [("k", "AAA", "5", ""), ("n", "N", None, None)],
    )
    assert len(list((tmp_path / "output" / "written").iterdir())) == 2
