"""Tests for file formats, tables, the warehouse and work directories. Edge cases are synthetic."""

import gzip
import os
from datetime import datetime, timezone
from pathlib import Path

import pytest

from tests.support import assert_rows, at, create_df, physical_plan, table
from tickstream.plans.analyst import ratings_per_member
from tickstream.settings import Settings
from tickstream.sources import formats, warehouse, workspace
from tickstream.sources.lines import parse_source_address
from tickstream.sources.trade_log import open_trade_log

EDGE_CASE_STRINGS = [
    None,
    "",
    "null",
    " padded ",
    "a;b,c",
    '"',
    '""',
    "\\",
    'x\\"',
    "1\n2\r\n3\r",
    "#",
    "😀",
]


@pytest.fixture
def texts(spark):
    rows = [(2**60 + i, text) for i, text in enumerate(EDGE_CASE_STRINGS)]
    return create_df(spark, "id long, text string", rows).repartition(2)


def test_csv_round_trip(spark, texts, tmp_path):
    formats.write_csv(texts, f"{tmp_path}/csv", ";")
    assert_rows(formats.read_csv(spark, f"{tmp_path}/csv", texts.schema, ";"), texts)
    assert all(
        file.read_text().startswith("id;text\n") for file in tmp_path.glob("csv/*.csv")
    )


def test_json_round_trip_with_schema_preserves_non_inferable_types(
    spark, texts, tmp_path
):
    df = texts.selectExpr("*", "int(NULL) AS never_set")
    formats.write_json(df, f"{tmp_path}/json")
    assert_rows(
        formats.read_json(spark, f"{tmp_path}/json").select("id", "text"), texts
    )
    assert formats.read_json(spark, f"{tmp_path}/json", df.schema).dtypes == df.dtypes


@pytest.mark.parametrize("separator", ["\n", ";"])
def test_text_splits_only_on_configured_line_separator(
    spark, texts, tmp_path, separator
):
    formats.write_text(texts.toDF("id", "line"), f"{tmp_path}/text", separator)
    expected = [
        (line,) for text in EDGE_CASE_STRINGS[1:] for line in text.split(separator)
    ]
    assert_rows(formats.read_text(spark, f"{tmp_path}/text", separator), expected)
    assert any(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("text/*.gz")
    )


def test_text_round_trip_preserves_byte_order_mark_at_file_start(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(formats, "ROWS_PER_UNSPLITTABLE_FILE", 2)
    bom_rows = [(f"\ufeff{i}",) for i in range(7)]
    lines_df = create_df(spark, "line string", [(None,), *bom_rows]).repartition(2)
    formats.write_text(lines_df, f"{tmp_path}/text")
    assert_rows(formats.read_text(spark, f"{tmp_path}/text"), bom_rows)


def test_orc_files_can_be_queried_directly_with_sql(spark, texts, tmp_path):
    formats.write_orc_for_lookups(texts, f"{tmp_path}/orc", ["text"])
    assert_rows(
        spark.sql(f"SELECT * FROM {formats.file_table('orc', f'{tmp_path}/orc')}"),
        texts,
    )


def test_orc_files_have_bloom_filters_on_key_columns(spark, texts, tmp_path):
    formats.write_orc_for_lookups(texts.coalesce(1), f"{tmp_path}/orc", ["text"])
    orc_file_cls = getattr(spark._jvm, "org.apache.orc.OrcFile")
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
        str(*tmp_path.glob("orc/*.orc"))
    )
    reader = orc_file_cls.createReader(
        path, orc_file_cls.readerOptions(spark._jsc.hadoopConfiguration())
    )
    streams = reader.rows().readStripeFooter(reader.getStripes()[0]).getStreamsList()
    assert {s.getColumn() for s in streams if "BLOOM" in s.getKind().name()} == {2}


def test_merges_schemas_across_partitions(spark, tmp_path):
    create_df(spark, "id long, old string", [(1, "a")]).write.parquet(
        f"{tmp_path}/generation=1"
    )
    create_df(spark, "id long, new string", [(2, "b")]).write.parquet(
        f"{tmp_path}/generation=2"
    )
    merged_df = formats.read_with_merged_schema(spark, str(tmp_path)).select(
        "id", "old", "new", "generation"
    )
    assert_rows(merged_df, [(1, "a", None, 1), (2, None, "b", 2)])


def test_landing_scan_filters_by_file_name_and_modification_time(spark, tmp_path):
    for i, folder in enumerate(["fresh", "deep/deeper", "stale"]):
        spark.range(i, i + 1).write.parquet(f"{tmp_path}/{folder}")
    for file in tmp_path.glob("stale/*"):
        os.utime(file, (1e9, 1e9))
    (tmp_path / "corrupt.parquet").write_text("not Parquet")
    (tmp_path / "other.json").write_text('{"id": 9}')
    mtime_bounds = [datetime(year, 1, 1, tzinfo=timezone.utc) for year in (2021, 2200)]
    assert_rows(
        formats.scan_landing_folder(spark, str(tmp_path), "id long", *mtime_bounds),
        [(0,), (1,)],
    )


def test_bucketed_table_is_replaced_and_supports_bucket_pruning(spark, tmp_path):
    for version in (1, 2):
        df = spark.range(10 * version).selectExpr("id", "id % 2 AS part", "-id AS time")
        path = f"{tmp_path}/{version}"
        bucketed_df = warehouse.save_bucketed(
            df, "bucketed", path, "part", "id", 4, "time"
        )
    assert bucketed_df.count() == 20
    assert "1 out of 4" in physical_plan(
        bucketed_df.filter("id = 3").groupBy("id").count()
    )
    assert list(tmp_path.glob("1/part=0/*.parquet"))


def test_load_key_values_appends_to_table(spark, tmp_path):
    (tmp_path / "pairs.txt").write_text("1\x01one\n2\x01\n")
    source = str(tmp_path / "pairs.txt")
    location = str(tmp_path / "table")
    assert [
        warehouse.load_key_values(spark, source, "pairs", location) for _ in "12"
    ] == [2, 4]
    assert_rows(spark.table("pairs").distinct(), [(1, "one"), (2, None)])


def test_loaded_table_joins_with_dataframe(spark, tmp_path):
    (tmp_path / "handles.txt").write_text("1\x01ann\n2\x01idle\n")
    warehouse.load_key_values(
        spark, f"{tmp_path}/handles.txt", "handles", f"{tmp_path}/table"
    )
    ratings_df = create_df(
        spark, "member_id long, rating double", [(1, 2.0), (1, None), (9, 5.0)]
    )
    assert_rows(ratings_per_member("handles", ratings_df), [(1, "ann", 2, 2.0)])


def test_global_view_is_visible_to_other_sessions(spark):
    view_name = warehouse.register_global_view(spark.range(3), "numbers", "id long")
    assert spark.newSession().table(view_name).count() == 3


def test_converts_kafka_messages_to_log_records(spark):
    log = open_trade_log(Settings(kafka_servers="broker.test:9092", kafka_topic="t"))
    assert log.read_options["subscribe"] == log.write_options["topic"] == "t"
    schema = "key binary, value binary, partition int, offset long, timestamp timestamp"
    messages_df = create_df(spark, schema, [(None, "Æ".encode(), 2, 7, at(0))])
    assert_rows(log.as_records(messages_df), [(7, 2, at(0), None, "Æ")])


def test_parses_source_address_into_format_and_options():
    assert parse_source_address("hdfs://nn.test/chat") == (
        "text",
        {"path": "hdfs://nn.test/chat"},
    )
    assert parse_source_address("socket://chat.test:99")[1]["port"] == "99"
    assert parse_source_address("kafka://broker.test:9092?subscribePattern=chat.*") == (
        "kafka",
        {"kafka.bootstrap.servers": "broker.test:9092", "subscribePattern": "chat.*"},
    )


def test_materialized_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with workspace.work_scope():
        materialized_df = workspace.materialize(spark.range(3))
        file = Path(materialized_df.inputFiles()[0].removeprefix("file://"))
        assert file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        assert file.exists()
    assert not file.exists()


def test_rejects_relative_local_paths_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(workspace, "on_one_machine", lambda session: False)
    workspace.validate_shared_path(spark, "/mounted/checkpoints")
    with pytest.raises(ValueError, match="local to each machine"):
        workspace.validate_shared_path(spark, "checkpoints")
