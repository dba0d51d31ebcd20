"""Helpers shared by the tests: sample data, DuckDB and row comparison."""

from __future__ import annotations

import io
import json
import math
import os
from collections.abc import Sequence
from contextlib import redirect_stdout
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickstream.sources.tables import SCHEMAS
from tickstream.streaming.runner import SinkConfig

NAN, INF = float("nan"), float("inf")

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

# 2023-11-14 22:13:20 UTC, aligned to a ten-second boundary.
T0_MS = 1_700_000_000_000

# Test inputs are too small to benefit from the JVM's optimizing JIT compiler.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


def create_local_session(temp_dir: Path) -> SparkSession:
    """Create a local SparkSession with an unusual UTC offset to expose time zone bugs."""
    options = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"{_FAST_STARTUP_JVM_OPTIONS} -Dderby.system.home={temp_dir}",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # The local file system already writes checksums, and its default rename spawns a process.
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing"
            ".FileSystemBasedCheckpointFileManager"
        ),
    }
    spark = SparkSession.builder.master("local[4]").config(map=options).getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def sample_dir(name: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``T0_MS``."""
    return EPOCH + timedelta(milliseconds=T0_MS, seconds=seconds)


def trade_message(
    seconds: float = 0, symbol: object = "AAA", price: object = "100", **fields
) -> str:
    """Build a JSON trade message with an event time ``seconds`` after ``T0_MS``."""
    event_ms = T0_MS + round(seconds * 1000)
    return json.dumps(
        {"e": "trade", "E": event_ms, "s": symbol, "p": price, "q": "1", **fields}
    )


def create_df(
    spark: SparkSession, schema: str, rows: Sequence[tuple | dict]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Missing columns are null."""
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(_to_arrow_table(struct, rows), struct)


def table(spark: SparkSession, name: str, rows: Sequence[tuple | dict]) -> DataFrame:
    """Create a DataFrame with the schema of the named table."""
    return create_df(spark, SCHEMAS[name], rows)


class FileStreamSource:
    """A directory-backed streaming source that receives one Parquet file at a time."""

    def __init__(self, spark: SparkSession, source_dir: Path, schema: str) -> None:
        source_dir.mkdir()
        self.path = str(source_dir)
        self.stream = spark.readStream.schema(schema).parquet(self.path)

    def deliver(self, rows: Sequence[tuple | dict]) -> None:
        """Add a Parquet file atomically so a running stream never reads a partial file."""
        filename = f"{len(os.listdir(self.path))}.parquet"
        pq.write_table(
            _to_arrow_table(self.stream.schema, rows), f"{self.path}/_{filename}"
        )
        os.rename(f"{self.path}/_{filename}", f"{self.path}/{filename}")


def create_target(base_dir: Path) -> SinkConfig:
    """Create a sink config that drains the backlog and resumes from its checkpoint on restart."""
    return SinkConfig(
        str(base_dir / "output"), str(base_dir / "checkpoint"), drain=True
    )


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def create_trade_log(spark: SparkSession, messages: list[str | None]) -> DataFrame:
    """Create a single-partition trade log with the messages at sequential offsets."""
    rows = [
        {
            "log_partition": 0,
            "log_offset": offset,
            "logged_at": at(offset),
            "record_value": text,
        }
        for offset, text in enumerate(messages)
    ]
    return table(spark, "trade_log", rows)


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps normalized to UTC."""
    arrow_table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        column.cast(_normalize_type(column.type)).to_pylist()
        for column in arrow_table.columns
    ]
    return sorted(zip(*columns), key=_sort_key)


def assert_rows(
    actual: DataFrame, expected: list[tuple] | DataFrame | pa.Table
) -> None:
    """Assert that rows match in any order. Doubles use a tolerance, and NaN equals NaN."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = (
        sorted(expected, key=_sort_key)
        if isinstance(expected, list)
        else collect_sorted_rows(expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert left == right or (
            len(left) == len(right) and all(map(_values_equal, left, right))
        ), f"got {left}, expected {right}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match the result of a DuckDB query."""
    expected_table = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    actual_table = actual.toArrow()
    assert _column_types(actual_table) == _column_types(expected_table)
    assert_rows(actual_table, expected_table)


def _to_arrow_table(schema: StructType, rows: Sequence[tuple | dict]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def _column_types(arrow_table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, _normalize_type(field.type)) for field in arrow_table.schema]


def _normalize_type(data_type: pa.DataType) -> pa.DataType:
    return pa.timestamp("us", "UTC") if pa.types.is_timestamp(data_type) else data_type


def _sort_key(row: tuple) -> tuple:
    exact_keys = [
        (value is None, None if isinstance(value, float) else value) for value in row
    ]
    float_keys = [f"{value:.9e}" for value in row if isinstance(value, float)]
    return exact_keys, float_keys


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
