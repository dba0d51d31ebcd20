"""File format readers and writers, configured so that edge-case values round-trip unchanged.

Writers fail if the output directory already exists.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Gzip and multiline CSV files are not splittable, so each is read by a single task.
ROWS_PER_UNSPLITTABLE_FILE = 1_000_000

_BYTE_ORDER_MARK = "\ufeff"
_IDS_PER_TASK = 1 << 33

_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, separator: str = ",") -> None:
    """Write CSV files with headers. Nulls become empty fields and empty strings are quoted."""
    options = {
        "sep": separator,
        "maxRecordsPerFile": ROWS_PER_UNSPLITTABLE_FILE,
        **_CSV_DIALECT,
    }
    df.write.options(**options).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, separator: str = ","
) -> DataFrame:
    """Read CSV files written by ``write_csv``."""
    # With a unique nullValue, unquoted empty fields become null but quoted empty strings do not.
    null_sentinel = uuid.uuid4().hex
    reader = spark.read.schema(schema).options(
        sep=separator, multiLine=True, **_CSV_DIALECT
    )
    return reader.options(nullValue=null_sentinel, mode="FAILFAST").csv(path)


def write_json(df: DataFrame, path: str) -> None:
    """Write JSON Lines, keeping null fields so that schema inference can detect them."""
    df.write.option("ignoreNullFields", False).json(path)


def read_json(
    spark: SparkSession, path: str, expected: StructType | None = None
) -> DataFrame:
    """Read JSON Lines, inferring the nested schema.

    The type of a column that is always null or empty cannot be inferred. If ``expected`` is
    given, the result uses that schema's column order and types.
    """
    df = spark.read.json(path)
    if expected is None:
        return df
    inferred_types = dict(df.dtypes)
    if all(
        inferred_types.get(field.name) == field.dataType.simpleString()
        for field in expected
    ):
        return df.select(*expected.names)
    return spark.read.schema(expected).option("mode", "FAILFAST").json(path)


def write_text(lines_df: DataFrame, path: str, separator: str = "\n") -> None:
    """Write the non-null ``line`` values, each terminated by ``separator``, to gzip files."""
    line = F.col("line")
    # Readers strip a file's leading byte order mark (BOM), so double one that is part of the data.
    partition_row_index = F.monotonically_increasing_id() % _IDS_PER_TASK
    needs_bom = (
        partition_row_index % ROWS_PER_UNSPLITTABLE_FILE == 0
    ) & line.startswith(_BYTE_ORDER_MARK)
    escaped_line = F.when(needs_bom, F.concat(F.lit(_BYTE_ORDER_MARK), line)).otherwise(
        line
    )
    writer = lines_df.filter(line.isNotNull()).select(escaped_line).write
    writer = writer.options(compression="gzip", lineSep=separator)
    writer.option("maxRecordsPerFile", ROWS_PER_UNSPLITTABLE_FILE).text(path)


def read_text(spark: SparkSession, path: str, separator: str = "\n") -> DataFrame:
    """Read text files into a ``line`` column, splitting only on ``separator``."""
    return spark.read.option("lineSep", separator).text(path).toDF("line")


def write_orc_for_lookups(df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Write ORC files sorted by ``keys``, with Bloom filters on them to enable data skipping."""
    writer = df.sortWithinPartitions(*keys).write
    writer.option("orc.bloom.filter.columns", ",".join(keys)).orc(path)


def file_table(file_format: str, path: str) -> str:
    """Return the SQL identifier for querying files directly, without registering a table."""
    return f"{file_format}.`{path.replace('`', '``')}`"


def read_with_merged_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet directories into one DataFrame, merging their schemas.

    Columns missing from a file are null. Directories like ``generation=1`` add partition columns.
    """
    return spark.read.option("mergeSchema", True).parquet(path)


def scan_landing_folder(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    modified_after: datetime,
    modified_before: datetime,
) -> DataFrame:
    """Recursively read ``*.parquet`` files modified within a time range, skipping corrupt files."""

    def format_utc(timestamp: datetime) -> str:
        return timestamp.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S")

    return (
        spark.read.schema(schema)
        .options(
            recursiveFileLookup=True,
            pathGlobFilter="*.parquet",
            ignoreCorruptFiles=True,
        )
        .options(
            modifiedAfter=format_utc(modified_after),
            modifiedBefore=format_utc(modified_before),
        )
        .option("timeZone", "UTC")
        .parquet(path)
    )
