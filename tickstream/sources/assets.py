"""I/O for the asset list, stored as a CSV file with a header or as a table of raw CSV lines.

A large file may be split into a directory of part files, which are ordered by file name.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.sources.workspace import materialize_and_measure

logger = logging.getLogger(__name__)

LISTING_COLUMNS = ("symbol", "asset_name", "risk_tier")

_SCHEMA = "symbol string, asset_name string, category string, risk_tier string"
_CSV_OPTIONS = {"escape": '"', "mode": "PERMISSIVE"}


def read_asset_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load a snapshot of the asset CSV with ``parse_asset_lines`` and log the row count.

    The result is materialized, so a long-running job never reads a partially edited file.
    """
    parsed_df = parse_asset_lines(read_lines(spark, path))
    listings_df, row_count = materialize_and_measure(parsed_df, F.count("*"))
    logger.info("loaded %d asset listings from %s", row_count, path)
    return listings_df


def parse_asset_lines(lines_df: DataFrame) -> DataFrame:
    """Parse non-header lines into listings with ``line_no``, without trimming or deduplicating.

    Blank lines are skipped, empty and missing fields become null, and extra fields are ignored.
    """
    return (
        drop_header(lines_df)
        .filter(F.col("line").rlike(r"(?U)[^\x00-\x20\s]"))
        .select("line_no", F.from_csv("line", _SCHEMA, _CSV_OPTIONS).alias("listing"))
        .select("line_no", *[f"listing.{name}" for name in LISTING_COLUMNS])
    )


def drop_header(lines_df: DataFrame) -> DataFrame:
    """Drop the header row, identified by the lowest ``line_no``."""
    return lines_df.filter(F.col("line_no") > lines_df.agg(F.min("line_no")).scalar())


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file as ``line`` and ``line_no``, a sort key that preserves file order."""
    # Row IDs increase within a split, but splits are not assigned to tasks in file order.
    sort_key = "struct(_metadata.file_path, _metadata.file_block_start, monotonically_increasing_id())"
    return spark.read.text(path).selectExpr(f"{sort_key} AS line_no", "value AS line")


def write_lines(lines_df: DataFrame, path: str) -> str:
    """Write the lines as text in ``line_no`` order to a new ``path`` and return that path."""
    lines_df.orderBy("line_no").select("line").write.text(path)
    return path
