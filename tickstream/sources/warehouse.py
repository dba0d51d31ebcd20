"""Catalog tables and views for SQL users.

Tables are external: replacing one updates the catalog entry and leaves the old files in place.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickstream.sources.filesystem import Folder

logger = logging.getLogger(__name__)

KEY_VALUE_SEPARATOR = "\u0001"


def save_bucketed(
    df: DataFrame,
    table: str,
    path: str,
    partition_col: str,
    bucket_col: str,
    num_buckets: int,
    sort_col: str,
) -> DataFrame:
    """Create or replace the bucketed ``table`` at the empty location ``path``, and return it.

    A lookup by ``bucket_col`` then scans only one bucket. Rebalancing yields one file per bucket
    and partition, except that an oversized bucket is split across several tasks and files.
    """
    spark = df.sparkSession
    if Folder(spark, path).names():
        raise FileExistsError(path)
    _drop_existing_table(spark, table)
    bucketed_df = df.withColumn(
        "_bucket", F.pmod(F.hash(bucket_col), F.lit(num_buckets))
    )
    bucketed_df = bucketed_df.hint("rebalance", partition_col, "_bucket")
    writer = bucketed_df.drop("_bucket").write.format("parquet").option("path", path)
    writer.partitionBy(partition_col).bucketBy(num_buckets, bucket_col).sortBy(
        sort_col
    ).saveAsTable(table)
    return spark.table(table)


def load_key_values(
    spark: SparkSession, source_path: str, table: str, table_path: str
) -> int:
    """Append the text files at ``source_path`` to ``table`` and return its new row count.

    Each line is an integer ``key`` and a ``value`` delimited by U+0001; empty values become null.
    The table is created at ``table_path`` if it does not exist.
    """
    if not spark.catalog.tableExists(table):
        schema = StructType.fromDDL("key bigint, value string")
        spark.catalog.createTable(table, table_path, "parquet", schema)
    fields = F.split("value", KEY_VALUE_SEPARATOR, 2)
    lines = spark.read.option("lineSep", "\n").text(source_path)
    parsed_df = lines.select(
        fields[0].try_cast("bigint"), F.nullif(F.get(fields, 1), F.lit(""))
    )
    parsed_df.write.insertInto(table)
    row_count = spark.table(table).count()
    logger.info("table %s has %d rows", table, row_count)
    return row_count


def register_global_view(df: DataFrame, name: str, schema: str) -> str:
    """Register ``df``, cast to ``schema``, as a global temp view and return its qualified name."""
    df.to(StructType.fromDDL(schema)).createOrReplaceGlobalTempView(name)
    return f"{df.sparkSession.conf.get('spark.sql.globalTempDatabase')}.{name}"


def _drop_existing_table(spark: SparkSession, table: str) -> None:
    if not spark.catalog.tableExists(table):
        return
    if spark.catalog.getTable(table).tableType != "EXTERNAL":
        raise ValueError(
            f"{table} is not an external table, so replacing it could lose data"
        )
    spark.sql("DROP TABLE IDENTIFIER(:name)", args={"name": table})
