"""Batch and streaming readers for the Parquet tables in a data directory.

A table ``name`` is stored as the file or directory ``name.parquet``. Schemas are explicit, so
opening a table does not trigger a Spark job for schema inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickstream.sources.filesystem import Folder

SCHEMAS = {
    "trade_log": (
        "log_offset bigint, log_partition bigint, logged_at timestamp, "
        "record_key string, record_value string"
    ),
    "feed_frames": "frame_id bigint, arrived_at timestamp, frame_text string",
    "asset_lines": "line_no bigint, line string",
    "metric_store": (
        "row_key string, symbol string, window_end_ms string, avg_price string, "
        "trade_count string, min_price string, max_price string, price_range_pct string, "
        "anomaly string, asset_name string, risk_tier string"
    ),
    "metric_puts": (
        "put_id bigint, batch_id bigint, row_key string, "
        "cells array<struct<cell_name: string, cell_text: string>>"
    ),
    "chat_lines": "line_id bigint, arrived_at timestamp, line string",
    "word_scores": "word string, score int",
    "page_views": (
        "view_id bigint, arrived_at timestamp, viewed_at timestamp, member_id bigint, "
        "event_type string, url string, status int, zip_code int"
    ),
    "access_lines": "line_id bigint, line string",
    "member_profiles": (
        "member_id bigint, handle string, full_name string, age int, "
        "trial_from string, trial_to string"
    ),
    "follow_edges": "follower_id bigint, followed_id bigint, distance double",
    "asset_ratings": (
        "rating_id bigint, member_id bigint, symbol string, rating double, rated_at timestamp"
    ),
    "documents": "doc_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table: existing files in the first micro-batch, then new files as they arrive."""
    return stream_parquet(spark, table_path(data_dir, name), SCHEMAS[name])


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: str,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Stream a Parquet file or directory. ``max_bytes_per_trigger`` limits the micro-batch size."""
    if Folder(spark, path).is_file:
        # The file source rejects a path to a single file, but accepts a glob that matches it.
        path = f"{path[:-1]}[{path[-1]}]"
    options = (
        {"maxBytesPerTrigger": max_bytes_per_trigger} if max_bytes_per_trigger else {}
    )
    return spark.readStream.schema(schema).options(**options).parquet(path)
