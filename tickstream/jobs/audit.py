"""Audit every record of the trade log and quarantine the rejected ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.functions.times import HOUR_MS, period_start
from tickstream.operators.ordered import replicate_rows
from tickstream.operators.trades import VALID, with_verdict
from tickstream.sources.workspace import materialize_and_measure


def quarantine_rejects(trade_log: DataFrame, path: str) -> DataFrame:
    """Write the rejected records, unchanged and with their ``verdict``, to the new ``path``.

    Returns message counts and first and last arrival times per UTC arrival hour and verdict.
    The log is scanned once: valid records are aggregated by hour; only rejects are kept in full.
    """
    is_rejected = F.col("verdict") != VALID
    message_count = F.col("messages")
    record = F.when(is_rejected, F.struct(*trade_log.columns)).alias("record")
    counts, num_duplicates = materialize_and_measure(
        with_verdict(trade_log)
        .groupBy(
            period_start("logged_at", HOUR_MS).alias("hour_start"), "verdict", record
        )
        .agg(
            F.count("*").alias("messages"),
            F.min("logged_at").alias("first_logged_at"),
            F.max("logged_at").alias("last_logged_at"),
        ),
        F.sum(F.when(is_rejected, message_count - 1)),
    )
    rejects = replicate_rows(
        counts.filter(is_rejected), message_count, "copy_no", num_duplicates
    )
    rejects.select("record.*", "verdict").write.parquet(path)
    return counts.groupBy("hour_start", "verdict").agg(
        F.sum("messages").alias("messages"),
        F.min("first_logged_at").alias("first_logged_at"),
        F.max("last_logged_at").alias("last_logged_at"),
    )
