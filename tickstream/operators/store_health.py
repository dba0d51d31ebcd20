"""Data quality checks for the metric table: invalid cells and windows that need a backfill."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.functions.numbers import cell_flag, cell_integer, cell_number
from tickstream.functions.times import HOUR_MS, period_start
from tickstream.operators.cells import CELL_TYPES, row_key

_CELL_PARSERS = {
    "string": F.col,
    "bigint": cell_integer,
    "double": cell_number,
    "boolean": cell_flag,
}


def count_cell_states(stored_df: DataFrame) -> DataFrame:
    """Count absent, empty, unreadable and readable cells per column. NaN counts as unreadable.

    Charts and reports silently skip all but the readable cells; this shows how many are skipped.
    """

    def build_state_counts(name: str, data_type: str) -> Column:
        raw = F.col(name)
        parsed = _CELL_PARSERS[data_type](name)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(raw.isNull()).alias("absent"),
            F.count_if(raw == "").alias("empty"),
            F.count_if((raw != "") & parsed.isNull()).alias("unreadable"),
            F.count_if((raw != "") & parsed.isNotNull()).alias("readable"),
        )

    column_stats = F.array(
        *[build_state_counts(name, data_type) for name, data_type in CELL_TYPES.items()]
    )
    return stored_df.agg(column_stats.alias("columns")).select(F.inline("columns"))


def compute_drift(stored_df: DataFrame, computed_df: DataFrame) -> DataFrame:
    """Count computed windows, and those missing or miscounted in the store, by UTC end hour.

    A live run undercounts when it drops late trades, so this identifies the hours to backfill.
    """
    keyed_df = computed_df.withColumn(
        "row_key", row_key(F.col("symbol"), F.unix_millis("window_end"))
    )
    stored_counts_df = stored_df.select(
        "row_key",
        cell_integer("trade_count").alias("stored_count"),
        F.lit(True).alias("is_stored"),
    )
    is_miscounted = F.col("is_stored") & ~F.col("stored_count").eqNullSafe(
        F.col("trade_count")
    )
    return (
        keyed_df.join(stored_counts_df, "row_key", "left")
        .groupBy(period_start("window_end", HOUR_MS).alias("hour_start"))
        .agg(
            F.count("*").alias("window_count"),
            F.count_if(F.col("is_stored").isNull()).alias("missing_count"),
            F.count_if(is_miscounted).alias("miscounted_count"),
        )
    )
