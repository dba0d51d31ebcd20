"""Analyst reports written in Spark SQL, using shared views and user-defined functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickstream.functions.aggregates import NUMBER_SUMMARY
from tickstream.functions.formulas import (
    CALENDAR_DAYS,
    CODE_POINTS,
    NOTIONAL,
    STRICT_DATE,
)
from tickstream.functions.numbers import is_finite
from tickstream.plans.inputs import load_finite_trades
from tickstream.session import shuffle_partitions
from tickstream.sources.tables import SCHEMAS, read_table
from tickstream.sources.warehouse import register_global_view


def member_age_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the member profiles as a global view and report member counts by age."""
    profiles_df = read_table(spark, data_dir, "member_profiles")
    view_name = register_global_view(
        profiles_df, "member_profiles", SCHEMAS["member_profiles"]
    )
    return spark.sql(f"""
        SELECT age, count(*) AS member_count, count_if(full_name <> '') AS named_count,
               age + 1L AS next_age, age BETWEEN 13 AND 19 AS teenager, age > 21 AS over_21
        FROM {view_name}
        GROUP BY age
        """)


def trial_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per member and calendar day of their trial."""
    STRICT_DATE.register(spark)
    CALENDAR_DAYS.register(spark)
    return spark.sql(
        """
        SELECT member_id, calendar_day AS trial_day, day_no
        FROM (
            SELECT member_id, strict_date(trial_from) AS begins, strict_date(trial_to) AS ends
            FROM {profiles}
        ), LATERAL calendar_days(begins, ends)
        """,
        profiles=read_table(spark, data_dir, "member_profiles"),
    )


def trade_notional(spark: SparkSession, data_dir: str, floor: float = 5.0) -> DataFrame:
    """Return trades whose notional value exceeds ``floor``, using UDFs called from SQL."""
    NOTIONAL.register(spark)
    CODE_POINTS.register(spark)
    trades_df = load_finite_trades(spark, data_dir)
    return spark.sql(
        """
        SELECT log_partition, log_offset, symbol, qty,
               notional(price, qty) AS notional, code_points(symbol) AS symbol_length
        FROM {trades}
        WHERE notional(price, qty) > :floor
        """,
        args={"floor": floor},
        trades=trades_df.filter(is_finite(trades_df.qty)),
    )


def symbol_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, sum, mean, min and max of prices per symbol with a Python aggregate.

    The partial aggregates are small, but each key requires a Python call, so the repartition
    hint prevents Spark from coalescing them into one task.
    """
    NUMBER_SUMMARY.register(spark)
    return spark.sql(
        f"""
        SELECT symbol, prices.count AS trade_count, prices.total AS price_total,
               prices.mean AS avg_price, prices.lowest AS min_price, prices.highest AS max_price
        FROM (
            SELECT key AS symbol, number_summary(state) AS prices
            FROM (
                SELECT /*+ REPARTITION({shuffle_partitions(spark)}, key) */ *
                FROM number_summary_partials(TABLE(SELECT symbol, price FROM {{trades}}))
            )
            GROUP BY key
        )
        """,
        trades=load_finite_trades(spark, data_dir),
    )


def ratings_per_member(handles_table: str, ratings_df: DataFrame) -> DataFrame:
    """Compute the rating count and mean for each member in a key-value table of handles.

    Ratings are aggregated before the join, so a very active member does not cause join skew.
    """
    ratings_df.createOrReplaceTempView("session_ratings")
    return ratings_df.sparkSession.sql(
        """
        SELECT member_id, handles.value AS handle, rating_count, avg_rating
        FROM (
            SELECT member_id, count(*) AS rating_count, avg(rating) AS avg_rating
            FROM session_ratings
            GROUP BY member_id
        )
        JOIN IDENTIFIER(:handles) AS handles ON handles.key = member_id
        """,
        args={"handles": handles_table},
    )
