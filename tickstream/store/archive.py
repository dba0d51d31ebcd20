"""The trade archive: typed trades stored as Parquet, partitioned by UTC date and hour."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickstream.functions.times import utc_date, utc_hour
from tickstream.store.commits import CommitLog

_PARTITION_COLUMNS = ("trade_date", "trade_hour")
_SCHEMA = (
    "log_partition bigint, log_offset bigint, symbol string, event_time timestamp, "
    "price double, qty double, trade_date date, trade_hour int"
)


class TradeArchive:
    """A trade archive at ``path``. Readers always see a consistent snapshot."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.versions = CommitLog(
            spark, path, StructType.fromDDL(_SCHEMA), _PARTITION_COLUMNS
        )

    def replace(self, trades: DataFrame) -> None:
        """Overwrite the archive with ``trades``.

        Rebalancing yields a few evenly sized files per hour and splits skewed hours across tasks.
        """
        dated_df = trades.withColumns(
            {"trade_date": utc_date("event_time"), "trade_hour": utc_hour("event_time")}
        )
        rebalanced_df = dated_df.select(*self.versions.schema.names).hint(
            "rebalance", *_PARTITION_COLUMNS
        )
        self.versions.replace(rebalanced_df, uuid.uuid4().hex)

    def read(self) -> DataFrame:
        """Read the archived trades. Filters on date and hour use partition pruning."""
        return self.versions.read()

    def hourly_summary(self) -> DataFrame:
        """Return the trade count, price range and time range per hour and symbol."""
        hourly_groups = self.read().groupBy(*_PARTITION_COLUMNS, "symbol")
        return hourly_groups.agg(
            F.count("*").alias("trade_count"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.min("event_time").alias("first_trade"),
            F.max("event_time").alias("last_trade"),
        )
