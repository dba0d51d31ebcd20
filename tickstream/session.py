"""SparkSession utilities.

No result depends on the session's time zone, case sensitivity or ANSI mode, so the library
can run in an externally configured session.
"""

from __future__ import annotations

import sys
import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_SETTINGS_LOCK = threading.RLock()

# Compressed input size per task: the minimum that justifies a task, and the target maximum.
_MIN_BYTES_PER_TASK = 128 << 10
_MAX_BYTES_PER_TASK = 16 << 20


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    with _SETTINGS_LOCK:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


@contextmanager
def session_with(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[SparkSession]:
    """Yield a cloned session with the given SQL settings, isolated from concurrent queries."""
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in settings.items():
        cloned_session.conf.set(key, value)
    try:
        yield cloned_session
    finally:
        # Creating a DataFrame from local data makes the clone active, so restore the original.
        SparkSession._activeSession = spark
        spark._jvm.org.apache.spark.sql.classic.SparkSession.setActiveSession(
            spark._jsparkSession
        )


def bind_to_session(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Rebind ``rows`` to another session, whose settings then apply to all derived DataFrames."""
    dataset_class = spark._jvm.org.apache.spark.sql.classic.Dataset
    return DataFrame(
        dataset_class.ofRows(spark._jsparkSession, rows._jdf.logicalPlan()), spark
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the context and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate: file size for scans, often an overestimate otherwise."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the estimated size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(rows) <= threshold


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_num_partitions(rows: DataFrame) -> int:
    """Choose a partition count by estimated size, capped at ``spark.sql.shuffle.partitions``."""
    spark = rows.sparkSession
    size_bytes = estimate_size_bytes(rows)
    parallelism = min(
        size_bytes // _MIN_BYTES_PER_TASK + 1, spark.sparkContext.defaultParallelism
    )
    return min(
        max(parallelism, size_bytes // _MAX_BYTES_PER_TASK + 1),
        shuffle_partitions(spark),
    )


def on_one_machine(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from any plan."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(*null_columns).limit(0)


def ship_code_with_tasks() -> None:
    """Pickle this package's functions by value, so executors do not need it installed."""
    # An imported package would be pickled with all its modules if a task referenced this function.
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
