"""Joins that handle key skew by broadcasting or salting."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.session import (
    cached,
    fits_broadcast,
    choose_num_partitions,
    bind_to_session,
    session_with,
    shuffle_partitions,
)

# A key with fewer rows than this is never worth salting.
FEWEST_ROWS_PER_LANE = 20_000

# Salt buckets are hash-partitioned, so each must be a fraction of a partition to balance the load.
_SALT_BUCKETS_PER_PARTITION = 4


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join possibly skewed ``rows`` to ``lookup`` with an inner or left join.

    If the lookup passes the size check, it is broadcast and ``rows`` is not shuffled. Otherwise
    hot keys are salted, which takes an extra scan of ``rows`` unless ``counts`` provides each
    key's ``count``. Materialize a computed lookup first: the optimizer overestimates the size of
    an aggregate. Hot keys cannot be detected on a stream, so join skewed streams per micro-batch.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a lookup join is inner or left, not {how}")
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(keys), how)
    if rows.isStreaming:
        return rows.join(lookup, list(keys), how)
    salt_buckets = SaltBuckets(rows, keys, counts=counts)
    return SaltedRows(salt_buckets.deal(rows), salt_buckets).join(lookup, how)


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames, handling hot keys on either or both sides."""
    for small, large in ((left, right), (right, left)):
        if fits_broadcast(small):
            return large.join(F.broadcast(small), list(keys))
    left_buckets = SaltBuckets(left, keys, "_down")
    right_buckets = SaltBuckets(right, keys, "_across")
    salt_cols = [*left_buckets.columns, *right_buckets.columns]
    left = right_buckets.copy(left_buckets.deal(left))
    right = left_buckets.copy(right_buckets.deal(right))
    return left.join(right, [*keys, *salt_cols]).drop(*salt_cols)


@contextmanager
def pinned(rows: DataFrame, keys: Sequence[str]) -> Iterator[SaltedRows]:
    """Salt, partition, sort and cache ``rows`` so that iterative joins never reshuffle them.

    Every iteration has the same plan, so the cached rows use a dedicated session that disables
    adaptive query execution and reuses generated code across stages. Rebind the loop's results
    to the caller's session with ``bind_to_session``.
    """
    salt_buckets = SaltBuckets(rows, keys)
    partition_cols = [*keys, *salt_buckets.columns]
    loop_conf = {
        "spark.sql.shuffle.partitions": str(choose_num_partitions(rows)),
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.codegen.useIdInClassName": "false",
    }
    with session_with(rows.sparkSession, loop_conf) as loop_session:
        salted_rows = bind_to_session(loop_session, salt_buckets.deal(rows))
        with cached(
            salted_rows.repartition(*partition_cols).sortWithinPartitions(
                *partition_cols
            )
        ) as cached_rows:
            yield SaltedRows(cached_rows, salt_buckets)


class SaltBuckets:
    """Salt buckets for a table's hot keys, computed in a single counting pass.

    A key's bucket count is its row count divided by the target bucket size, rounded up. The
    number of hot keys is therefore bounded by a multiple of the shuffle partition count,
    regardless of table size. Without hot keys, no salt column is added and joins are unsalted.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        salt_col: str = "_lane",
        counts: DataFrame | None = None,
    ) -> None:
        spark = rows.sparkSession
        if counts is None:
            counts = rows.groupBy(*keys).agg(F.count("*").alias("_rows"))
        else:
            counts = counts.withColumnRenamed("count", "_rows")
        target_bucket_count = _SALT_BUCKETS_PER_PARTITION * shuffle_partitions(spark)
        target_bucket_size = counts.agg(F.sum("_rows") / target_bucket_count).scalar()
        buckets_per_key = F.ceil(
            F.col("_rows") / F.greatest(target_bucket_size, F.lit(FEWEST_ROWS_PER_LANE))
        )
        hot_keys = (
            counts.select(*keys, buckets_per_key.alias("_lanes"))
            .filter("_lanes > 1")
            .toArrow()
        )
        while salt_col in rows.columns:
            salt_col += "_"
        self.keys = list(keys)
        self.columns = [salt_col] if hot_keys.num_rows else []
        self._hot = spark.createDataFrame(hot_keys) if hot_keys.num_rows else None

    def deal(self, rows: DataFrame) -> DataFrame:
        """Assign each row to one of its key's salt buckets by a hash that is stable on task retry.

        The hash includes the partition ID, so large numbers of identical rows are also spread out.
        """
        row_hash = F.xxhash64(*rows.columns, F.spark_partition_id())
        return self._salted(rows, F.pmod(row_hash, F.col("_lanes")))

    def copy(self, rows: DataFrame) -> DataFrame:
        """Replicate each row across all salt buckets of its key."""
        return self._salted(rows, F.expr("explode(sequence(0L, _lanes - 1))"))

    def _salted(self, rows: DataFrame, salt: Column) -> DataFrame:
        if self._hot is None:
            return rows
        hot_keys = self._hot.withColumnsRenamed(
            {key: f"_hot_{key}" for key in self.keys}
        )
        join_condition = [
            F.col(key).eqNullSafe(F.col(f"_hot_{key}")) for key in self.keys
        ]
        return (
            rows.join(F.broadcast(hot_keys), join_condition, "left")
            .fillna(1, ["_lanes"])
            .select(*rows.columns, salt.alias(*self.columns))
        )


@dataclass(frozen=True)
class SaltedRows:
    """The large side of one or more joins, salted with the buckets in ``lanes``."""

    rows: DataFrame
    lanes: SaltBuckets

    def join(self, other: DataFrame, how: str = "inner") -> DataFrame:
        """Join these rows to ``other`` on the keys and salt with an inner or left join."""
        salt_cols = self.lanes.columns
        return self.rows.join(
            self.lanes.copy(other), [*self.lanes.keys, *salt_cols], how
        ).drop(*salt_cols)
