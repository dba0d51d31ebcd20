"""Skew-resistant operators on ordered rows.

``Window.partitionBy(key)`` sorts all rows of a key in a single task. These operators split each
key into ordered blocks, process the blocks in parallel, and then combine the results using one
or two rows per block. Keys and positions must not be null.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstream.functions.times import floor_to
from tickstream.session import shuffle_partitions

_COPIES_PER_CHUNK = 100_000


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    value_cols: Sequence[str],
    block_width: int,
) -> DataFrame:
    """Add ``previous``, a struct of ``position`` and ``value_cols`` from the key's preceding row.

    ``position`` must be an integer that is unique within a key. Each key's first row gets null.
    """
    block_keys = [*keys, "_block"]
    lag_cols = [position, *value_cols]
    blocked_df = df.withColumn("_block", floor_to(F.col(position), block_width))
    last_row = F.struct(*[F.max_by(name, position).alias(name) for name in lag_cols])
    key_window = Window.partitionBy(*keys).orderBy("_block")
    boundary_df = (
        blocked_df.groupBy(*block_keys)
        .agg(last_row.alias("_last"))
        .select(*block_keys, F.lag("_last").over(key_window).alias("_handed_over"))
    )
    block_window = Window.partitionBy(*block_keys).orderBy(position)
    return (
        blocked_df.withColumn("_before", F.lag(F.struct(*lag_cols)).over(block_window))
        .join(boundary_df, block_keys, "left")
        .select(*df.columns, F.coalesce("_before", "_handed_over").alias("previous"))
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    amount: Column,
    block: Column,
    name: str,
) -> DataFrame:
    """Add column ``name`` with the running total of ``amount`` per key, including the current row.

    ``position`` must be unique within a key, and ``block`` must be non-decreasing in that order.
    ``df`` is read twice, so materialize it if it is expensive to compute.
    """
    block_keys = [*keys, "_block"]
    blocked_df = df.withColumns({"_block": block, "_amount": amount})
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        blocked_df.groupBy(*block_keys)
        .agg(F.sum("_amount").alias("_total"))
        .select(*block_keys, F.sum("_total").over(offset_window).alias("_offset"))
    )
    block_window = (
        Window.partitionBy(*block_keys)
        .orderBy(position)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        blocked_df.withColumn("_inside", F.sum("_amount").over(block_window))
        .join(offsets_df, block_keys, "left")
        .select(
            *df.columns,
            (F.col("_inside") + F.coalesce("_offset", F.lit(0))).alias(name),
        )
    )


def merge_runs(
    intervals_df: DataFrame,
    keys: Sequence[str],
    aggregations: Mapping[str, Callable[[str], Column]],
    block_width: int,
) -> DataFrame:
    """Merge each key's intervals into runs (gaps and islands), such as sessions or bursts.

    An interval has an integer ``start``, unique within its key, and an exclusive integer end,
    ``reach``. It extends the previous interval's run if it starts before that interval's
    ``reach``. A run has the same columns: its first ``start``, its last ``reach``, and each
    column in ``aggregations`` combined by its function, which must be associative (sum, min, max).
    """
    block_keys = [*keys, "_block"]
    block_window = Window.partitionBy(*block_keys).orderBy("start")
    is_run_start = F.coalesce(
        F.col("start") >= F.lag("reach").over(block_window), F.lit(True)
    )
    run_no = F.sum(is_run_start.cast("long")).over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    agg_exprs = [
        F.min("start").alias("start"),
        F.max_by("reach", "start").alias("reach"),
        *[agg_func(name).alias(name) for name, agg_func in aggregations.items()],
    ]

    def merge_within_blocks(df: DataFrame, block: Column) -> DataFrame:
        numbered_df = df.withColumn("_block", block).withColumn("_run", run_no)
        return numbered_df.groupBy(*block_keys, "_run").agg(*agg_exprs)

    block_runs_df = merge_within_blocks(
        intervals_df, floor_to(F.col("start"), block_width)
    )
    # Only a block's first and last runs can cross its boundaries. Merge them in the null block.
    is_boundary_run = (F.col("_run") == 1) | (
        F.col("reach") > F.col("_block") + block_width
    )
    return merge_within_blocks(
        block_runs_df, F.when(~is_boundary_run, F.col("_block"))
    ).drop("_block", "_run")


def replicate_rows(
    df: DataFrame, copies: Column, index_col: str, extra_row_count: int | None
) -> DataFrame:
    """Replicate each row ``copies`` times (at least once), numbered from 0 in ``index_col``.

    ``extra_row_count`` is the sum of ``copies - 1``. If it is large, a row's copies are generated
    in chunks across tasks, so any count is supported. Otherwise no shuffle is needed.
    """
    if (extra_row_count or 0) < _COPIES_PER_CHUNK:
        return df.withColumn(index_col, F.explode(F.sequence(F.lit(0), copies - 1)))
    chunk_starts = F.sequence(F.lit(0), copies - 1, F.lit(_COPIES_PER_CHUNK))
    chunks_df = df.withColumn("_first", F.explode(chunk_starts))
    chunk_end = F.least(F.col("_first") + _COPIES_PER_CHUNK, copies) - 1
    # Chunk rows are tiny. Without an explicit partition count, Spark coalesces them into one task.
    return chunks_df.repartition(
        shuffle_partitions(df.sparkSession), *chunks_df.columns
    ).select(
        *df.columns, F.explode(F.sequence(F.col("_first"), chunk_end)).alias(index_col)
    )


def get_top_n(df: DataFrame, order_by: Sequence[Column], count: int) -> DataFrame:
    """Return the first ``count`` rows by ``order_by``, with a 1-based rank in ``place``.

    Each task keeps only its local top rows, which avoids a full sort and shuffle.
    """
    top_df = df.orderBy(*order_by).limit(count)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )


def filter_top_n_values(df: DataFrame, column: str, count: int) -> DataFrame:
    """Keep the rows with the ``count`` largest values of ``column``, including ties.

    The threshold is computed from that column alone. Filter pushdown then lets the scan of the
    other columns skip most files and pages.
    """
    top_values_df = df.select(column).orderBy(F.desc(column)).limit(count)
    return df.filter(F.col(column) >= top_values_df.agg(F.min(column)).scalar())


def get_top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], count: int
) -> DataFrame:
    """Return each group's first ``count`` rows by ``order_by``, with a 1-based rank in ``place``.

    Spark also applies the limit before the shuffle, so a large group is never shuffled in full.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= count)
