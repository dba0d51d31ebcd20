"""Global ranks, running totals and quantiles without a single-partition sort."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tickstream.llm.columns import let, nest_row, unnest_row
from tickstream.session import shuffle_partitions
from tickstream.sources.workspace import materialize, work_scope

_SAMPLED_KEYS_PER_BLOCK = 50


def uniform_draw(*values: Column) -> Column:
    """Hash ``values`` to a uniformly distributed number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*values), 12) + 0.5) / float(1 << 52)


def bounded_sample(df: DataFrame, key: Column, size: int) -> DataFrame:
    """Sample at most ``size`` rows, taking those with the lowest hash of ``key``."""
    draw = uniform_draw(key, F.lit("sample"))
    # Prefilter to slightly more than the sample size so that each task does not emit ``size`` rows.
    fraction = (1.1 * size + 100) / max(df.count(), 1)
    return df.filter(draw < fraction).orderBy(draw).limit(size)


def sample_by_id(docs: DataFrame, candidates: DataFrame, size: int) -> DataFrame:
    """Filter ``docs`` to at most ``size`` ids sampled from ``candidates``. No text is shuffled."""
    ids = bounded_sample(
        candidates.select("doc_id").dropna().distinct(), F.col("doc_id"), size
    )
    return docs.join(F.broadcast(ids), "doc_id", "semi")


def long_array(values: Sequence[int]) -> Column:
    """Build a bigint array from one literal, so query planning stays cheap at any length."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<bigint>")


class RangeBoundaries:
    """Ascending range boundaries, collected from the ``key`` struct of a small DataFrame."""

    def __init__(self, keys: DataFrame, every: int = 1) -> None:
        sorted_keys = F.sort_array(F.collect_list("key"))
        boundaries = F.filter(sorted_keys, lambda _, index: (index + 1) % every == 0)
        boundaries_json, self.count = keys.agg(
            F.to_json(boundaries), F.size(boundaries)
        ).first()
        self._values = F.from_json(
            F.lit(boundaries_json), ArrayType(keys.schema["key"].dataType)
        )

    def range_of(self, key: Column) -> Column:
        """Count the boundaries less than or equal to ``key`` using binary search."""
        steps = F.lit(
            [1 << bit for bit in reversed(range(max(self.count.bit_length(), 1)))]
        )

        def binary_search(target: Column) -> Column:
            def advance(index: Column, step: Column) -> Column:
                can_advance = F.get(self._values, index + step - 1) <= target
                return F.when(can_advance, index + step).otherwise(index)

            return F.aggregate(steps, F.lit(0), advance)

        return let(key, binary_search)


def sort_key(*order_by: Column) -> Column:
    """Combine ``order_by`` into a composite key that sorts ascending with nulls first."""
    return F.struct(
        *[column.alias(f"by{index}") for index, column in enumerate(order_by)]
    )


def tiebreaker_column() -> Column:
    """Return ``serial``, a final sort column that breaks ties. Materialize it before sorting.

    This spreads heavily tied keys across tasks and keeps their order stable on task retries.
    """
    return F.monotonically_increasing_id().alias("serial")


def with_offset(
    df: DataFrame,
    order_by: Sequence[Column],
    output_col: str,
    amount: Column | None = None,
) -> DataFrame:
    """Add ``output_col``: the sum of ``amount`` over all preceding rows, or by default their count.

    Rows are range-partitioned on ``order_by`` into one block per shuffle partition. Boundaries
    come from a sample, which affects only task balance. Block totals are computed without
    shuffling the rows, which are then shuffled once. Tied rows get consecutive offsets in a single
    task, so end ``order_by`` with a ``tiebreaker_column`` if there may be many. ``df`` is scanned
    several times for its sort keys and amounts, so materialize it if those are expensive.
    """
    amount = F.lit(1) if amount is None else F.coalesce(amount, F.lit(0))
    keyed = nest_row(df, key=sort_key(*order_by), amount=amount.cast("long"))
    sample_size = _SAMPLED_KEYS_PER_BLOCK * shuffle_partitions(df.sparkSession) - 1
    sample = bounded_sample(keyed.select("key"), F.col("key"), sample_size)
    boundaries = RangeBoundaries(sample, every=_SAMPLED_KEYS_PER_BLOCK)
    with_blocks = keyed.withColumn("block", boundaries.range_of(F.col("key")))

    totals = (
        dict(with_blocks.groupBy("block").agg(F.sum("amount")).collect())
        if boundaries.count
        else {}
    )
    block_offsets = accumulate(
        (totals.get(block, 0) for block in range(boundaries.count)), initial=0
    )
    window = (
        Window.partitionBy("block")
        .orderBy("key")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_offset = F.sum("amount").over(window) - F.col("amount")
    offset = F.get(long_array(list(block_offsets)), F.col("block")) + local_offset
    return unnest_row(
        with_blocks.repartitionById(boundaries.count + 1, "block"),
        **{output_col: offset},
    )


def quantile_cell(df: DataFrame, value: Column, n_cells: int) -> Column:
    """Return an expression that bins ``value`` into ``n_cells`` equal-frequency, 0-based cells.

    The value may be of any sortable type, with nulls first. Equal values are all assigned to the
    cell that contains their middle row in the global sort order.
    """
    key = sort_key(value)
    with work_scope():
        counts = materialize(df.groupBy(key.alias("key")).count())
        total = counts.agg(F.sum("count")).first()[0] or 1
        cumulative = with_offset(counts, [F.col("key")], "before", F.col("count"))
        quantile = (F.col("before") + F.col("count") / 2) / total
        cell = F.floor(quantile * n_cells).alias("cell")
        lower_bounds = materialize(
            cumulative.groupBy(cell).agg(F.min("key").alias("key"))
        )
        nonempty_cells = sorted(
            row.cell for row in lower_bounds.select("cell").collect()
        )
        return F.get(
            long_array([0, *nonempty_cells]),
            RangeBoundaries(lower_bounds).range_of(key),
        )
