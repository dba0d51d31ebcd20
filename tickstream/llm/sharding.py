"""Hilbert curve sharding, so that a filter on any clustering column can skip most files.

A lexicographic sort only helps filters on the leading column. A Hilbert curve traverses the grid
of all clustering columns through adjacent cells, so each contiguous range preserves locality in
every dimension.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.llm.columns import let, nest_row, unnest_row
from tickstream.llm.ordering import long_array, quantile_cell, with_offset

# The transition table has d * 4 ** d entries for d dimensions.
MAX_DIMENSIONS = 6


def hilbert_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    shards: int,
    bits: int = 10,
    key: str = "doc_id",
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot``, the row's zero-based position in its shard.

    Each string or numeric column in ``dimensions`` is quantised into ``2 ** bits`` equal-frequency
    cells, nulls first. Rows are sorted by Hilbert index and split into ``shards`` ranges whose row
    counts differ by at most one. Ties within a cell are ordered by ``key``, so a skewed cell is
    spread across tasks and shards. Duplicate rows get distinct slots. Each output partition is a
    contiguous sorted range.
    """
    if shards < 1:
        raise ValueError("there must be a shard")
    cells = [quantile_cell(df, F.col(name), 1 << bits) for name in dimensions]
    indexed_df = nest_row(df, curve_index=hilbert_index(cells, bits), key=F.col(key))
    ranked_df = with_offset(indexed_df, [F.col("curve_index"), F.col("key")], "rank")
    num_rows = max(df.count(), 1)
    sharded_df = ranked_df.withColumn(
        "shard", F.expr(f"rank * {shards} DIV {num_rows}")
    )
    return unnest_row(
        sharded_df,
        curve_index=F.col("curve_index"),
        shard=F.col("shard").cast("int"),
        slot=F.expr(f"rank - (shard * {num_rows} + {shards - 1}) DIV {shards}"),
    )


def write_shards(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet dataset partitioned by shard and return a DataFrame that reads it.

    Each file holds a contiguous Hilbert range, so Parquet statistics enable data skipping.
    """
    df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shard_bounds(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return ``n_rows`` and each dimension's ``min_`` and ``max_`` per ``shard``, for pruning."""
    bounds = [
        agg_fn(name).alias(f"{prefix}_{name}")
        for name in dimensions
        for prefix, agg_fn in (("min", F.min), ("max", F.max))
    ]
    return df.groupBy("shard").agg(F.count("*").alias("n_rows"), *bounds)


def hilbert_index(coords: Sequence[Column], bits: int) -> Column:
    """Compute the Hilbert index of a grid point whose ``coords`` are each below ``2 ** bits``.

    Starting from the most significant bit, the coordinates select a corner of the current cube.
    The transition table gives that subcube's traversal rank and the curve's orientation within it.
    """
    ndim = len(coords)
    if not 1 <= ndim <= MAX_DIMENSIONS or not 1 <= ndim * bits <= 63:
        raise ValueError(
            f"the curve takes 1 to {MAX_DIMENSIONS} dimensions and 63 bits in all"
        )
    table = long_array(_build_transition_table(ndim))

    def encode_point(point: Column) -> Column:
        def apply_transition(acc: Column, bit: Column) -> Column:
            corner = sum(
                F.getbit(point[axis], bit) * (1 << axis) for axis in range(ndim)
            )
            transition = F.get(
                table, (F.shiftleft(acc["orientation"], ndim) + corner).cast("int")
            )
            index = F.shiftleft(acc["index"], ndim) + transition % (1 << ndim)
            return F.struct(
                index.alias("index"),
                F.shiftright(transition, ndim).alias("orientation"),
            )

        initial = F.expr("named_struct('index', 0L, 'orientation', 0L)")
        return F.aggregate(
            F.lit(list(reversed(range(bits)))), initial, apply_transition
        )["index"]

    return let(F.array(*coords), encode_point)


def _build_transition_table(ndim: int) -> list[int]:
    """Map each orientation and corner to the next orientation (high bits) and rank (low bits).

    An orientation is the corner where the curve enters a cube and the axis along which it
    exits. This is the Gray code construction in Hamilton, "Compact Hilbert Indices" (2006).
    """
    num_corners = 1 << ndim

    def to_gray_code(value: int) -> int:
        return value ^ (value >> 1)

    def rotate_left(corner: int, shift: int) -> int:
        return (corner << shift | corner >> (ndim - shift)) % num_corners

    table = [0] * (ndim * num_corners * num_corners)
    for orientation in range(ndim * num_corners):
        axis, entry = divmod(orientation, num_corners)
        for rank in range(num_corners):
            corner = rotate_left(to_gray_code(rank), axis + 1) ^ entry
            child_entry = to_gray_code((rank - 1) & ~1) if rank else 0
            even_rank = rank + rank % 2
            child_axis = (even_rank & -even_rank).bit_length() - 1 if rank else 0
            next_axis = (axis + child_axis + 1) % ndim
            next_orientation = next_axis * num_corners + (
                entry ^ rotate_left(child_entry, axis + 1)
            )
            table[orientation * num_corners + corner] = (
                next_orientation * num_corners + rank
            )
    return table
