"""Connect similar members within groups of any size, without materializing all pairs.

Each task compares members in memory, skips pairs that are already connected, and emits at most
one edge per member. An oversized group is split into blocks, and its first member (the leader) is
replicated to all of them. Members connected to the leader are connected to each other. Only the
remaining *unmatched* members must still be compared against every block, so no connection is lost
and a large group of near-duplicates takes linear time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.llm.arrays import (
    expand_ranges,
    run_starts,
    union_sets,
    rebatch_by_group,
)
from tickstream.llm.texts import map_batches
from tickstream.operators.joins import lookup_join
from tickstream.sources.workspace import materialize, materialize_and_measure

# Takes a record batch and returns a vectorized similarity predicate over pairs of row indices.
Matcher = Callable[[pa.RecordBatch], Callable[[np.ndarray, np.ndarray], np.ndarray]]


def link_within_groups(members: DataFrame, matcher: Matcher, load: Column) -> DataFrame:
    """Return ``src``-``dst`` edges with the same connectivity as each group's matching pairs.

    ``members`` is a materialized table of an integer ``group`` and ``node`` and the columns that
    ``matcher`` reads. ``load`` is the fraction of a block's capacity that a member uses.
    """
    payload_cols = [name for name in members.columns if name != "group"]
    group_sizes = members.groupBy("group").agg(
        F.min("node").alias("leader"), F.ceil(F.sum(load)).alias("blocks")
    )
    large_groups, num_large_groups = materialize_and_measure(
        group_sizes.filter("blocks > 1"), F.count("*")
    )
    annotated = lookup_join(members, large_groups, ["group"], "left").fillna(
        1, ["blocks"]
    )
    hash_block = F.array(_block_id("blocks"))
    block_ids = F.when(
        F.col("node") == F.col("leader"), _all_block_ids("blocks")
    ).otherwise(hash_block)
    exploded = annotated.withColumn("block", F.explode(block_ids))
    tiles = exploded.select(
        F.xxhash64("group", "block").alias("tile"), _side(0), "group", *payload_cols
    )
    edges = materialize(_link_tiles(tiles, matcher))
    if not num_large_groups:
        return edges

    large_group_rows = annotated.filter("blocks > 1")
    matched = edges.selectExpr("group", "src AS leader", "dst AS node")
    unmatched = materialize(
        large_group_rows.filter("node != leader").join(matched, matched.columns, "anti")
    )
    block_counts = materialize(
        unmatched.groupBy("group").agg(F.ceil(F.sum(load)).alias("stray_blocks"))
    )

    def assign_tiles(
        side: int, df: DataFrame, row_block: Column, col_block: Column
    ) -> DataFrame:
        grid = lookup_join(df, block_counts, ["group"]).select(
            "group", *payload_cols, row_block.alias("down"), col_block.alias("across")
        )
        tile = F.xxhash64("group", "down", "across").alias("tile")
        return grid.select(tile, _side(side), "group", *payload_cols)

    probes = assign_tiles(
        0, unmatched, _block_id("stray_blocks"), F.explode(_all_block_ids("blocks"))
    )
    candidates = assign_tiles(
        1,
        large_group_rows,
        F.explode(_all_block_ids("stray_blocks")),
        _block_id("blocks"),
    )
    return edges.unionByName(_link_tiles(probes.unionByName(candidates), matcher))


def _side(side: int) -> Column:
    return F.lit(side).alias("side")


def _block_id(count_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(count_col))


def _all_block_ids(count_col: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(count_col) - 1)


def _link_tiles(tiles: DataFrame, matcher: Matcher) -> DataFrame:
    """Link each row's node to the root of its connected component within its ``tile``."""

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in rebatch_by_group(batches, "tile"):
            tile, side, group, node = (
                batch.column(name).to_numpy()
                for name in ("tile", "side", "group", "node")
            )
            roots = find_tile_roots(tile, side, matcher(batch))
            is_linked = node[roots] != node
            yield group[is_linked], node[roots][is_linked], node[is_linked]

    partitioned = tiles.repartition("tile").sortWithinPartitions("tile", "side", "node")
    return map_batches(partitioned, link_partition, "group long, src long, dst long")


def find_tile_roots(
    tile: np.ndarray,
    side: np.ndarray,
    is_match: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Return the first row index of each row's component. Rows must be sorted by tile and side.

    Vectorized across tiles, each side-0 row in turn is compared with the side-1 rows or, if there
    are none, with the rows after it. A tile without side-1 rows exits early once fully connected.
    """
    roots = np.arange(len(tile))
    starts = run_starts(tile)
    ends = np.append(starts[1:], len(tile))
    splits = ends - np.add.reduceat(side, starts)
    pivots = starts
    while len(pivots):
        candidate_starts = np.where(splits < ends, splits, pivots + 1)
        tile_idx, offsets = expand_ranges(ends - candidate_starts)
        left = pivots[tile_idx]
        right = candidate_starts[tile_idx] + offsets
        is_disjoint = roots[left] != roots[right]
        matched = np.flatnonzero(is_disjoint)[
            is_match(left[is_disjoint], right[is_disjoint])
        ]
        union_sets(roots, left[matched], right[matched])
        unresolved = (np.bincount(tile_idx[is_disjoint], minlength=len(pivots)) > 0) | (
            splits < ends
        )
        active = unresolved & (pivots + 1 < splits)
        pivots = pivots[active] + 1
        splits = splits[active]
        ends = ends[active]
    return roots
