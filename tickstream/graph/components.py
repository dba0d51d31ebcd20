"""Connected components by iterative graph contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.graph.edges import undirected, vertices
from tickstream.operators.joins import lookup_join
from tickstream.sources.workspace import IterationState, materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each vertex ``id`` with its ``component_id`` (minimum id) and ``component_size``.

    Each iteration assigns every vertex to a nearby vertex with a low hash, using a new seed, and
    contracts each group to a single vertex. The graph shrinks by a constant factor regardless
    of topology, so even a long chain converges in few iterations.
    """
    state = IterationState()
    remaining_df, edge_count = state.save_and_measure(
        undirected(edges_df), F.count("*")
    )
    levels = []
    while edge_count:
        levels.append(_assign_groups(remaining_df, seed=len(levels)))
        contracted_df = _contract_edges(remaining_df, levels[-1])
        remaining_df, edge_count = state.save_and_measure(contracted_df, F.count("*"))

    # Propagate labels from the coarsest level back to the original vertices.
    labels_df = levels.pop() if levels else None
    for level_df in [
        *reversed(levels),
        vertices(edges_df).withColumn("group", F.col("id")),
    ]:
        labels_df = materialize(
            level_df if labels_df is None else _propagate_labels(level_df, labels_df)
        )
    components_df = labels_df.groupBy("group").agg(
        F.min("id").alias("component_id"), F.count("*").alias("component_size")
    )
    return lookup_join(labels_df, materialize(components_df), ["group"]).drop("group")


def _assign_groups(edges_df: DataFrame, seed: int) -> DataFrame:
    """Assign each vertex ``id`` to a ``group`` for contraction.

    The group is the vertex's minimum-hash neighbour, or that neighbour's own minimum-hash
    neighbour if its hash is lower. Looking two hops ahead contracts a star in one iteration,
    regardless of the hub's hash.
    """
    bidirectional_df = edges_df.selectExpr(
        "stack(2, src, dst, dst, src) AS (id, neighbour)"
    )
    min_hash_neighbour = F.min_by("neighbour", F.xxhash64(F.lit(seed), "neighbour"))
    one_hop_df = materialize(
        bidirectional_df.groupBy("id").agg(min_hash_neighbour.alias("near"))
    )
    two_hop_df = lookup_join(one_hop_df, one_hop_df.toDF("near", "far"), ["near"])
    near_has_min_hash = F.xxhash64(F.lit(seed), "near") <= F.xxhash64(
        F.lit(seed), "far"
    )
    group = F.when(near_has_min_hash, F.col("near")).otherwise(F.col("far"))
    return materialize(two_hop_df.select("id", group.alias("group")))


def _contract_edges(edges_df: DataFrame, groups_df: DataFrame) -> DataFrame:
    for endpoint in ("src", "dst"):
        joined_df = lookup_join(
            edges_df, groups_df.withColumnRenamed("id", endpoint), [endpoint]
        )
        edges_df = joined_df.withColumn(endpoint, F.col("group")).drop("group")
    return undirected(edges_df)


def _propagate_labels(labels_df: DataFrame, parents_df: DataFrame) -> DataFrame:
    """Replace each group label with its parent group, if it has one."""
    joined_df = lookup_join(
        labels_df, parents_df.toDF("group", "merged_into"), ["group"], "left"
    )
    return joined_df.select("id", F.coalesce("merged_into", "group").alias("group"))
