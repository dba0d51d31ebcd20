"""Reachability and shortest paths in directed graphs, with no limit on path length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.functions.numbers import is_finite
from tickstream.graph.edges import vertices
from tickstream.operators.joins import many_to_many_join, pinned
from tickstream.session import bind_to_session
from tickstream.sources.workspace import IterationState, materialize

_HOPS_PER_CHECKPOINT = 4


def reachable_pairs(edges_df: DataFrame) -> DataFrame:
    """Return the transitive closure: all ``(src, dst)`` pairs with a path of one or more edges.

    Each iteration doubles the hop limit. Only pairs whose shortest path is exactly at the
    current limit are extended, since every longer shortest path has such a prefix.
    """
    state = IterationState()
    hop_limit = 1
    one_hop_df = (
        edges_df.select("src", "dst")
        .distinct()
        .withColumn("hops", F.lit(1).cast("long"))
    )
    pairs_df, max_hops = state.save_and_measure(one_hop_df, F.max("hops"))
    while max_hops == hop_limit:
        prefixes_df = pairs_df.filter(F.col("hops") == hop_limit).select(
            "src", F.col("dst").alias("via")
        )
        suffixes_df = pairs_df.withColumnRenamed("src", "via")
        extended_df = many_to_many_join(prefixes_df, suffixes_df, ["via"]).select(
            "src", "dst", (F.col("hops") + hop_limit).alias("hops")
        )
        shortest_df = (
            pairs_df.unionByName(extended_df)
            .groupBy("src", "dst")
            .agg(F.min("hops").alias("hops"))
        )
        pairs_df, max_hops = state.save_and_measure(shortest_df, F.max("hops"))
        hop_limit *= 2
    return pairs_df.drop("hops")


def distances_from(edges_df: DataFrame, source_id: int) -> DataFrame:
    """Return each vertex ``id`` with its shortest ``total`` distance from ``source_id``.

    Unreachable vertices get infinity. Only edges with a finite, non-negative ``distance`` are
    traversed. Each hop expands only the frontier: vertices whose distance in the previous hop
    improved on their last checkpointed distance.
    """
    valid_edges_df = edges_df.filter(
        is_finite(F.col("distance")) & (F.col("distance") >= 0)
    )
    deduped_edges_df = materialize(
        valid_edges_df.groupBy("src", "dst").agg(F.min("distance").alias("distance"))
    )
    distances_df = edges_df.sparkSession.range(1, numPartitions=1).select(
        F.lit(source_id).cast("long").alias("src"),
        F.lit(0.0).alias("total"),
        F.lit(True).alias("improved"),
    )
    next_hop_distance = F.min(F.col("total") + F.col("distance")).alias("total")
    is_shorter = F.coalesce(F.col("total") < F.col("known"), F.lit(True))
    has_improved = F.coalesce(F.min("total") < F.min("known"), F.lit(True)).alias(
        "improved"
    )
    state = IterationState()
    with pinned(deduped_edges_df, ["src"]) as outgoing_edges:
        distances_df, has_updates = (
            bind_to_session(outgoing_edges.rows.sparkSession, distances_df),
            True,
        )
        while has_updates:
            frontier_df = distances_df.filter("improved").select("src", "total")
            candidates_df = distances_df.select(
                "src", "total", F.col("total").alias("known")
            )
            known_distances_df = candidates_df.drop("total")
            for hop in range(_HOPS_PER_CHECKPOINT):
                if hop:
                    frontier_df = (
                        frontier_df.join(known_distances_df, "src", "left")
                        .filter(is_shorter)
                        .drop("known")
                    )
                frontier_df = (
                    outgoing_edges.join(frontier_df)
                    .groupBy(F.col("dst").alias("src"))
                    .agg(next_hop_distance)
                )
                candidates_df = candidates_df.unionByName(
                    frontier_df, allowMissingColumns=True
                )
            merged_df = candidates_df.groupBy("src").agg(
                F.min("total").alias("total"), has_improved
            )
            distances_df, has_updates = state.save_and_measure(
                merged_df, F.bool_or("improved")
            )
    totals_df = bind_to_session(edges_df.sparkSession, distances_df).select(
        F.col("src").alias("id"), "total"
    )
    return (
        vertices(edges_df).join(totals_df, "id", "left").fillna(float("inf"), ["total"])
    )
