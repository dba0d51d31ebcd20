"""PageRank, for a fixed number of iterations or to convergence.

The edges are partitioned once, with the edges of high-degree sources spread over several
tasks. Each iteration then shuffles only contributions, pre-aggregated per destination.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.graph.edges import vertices
from tickstream.operators.joins import lookup_join, pinned
from tickstream.session import bind_to_session
from tickstream.sources.workspace import IterationState, materialize

RESET_PROBABILITY = 0.15
DAMPING = 0.85

_ITERATIONS_PER_CHECKPOINT = 10


def fixed_page_rank(edges: DataFrame, iterations: int) -> DataFrame:
    """Return ``id`` and ``rank`` after exactly ``iterations`` over the distinct edges.

    Every source starts at 1. A vertex that receives no contributions is dropped and contributes
    nothing afterwards. Ranks are not redistributed or normalized.
    """
    weighted_edges = materialize(_weighted_links(edges.select("src", "dst").distinct()))
    ranks = weighted_edges.select("src").distinct().withColumn("rank", F.lit(1.0))
    new_rank = RESET_PROBABILITY + DAMPING * F.sum(F.col("rank") * F.col("weight"))
    state = IterationState()
    with pinned(weighted_edges, ["src"]) as out_edges:
        for completed in range(0, iterations, _ITERATIONS_PER_CHECKPOINT):
            for _ in range(min(_ITERATIONS_PER_CHECKPOINT, iterations - completed)):
                contributions = out_edges.join(ranks).groupBy(F.col("dst").alias("src"))
                ranks = contributions.agg(new_rank.alias("rank"))
            ranks = state.save(ranks)
    return bind_to_session(edges.sparkSession, ranks).withColumnRenamed("src", "id")


def converged_page_rank(
    edges: DataFrame, tolerance: float, ids: DataFrame | None = None
) -> DataFrame:
    """Return ``id`` and ``rank``, normalized to mean 1, once all deltas are within ``tolerance``.

    The delta is relative for ranks above 1. The largest ranks grow with the graph, so an
    absolute tolerance would make the number of iterations grow with it too.

    Duplicate edges each count, and dangling vertices contribute nothing. ``ids`` is the vertex
    set and defaults to the endpoints of the edges.
    """
    if tolerance <= 0:
        raise ValueError("the tolerance must be positive")
    ids = (vertices(edges) if ids is None else ids).select(F.col("id").alias("src"))
    # Zero-weight self-loops keep every vertex in the aggregation, saving a join per iteration.
    self_loops = ids.select(
        "src", F.col("src").alias("dst"), F.lit(0.0).alias("weight")
    )
    weighted_edges = materialize(_weighted_links(edges).unionByName(self_loops))

    # Propagate the previous rank over the same edges, so computing the delta needs no join.
    new_rank, old_rank = (
        (RESET_PROBABILITY + DAMPING * F.sum(F.col(name) * F.col("weight"))).alias(name)
        for name in ("rank", "old_rank")
    )
    ranks = weighted_edges.groupBy(F.col("dst").alias("src")).agg(
        (RESET_PROBABILITY + DAMPING * F.sum("weight")).alias("rank"),
        F.lit(1.0).alias("old_rank"),
    )
    max_delta = F.max(
        F.abs(F.col("rank") - F.col("old_rank")) / F.greatest("rank", F.lit(1))
    )
    state = IterationState()
    with pinned(weighted_edges, ["src"]) as out_edges:
        delta = float("inf")
        while delta is not None and delta > tolerance:
            for _ in range(_ITERATIONS_PER_CHECKPOINT):
                contributions = out_edges.join(ranks).groupBy(F.col("dst").alias("src"))
                ranks = contributions.agg(new_rank, old_rank)
            ranks, delta = state.save_and_measure(ranks, max_delta)
    ranks = bind_to_session(edges.sparkSession, ranks)
    normalized_rank = F.col("rank") / ranks.agg(F.avg("rank")).scalar()
    return ranks.select(F.col("src").alias("id"), normalized_rank.alias("rank"))


def _weighted_links(edges: DataFrame) -> DataFrame:
    """Return distinct edges, with ``weight`` as the edge count over the source's out-degree."""
    out_degrees = materialize(edges.groupBy("src").agg(F.count("*").alias("degree")))
    edge_counts = edges.groupBy("src", "dst").agg(F.count("*").alias("copies"))
    weight = F.col("copies") / F.col("degree")
    return lookup_join(edge_counts, out_degrees, ["src"]).select(
        "src", "dst", weight.alias("weight")
    )
