"""Queries on the follow graph."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.graph import components, neighbours, paths, rank
from tickstream.graph.edges import follow_graph, vertices
from tickstream.sources.tables import read_table
from tickstream.sources.workspace import materialize

logger = logging.getLogger(__name__)


def link_rank_ten_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank accounts with exactly ten PageRank iterations over the distinct follow edges."""
    return rank.fixed_page_rank(_load_edges(spark, data_dir), 10).toDF(
        "member_id", "rank_score"
    )


def member_rank_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank to convergence and return each member's score and handle."""
    ranks = rank.converged_page_rank(_load_edges(spark, data_dir), tolerance=0.0001)
    return _join_member_profiles(
        spark, data_dir, ranks.withColumnRenamed("rank", "rank_score")
    )


def named_subgraph_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank on members with both a handle and a full name, and log the top five."""
    edges = _load_edges(spark, data_dir).select("src", "dst")
    profiles = _load_profiles(spark, data_dir).select("id", "handle", "full_name")
    named_profiles = profiles.filter(
        (F.col("handle") != "") & (F.col("full_name") != "")
    )
    vertex_ids = materialize(
        named_profiles.join(vertices(edges), "id", "left_semi").select("id")
    )
    ranks = rank.converged_page_rank(
        neighbours.subgraph(edges, vertex_ids), tolerance=0.001, ids=vertex_ids
    )
    ranked_members = named_profiles.join(ranks, "id").toDF(
        "member_id", "handle", "full_name", "rank_score"
    )
    top_members = ranked_members.orderBy(F.desc("rank_score"), "member_id").take(5)
    logger.info("highest ranks: %s", [row.asDict() for row in top_members])
    return ranked_members


def transitive_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every pair of accounts connected by a directed path in the follow graph."""
    return paths.reachable_pairs(_load_edges(spark, data_dir)).toDF("from_id", "to_id")


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's connected component and its size."""
    return _join_member_profiles(
        spark, data_dir, components.connected_components(_load_edges(spark, data_dir))
    )


def shortest_paths(spark: SparkSession, data_dir: str, source: int = 42) -> DataFrame:
    """Compute the shortest weighted distance from ``source`` to every other account."""
    return paths.distances_from(_load_edges(spark, data_dir), source).toDF(
        "member_id", "total_distance"
    )


def triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the triangles each member belongs to, ignoring edge direction."""
    return _join_member_profiles(
        spark, data_dir, neighbours.triangle_counts(_load_edges(spark, data_dir))
    )


def older_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean age of each member's older followers."""
    ages = _load_profiles(spark, data_dir).select("id", "age")
    older_follower_stats = neighbours.older_followers(
        _load_edges(spark, data_dir), ages
    )
    return older_follower_stats.withColumnRenamed("id", "member_id")


def _load_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return follow_graph(read_table(spark, data_dir, "follow_edges"))


def _load_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "member_profiles").withColumnRenamed(
        "member_id", "id"
    )


def _join_member_profiles(
    spark: SparkSession, data_dir: str, per_vertex: DataFrame
) -> DataFrame:
    """Inner join vertex results to profiles, adding ``handle`` and renaming ``id`` to ``member_id``."""
    handles = _load_profiles(spark, data_dir).select("id", "handle")
    return handles.join(per_vertex, "id").withColumnRenamed("id", "member_id")
