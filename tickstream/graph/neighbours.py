"""Queries and aggregations over each vertex's direct neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.graph.edges import endpoints, undirected
from tickstream.operators.joins import lookup_join
from tickstream.sources.workspace import materialize


def subgraph(edges_df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return edges with both endpoints in ``ids_df``, whose ``id`` values must be distinct."""
    for endpoint in ("src", "dst"):
        edges_df = lookup_join(
            edges_df, ids_df.select(F.col("id").alias(endpoint)), [endpoint]
        )
    return edges_df


def triangle_counts(edges_df: DataFrame) -> DataFrame:
    """Count the ``triangles`` containing each vertex ``id``, ignoring edge direction.

    Each edge is oriented towards its higher-degree endpoint. This bounds every out-degree by
    the square root of twice the edge count, even for hub vertices, and finds each triangle
    exactly once: as a common successor of one edge's endpoints.
    """
    undirected_df = undirected(edges_df)
    degrees_df = materialize(
        endpoints(undirected_df).groupBy("id").agg(F.count("*").alias("degree"))
    )
    edge_degrees_df = _join_vertex_attribute(undirected_df, degrees_df, "degree")
    is_forward = F.col("src_degree") <= F.col("dst_degree")
    oriented_df = materialize(
        edge_degrees_df.select(
            F.when(is_forward, F.col("src")).otherwise(F.col("dst")).alias("src"),
            F.when(is_forward, F.col("dst")).otherwise(F.col("src")).alias("dst"),
        )
    )
    successors_df = oriented_df.groupBy(F.col("src").alias("id")).agg(
        F.collect_list("dst").alias("next")
    )
    triangles_df = _join_vertex_attribute(
        oriented_df, materialize(successors_df), "next"
    ).select(
        "src",
        "dst",
        F.explode(F.array_intersect("src_next", "dst_next")).alias("third"),
    )
    triangle_vertices_df = triangles_df.select(
        F.explode(F.array("src", "dst", "third")).alias("id")
    )
    return (
        triangle_vertices_df.withColumn("corner", F.lit(True))
        .unionByName(endpoints(edges_df), allowMissingColumns=True)
        .groupBy("id")
        .agg(F.count("corner").alias("triangles"))
    )


def older_followers(edges_df: DataFrame, ages_df: DataFrame) -> DataFrame:
    """Return the edge count and mean age of older followers for each ``id`` that has any.

    ``ages_df`` has the columns ``id`` and ``age``. Followers are pre-aggregated by age before
    joining to the followed member, so members with many followers do not skew that join.
    """
    ages_df = ages_df.dropna()
    followers_df = ages_df.select(
        F.col("id").alias("src"), F.col("age").alias("follower_age")
    )
    counts_by_age_df = (
        lookup_join(edges_df.select("src", "dst"), followers_df, ["src"])
        .groupBy(F.col("dst").alias("id"), "follower_age")
        .agg(F.count("*").alias("edges"))
    )
    mean_age = F.sum(F.col("follower_age") * F.col("edges")) / F.sum("edges")
    return (
        counts_by_age_df.join(ages_df, "id")
        .filter(F.col("follower_age") > F.col("age"))
        .groupBy("id", "age")
        .agg(F.sum("edges").alias("older_count"), mean_age.alias("avg_older_age"))
    )


def _join_vertex_attribute(
    edges_df: DataFrame, vertices_df: DataFrame, name: str
) -> DataFrame:
    """Inner join a vertex attribute to both endpoints as ``src_<name>`` and ``dst_<name>``."""
    for endpoint in ("src", "dst"):
        lookup_df = vertices_df.select(
            F.col("id").alias(endpoint), F.col(name).alias(f"{endpoint}_{name}")
        )
        edges_df = lookup_join(edges_df, lookup_df, [endpoint])
    return edges_df
