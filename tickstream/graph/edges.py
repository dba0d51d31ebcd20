"""Edge table transformations shared by the graph algorithms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def follow_graph(follows_df: DataFrame) -> DataFrame:
    """Convert follows with non-null ids to ``(src, dst, distance)`` edges, keeping duplicates."""
    edges_df = follows_df.withColumnsRenamed(
        {"follower_id": "src", "followed_id": "dst"}
    )
    return edges_df.filter(F.col("src").isNotNull() & F.col("dst").isNotNull())


def endpoints(edges_df: DataFrame) -> DataFrame:
    """Return one ``id`` row for each endpoint of each edge."""
    return edges_df.select(F.explode(F.array("src", "dst")).alias("id"))


def vertices(edges_df: DataFrame) -> DataFrame:
    """Return the distinct vertex ``id`` values in the edge table."""
    return endpoints(edges_df).distinct()


def undirected(edges_df: DataFrame) -> DataFrame:
    """Return deduplicated undirected edges with ``src < dst``, dropping self-loops."""
    return (
        edges_df.filter(F.col("src") != F.col("dst"))
        .select(
            F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
        )
        .distinct()
    )
