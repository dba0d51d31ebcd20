"""Group duplicates by finding connected components over edges between distinct items.

Exact duplicates collapse into one *node*, so any number of them costs the same as a single item.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.graph.components import connected_components
from tickstream.llm.arrays import union_sets
from tickstream.llm.texts import map_batches
from tickstream.operators.joins import lookup_join
from tickstream.sources.workspace import materialize, materialize_and_measure

LINKS_PER_TASK = 2_000_000


def assign_node_ids(df: DataFrame, id_col: str, *agg_exprs: Column) -> DataFrame:
    """Return a row per ``digest`` with its ``node`` id, ``copies``, ``least_id`` and aggregates."""
    nodes = df.groupBy("digest").agg(
        F.count("*").alias("copies"), F.min(id_col).alias("least_id"), *agg_exprs
    )
    return materialize(nodes.withColumn("node", F.monotonically_increasing_id()))


def component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with ``component_id``, the minimum id reachable over ``edges``."""
    node_roots = materialize(
        nodes.select("node", "digest", "copies", "least_id")
        .join(find_roots(edges), "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    min_ids = materialize(
        node_roots.groupBy("root").agg(F.min("least_id").alias("component_id"))
    )
    return lookup_join(node_roots, min_ids, ["root"]).select(
        "node", "digest", "copies", "component_id"
    )


def find_roots(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of the ``src``-``dst`` edges with the ``root`` of its component.

    Each task runs union-find in memory on a bounded partition of the edges. A node that appears
    in several partitions connects their roots, and only that smaller graph needs iterative joins.
    """
    edges, num_edges = materialize_and_measure(
        edges.select("src", "dst").distinct(), F.count("*")
    )
    num_partitions = num_edges // LINKS_PER_TASK + 1
    partitioned = edges.repartitionById(num_partitions, F.hash("src", "dst"))
    local_roots = materialize(
        map_batches(partitioned, _union_find_partition, "node long, root long")
    )
    if num_partitions == 1:
        return local_roots
    min_roots = materialize(local_roots.groupBy("node").agg(F.min("root").alias("id")))
    root_edges = materialize(
        local_roots.join(min_roots, "node")
        .selectExpr("id AS src", "root AS dst")
        .distinct()
    )
    components = materialize(connected_components(root_edges))
    return lookup_join(min_roots, components, ["id"]).selectExpr(
        "node", "component_id AS root"
    )


def _union_find_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
    endpoints = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if endpoints:
        nodes, node_idx = np.unique(np.hstack(endpoints), return_inverse=True)
        roots = np.arange(len(nodes))
        union_sets(roots, *node_idx.reshape(2, -1))
        yield nodes, nodes[roots]
