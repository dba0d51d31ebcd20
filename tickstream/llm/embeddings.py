"""Group near-duplicate embeddings using one HNSW index per shard.

Distinct vectors are hash-partitioned into shards of bounded size. Each shard's graph is built once
and materialized, and every vector then queries every shard of its label. The beam width is doubled
until recall, measured against brute force, reaches the target. A query whose beam is saturated
with matches falls back to a full scan of the shard, so the beam never caps the number of matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.llm.arrays import run_starts, union_sets
from tickstream.llm.components import component_ids, assign_node_ids
from tickstream.llm.hnsw import DEGREE, HnswGraph, layer_sizes
from tickstream.llm.scratch import scratch_space
from tickstream.operators.joins import lookup_join
from tickstream.session import ship_code_with_tasks
from tickstream.sources.workspace import materialize

_INITIAL_BEAM_WIDTH = 16
_RECALL_SAMPLE_SIZE = 512
_QUERY_BATCH_SIZE = 256

# The graph uses float32. Candidates down to this far below the threshold are verified in float64.
_ROUNDING_TOLERANCE = 1e-3


@dataclass(frozen=True)
class CosineSimilarityConfig:
    """The minimum ``cosine`` similarity for a match and the ``recall`` that searches must reach."""

    cosine: float = 0.93
    recall: float = 0.99

    def __post_init__(self) -> None:
        if not (-1 <= self.cosine <= 1 and 0 <= self.recall <= 1):
            raise ValueError("the cosine is from -1 to 1 and the recall from 0 to 1")


def embedding_groups(
    vectors: DataFrame,
    config: CosineSimilarityConfig = CosineSimilarityConfig(),
    shard_size: int = 16_384,
) -> DataFrame:
    """Assign each row of ``vec_id``, ``label`` and ``embedding`` to a near-duplicate group.

    ``n_links`` counts the other rows that match directly, ``component_id`` is the minimum id in
    the connected component, and ``kept`` flags the rows with that id. Only vectors with the same
    label and dimension are compared. A row never matches if its label is null or its vector is
    null, zero, or has a null or non-finite element. Duplicate rows match each other. Null ids
    sort last.
    """
    ship_code_with_tasks()
    with scratch_space(vectors.sparkSession) as persist_result:
        hashed = vectors.select(
            "vec_id", "label", "embedding", _digest().alias("digest")
        )
        space = F.struct("label", F.size("embedding").alias("dimensions"))
        agg_exprs = F.any_value(space).alias("space"), F.any_value("embedding").alias(
            "embedding"
        )
        nodes = assign_node_ids(
            hashed.filter(F.col("digest").isNotNull()), "vec_id", *agg_exprs
        )
        matches = materialize(_search_shards(_build_shards(nodes, shard_size), config))

        edges = matches.filter("root != node").selectExpr("root AS src", "node AS dst")
        degrees = matches.groupBy("node").agg(F.sum("partners").alias("partners"))
        groups = (
            component_ids(nodes, edges)
            .join(degrees, "node", "left")
            .fillna(0, ["partners"])
        )
        groups = groups.selectExpr(
            "digest", "partners + copies - 1 AS n_links", "component_id"
        )
        members = hashed.select("vec_id", "digest")
        assignments = lookup_join(members, materialize(groups), ["digest"], "left")
        component_id = F.coalesce("component_id", "vec_id").cast("long")
        return persist_result(
            assignments.select(
                "vec_id",
                F.coalesce("n_links", F.lit(0)).alias("n_links"),
                component_id.alias("component_id"),
                F.col("vec_id").eqNullSafe(component_id).alias("kept"),
            )
        )


def _digest() -> Column:
    """Return a 128-bit hash of the label and vector, or null if the row cannot be matched."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    is_valid = F.col("label").isNotNull() & is_finite & is_nonzero
    hashes = [
        F.xxhash64(F.lit(name), "label", "embedding").alias(name)
        for name in ("high", "low")
    ]
    return F.when(is_valid, F.struct(*hashes))


def _build_shards(nodes: DataFrame, shard_size: int) -> DataFrame:
    """Build the index: each node with its ``shard`` and ``neighbours``, bottom layer first."""
    shard_counts = nodes.groupBy("space").agg(
        F.ceil(F.count("*") / shard_size).alias("shards")
    )
    sharded = lookup_join(nodes, materialize(shard_counts), ["space"]).selectExpr(
        "* EXCEPT (digest, least_id)",
        "pmod(digest.high, shards) AS shard",
        "digest.low AS draw",
    )

    def build_shard(table: pa.Table) -> pa.Table:
        table = table.sort_by("draw")
        layers = HnswGraph.build(_unit_vectors(table).astype(np.float32)).layers[::-1]
        adjacency = [
            b"".join(
                layer[node_idx].tobytes() for layer in layers if node_idx < len(layer)
            )
            for node_idx in range(len(table))
        ]
        return table.append_column("neighbours", pa.array(adjacency, pa.binary()))

    schema = sharded.withColumn("neighbours", F.lit(b"")).schema.toNullable()
    return materialize(
        sharded.groupBy("space", "shard").applyInArrow(build_shard, schema)
    )


def _search_shards(index: DataFrame, config: CosineSimilarityConfig) -> DataFrame:
    """Return the match count (``partners``) and local ``root`` per matched node and shard pair."""

    def search_shard_pair(table: pa.Table) -> pa.Table:
        table = table.sort_by([("shard", "ascending"), ("draw", "ascending")])
        nodes = table["node"].to_numpy()
        copies = table["copies"].to_numpy()
        shard_rows = np.split(
            np.arange(len(table)), run_starts(table["shard"].to_numpy())[1:]
        )
        shards = [Shard.load(table.take(row_idx)) for row_idx in shard_rows]
        roots = np.arange(len(table))
        match_counts = np.zeros(len(table), np.int64)
        for source, target in zip(
            range(len(shard_rows)), reversed(range(len(shard_rows)))
        ):
            for query_idx, match_idx in shards[target].links(shards[source], config):
                query_idx = shard_rows[source][query_idx]
                match_idx = shard_rows[target][match_idx]
                np.add.at(match_counts, query_idx, copies[match_idx])
                union_sets(roots, query_idx, match_idx)
        result = pa.table(
            {"node": nodes, "root": nodes[roots], "partners": match_counts}
        )
        return result.filter((match_counts > 0) | (nodes[roots] != nodes))

    replicated = index.selectExpr(
        "*", "explode(sequence(0L, shards - 1)) AS other"
    ).selectExpr("*", "least(shard, other) AS low", "greatest(shard, other) AS high")
    shard_pairs = replicated.groupBy("space", "low", "high")
    return shard_pairs.applyInArrow(
        search_shard_pair, "node long, root long, partners long"
    )


def _unit_vectors(table: pa.Table) -> np.ndarray:
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    vectors = values.reshape(len(table), -1).astype(np.float64)
    return _normalize(vectors / np.abs(vectors).max(axis=1, keepdims=True))


def _normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@dataclass(frozen=True)
class Shard:
    """Double-precision unit vectors and their HNSW graph."""

    vectors: np.ndarray
    graph: HnswGraph

    @classmethod
    def load(cls, table: pa.Table) -> Shard:
        vectors = _unit_vectors(table)
        adjacency = [
            np.frombuffer(packed, np.int32)
            for packed in table["neighbours"].to_pylist()
        ]
        layers = [
            np.stack(
                [row[level * DEGREE : (level + 1) * DEGREE] for row in adjacency[:size]]
            )
            for level, size in enumerate(reversed(layer_sizes(len(table))))
        ]
        return cls(vectors, HnswGraph(vectors.astype(np.float32), layers[::-1]))

    def links(
        self, query_shard: Shard, config: CosineSimilarityConfig
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield indices of matching vectors in ``query_shard`` and this shard, per query batch."""
        beam_width = self.audited_beam(query_shard, config)
        for start in range(0, len(query_shard.vectors), _QUERY_BATCH_SIZE):
            batch = np.arange(
                start, min(start + _QUERY_BATCH_SIZE, len(query_shard.vectors))
            )
            entry_points = batch if query_shard is self else None
            query_idx, match_idx = self._query(
                query_shard.vectors[batch], entry_points, beam_width, config.cosine
            )
            yield batch[query_idx], match_idx

    def audited_beam(
        self, query_shard: Shard, config: CosineSimilarityConfig
    ) -> int | None:
        """Return the first beam width to reach the target recall on a sample; None for a full scan.

        Few queries from another shard have a match here, so in that case the sample is augmented
        with vectors from this shard, perturbed by almost the maximum angle that still matches.
        """
        rng = np.random.default_rng(0)
        sample_idx = rng.permutation(len(query_shard.vectors))[:_RECALL_SAMPLE_SIZE]
        sample, entry_points = query_shard.vectors[sample_idx], sample_idx
        if query_shard is not self:
            base = rng.choice(self.vectors, len(sample_idx))
            angle = 0.9 * np.arccos(config.cosine)
            perturbed = np.cos(angle) * base + np.sin(angle) * _normalize(
                rng.normal(size=base.shape)
            )
            sample, entry_points = np.vstack([sample, _normalize(perturbed)]), None

        def count_matches(beam_width: int | None) -> np.ndarray:
            query_idx, _ = self._query(sample, entry_points, beam_width, config.cosine)
            return np.bincount(query_idx, minlength=len(sample))

        expected, beam_width = count_matches(None), _INITIAL_BEAM_WIDTH
        while (
            count_matches(beam_width) / np.maximum(expected, 1)
        ).sum() < config.recall * (expected > 0).sum():
            beam_width *= 2
            if beam_width * DEGREE > len(self.vectors):
                return None
        return beam_width

    def _query(
        self,
        vectors: np.ndarray,
        entry_points: np.ndarray | None,
        beam_width: int | None,
        threshold: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return verified matches. ``entry_points`` are the queries' indices, if in this shard."""
        query_idx = match_idx = np.empty(0, np.int64)
        needs_scan = np.ones(len(vectors), bool)
        if beam_width is not None:
            nodes, approx_cosines = self.graph.search(vectors, beam_width, entry_points)
            is_candidate = approx_cosines >= threshold - _ROUNDING_TOLERANCE
            needs_scan = 2 * is_candidate.sum(axis=1) > beam_width
            is_candidate[needs_scan] = False
            query_idx = np.nonzero(is_candidate)[0]
            match_idx = nodes[is_candidate]
            is_match = (
                np.einsum("ij,ij->i", vectors[query_idx], self.vectors[match_idx])
                >= threshold
            )
            query_idx = query_idx[is_match]
            match_idx = match_idx[is_match]
        scan_query_idx, scan_match_idx = np.nonzero(
            vectors[needs_scan] @ self.vectors.T >= threshold
        )
        query_idx = np.concatenate(
            [query_idx, np.flatnonzero(needs_scan)[scan_query_idx]]
        )
        match_idx = np.concatenate([match_idx, scan_match_idx])
        not_self = (
            slice(None)
            if entry_points is None
            else entry_points[query_idx] != match_idx
        )
        return query_idx[not_self], match_idx[not_self]
