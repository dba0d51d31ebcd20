"""Near-duplicate detection using MinHash LSH bands, odd sketches and exact verification.

Texts that share bands are first compared by their odd sketches alone, which links them into
candidate clusters. Only then are texts fetched, once per cluster member rather than once per band
or pair, and each cluster is split into the groups confirmed by the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.llm.columns import ROW_KEY_TYPE, row_key, nest_row, unnest_row
from tickstream.llm.components import component_ids, assign_node_ids, find_roots
from tickstream.llm.linking import link_within_groups
from tickstream.llm.minhash import (
    MIN_SHARED_BANDS,
    MinHashConfig,
    minhash_signatures,
    odd_sketches,
)
from tickstream.llm.scratch import scratch_space
from tickstream.llm.texts import map_batches, text_batches
from tickstream.operators.joins import lookup_join
from tickstream.sources.workspace import materialize

# Larger buckets and clusters are compared in blocks of about this many members or bytes of text.
BLOCK_MEMBERS = 1_000
BLOCK_BYTES = 4 << 20


def near_duplicate_groups(
    docs: DataFrame, likeness: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the minimum id in the row's connected component of similar texts, and
    ``kept`` flags the rows with that id. A text without words matches nothing. Duplicate rows get
    the same result, and rows that share an id are matched on their own texts. Null ids sort last.
    """
    with scratch_space(docs.sparkSession) as keep:
        return keep(_assign_duplicate_groups(docs, likeness).drop("key"))


def drop_near_duplicates(
    docs: DataFrame, likeness: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows that ``near_duplicate_groups`` keeps, with exact duplicates removed."""
    with scratch_space(docs.sparkSession) as keep:
        kept_keys = keep(
            _assign_duplicate_groups(docs, likeness).filter("kept").select("key")
        )
    return unnest_row(
        nest_row(docs, key=row_key())
        .dropDuplicates(["key"])
        .join(kept_keys.distinct(), "key")
    )


def _assign_duplicate_groups(docs: DataFrame, likeness: MinHashConfig) -> DataFrame:
    texts = docs.select(row_key().alias("key"), "text")
    signatures = materialize(_signatures(texts, likeness))
    representative = F.any_value(F.struct("key", "bands", "sketch")).alias("example")
    nodes = assign_node_ids(
        signatures.filter("n_shingles > 0"), "key.doc_id", representative
    )
    representatives = nodes.select("node", "example.*")

    candidate_edges = link_within_groups(
        bucket_members(representatives),
        partial(_sketch_matcher, likeness),
        F.lit(1 / BLOCK_MEMBERS),
    )
    candidates = materialize(
        find_roots(candidate_edges).join(representatives.drop("bands"), "node")
    )
    # Duplicate rows share a key and would otherwise all be sent to every block with their node.
    candidate_texts = texts.join(candidates, "key").dropDuplicates(["node"])
    clusters = candidate_texts.selectExpr("root AS group", "node", "sketch", "text")
    load = F.greatest(F.octet_length("text") / BLOCK_BYTES, F.lit(1 / BLOCK_MEMBERS))
    verified_edges = link_within_groups(
        materialize(clusters), partial(_shingle_set_matcher, likeness), load
    )

    groups = materialize(
        component_ids(nodes, verified_edges).select("digest", "component_id")
    )
    rows = signatures.select("key", "key.doc_id", "n_shingles", "digest")
    return (
        lookup_join(rows, groups, ["digest"], "left")
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
        .drop("digest")
    )


def _signatures(texts: DataFrame, likeness: MinHashConfig) -> DataFrame:
    def compute_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch, chunk in text_batches(batches):
            shingle_sets = likeness.shingle_sets(chunk)
            minhashes = minhash_signatures(shingle_sets)
            yield (
                batch.column("key"),
                [len(shingles) for shingles in shingle_sets],
                [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
                list(likeness.bands(minhashes)),
                [sketch.tobytes() for sketch in odd_sketches(minhashes)],
            )

    schema = f"key {ROW_KEY_TYPE}, n_shingles long, digest binary, bands array<long>, sketch binary"
    return map_batches(texts, compute_signatures, schema)


def bucket_members(nodes: DataFrame) -> DataFrame:
    """Assign each ``node`` and its ``sketch`` to the LSH buckets (``group``) to compare it in.

    Candidate pairs share at least ``MIN_SHARED_BANDS`` of their ``bands``, so they still collide
    in their smallest shared bucket when every node skips its ``MIN_SHARED_BANDS - 1`` largest.
    This empties the hot buckets that boilerplate and frequent phrases fill with unrelated texts.
    """
    entries = nodes.select("node", F.explode("bands").alias("group"))
    bucket_sizes = materialize(entries.groupBy("group").count().filter("count > 1"))
    largest_first = F.sort_array(F.collect_list(F.struct("count", "group")), asc=False)
    candidates = (
        lookup_join(entries, bucket_sizes, ["group"], counts=bucket_sizes)
        .groupBy("node")
        .agg(largest_first["group"].alias("groups"))
        .filter(F.size("groups") >= MIN_SHARED_BANDS)
        .join(nodes.select("node", "sketch"), "node")
    )
    selected_buckets = F.slice("groups", MIN_SHARED_BANDS, F.size("groups"))
    return materialize(
        candidates.select(F.explode(selected_buckets).alias("group"), "node", "sketch")
    )


def _sketch_matcher(
    likeness: MinHashConfig, rows: pa.RecordBatch
) -> Callable[..., np.ndarray]:
    sketch_bytes = b"".join(rows.column("sketch").to_pylist())
    sketches = np.frombuffer(sketch_bytes, np.uint64).reshape(len(rows), -1)
    return lambda left, right: likeness.sketches_agree(sketches[left], sketches[right])


def _shingle_set_matcher(
    likeness: MinHashConfig, rows: pa.RecordBatch
) -> Callable[..., np.ndarray]:
    match_sketches = _sketch_matcher(likeness, rows)
    shingle_sets = [
        shingles
        for _, chunk in text_batches([rows])
        for shingles in likeness.shingle_sets(chunk)
    ]

    def match_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        matches = match_sketches(left, right)
        for pair in np.flatnonzero(matches):
            matches[pair] = likeness.sets_agree(
                shingle_sets[left[pair]], shingle_sets[right[pair]]
            )
        return matches

    return match_pairs
