import numpy as np

from tests.llm.support import expected_component_ids
from tests.support import INF, NAN, assert_rows, create_df, collect_sorted_rows
from tickstream.llm.embeddings import CosineSimilarityConfig, Shard, embedding_groups
from tickstream.llm.hnsw import NO_NODE, HnswGraph

VECTORS_SCHEMA = "vec_id long, embedding array<float>, label int"


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def build_shard(vectors):
    return Shard(
        normalize(vectors), HnswGraph.build(normalize(vectors).astype(np.float32))
    )


def test_invalid_vectors_are_singletons_and_duplicates_are_grouped(spark):
    rows = [
        (5, [1.0, 0.0], 1),
        (5, [1.0, 0.0], 1),
        (None, [3e30, 0.0], 1),
        (4, [0.94, 0.34], 1),
        (3, [0.77, 0.64], 1),
        (6, [1.0, 0.0], 2),
        (7, [1.0, 0.0, 0.0], 1),
        *[(n, [1.0, 0.0], None) for n in (8, 9)],
        *[(n, [0.0, 0.0], 1) for n in (10, 11)],
        *[(n, [1.0, None], 1) for n in (12, 13)],
        *[(n, [1.0, NAN], 1) for n in (14, 15)],
        *[(n, [INF, 0.0], 1) for n in (16, 17)],
        *[(n, None, 1) for n in (18, 19)],
        (20, [], 1),
    ]
    grouped = [(5, 3, 3, False)] * 2 + [
        (None, 3, 3, False),
        (4, 4, 3, False),
        (3, 1, 3, True),
    ]
    singletons = [(n, 0, n, True) for n in range(6, 21)]
    assert_rows(
        embedding_groups(create_df(spark, VECTORS_SCHEMA, rows)), grouped + singletons
    )


def test_cross_shard_search_meets_target_recall_without_false_positives(
    spark, as_if_huge
):
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(1500, 32))
    near_duplicates = base_vectors[:600] + 0.33 * rng.normal(size=(600, 32))
    dense_cluster = base_vectors[-1] + 0.1 * rng.normal(size=(300, 32))
    vectors = np.vstack([base_vectors, near_duplicates, dense_cluster]).astype(
        np.float32
    )
    unit_vectors = normalize(vectors.astype(float))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    rows = [(n, vector.tolist(), 0) for n, vector in enumerate(vectors)]

    actual = np.array(
        collect_sorted_rows(
            embedding_groups(create_df(spark, VECTORS_SCHEMA, rows), shard_size=800)
        )
    )
    assert (actual[:, 1] <= adjacency.sum(axis=1)).all()
    assert actual[:2100, 1].sum() >= 0.97 * adjacency[:2100].sum()
    assert (actual[2100:, 1] == 300).all()
    edges = [
        (row, adjacency[row].argmax()) for row in np.flatnonzero(adjacency.any(axis=1))
    ]
    assert (
        np.mean(actual[:, 2] == expected_component_ids(range(len(rows)), edges)) >= 0.99
    )


def test_hnsw_recall_improves_with_beam_width():
    vectors = normalize(np.random.default_rng(1).normal(size=(3200, 24)))
    graph = HnswGraph.build(vectors[:3000].astype(np.float32))
    queries = vectors[3000:]
    exact_neighbors = np.argsort(-(queries @ vectors[:3000].T))[:, :10]

    def recall(beam_width):
        return np.mean(
            [
                np.isin(*pair)
                for pair in zip(exact_neighbors, graph.search(queries, beam_width)[0])
            ]
        )

    assert [len(layer) for layer in graph.layers] == [11, 187, 3000]
    assert recall(10) < 0.95 < recall(64)


def test_recall_check_widens_beam_and_falls_back_on_broken_graph():
    vectors = np.random.default_rng(2).normal(size=(8100, 128))
    index_shard = build_shard(vectors[:8000])
    query_shard = build_shard(vectors[8000:])
    low_recall_beam, high_recall_beam = (
        index_shard.audited_beam(query_shard, CosineSimilarityConfig(recall=r))
        for r in (0.5, 0.99)
    )
    assert low_recall_beam < high_recall_beam

    index_shard.graph.layers[-1][:] = NO_NODE
    duplicate_shard = build_shard(vectors[:50])
    actual = [
        pair
        for edges in index_shard.links(duplicate_shard, CosineSimilarityConfig())
        for pair in zip(*edges)
    ]
    assert actual == [(n, n) for n in range(50)]
