"""Tests comparing graph algorithms with brute force, covering hubs, cycles and duplicate edges."""

import itertools
import random

import numpy as np
import pytest

from tests.support import (
    INF,
    NAN,
    assert_rows,
    connect_duckdb,
    create_df,
    collect_sorted_rows,
    sample_dir,
)
from tickstream.graph import components, neighbours, paths, rank
from tickstream.plans import follows
from tickstream.sources.workspace import IterationState

SCHEMA = "src long, dst long, distance double"


def generate_edges():
    rng = random.Random(6)
    random_edges = [
        (rng.randrange(12), rng.randrange(12), rng.randrange(5)) for _ in range(30)
    ]
    hub_edges = [(0, leaf, 9) for leaf in range(20, 35)] + [
        (leaf, 1, 1) for leaf in range(20, 35)
    ]
    chain_edges = [(vertex, vertex + 1, 1) for vertex in range(2**40, 2**40 + 9)]
    special_cases = [
        (50, 50, 1),
        (0, 51, NAN),
        (0, 52, -1),
        (0, 53, None),
        (0, 54, INF),
        (-7, 0, 1),
    ]
    return random_edges + random_edges[:5] + hub_edges + chain_edges + special_cases


EDGES = generate_edges()
PAIRS = [edge[:2] for edge in EDGES]
IDS = sorted(set(itertools.chain(*PAIRS)))


@pytest.fixture
def edges(spark, as_if_huge):
    return create_df(spark, SCHEMA, EDGES)


def transitive_closure(pairs):
    closure = set(pairs)
    while (
        new_pairs := {(a, d) for a, b in closure for c, d in pairs if b == c} - closure
    ):
        closure |= new_pairs
    return closure


def exact_ranks(pairs, vertex_ids):
    vertex_index = {vertex: index for index, vertex in enumerate(vertex_ids)}
    adjacency = np.zeros((len(vertex_ids), len(vertex_ids)))
    for src, dst in pairs:
        adjacency[vertex_index[dst], vertex_index[src]] += 1
    transition = adjacency / np.maximum(adjacency.sum(axis=0), 1)
    ranks = np.linalg.solve(
        np.eye(len(vertex_ids)) - 0.85 * transition, np.full(len(vertex_ids), 0.15)
    )
    return dict(zip(vertex_ids, ranks / ranks.mean()))


@pytest.mark.parametrize("iterations", [0, 3])
def test_fixed_page_rank_drops_vertices_without_incoming_contributions(
    edges, iterations
):
    adjacency = {
        src: {dst for edge_src, dst in PAIRS if edge_src == src} for src, _ in PAIRS
    }
    ranks = dict.fromkeys(adjacency, 1.0)
    for _ in range(iterations):
        contributions = {}
        for src in ranks.keys() & adjacency.keys():
            for dst in adjacency[src]:
                contributions[dst] = contributions.get(dst, 0) + ranks[src] / len(
                    adjacency[src]
                )
        ranks = {vertex: 0.15 + 0.85 * total for vertex, total in contributions.items()}
    assert_rows(rank.fixed_page_rank(edges, iterations), list(ranks.items()))


def test_converged_page_rank_matches_exact_solution(edges):
    actual = dict(collect_sorted_rows(rank.converged_page_rank(edges, tolerance=0.001)))
    assert actual == pytest.approx(exact_ranks(PAIRS, IDS), rel=0.01)


def test_member_ranks_match_exact_solution_on_sample_data(spark):
    data_dir = sample_dir("sf0.001")
    connection = connect_duckdb(data_dir)
    pairs = connection.sql(
        "SELECT follower_id, followed_id FROM follow_edges"
    ).fetchall()
    pairs = [pair for pair in pairs if None not in pair]
    vertex_ids = set(itertools.chain(*pairs))
    profiles = connection.sql(
        "SELECT member_id, handle, full_name FROM member_profiles"
    ).fetchall()

    exact = exact_ranks(pairs, list(vertex_ids))
    actual = follows.member_rank_converged(spark, data_dir).select(
        "member_id", "rank_score"
    )
    expected = {
        member_id: exact[member_id]
        for member_id, _, _ in profiles
        if member_id in vertex_ids
    }
    assert dict(collect_sorted_rows(actual)) == pytest.approx(expected, rel=0.01)

    named_ids = {
        member_id for member_id, handle, name in profiles if handle and name
    } & vertex_ids
    actual = follows.named_subgraph_ranks(spark, data_dir).select(
        "member_id", "rank_score"
    )
    expected = exact_ranks(
        [pair for pair in pairs if named_ids.issuperset(pair)], list(named_ids)
    )
    assert dict(collect_sorted_rows(actual)) == pytest.approx(expected, rel=0.02)


def test_reachable_pairs(edges):
    assert_rows(paths.reachable_pairs(edges), list(transitive_closure(PAIRS)))


def test_connected_components(edges):
    connected_pairs = transitive_closure(PAIRS + [(dst, src) for src, dst in PAIRS])
    component_by_vertex = {
        vertex: {b for a, b in connected_pairs if a == vertex} for vertex in IDS
    }
    expected = [
        (vertex, min(component), len(component))
        for vertex, component in component_by_vertex.items()
    ]
    assert_rows(components.connected_components(edges), expected)


@pytest.mark.parametrize("source", [-7, 2**40, 999])
def test_shortest_paths_ignore_edges_with_invalid_weights(edges, source):
    distances = {vertex: 0.0 if vertex == source else INF for vertex in IDS}
    for _, (src, dst, weight) in itertools.product(IDS, EDGES):
        if weight is not None and weight >= 0:
            distances[dst] = min(distances[dst], distances[src] + weight)
    assert_rows(paths.distances_from(edges, source), list(distances.items()))


def test_iteration_recovers_from_executor_loss(spark, edges, monkeypatch):
    original_save = IterationState.save

    def save_and_simulate_executor_loss(state, df):
        saved = original_save(state, df)
        env = spark._jvm.org.apache.spark.SparkEnv.get()
        env.mapOutputTracker().removeOutputsOnExecutor(env.executorId())
        for rdd_id in spark._jsc.getPersistentRDDs():
            env.blockManager().master().removeRdd(rdd_id, True)
        return saved

    monkeypatch.setattr(IterationState, "save", save_and_simulate_executor_loss)
    reachable = paths.distances_from(edges, 2**40).filter("total < 100")
    assert_rows(reachable, [(2**40 + hops, float(hops)) for hops in range(10)])


def test_triangle_counts(edges):
    undirected_edges = {frozenset(pair) for pair in PAIRS}
    triangles = [
        vertices
        for vertices in itertools.combinations(IDS, 3)
        if undirected_edges.issuperset(
            map(frozenset, itertools.combinations(vertices, 2))
        )
    ]
    expected = [
        (vertex, sum(vertex in vertices for vertices in triangles)) for vertex in IDS
    ]
    assert_rows(neighbours.triangle_counts(edges), expected)


def test_older_followers_counts_duplicate_edges(spark):
    edges = create_df(
        spark, SCHEMA, [(2, 1), (2, 1), (3, 1), (4, 1), (5, 1), (1, 2), (9, 1)]
    )
    ages = create_df(
        spark, "id long, age int", [(1, 20), (2, 30), (3, 60), (4, 20), (5, None)]
    )
    assert_rows(neighbours.older_followers(edges, ages), [(1, 20, 3, 40.0)])


def test_empty_graph_returns_no_rows(spark):
    edges = create_df(spark, SCHEMA, [])
    assert rank.fixed_page_rank(edges, 2).isEmpty()
    assert rank.converged_page_rank(edges, 0.1).isEmpty()
    assert paths.reachable_pairs(edges).isEmpty()
    assert paths.distances_from(edges, 1).isEmpty()
    assert components.connected_components(edges).isEmpty()
    assert neighbours.triangle_counts(edges).isEmpty()
