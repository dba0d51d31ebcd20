import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    expected_component_ids,
    generate_text,
    create_texts_df,
    split_words,
)
from tests.support import assert_rows, create_df, collect_sorted_rows
from tickstream.llm import components, near_duplicates
from tickstream.llm.minhash import (
    MIN_SHARED_BANDS,
    MinHashConfig,
    estimate_similarity,
    minhash_signatures,
    odd_sketches,
)
from tickstream.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups


def brute_force_groups(rows, shingle_size):
    shingle_sets = []
    for _, text in rows:
        words = [word.encode().lower() for word in split_words(text)]
        starts = range(max(len(words) - shingle_size + 1, min(len(words), 1)))
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if left and 100 * len(left & right) >= 80 * len(left | right)
    ]
    ids = [doc_id for doc_id, _ in rows]
    component_ids = expected_component_ids(ids, edges)
    return [
        (doc_id, len(shingles), component_id, doc_id == component_id)
        for doc_id, shingles, component_id in zip(ids, shingle_sets, component_ids)
    ]


def apply_random_edits(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


@pytest.mark.parametrize("width", [2, 5])
def test_groups_match_brute_force_on_edge_cases(spark, width):
    words = [f"w{n}" for n in range(200)]
    rows = [
        (1, " ".join(words[: 99 + width])),
        (2, " ".join(words[: 79 + width])),
        (3, " ".join(words[: 63 + width])),
        (4, " ".join(words[21 : 99 + width])),
        (5, "Only"),
        (6, " \tONLY\n"),
        (7, "É"),
        (8, "é"),
        (9, None),
        (10, ""),
        (11, " \n"),
        (12, generate_text(1, 40_000)),
        (13, apply_random_edits(generate_text(1, 40_000), 100, 0)),
        (14, generate_text(2, 50)),
        (14, generate_text(2, 50)),
        (14, generate_text(3, 50)),
        (0, generate_text(3, 50).replace("k", "K")),
        (None, generate_text(2, 50)),
        (None, generate_text(4, 50)),
        (15, "no\xa0break"),
        (16, "no break"),
    ]
    groups_df = near_duplicate_groups(
        create_texts_df(spark, rows), MinHashConfig(words=width)
    )
    assert_rows(groups_df, brute_force_groups(rows, width))


def test_splitting_large_buckets_into_blocks_preserves_matches(
    spark, monkeypatch, as_if_huge
):
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", 7)
    variants = [
        apply_random_edits(generate_text(0, 120), 2 + n % 6, n) for n in range(60)
    ]
    rows = list(
        enumerate(
            variants
            + [apply_random_edits(text, 3, 100 + n) for n, text in enumerate(variants)]
        )
    )
    expected = brute_force_groups(rows, 2)
    assert 2 < len({component_id for _, _, component_id, _ in expected}) < 40
    assert_rows(
        near_duplicate_groups(create_texts_df(spark, rows), MinHashConfig(words=2)),
        expected,
    )


def test_bucket_members_prunes_two_largest_buckets_per_node(spark):
    rng = random.Random(0)
    bands = [
        [-1, -2, *(10 * band + rng.randrange(5) for band in range(6))]
        for _ in range(60)
    ]
    rows = [(node, keys, b"") for node, keys in enumerate(bands)]
    nodes_df = create_df(spark, "node long, bands array<long>, sketch binary", rows)
    members_df = near_duplicates.bucket_members(nodes_df).select("node", "group")
    assert_rows(
        members_df, [(node, key) for node, keys in enumerate(bands) for key in keys[2:]]
    )


def test_bucket_pruning_breaks_size_ties_consistently(spark):
    rows = [
        (0, [1, 2, 3, 4], b""),
        (1, [3, 1, 5, 2], b""),
        (2, [6, 7, 8], b""),
        (3, [7, 6], b""),
    ]
    nodes_df = create_df(spark, "node long, bands array<long>, sketch binary", rows)
    assert_rows(
        near_duplicates.bucket_members(nodes_df).select("node", "group"),
        [(0, 1), (1, 1)],
    )


def test_pairs_at_similarity_threshold_share_enough_bands():
    shingle_hashes = np.random.default_rng(1).integers(
        0, 1 << 63, (5_000, 100), np.uint64
    )
    sides = shingle_hashes[:, :90], shingle_hashes[:, 10:]
    left, right = (
        MinHashConfig().bands(minhash_signatures(list(side))) for side in sides
    )
    assert (left == right).sum(axis=1).min() >= MIN_SHARED_BANDS


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 200)
    rows = [
        (2, text, "a"),
        (2, text, "a"),
        (3, apply_random_edits(text, 1, 0), "b"),
        (4, None, "c"),
    ]
    docs = create_df(spark, "doc_id long, text string, key string", rows)
    assert_rows(drop_near_duplicates(docs), [(2, text, "a"), (4, None, "c")])


def test_exact_duplicates_are_collapsed_before_comparison(spark, monkeypatch):
    original_link = near_duplicates.link_within_groups
    member_counts = []

    def link_spy(df, matcher, load):
        member_counts.append(df.count())
        return original_link(df, matcher, load)

    monkeypatch.setattr(near_duplicates, "link_within_groups", link_spy)
    text = generate_text(1, 200)
    groups_df = near_duplicate_groups(
        create_texts_df(spark, [(None, text)] * 500 + [(7, f"{text} more")])
    )
    assert_rows(
        groups_df.select("doc_id", "component_id"), [(None, 7)] * 500 + [(7, 7)]
    )
    assert member_counts[-1] == 2


def test_odd_sketches_estimate_high_similarities_within_tolerance():
    shingle_hashes = np.random.default_rng(0).integers(
        0, 1 << 63, (200, 1100), np.uint64
    )
    for shift, tolerance in ((0, 0), (10, 0.012), (100, 0.035)):
        left = odd_sketches(minhash_signatures(list(shingle_hashes[:, :1000])))
        right = odd_sketches(
            minhash_signatures(list(shingle_hashes[:, shift : 1000 + shift]))
        )
        errors = estimate_similarity(left, right) - (1000 - shift) / (1000 + shift)
        assert np.sqrt(np.mean(errors**2)) <= tolerance
        assert MinHashConfig().sketches_agree(left, right).all()
    assert not MinHashConfig().sketches_agree(left[1:], left[:-1]).any()


def test_connected_components_are_merged_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 10)
    edges_df = create_df(spark, "src long, dst long", [(n, n + 2) for n in range(40)])
    root_by_node = dict(collect_sorted_rows(components.find_roots(edges_df)))
    assert root_by_node[0] != root_by_node[1]
    assert root_by_node == {n: root_by_node[n % 2] for n in range(42)}
