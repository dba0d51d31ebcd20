from collections import Counter
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, create_df, collect_sorted_rows
from tickstream.llm.ordering import with_offset
from tickstream.llm.sharding import (
    hilbert_index,
    hilbert_shards,
    shard_bounds,
    write_shards,
)


@pytest.mark.parametrize(
    ("names", "bits"), [("a", 4), ("ab", 4), ("abc", 3), ("abcde", 2)]
)
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, names, bits):
    cells = list(product(range(1 << bits), repeat=len(names)))
    grid_df = create_df(spark, ", ".join(f"{name} long" for name in names), cells)
    path = collect_sorted_rows(
        grid_df.select(hilbert_index([F.col(name) for name in names], bits), *names)
    )
    assert [step[0] for step in path] == list(range(len(cells)))
    assert {
        sum(abs(a - b) for a, b in zip(p[1:], q[1:])) for p, q in pairwise(path)
    } == {1}


def test_filter_on_either_dimension_skips_most_shards(spark, tmp_path):
    rows = [(32 * a + b, f"s{a:02d}", b**3) for a, b in product(range(32), repeat=2)]
    sharded_df = hilbert_shards(
        create_df(spark, "doc_id long, a string, b long", rows), ["a", "b"], 16
    )
    written_df = write_shards(sharded_df, str(tmp_path / "shards"))
    assert_rows(written_df.select("doc_id", "a", "b"), rows)
    bounds = shard_bounds(written_df, ["a", "b"]).collect()
    assert sum(shard.min_a <= "s10" <= shard.max_a for shard in bounds) == 4
    assert sum(shard.min_b <= 1000 <= shard.max_b for shard in bounds) == 4


def test_shards_are_balanced_with_nulls_ties_and_duplicates(spark):
    rows = [(1, "hot", "own")] * 60 + [(None, None, None)] * 9
    rows += [(n, "x", "own") for n in range(32)]
    docs = create_df(spark, "doc_id long, source string, rank string", rows)
    sharded_df = hilbert_shards(docs, ["source"], 7)
    assert_rows(sharded_df.select(docs.columns), rows)
    assignments = collect_sorted_rows(sharded_df.select("shard", "slot"))
    shard_sizes = Counter(shard for shard, _ in assignments)
    assert set(shard_sizes.values()) == {14, 15}
    assert assignments == [
        (shard, slot) for shard in range(7) for slot in range(shard_sizes[shard])
    ]


def test_offsets_accumulate_across_partitions(spark):
    offsets_df = with_offset(spark.range(1000), [F.col("id")], "before", F.col("id"))
    assert_rows(offsets_df, [(n, n * (n - 1) // 2) for n in range(1000)])
    assert offsets_df.select(F.spark_partition_id()).distinct().count() == 4
