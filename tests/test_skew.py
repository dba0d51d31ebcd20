"""Compare the skew-handling operators with their standard Spark equivalents."""

import random

import pytest
from pyspark.sql import SparkSession, Window
from pyspark.sql import functions as F

from tests.support import assert_rows, create_df, physical_plan
from tickstream.functions.times import floor_to
from tickstream.operators import joins, ordered
from tickstream.session import bind_to_session


@pytest.fixture
def skewed(spark):
    """600 skewed rows: about a third have key 0 and about a tenth have a null key."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 0).when(row_id % 7 > 0, row_id % 50)
    return spark.range(600).select(key.alias("key"), row_id.alias("value"))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_standard_join(spark, skewed, as_if_huge, how):
    lookup_df = create_df(
        spark, "key long, name string", [(0, "a"), (0, "b"), (1, "c"), (None, "d")]
    )
    joined_df = joins.lookup_join(skewed, lookup_df, ["key"], how)
    assert "_lane" in physical_plan(joined_df)
    assert_rows(joined_df, skewed.join(lookup_df, "key", how))


def test_salt_buckets_are_balanced(skewed, as_if_huge):
    salt_buckets = joins.SaltBuckets(skewed, ["key"])
    bucket_sizes_df = (
        salt_buckets.deal(skewed).groupBy("key", *salt_buckets.columns).count()
    )
    assert bucket_sizes_df.agg(F.max("count")).first()[0] < 60


def test_duplicate_rows_are_distributed_across_salt_buckets(spark, as_if_huge):
    duplicates_df = spark.range(0, 400, numPartitions=20).select(F.lit(1).alias("key"))
    salt_buckets = joins.SaltBuckets(duplicates_df, ["key"])
    assert salt_buckets.deal(duplicates_df).distinct().count() > 4


def test_prepartitioned_rows_can_join_on_different_key(spark, skewed, as_if_huge):
    df = skewed.withColumn(
        "other", F.when(F.col("value") % 2 == 0, -1).otherwise(F.col("value"))
    )
    lookup_df = df.select("other").distinct()
    with joins.pinned(df, ["key"]) as partitioned:
        assert joins.lookup_join(partitioned.rows, lookup_df, ["other"]).count() == 600
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    assert SparkSession.active() is spark


def test_iteration_config_does_not_leak_to_other_queries(spark, skewed):
    original_conf = spark.conf.getAll
    with joins.pinned(skewed, ["key"]) as partitioned:
        counts_df = partitioned.rows.groupBy("value").count()
        assert "AdaptiveSparkPlan" not in physical_plan(counts_df)
        assert "AdaptiveSparkPlan" in physical_plan(bind_to_session(spark, counts_df))
        assert spark.conf.getAll == original_conf
    assert SparkSession.active() is spark


def test_many_to_many_join_handles_skew_on_both_sides(skewed, as_if_huge):
    right_df = skewed.filter("value < 90").withColumnRenamed("value", "other")
    assert_rows(
        joins.many_to_many_join(skewed, right_df, ["key"]), skewed.join(right_df, "key")
    )


def test_with_previous_matches_lag_across_empty_blocks(skewed):
    df = skewed.dropna().withColumn("double", F.col("value") * 2)
    lag_col = F.lag(F.struct("value", "double")).over(
        Window.partitionBy("key").orderBy("value")
    )
    assert_rows(
        ordered.with_previous(df, ["key"], "value", ["double"], 16).select(
            "value", "previous.*"
        ),
        df.withColumn("previous", lag_col).select("value", "previous.*"),
    )


def test_running_totals_accumulate_across_blocks(skewed):
    df, value = skewed.dropna(), F.col("value")
    assert_rows(
        ordered.with_running_total(
            df, ["key"], "value", value, floor_to(value, 16), "total"
        ),
        df.withColumn(
            "total", F.sum(value).over(Window.partitionBy("key").orderBy(value))
        ),
    )


@pytest.mark.parametrize("block_width", [1, 7, 1_000])
def test_merge_runs_is_independent_of_block_width(spark, block_width):
    rng = random.Random(block_width)
    starts = sorted(rng.sample(range(-100, 200), 120))
    intervals = [("k", start, start + rng.choice([0, 2, 5, 30]), 1) for start in starts]
    expected = []
    for key, start, end, size in intervals:
        if expected and start < expected[-1][2]:
            expected[-1] = (key, expected[-1][1], end, expected[-1][3] + size)
        else:
            expected.append((key, start, end, size))
    df = create_df(spark, "key string, start long, reach long, size long", intervals)
    assert_rows(ordered.merge_runs(df, ["key"], {"size": F.sum}, block_width), expected)


@pytest.mark.parametrize("chunk", [4, 100])
def test_replicate_rows_indexes_copies_and_shuffles_only_above_chunk_size(
    spark, monkeypatch, chunk
):
    monkeypatch.setattr(ordered, "_COPIES_PER_CHUNK", chunk)
    counts = [("one", 1), ("four", 4), ("nine", 9)]
    replicated_df = ordered.replicate_rows(
        create_df(spark, "name string, n long", counts), F.col("n"), "copy", 11
    )
    assert ("Exchange" in physical_plan(replicated_df)) == (chunk == 4)
    assert_rows(
        replicated_df,
        [(name, n, copy_idx) for name, n in counts for copy_idx in range(n)],
    )


def test_top_n_per_group_applies_partial_limit_before_shuffle(skewed):
    top_df = ordered.get_top_n_per_group(skewed, ["key"], [F.desc("value")], 2)
    assert "Partial" in physical_plan(top_df)
    assert_rows(top_df.filter("key = 0"), [(0, 597, 1), (0, 594, 2)])
