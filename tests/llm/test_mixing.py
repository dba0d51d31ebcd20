import pytest
from pyspark.sql import functions as F

from tests.llm.support import generate_text, track_ranking_task_sizes
from tests.support import assert_rows, create_df, physical_plan
from tickstream.llm import mixing
from tickstream.llm.mixing import apply_mix, plan_mix
from tickstream.llm.recipes import tiered_schedules

DOCS_SCHEMA = "doc_id long, text string, source string"
SCHEDULES_SCHEMA = "source string, weights array<double>"


def test_small_source_is_capped_at_three_epochs_and_excess_is_redistributed(spark):
    sources = ["B"] * 100 + ["a"] * 77 + ["é"] * 3 + [None] * 20
    docs = create_df(
        spark,
        DOCS_SCHEMA,
        [(n, generate_text(n, 10), source) for n, source in enumerate(sources)],
    )
    plan = plan_mix(docs, tiered_schedules(docs))
    totals_df = plan.groupBy("source", "target").agg(F.sum("taken"), F.max("taken"))
    expected = [
        ("B", 477.5, 480, 10),
        ("a", 955.0, 950, 20),
        ("é", 90.0, 90, 30),
        (None, 477.5, 480, 30),
    ]
    assert_rows(totals_df, expected)
    repartitioned_plan = plan_mix(docs.repartition(5), tiered_schedules(docs))
    assert_rows(
        repartitioned_plan.select("doc_id", "positions"),
        plan.select("doc_id", "positions"),
    )


def test_output_order_follows_weight_schedules(spark):
    docs = create_df(
        spark,
        DOCS_SCHEMA,
        [(n, "word", "rising" if n % 2 else "falling") for n in range(800)],
    )
    schedules = create_df(
        spark, SCHEDULES_SCHEMA, [("rising", [0.0, 2.0]), ("falling", [2.0, 1.0, 0.0])]
    )
    mixed_rows = apply_mix(docs, plan_mix(docs, schedules)).collect()
    assert [row.position for row in mixed_rows] == sorted(
        row.position for row in mixed_rows
    )
    rising_counts = [
        sum(row.source == "rising" for row in mixed_rows[n : n + 200])
        for n in range(0, 800, 200)
    ]
    assert rising_counts == pytest.approx([25, 75, 125, 175], abs=1)


def test_short_documents_fill_budget_when_long_document_does_not_fit(spark):
    sizes = [300] + [10] * 70
    sources = [f"s{n}" for n in range(30)]
    rows = [
        (n, "word " * size, source)
        for source in sources
        for n, size in enumerate(sizes)
    ]
    schedules = create_df(
        spark, SCHEDULES_SCHEMA, [(source, [1.0, 3.0]) for source in sources]
    )
    plan = plan_mix(create_df(spark, DOCS_SCHEMA, rows), schedules, budget_share=1.502)
    totals_df = plan.groupBy("source").agg(F.sum("taken").alias("taken"))
    assert_rows(totals_df.select("taken").distinct(), [(1500,)])
    for row in plan.collect():
        assert len(row.positions) in (1, 2) and row.positions == sorted(
            set(row.positions)
        )
        assert 0 < row.positions[0] and row.positions[-1] < 1


def test_mixing_handles_edge_cases_and_preserves_columns(spark):
    nonempty_rows = [(1, "a b", "s", "own")] * 2 + [(1, "c", "s", None)]
    nonempty_rows.append((None, generate_text(0, 50_000), "s", "own"))
    rows = nonempty_rows + [(2, None, "s", "own"), (3, "", "empty", "own")]
    docs = create_df(spark, f"{DOCS_SCHEMA}, key string", rows)
    plan = plan_mix(
        docs, create_df(spark, SCHEDULES_SCHEMA, [("s", [1.0])]), budget_share=2
    )
    assert plan.count() == len(rows)
    assert_rows(apply_mix(docs, plan).drop("epoch", "position"), nonempty_rows * 2)


def test_duplicate_rows_are_ranked_and_joined_without_skew(
    spark, monkeypatch, as_if_huge
):
    max_task_rows = track_ranking_task_sizes(monkeypatch, mixing)
    rows = [(None, "word", "s")] * 1000
    docs = create_df(spark, DOCS_SCHEMA, rows)
    mixed_df = apply_mix(
        docs, plan_mix(docs, create_df(spark, SCHEDULES_SCHEMA, [("s", [1.0])]))
    )
    assert_rows(mixed_df, [(*row, 0, (n + 0.5) / 1000) for n, row in enumerate(rows)])
    assert max_task_rows["offset"] < 400 and "_lane" in physical_plan(mixed_df)
