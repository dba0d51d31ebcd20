"""Synthetic corpora and helpers for testing the corpus operators."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from types import ModuleType

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df
from tickstream.llm.ordering import with_offset

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_SYLLABLES = ["ka", "lo", "mi", "ne", "su", "ta", "vé", "ro", "di", "gu", "ßa", "pe"]


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(_SYLLABLES, k=3)) for _ in range(num_words))


def generate_sentences(seed: int, num_lines: int) -> str:
    return "\n".join(
        f"{generate_text(seed * 1000 + line, 20).capitalize()}."
        for line in range(num_lines)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_texts_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_df(spark, "doc_id long, text string", list(rows)).repartition(3)


def expected_component_ids(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list:
    """Return the minimum ID in each row's connected component, given edges between row indices."""
    components = [{row} for row in range(len(ids))]
    for left, right in edges:
        merged = components[left] | components[right]
        for row in merged:
            components[row] = merged
    return [
        min({ids[row] for row in component} - {None}, default=None)
        for component in components
    ]


def track_ranking_task_sizes(
    monkeypatch: pytest.MonkeyPatch, module: ModuleType
) -> dict[str, int]:
    """Patch ``module.with_offset`` to record the maximum rows per task for each offset column."""
    max_task_rows = {}

    def with_offset_spy(df, order, name, amount=None):
        ranked_df = with_offset(df, order, name, amount)
        partition_counts = ranked_df.groupBy(F.spark_partition_id()).count()
        max_task_rows[name] = partition_counts.agg(F.max("count")).first()[0]
        return ranked_df

    monkeypatch.setattr(module, "with_offset", with_offset_spy)
    return max_task_rows
