"""Pipeline that transforms raw documents into packed training sequences.

Each stage consumes the output of the previous stage. All but the last preserve the ``documents``
schema, so stages can be run, inspected and replaced independently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.llm.columns import nest_row, unnest_row
from tickstream.llm.mixing import apply_mix, plan_mix
from tickstream.llm.near_duplicates import drop_near_duplicates
from tickstream.llm.packing import assemble_sequences, pack_pieces
from tickstream.llm.recipes import (
    SEQUENCE_TOKENS,
    quality_selection,
    read_corpus_table,
    tiered_schedules,
    training_pieces,
)
from tickstream.llm.repeats import remove_repeats
from tickstream.sources.workspace import IterationState

# Low enough to catch most 50-word passages, but high enough to skip license lines and stock phrases.
MIN_REPEAT_BYTES = 200


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by importance resampling, targeting those labeled as high quality."""
    return quality_selection(docs, read_corpus_table(spark, sf_dir, "labels")).apply(
        docs
    )


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate group (5-word shingle Jaccard similarity >= 0.8)."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove remaining duplicate substrings and drop documents that become empty as a result."""
    deduped_df = remove_repeats(
        _select_with_row_struct(docs, "doc_id", "text"), MIN_REPEAT_BYTES
    )
    updated_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    is_unchanged = F.size("spans") == 0
    retained_df = deduped_df.filter(is_unchanged | (F.col("text") != ""))
    return unnest_row(
        retained_df.withColumn(
            "row", F.when(is_unchanged, F.col("row")).otherwise(updated_row)
        )
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in curriculum order, with one row for each time a document is sampled."""
    nested_df = _select_with_row_struct(docs, "doc_id", "text", "source")
    return unnest_row(
        apply_mix(nested_df, plan_mix(nested_df, tiered_schedules(nested_df)))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into training sequences using best-fit bin packing."""
    return assemble_sequences(pack_pieces(training_pieces(docs), SEQUENCE_TOKENS))


def _select_with_row_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and nest the full row in a struct so operators cannot overwrite it."""
    return nest_row(docs, **{name: F.col(name) for name in columns})


STAGES = [
    ("quality_classifier", select_quality),
    ("minhash_near_dedup", drop_duplicates),
    ("suffix_array_dedup", cut_repeats),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in place of the previous one."""
    state = IterationState()
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = state.save(stage(spark, docs, sf_dir))
    return docs
