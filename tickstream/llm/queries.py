"""Named queries that run each corpus operator on a full table and summarise its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.llm import warc
from tickstream.llm.columns import text_or_empty
from tickstream.llm.embeddings import embedding_groups
from tickstream.llm.minhash import MinHashConfig
from tickstream.llm.mixing import plan_mix
from tickstream.llm.near_duplicates import near_duplicate_groups
from tickstream.llm.packing import pack_pieces
from tickstream.llm.quality_rules import score_quality
from tickstream.llm.recipes import (
    SEQUENCE_TOKENS,
    quality_selection,
    read_corpus_table,
    tiered_schedules,
    training_pieces,
)
from tickstream.llm.repeats import remove_repeats
from tickstream.llm.sharding import hilbert_shards, write_shards
from tickstream.llm.toxicity import fit_toxicity
from tickstream.sources.workspace import create_work_dir

TOXICITY_THRESHOLD = 0.7


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model fitted without the ``held_out`` third of labels.

    The remaining labels provide the known positives and the class prior.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    prior = train_labels.agg(F.avg((F.col("toxic") == 1).cast("int"))).first()[0] or 0.0
    model = fit_toxicity(docs, train_labels.filter(F.col("toxic") == 1), prior)
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each piece's position in the training sequences and a checksum of its token ids."""
    pieces = training_pieces(read_corpus_table(spark, data_dir, "documents"))
    checksummed = pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    return pack_pieces(checksummed, SEQUENCE_TOKENS)


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and quality filter result.

    Regardless of the rules' votes, a text fails if it has under 50 words or is mostly repeated
    phrases.
    """
    scored, _ = score_quality(read_corpus_table(spark, data_dir, "documents"))
    base_failed = F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    return scored.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (F.col("kept") & ~base_failed).alias("kept"),
        "quality",
    )


def curve_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 24 shards, Hilbert-ordered by source, language and length, and list their contents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    sharded = hilbert_shards(docs, ["source", "lang", "n_chars"], shards=24)
    written = write_shards(sharded, create_work_dir(spark, "shards").child("documents"))
    return written.select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 8).alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, with revisit records for duplicates, and index the result."""
    records = warc.page_records(read_corpus_table(spark, data_dir, "pages"))
    output_dir = create_work_dir(spark, "archives").child("pages")
    manifest = warc.write_archives(warc.chunk_records(records), output_dir)
    return warc.page_index(warc.read_archives(manifest))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edge count within its label and its near-duplicate group."""
    return embedding_groups(read_corpus_table(spark, data_dir, "embeddings"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated spans of at least 400 bytes from each ``text`` and report the amount removed.

    ``n_bytes`` is the original size. ``kept_sha256`` covers all remaining bytes, while ``text``
    omits the partial characters left when a span boundary splits a multi-byte character.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    n_removed = F.expr(
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start)"
    )
    return remove_repeats(docs, min_bytes=400).select(
        "doc_id",
        (F.length("kept_bytes") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        "text",
    )


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight for the quality target and whether it is sampled."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return quality_selection(
        docs, read_corpus_table(spark, data_dir, "labels")
    ).report()


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at 80% word bigram similarity."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return near_duplicate_groups(docs, MinHashConfig(words=2, percent=80))


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to the curriculum, ordered by first use."""
    docs = read_corpus_table(spark, data_dir, "documents")
    plan = plan_mix(docs, tiered_schedules(docs))
    report = plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "positions"
    )
    return report.orderBy(F.get("positions", 0).asc_nulls_last(), "doc_id")
