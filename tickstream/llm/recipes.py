"""Inputs and production settings shared by the named corpus queries and the pipeline."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.llm.ordering import sample_by_id, with_offset
from tickstream.llm.resampling import ImportanceModel, Selection, resample
from tickstream.llm.tokens import token_pieces
from tickstream.sources.tables import table_path
from tickstream.sources.workspace import materialize

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
TOKENIZER_FILE = "byte_bpe_50k.json"

# Weight of every source at the start of the curriculum.
INITIAL_WEIGHT = 1.5

# Maximum number of documents labelled good to sample as the quality classifier's target set.
MAX_TARGET_DOCUMENTS = 20_000


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``labels``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def quality_selection(docs: DataFrame, labels: DataFrame) -> Selection:
    """Resample ``docs`` towards those whose ``quality`` is 1 in ``labels``."""
    positives = labels.filter(F.col("quality") == 1)
    target = sample_by_id(
        docs.select("doc_id", "text"), positives, MAX_TARGET_DOCUMENTS
    )
    return resample(docs, ImportanceModel.fit(target, docs))


def training_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize ``docs`` into pieces that fit in a training sequence.

    ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return token_pieces(docs, path, SEQUENCE_TOKENS, END_OF_DOCUMENT)


def tiered_schedules(docs: DataFrame) -> DataFrame:
    """Build schedules that start uniform and shift linearly towards the higher-weighted sources.

    Sources are sorted by code point, nulls last, and their average weights cycle through 1, 2, 3.
    """
    sources = materialize(docs.select("source").distinct())
    ranked = with_offset(sources, [F.isnull("source"), F.col("source")], "place")
    avg_weight = F.col("place") % 3 + 1
    weights = F.array(F.lit(INITIAL_WEIGHT), 2 * avg_weight - INITIAL_WEIGHT)
    return ranked.select("source", weights.alias("weights"))
