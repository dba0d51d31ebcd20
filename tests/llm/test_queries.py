"""Tests for the named corpus queries and the pipeline on sample, edge-case and empty tables."""

import os
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import DOCUMENTS_SCHEMA, generate_text, generate_sentences
from tests.support import create_df, collect_sorted_rows, sample_dir
from tickstream.llm import queries
from tickstream.llm.recipes import TOKENIZER_FILE, read_corpus_table
from tickstream.sources.workspace import materialize

SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}

ROW_PRESERVING_QUERIES = [
    queries.toxicity_scores,
    queries.packed_pieces,
    queries.rule_verdicts,
    queries.curve_shards,
    queries.archived_pages,
    queries.similar_embeddings,
    queries.repeated_passages,
    queries.resampled_documents,
    queries.similar_documents,
    queries.curriculum_mix,
]

# Input column names that collide with columns added by the operators.
CONFLICTING_COLUMNS = "row key data size score kept shard spans digest node position offset quality".split()


def write_tables(spark, data_dir, extra_columns=(), **rows_by_table):
    for name, schema in SCHEMAS.items():
        df = create_df(spark, schema, rows_by_table.get(name, []))
        extra_exprs = {
            column: F.lit("own") for column in extra_columns if column not in df.columns
        }
        df.withColumns(extra_exprs).write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    """Write edge-case tables, each with three identical rows, an all-null row and an ID-only row."""
    valid_row_by_table = {
        "documents": (2, generate_sentences(0, 4), "en", "web", 9),
        "labels": (2, 1, 1),
        "pages": (2, "u", "x" * 1000),
        "embeddings": (2, [1.0], 0),
    }
    rows_by_table = {
        name: [row] * 3 + [(), (1,)] for name, row in valid_row_by_table.items()
    }
    return write_tables(
        spark, tmp_path_factory.mktemp("odd"), CONFLICTING_COLUMNS, **rows_by_table
    )


@pytest.mark.parametrize(
    "query", ROW_PRESERVING_QUERIES, ids=lambda query: query.__name__
)
def test_query_preserves_row_count_on_edge_case_and_empty_tables(
    spark, query, odd_dir, empty_dir
):
    edge_case_df = query(spark, odd_dir)
    empty_df = query(spark, empty_dir)
    assert edge_case_df.dtypes == empty_df.dtypes
    assert empty_df.collect() == []
    assert ["own" in row for row in edge_case_df.collect()] == [False] * 5


def test_toxicity_model_is_accurate_on_holdout_set(spark):
    labels = read_corpus_table(spark, sample_dir("sf0.1"), "labels")
    rows = (
        queries.toxicity_scores(spark, sample_dir("sf0.1"))
        .join(labels, "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    confusion_matrix = Counter(
        (row.toxic, row.predicted) for row in rows if row.held_out
    )
    assert confusion_matrix[1, 1] > 9 * max(
        confusion_matrix[0, 1], confusion_matrix[1, 0]
    )


def test_holdout_labels_do_not_leak_into_scores(spark, tmp_path):
    source_dir = sample_dir("sf0.001")
    read_corpus_table(spark, source_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_label = F.expr("if(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic)")
    labels = read_corpus_table(spark, source_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    before_df, after_df = (
        queries.toxicity_scores(spark, data_dir)
        for data_dir in (source_dir, str(tmp_path))
    )
    assert collect_sorted_rows(before_df) == collect_sorted_rows(after_df)


@pytest.mark.parametrize("query", [queries.rule_verdicts, queries.resampled_documents])
def test_quality_predictions_match_labels(spark, query):
    data_dir = sample_dir("sf0.01")
    long_docs = read_corpus_table(spark, data_dir, "documents").filter("n_chars > 500")
    labels = read_corpus_table(spark, data_dir, "labels").join(
        long_docs, "doc_id", "semi"
    )
    predictions_df = (
        query(spark, data_dir).select("doc_id", "kept").join(labels, "doc_id")
    )
    retention_rates = dict(
        collect_sorted_rows(
            predictions_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int")))
        )
    )
    assert retention_rates[1] > 0.97 and retention_rates[0] < 0.05


def test_repeated_passages_returns_counts_and_cleaned_text(spark, tmp_path):
    passage = generate_text(0, 90).encode("ascii", "ignore").decode()[:400]
    # Synthetic inputs and expected outputs. The third repeat is one byte below the minimum length.
    cases = [
        (f"{generate_text(1, 70)}<{passage}>", f"{generate_text(1, 70)}<>", 400, 1),
        (passage, "", 400, 1),
        (f"({passage[1:]})", f"({passage[1:]})", 0, 0),
        (generate_text(2, 300), generate_text(2, 300), 0, 0),
        (None, None, 0, 0),
    ]
    rows, expected = [], []
    for n, (text, cleaned_text, num_removed, num_spans) in enumerate(cases):
        num_bytes = len((text or "").encode())
        digest = sha256((cleaned_text or "").encode()).hexdigest()
        rows.append((n, text))
        expected.append((n, num_bytes, num_removed, num_spans, digest, cleaned_text))

    result_df = queries.repeated_passages(
        spark, write_tables(spark, tmp_path, documents=rows)
    )
    assert result_df.columns == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
        "text",
    ]
    assert sorted(map(tuple, result_df.collect())) == expected


def test_each_stage_transforms_corpus_and_preserves_clean_documents(spark, tmp_path):
    clean_texts = {n: generate_sentences(n, 8) for n in range(60)}
    passage = generate_text(999, 55)
    # Synthetic cases: spam, an exact duplicate, a near-duplicate and a shared passage.
    texts = clean_texts | {
        n: generate_text(n, 200).replace(" ", "### ") for n in range(100, 110)
    }
    texts |= {200: clean_texts[0], 201: clean_texts[1] + " more", 300: None}
    texts |= {
        400: f"{generate_sentences(400, 8)}<{passage}>",
        401: f"[{passage}]{generate_sentences(401, 8)}",
    }
    rows = [(n, text, "en", "ab"[n % 2], len(text or "")) for n, text in texts.items()]
    labels = [(n, 1, 0) for n in range(30)]
    data_dir = write_tables(
        spark, tmp_path, CONFLICTING_COLUMNS, documents=rows + rows[2:3], labels=labels
    )

    outputs = [read_corpus_table(spark, data_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], data_dir)))
    assert all(output.dtypes == outputs[0].dtypes for output in outputs[:-1])
    selected, deduped, trimmed, mixed, packed = (
        output.collect() for output in outputs[1:]
    )

    assert sorted(row.doc_id for row in selected) == sorted(
        [2, *clean_texts, 200, 201, 300, 400, 401]
    )
    assert sorted(row.doc_id for row in deduped) == [*clean_texts, 300, 400, 401]
    trimmed_texts = {
        400: f"{generate_sentences(400, 8)}<>",
        401: f"[]{generate_sentences(401, 8)}",
    }
    assert {row.doc_id: row.text for row in trimmed} == clean_texts | trimmed_texts | {
        300: None
    }
    assert all(
        row.n_chars == len(row.text) and row.position == row.spans == "own"
        for row in mixed
    )
    assert np.mean([row.source == "b" for row in mixed]) == pytest.approx(
        2 / 3, abs=0.02
    )

    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    pieces = [
        np.split(np.frombuffer(row.token_ids, "<u4"), row.offsets[1:]) for row in packed
    ]
    decoded_texts = [
        tokenizer.decode(ids[:-1].tolist()) for sequence in pieces for ids in sequence
    ]
    assert sorted(decoded_texts) == sorted(row.text for row in mixed)


def test_pipeline_handles_empty_corpus(spark, empty_dir):
    assert corpus_pipeline.run(spark, empty_dir).collect() == []
