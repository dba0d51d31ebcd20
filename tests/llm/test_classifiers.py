import random

import numpy as np
import pytest

from tests.llm.support import (
    generate_text,
    generate_sentences,
    create_texts_df,
    track_ranking_task_sizes,
)
from tests.support import assert_rows, create_df, physical_plan, collect_sorted_rows
from tickstream.llm import resampling
from tickstream.llm.resampling import ImportanceModel, resample
from tickstream.llm.texts import TextBuffer
from tickstream.llm.toxicity import Examples, fit_toxicity, risk_gradient

# Synthetic insults used as test data.
TOXIC_WORDS = ["grubnose", "Wormwit", "SLUDGEFACE", "dungbrain!"]


def test_toxicity_model_learns_from_positive_and_unlabeled_examples(spark):
    rng = random.Random(0)
    insults = [rng.sample(TOXIC_WORDS, 2 if n % 5 == 0 else 0) for n in range(600)]
    rows = [
        (n, " ".join([generate_text(n, rng.randint(20, 150)), *insults[n]]))
        for n in range(600)
    ]
    edge_cases = [
        (600, None),
        (601, ""),
        (None, generate_text(0, 9)),
        (602, generate_text(1, 40_000)),
        rows[0],
    ]
    positives_df = create_df(
        spark, "doc_id long", [(n,) for n in [*range(0, 200, 5), 0, None, 9999]]
    )
    docs = create_texts_df(spark, rows + edge_cases)

    model = fit_toxicity(docs, positives_df, prior=0.2, most_unlabelled=500)
    scores = dict(collect_sorted_rows(docs.select("doc_id", model.score())))
    assert (
        np.mean([(scores[n] >= 0.7) == (n % 5 == 0) for n in range(200, 600)]) >= 0.98
    )
    assert 0 <= scores[600] == scores[601] < 0.5 and scores[602] < 0.5
    text_with_toxic_suffix = f"{generate_text(2, 300)} {' '.join(TOXIC_WORDS)}"
    assert model.scores(TextBuffer.of([text_with_toxic_suffix.encode()]))[0] >= 0.7


def test_toxicity_score_equals_prior_without_positive_examples(spark):
    docs = create_texts_df(spark, [(1, "some words"), (2, None)])
    model = fit_toxicity(docs, create_df(spark, "doc_id long", []), prior=0.25)
    assert_rows(docs.select(model.score()), [(0.25,), (0.25,)])


def test_gradient_reverses_when_negative_class_risk_is_below_zero():
    positive = Examples(np.array([0]), np.array([0]), np.zeros(1))
    unlabeled = Examples(np.array([0]), np.array([0]), np.zeros(10))
    moderate_weights = np.array([1.0, -3.0])
    overfit_weights = np.array([30.0, -3.0])
    assert risk_gradient(positive, unlabeled, 0.3, moderate_weights)[0] < 0
    assert risk_gradient(positive, unlabeled, 0.3, overfit_weights)[0] > 0


def test_resampling_keeps_unseen_clean_text_and_drops_spam(spark):
    clean_rows = [(n, generate_sentences(n, 6), "own") for n in range(200)]
    clean_rows += [
        (200, None, None),
        (201, "", "own"),
        (None, generate_sentences(300, 2000), "own"),
        clean_rows[0],
    ]
    # Synthetic spam: excessive symbols and repeated words.
    spam_rows = [
        (n, generate_text(n, 90).replace(" ", "$$$ "), "own") for n in range(1000, 1020)
    ]
    spam_rows += [(n, f"{generate_text(n, 1)} " * 90, "own") for n in range(1020, 1040)]
    docs = create_df(
        spark, "doc_id long, text string, log_weight string", clean_rows + spam_rows
    ).repartition(3)

    selection = resample(docs, ImportanceModel.fit(docs.filter("doc_id < 100"), docs))
    assert_rows(selection.apply(docs), clean_rows)
    assert_rows(
        selection.report().filter("kept").select("doc_id"),
        [row[:1] for row in clean_rows],
    )
    assert physical_plan(selection.apply(docs)).count(") ArrowEvalPython") == 1


def test_documents_are_sampled_in_proportion_to_weight(spark):
    docs = create_texts_df(spark, [(n, "word" * (n % 2)) for n in range(20_000)])
    triple_weight_model = ImportanceModel(np.log([3.0]))
    sampled_ids = [
        doc_id
        for doc_id, _ in collect_sorted_rows(
            resample(docs, triple_weight_model, 600).apply(docs)
        )
    ]
    assert len(sampled_ids) == 600
    assert np.mean([doc_id % 2 for doc_id in sampled_ids]) == pytest.approx(
        0.75, abs=0.05
    )
    assert resample(docs, triple_weight_model, 0).apply(docs).isEmpty()


def test_duplicate_rows_are_ranked_without_skew_and_sampled_together(
    spark, monkeypatch
):
    max_task_rows = track_ranking_task_sizes(monkeypatch, resampling)
    docs = create_texts_df(spark, [(None, "word")] * 1000)
    assert (
        resample(docs, ImportanceModel(np.zeros(1)), count=1).apply(docs).count()
        == 1000
    )
    assert max_task_rows["rank"] < 400
