from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    generate_text,
    generate_sentences,
    create_texts_df,
    split_words,
)
from tests.support import assert_rows, physical_plan
from tickstream.llm.quality_rules import BAD, LabelModel, score_quality, text_statistics


def expected_text_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeat_starts = [
        start for start, trigram in enumerate(trigrams) if counts[trigram] > 1
    ]
    repeated_positions = {
        start + offset for start in repeat_starts for offset in range(3)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_brute_force_without_python_udfs(spark):
    texts = [
        None,
        "",
        " \n \n",
        "a a a a",
        "a b c x a b c",
        "🙂\xa0é #<\x0b|",
        "a\r\na\r\n\na\na",
    ]
    rows = [
        *enumerate(texts),
        (3, texts[3]),
        (None, generate_sentences(1, 1500) + "\n" + generate_sentences(1, 3)),
    ]
    stats_df = text_statistics(create_texts_df(spark, rows))
    assert_rows(
        stats_df.select(stats_df.columns[:6]),
        [(n, *expected_text_statistics(text)) for n, text in rows],
    )
    assert "Python" not in physical_plan(stats_df)


def test_expectation_maximization_recovers_rule_accuracies():
    rng = np.random.default_rng(0)
    accuracies = [0.95, 0.9, 0.8, 0.7, 0.55]
    true_labels = np.where(rng.random((40_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((40_000, 5)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.8
    model = LabelModel.fit(Counter(map(tuple, votes.tolist())), 5)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracies, abs=0.03)
    assert model.accuracy_on_bad == pytest.approx(accuracies, abs=0.03)


def test_document_is_rejected_only_when_multiple_rules_fail(spark):
    clean_rows = [(n, generate_sentences(n, 5)) for n in range(80)] + [
        (80, generate_text(80, 100))
    ]
    # Synthetic spam.
    spam_rows = [
        (n, generate_text(n, 90).upper().replace(" ", "!!$ ")) for n in range(100, 120)
    ]
    scored_df, _ = score_quality(
        create_texts_df(spark, [*clean_rows, *spam_rows, (200, None)])
    )
    assert_rows(
        scored_df.filter("kept").select("doc_id"), [row[:1] for row in clean_rows]
    )
    assert scored_df.filter("doc_id = 80").first().votes.line_endings == BAD
