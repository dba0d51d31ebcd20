import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import generate_text, create_texts_df
from tests.support import collect_sorted_rows
from tickstream.llm import repeats
from tickstream.llm.repeats import remove_repeats
from tickstream.llm.suffixes import suffix_array


@settings(database=None, deadline=None)
@given(st.lists(st.sampled_from([1, 2, 3, 1 << 40]), max_size=80))
def test_suffix_array_sorts_all_suffixes(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols, np.int64)).tolist() == expected


def brute_force_remove_repeats(rows, window):
    """Yield each row's expected ID, cleaned text, removed spans and retained bytes.

    Partially removed UTF-8 characters are dropped from the cleaned text.
    """
    encoded = [(text or "").encode() for _, text in rows]
    ngrams_by_row = [
        [data[i : i + window] for i in range(len(data) - window + 1)]
        for data in encoded
    ]
    counts = Counter(ngram for ngrams in ngrams_by_row for ngram in ngrams)
    for (doc_id, text), data, ngrams in zip(rows, encoded, ngrams_by_row):
        removal_mask = bytearray(len(data))
        for start, ngram in enumerate(ngrams):
            if counts[ngram] > 1:
                removal_mask[start : start + window] = b"\1" * window
        runs = [
            (is_removed, list(run))
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
        ]
        retained_parts = [
            data[run[0] : run[-1] + 1] for is_removed, run in runs if not is_removed
        ]
        cleaned_text = text and "".join(
            part.decode(errors="ignore") for part in retained_parts
        )
        spans = [(run[0], run[-1] + 1) for is_removed, run in runs if is_removed]
        yield doc_id, cleaned_text, spans, b"".join(retained_parts)


def assert_matches_brute_force(spark, rows, window):
    actual = remove_repeats(create_texts_df(spark, rows), window).collect()
    actual = [
        (r.doc_id, r.text, [tuple(s) for s in r.spans], bytes(r.kept_bytes))
        for r in actual
    ]
    assert sorted(actual, key=repr) == sorted(
        brute_force_remove_repeats(rows, window), key=repr
    )


def test_remove_repeats_is_byte_exact_on_edge_cases(spark):
    passage = generate_text(1, 90).encode("ascii", "ignore").decode()
    rows = [
        (1, f"{generate_text(2, 70)}<{passage[:400]}>{generate_text(3, 70)}"),
        (2, f"[{passage[:400]}]"),
        (3, f"({passage[1:400]})"),
        (4, passage[:200]),
        (5, passage[200:400]),
        (6, "é" + generate_text(4, 80) + "é"),
        (7, "©" + generate_text(4, 80) + "è"),
        (8, "a" * 400),
        (9, "b" * 401),
        (10, "xyz" * 300 + generate_text(5, 10)),
        (
            11,
            generate_text(6, 70)
            + "\n"
            + generate_text(7, 30_000)
            + "\t"
            + generate_text(6, 70),
        ),
        (12, None),
        (13, ""),
        (14, generate_text(8, 100)),
        (14, generate_text(8, 100)),
        (14, generate_text(9, 100)),
        (None, generate_text(10, 100)),
        (None, generate_text(11, 60) + generate_text(9, 100)),
        (15, "short"),
        (16, "short"),
    ]
    assert_matches_brute_force(spark, rows, 400)


@pytest.mark.parametrize("window", [8, 30])
def test_remove_repeats_matches_brute_force_on_binary_alphabet(spark, window):
    rng = random.Random(window)
    blocks = ["".join(rng.choices("ab", k=rng.randint(1, window))) for _ in range(8)]
    rows = [(n, "".join(rng.choices(blocks, k=rng.randint(0, 9)))) for n in range(40)]
    assert_matches_brute_force(spark, rows, window)


def test_splitting_skewed_anchors_preserves_matches(spark, monkeypatch, as_if_huge):
    monkeypatch.setattr(repeats, "MOST_BYTES_PER_ANCHOR", 60 * 4)
    anchor_group_sizes = []
    original_sort_suffixes = repeats._sort_suffixes

    def sort_suffixes_spy(pieces, window):
        anchor_group_sizes.extend(
            count for _, count in collect_sorted_rows(pieces.groupBy("anchor").count())
        )
        return original_sort_suffixes(pieces, window)

    monkeypatch.setattr(repeats, "_sort_suffixes", sort_suffixes_spy)
    shared_text = generate_text(0, 20)
    rows = [
        (
            n,
            generate_text(n, 9)
            + shared_text[: 45 + n % 12]
            + generate_text(-n - 500, 9),
        )
        for n in range(1, 80)
    ]
    assert_matches_brute_force(spark, rows, 60)
    assert 1 < max(anchor_group_sizes) <= 4
