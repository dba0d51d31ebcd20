import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import generate_text, create_texts_df, track_ranking_task_sizes
from tests.support import assert_rows, create_df
from tickstream.llm import packing
from tickstream.llm.packing import assemble_sequences, pack_pieces, plan_slots
from tickstream.llm.recipes import TOKENIZER_FILE
from tickstream.llm.texts import TextBuffer
from tickstream.llm.tokens import Encoder, token_pieces


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_plan_slots_matches_best_fit_decreasing(lengths):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        candidates = [load for load in bin_loads if load + length <= 20]
        bin_loads.append(
            (bin_loads.pop(bin_loads.index(max(candidates))) if candidates else 0)
            + length
        )
    planned_loads = Counter()
    for run in plan_slots(Counter(lengths), 20):
        for sequence in range(run.first_sequence, run.first_sequence + run.sequences):
            assert planned_loads[sequence] == run.first_offset
            planned_loads[sequence] += run.per_sequence * run.length
    assert sorted(planned_loads.values()) == sorted(bin_loads)


def test_pieces_match_tokenizer_ids_and_only_first_is_partial(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    texts = [
        None,
        "",
        "It's  a\n\n test ",
        "a<|endoftext|>b",
        "🙂 漢字",
        "x" * 5000,
        generate_text(0, 9000),
    ]
    rows = [*enumerate(texts), (2, texts[2]), (None, " a" * 63), (9, " a" * 64)]
    tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -64))):
            start = max(end - 64, 0)
            token_bytes = np.uint32(ids[start:end]).tobytes()
            expected.append((doc_id, piece_index, start, end - start, token_bytes))
    assert_rows(token_pieces(create_texts_df(spark, rows), path, 64, 0), expected)


def test_deduplicated_word_encoding_matches_tokenizer():
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE).read_text(
        encoding="utf-8"
    )
    rng = random.Random(0)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    parts = [*"  \n\t\r\xa0\x85\x7f\x1c\0'é1.a", "the", "'s"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(3000)]
    actual = Encoder(tokenizer_json).encode(
        TextBuffer.of([text.encode() for text in texts])
    )
    expected = tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [list(ids) for ids in actual] == [encoding.ids for encoding in expected]


def test_all_pieces_are_packed_without_gaps(spark):
    sizes = [7] * 40 + [3] * 40 + [10] * 5 + [5, 5]
    rows = [
        (n % 30 or None, 0, size, bytes([n]) * 4 * size, "own")
        for n, size in enumerate(sizes)
    ]
    schema = "doc_id long, piece int, length long, token_ids binary, seat string"
    packed_df = pack_pieces(create_df(spark, schema, rows), 10)
    assert_rows(packed_df.drop("sequence_id", "offset"), rows)

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert sorted(sequences) == list(range(46))
    assert {(row.n_tokens, len(row.token_ids)) for row in sequences.values()} == {
        (10, 40)
    }
    for piece in packed_df.collect():
        sequence = sequences[piece.sequence_id]
        assert sequence.token_ids[4 * piece.offset :].startswith(piece.token_ids)


def test_pieces_with_null_ids_are_ranked_without_skew(spark, monkeypatch):
    max_task_rows = track_ranking_task_sizes(monkeypatch, packing)
    pieces_df = create_df(
        spark, "doc_id long, piece int, length long", [(None, 0, 5)] * 1000
    )
    assignments_df = pack_pieces(pieces_df, 10).select("sequence_id", "offset")
    assert_rows(assignments_df, [(n // 2, n % 2 * 5) for n in range(1000)])
    assert max_task_rows["overall_rank"] < 400


@pytest.mark.parametrize("length", [None, 11])
def test_null_or_oversized_piece_length_raises(spark, length):
    with pytest.raises(ValueError, match="no length"):
        pack_pieces(
            create_df(spark, "doc_id long, piece int, length long", [(1, 0, length)]),
            10,
        )
