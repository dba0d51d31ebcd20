"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from itertools import compress, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tickstream.llm.arrays import distinct
from tickstream.llm.texts import TextBuffer, map_batches, text_batches

# Pre-tokenization regex that a byte-level tokenizer applies before BPE merges.
_BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Matches anything outside the Latin, Greek, Cyrillic, punctuation, kana, Han and Hangul ranges
# whose character classes are stable across recent Unicode versions.
_FALLBACK_CHAR_PATTERN = re.compile(
    r"[^\u0000-\u052f\u1e00-\u2064\u20a0-\u20bf\u3000-\u30ff\u4e00-\u9fa5\uac00-\ud7a3]"
)

# Longer words and whitespace runs cause quadratic runtime or deep recursion in tiktoken.
_MAX_FAST_PATH_RUN_LENGTH = 2000

# Delimits the words passed to tiktoken. Texts containing it always use the fallback tokenizer.
_SEPARATOR, _SEPARATOR_ID = "\uffff", 2**31 - 1

# Bytes of text per batch. Each distinct word is encoded once per batch.
_BATCH_BYTES = 4 << 20


class Encoder:
    """Produces the same token ids as the ``tokenizers`` library for a given tokenizer file.

    A plain byte-level BPE is also loaded into tiktoken, which applies the same merges five times
    as fast. This fast path is used only for texts both libraries are known to split identically.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._added = [token["content"] for token in config["added_tokens"]]
        self._quick = _as_tiktoken(config)

    def encode(self, texts: TextBuffer) -> Iterator[Sequence[int]]:
        """Yield the token ids of each text without adding special tokens."""
        splits = _safe_split_offsets(texts)
        long_run_starts = splits[:-1][np.diff(splits) > _MAX_FAST_PATH_RUN_LENGTH]
        ranges = pairwise(texts.bounds.tolist())
        strings = [
            texts.data[start : end - 1].decode(errors="replace")
            for start, end in ranges
        ]
        fast_mask = np.array(
            [bool(self._quick) and self._is_ordinary(text) for text in strings]
        )
        fast_mask[np.searchsorted(texts.bounds, long_run_starts, side="right") - 1] = (
            False
        )
        fast_ids = self._encode_by_words(
            TextBuffer.of([t.encode() for t in compress(strings, fast_mask)])
        )
        for text, use_fast_path in zip(strings, fast_mask):
            if use_fast_path:
                yield next(fast_ids)
            else:
                yield self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_by_words(self, texts: TextBuffer) -> Iterator[np.ndarray]:
        splits = _safe_split_offsets(texts)
        buffers = pa.py_buffer(splits), pa.py_buffer(texts.data)
        words = pa.LargeStringArray.from_buffers(
            len(splits) - 1, *buffers
        ).dictionary_encode()
        joined_words = _SEPARATOR.join(
            ["", *words.dictionary.to_numpy(zero_copy_only=False), ""]
        )
        ids = self._quick.encode_to_numpy(joined_words, allowed_special="all")
        sep_idx = np.flatnonzero(ids == _SEPARATOR_ID)
        ids_by_word = pa.LargeListArray.from_arrays(
            sep_idx - np.arange(len(sep_idx)), np.delete(ids, sep_idx)
        )
        encoded_words = ids_by_word.take(words.indices)
        ids = encoded_words.values.to_numpy()
        offsets = encoded_words.offsets.to_numpy()
        starts, ends = offsets[
            np.searchsorted(splits, [texts.bounds[:-1], texts.bounds[1:] - 1])
        ]
        for start, end in zip(starts, ends):
            yield ids[start:end]

    def _is_ordinary(self, text: str) -> bool:
        return not _FALLBACK_CHAR_PATTERN.search(text) and not any(
            t in text for t in self._added
        )


def _safe_split_offsets(texts: TextBuffer) -> np.ndarray:
    """Return offsets no token can cross: text bounds and spaces after visible ASCII characters."""
    data = np.frombuffer(texts.data, np.int8)
    spaces = np.flatnonzero((data[1:] == ord(" ")) & (data[:-1] > ord(" "))) + 1
    return distinct(np.concatenate([spaces, texts.bounds, texts.bounds[1:] - 1]))


def _as_tiktoken(config: dict) -> tiktoken.Encoding | None:
    """Convert a plain byte-level BPE with ids in merge order to tiktoken; otherwise return None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        model.get("type") != "BPE"
        or any(map(model.get, unsupported_options))
        or config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
    ):
        return None
    # Vocabularies store printable non-space bytes as is and remap the rest starting at U+0100.
    printable = [byte for byte in range(256) if chr(byte).isprintable() and byte != 32]
    remapped = [byte for byte in range(256) if byte not in printable]
    byte_map = {byte: byte for byte in printable} | dict(enumerate(remapped, start=256))
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    tokens = [*map(chr, byte_map), *merged_tokens]
    ids = [model["vocab"].get(token) for token in tokens]
    if None in ids or any(
        prev_id >= next_id for prev_id, next_id in pairwise(ids[256:])
    ):
        return None
    ranks = {
        token.translate(byte_map).encode("latin-1"): rank
        for token, rank in zip(tokens, ids)
    }
    special = {_SEPARATOR: _SEPARATOR_ID}
    return tiktoken.Encoding(
        "byte-level",
        pat_str=_BYTE_LEVEL_SPLIT,
        mergeable_ranks=ranks,
        special_tokens=special,
    )


def token_pieces(
    docs: DataFrame, tokenizer_file: str, seq_len: int, eos_id: int
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split into chunks of at most ``seq_len``.

    Output columns are ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in
    the document), ``length`` and ``token_ids`` (packed little-endian uint32). Only a document's
    first chunk can be shorter than ``seq_len``. Empty text produces just ``eos_id``. Each input
    row is a separate document, even if it is a duplicate or has a null id. The tokenizer file is
    read on the driver and broadcast to the executors.
    """
    if seq_len < 1:
        raise ValueError("a piece must have room for a token")
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast({"definition": definition})
    eos_bytes = np.array([eos_id], "<u4").tobytes()

    def tokenize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        # Workers cache broadcast values across tasks, so the encoder is built once per worker.
        if "encoder" not in tokenizer_bc.value:
            tokenizer_bc.value["encoder"] = Encoder(tokenizer_bc.value["definition"])
        encoder = tokenizer_bc.value["encoder"]
        for batch, texts in text_batches(batches, _BATCH_BYTES):
            chunks = []
            for doc_id, ids in zip(
                batch.column("doc_id").to_pylist(), encoder.encode(texts)
            ):
                packed = np.asarray(ids, "<u4").tobytes() + eos_bytes
                num_tokens = len(ids) + 1
                splits = [
                    0,
                    *range(num_tokens % seq_len or seq_len, num_tokens + 1, seq_len),
                ]
                for index, (start, end) in enumerate(pairwise(splits)):
                    chunks.append(
                        (doc_id, index, start, end - start, packed[4 * start : 4 * end])
                    )
            yield list(zip(*chunks))

    schema = "doc_id long, piece int, start long, length long, token_ids binary"
    return map_batches(docs.select("doc_id", "text"), tokenize_partition, schema)
