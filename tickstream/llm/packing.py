"""Best-fit bin packing of pieces into training sequences, planned from a length histogram.

Pieces of equal length are interchangeable, as are sequences with the same free space, so
best-fit decreasing can assign them in bulk. The plan packs as tightly as placing the corpus
piece by piece would, but its size depends only on the capacity.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.llm.columns import nest_row, unnest_row
from tickstream.llm.ordering import tiebreaker_column, with_offset
from tickstream.sources.workspace import materialize


class SlotRun(NamedTuple):
    """A run of consecutive sequences, each with ``per_sequence`` slots for pieces of one length."""

    length: int
    first_rank: int
    first_sequence: int
    sequences: int
    per_sequence: int
    first_offset: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRun]:
    """Run best-fit decreasing on a histogram of piece lengths.

    Each length splits at most two ranges of sequences, and each visit at least halves a range's
    free space, so there are fewer than ``2 * capacity * (log2(capacity) + 1)`` runs.
    """
    # Ranges of equally full sequences as (free space, start, count). Begin with one sequence per piece.
    ranges = [(capacity, 0, sum(histogram.values()))]
    runs = []
    for length, count in sorted(histogram.items(), reverse=True):
        n_placed = 0
        while n_placed < count:
            free_space, start, n_available = ranges.pop(bisect_left(ranges, (length,)))
            per_sequence = min(free_space // length, count - n_placed)
            n_used = min(n_available, (count - n_placed) // per_sequence)
            runs.append(
                SlotRun(
                    length, n_placed, start, n_used, per_sequence, capacity - free_space
                )
            )
            n_placed += n_used * per_sequence
            insort(ranges, (free_space - per_sequence * length, start, n_used))
            if n_used < n_available:
                insort(ranges, (free_space, start + n_used, n_available - n_used))
    return runs


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add each piece's ``sequence_id`` and its ``offset`` within it. Both are contiguous from 0.

    ``pieces`` has ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other length
    raises ``ValueError``. Pieces of each length are ranked in parallel by a hash of their ids and
    assigned to the planned slot for that rank. Duplicate rows each get their own slot.
    """
    piece_hash = F.xxhash64("doc_id", "piece")
    nested = materialize(
        nest_row(
            pieces, length=F.col("length"), draw=piece_hash, serial=tiebreaker_column()
        )
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(nested.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    rank_offsets, total = {}, 0
    for length in sorted(histogram):
        rank_offsets[length], total = total, total + histogram[length]
    plan = plan_slots(histogram, capacity)
    runs = [run._asdict() | {"shorter": rank_offsets[run.length]} for run in plan]
    schema = pa.schema([(name, pa.int64()) for name in (*SlotRun._fields, "shorter")])
    slots = pieces.sparkSession.createDataFrame(pa.Table.from_pylist(runs, schema))

    ranked = with_offset(
        nested, [F.col("length"), F.col("draw"), F.col("serial")], "overall_rank"
    )
    assigned = (
        ranked.join(F.broadcast(slots), "length")
        .withColumn("seat", F.expr("overall_rank - shorter - first_rank"))
        .filter("seat >= 0 AND seat < sequences * per_sequence")
    )
    return unnest_row(
        assigned,
        sequence_id=F.expr("first_sequence + seat DIV per_sequence"),
        offset=F.expr("first_offset + seat % per_sequence * length"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one training row per ``sequence_id``.

    Each row has the concatenated ``token_ids``, their count ``n_tokens``, and the ``doc_ids`` and
    ``offsets`` of its pieces, from which attention masks can be derived.
    """
    members = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "token_ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), members.alias("members")
    )
    token_ids = F.aggregate(
        "members.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("members.doc_id").alias("doc_ids"),
        F.col("members.offset").alias("offsets"),
        token_ids.alias("token_ids"),
    )
