"""Exact substring deduplication of a corpus using partitioned suffix arrays.

A *window* is the first ``min_bytes`` of a suffix. One row per suffix would shuffle hundreds of
times the corpus size, so text is shuffled instead and each task sorts suffixes that could match:

1. Each window selects an *anchor*, a substring determined only by its content, so equal windows
   have equal anchors. Adjacent windows usually share an anchor and form a *piece*.
2. Pieces are grouped by anchor. A piece with a unique anchor has no duplicates and is skipped.
   Identical pieces are deduplicated before any text is shuffled.
3. Skewed anchors, which have too many distinct pieces, are extended until they fit in one task.
4. The difference cover algorithm (DC3) sorts the suffixes of the grouped pieces. A window is a
   duplicate if it equals an adjacent window in sorted order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.llm.arrays import (
    GOLDEN_RATIO_64,
    batch_slices,
    run_starts,
    rebatch_by_group,
)
from tickstream.llm.columns import (
    ROW_KEY_TYPE,
    let,
    row_key,
    nest_row,
    unnest_row,
    text_or_empty,
)
from tickstream.llm.scratch import scratch_space
from tickstream.llm.suffixes import repeated_prefixes
from tickstream.llm.texts import TextBuffer, map_batches, text_batches
from tickstream.operators.joins import lookup_join
from tickstream.sources.workspace import materialize, materialize_and_measure

# Skew threshold: an anchor is extended when its distinct pieces exceed roughly this size.
MOST_BYTES_PER_ANCHOR = 1 << 20

# Pieces from several anchors are sorted together, in batches sized to fit the CPU cache.
_SORTED_BYTES = 64 << 10

# Anchors are selected by a hash of their first eight bytes.
_SHORTEST_ANCHOR = 8


def remove_repeats(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once.

    Texts are compared as UTF-8 bytes. Matches may overlap or occur within one document, but never
    cross document boundaries. All occurrences are removed, so duplicate rows lose their text
    unless it is shorter than a window. Ids may be null or non-unique.

    All rows are preserved, with two added columns: ``spans``, the merged ``[start, end)`` ranges
    that were removed, and ``kept_bytes``, the remaining bytes. ``text`` is replaced by those bytes
    minus any partial UTF-8 characters at span boundaries. Null text stays null.
    """
    keyed_df = nest_row(docs, key=row_key(), data=text_or_empty().cast("binary"))
    with scratch_space(docs.sparkSession) as retain:
        spans_df = retain(
            _merged(_repeated_ranges(keyed_df.select("key", "data"), min_bytes))
        )
    joined_df = keyed_df.join(spans_df, "key", "left").withColumn(
        "spans", F.coalesce("spans", F.array())
    )
    unchanged = F.size("spans") == 0
    return unnest_row(
        joined_df,
        text=F.when(unchanged, F.col("row.text")).otherwise(
            _remaining_data(whole_characters=True)
        ),
        spans=F.col("spans"),
        kept_bytes=F.when(unchanged, F.col("data")).otherwise(
            _remaining_data().cast("binary")
        ),
    )


def _repeated_ranges(texts: DataFrame, window: int) -> DataFrame:
    """Return byte ranges (``start``, ``length``) that together cover all duplicate windows."""
    if window < _SHORTEST_ANCHOR:
        raise ValueError(f"a repeat has at least {_SHORTEST_ANCHOR} bytes")
    # An anchor starts within the first ``search_width`` bytes of its window.
    search_width = window + 1 - max(window // 3, _SHORTEST_ANCHOR)
    pieces = materialize(_split_into_pieces(texts, window, search_width))
    shared_df = materialize(
        pieces.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    duplicates_df, distinct_df = _deduplicate_pieces(
        lookup_join(pieces, shared_df, ["anchor"])
    )
    range_dfs = [duplicates_df]
    sortable_dfs = []
    distinct_df = _with_piece_bytes(distinct_df, texts)
    max_pieces = max(MOST_BYTES_PER_ANCHOR // window, 2)
    while True:
        distinct_df, largest_group_size = materialize_and_measure(
            distinct_df, F.max("crowd")
        )
        sortable_dfs.append(distinct_df.filter(F.col("crowd") <= max_pieces))
        if (largest_group_size or 0) <= max_pieces:
            break
        search_width = math.ceil(search_width / 16)
        skewed_df = distinct_df.filter(F.col("crowd") > max_pieces)
        duplicates_df, distinct_df = _deduplicate_pieces(
            _extend_anchors(skewed_df, window, search_width)
        )
        range_dfs.append(duplicates_df)
    range_dfs.append(
        _sort_suffixes(reduce(DataFrame.unionByName, sortable_dfs), window)
    )
    return reduce(DataFrame.unionByName, range_dfs)


def _split_into_pieces(texts: DataFrame, window: int, search_width: int) -> DataFrame:
    """Return each piece's byte range, anchor offset (``lead``), anchor hash and content hash."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch, buffer in text_batches(batches):
            anchors = _anchor_positions(buffer, window, search_width)
            run_bounds = run_starts(anchors)
            valid_runs = np.flatnonzero(anchors[run_bounds] >= 0)
            starts = run_bounds[valid_runs]
            ends = run_bounds[valid_runs + 1] + window - 1
            anchors = anchors[starts]
            text_idx = np.searchsorted(buffer.bounds, starts, "right") - 1
            yield (
                batch.column("key").take(text_idx),
                starts - buffer.bounds[text_idx],
                ends - starts,
                anchors - starts,
                _hash_spans(buffer.data, anchors, anchors + window + 1 - search_width),
                _hash_spans(buffer.data, starts, ends),
            )

    schema = (
        f"key {ROW_KEY_TYPE}, start int, length int, lead int, anchor long, digest long"
    )
    return map_batches(texts.withColumnRenamed("data", "text"), split_batches, schema)


def _anchor_positions(texts: TextBuffer, window: int, search_width: int) -> np.ndarray:
    """Return the anchor position for each byte offset, or -1 where no window starts.

    The anchor is the minimizer: the first position within ``search_width`` with the lowest hash.
    """
    minimizers = texts.octets()[:-1] * GOLDEN_RATIO_64 >> 32 << 32
    minimizers |= np.arange(len(minimizers), dtype=np.uint64)
    covered = 1
    while covered < search_width:
        step = min(covered, search_width - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered += step
    anchors = np.full(len(texts.data), -1)
    anchors[: len(minimizers)] = minimizers.astype(np.uint32)
    anchors[~_window_start_mask(np.diff(texts.bounds), window + 1)] = -1
    return anchors


def _window_start_mask(sizes: np.ndarray, window: int) -> np.ndarray:
    """Return a mask of the offsets in concatenated texts where a window fits within one text."""
    window_counts = np.maximum(sizes - window + 1, 0)
    run_lengths = np.column_stack([window_counts, sizes - window_counts]).ravel()
    return np.repeat(np.tile([True, False], len(sizes)), run_lengths)


def _hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    segments = map(data.__getitem__, map(slice, starts.tolist(), ends.tolist()))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, segments), np.uint64).view(
        np.int64
    )


def _deduplicate_pieces(pieces: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the ranges of duplicated pieces and the distinct pieces that still need sorting.

    The latter include ``crowd``, the distinct piece count for their anchor. An anchor needs no
    sorting if it has only one distinct piece or if all of its pieces are duplicated.
    """
    pieces, dedup_keys = materialize(pieces), ["anchor", "digest"]
    first_aggs = [
        F.first(name).alias(name) for name in pieces.columns if name not in dedup_keys
    ]
    distinct_df = materialize(
        pieces.groupBy(*dedup_keys).agg(F.count("*").alias("copies"), *first_aggs)
    )
    duplicates_df = lookup_join(
        pieces, distinct_df.filter("copies > 1").select(*dedup_keys), dedup_keys
    )
    anchor_stats_df = distinct_df.groupBy("anchor").agg(
        F.count("*").alias("crowd"), F.min("copies").alias("rarest")
    )
    unresolved_df = materialize(
        anchor_stats_df.filter("crowd > 1 AND rarest = 1").drop("rarest")
    )
    candidates_df = lookup_join(
        distinct_df.drop("copies", "digest"), unresolved_df, ["anchor"]
    )
    return duplicates_df.select("key", "start", "length"), candidates_df


def _with_piece_bytes(pieces: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each piece's bytes, grouping by document first so each text is shuffled only once."""
    metadata = F.struct(*[name for name in pieces.columns if name != "key"])
    grouped_df = materialize(
        pieces.groupBy("key").agg(F.collect_list(metadata).alias("pieces"))
    )
    joined_df = texts.dropDuplicates(["key"]).join(grouped_df, "key")
    exploded_df = joined_df.select("key", "data", F.inline("pieces"))
    return exploded_df.withColumn("data", F.expr("substring(data, start + 1, length)"))


def _extend_anchors(pieces: DataFrame, window: int, run_length: int) -> DataFrame:
    """Split pieces into runs of ``run_length`` windows, counting backwards from the anchor.

    The bytes shared by all windows in a run become its new anchor. With a run length of 1 the
    anchor is the entire window, so each anchor has only one distinct piece.
    """
    runs_sql = f"sequence(int((lead - length + {window}) DIV {run_length}), int(lead DIV {run_length}))"
    return (
        pieces.withColumn("run", F.explode(F.expr(runs_sql)))
        .withColumn("at", F.expr(f"lead - run * {run_length}"))
        .withColumn("skip", F.expr(f"greatest(at - {run_length} + 1, 0)"))
        .withColumn("part", F.expr(f"substring(data, skip + 1, at - skip + {window})"))
        .selectExpr(
            "key",
            "start + skip AS start",
            "length(part) AS length",
            "at - skip AS lead",
            f"xxhash64({run_length}, substring(data, at + 1, {window + 1 - run_length})) AS anchor",
            "xxhash64(part) AS digest",
            "part AS data",
        )
    )


def _sort_suffixes(pieces: DataFrame, window: int) -> DataFrame:
    """Sort suffixes within anchor partitions and return the byte ranges of duplicate windows."""

    def sort_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in rebatch_by_group(batches, "anchor"):
            bounds = run_starts(batch.column("anchor").to_numpy())
            group_sizes = np.add.reduceat(batch.column("length").to_numpy(), bounds)
            bounds = np.append(bounds, len(batch))
            for groups in batch_slices(group_sizes, _SORTED_BYTES):
                yield _find_repeats(
                    batch[bounds[groups.start] : bounds[groups.stop]], window
                )

    sorted_df = (
        pieces.drop("lead", "crowd")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    return map_batches(
        sorted_df, sort_partition, f"key {ROW_KEY_TYPE}, start int, length int"
    )


def _find_repeats(pieces: pa.RecordBatch, window: int) -> Sequence:
    sizes = pieces.column("length").to_numpy()
    data = b"".join(pieces.column("data").to_pylist())
    is_duplicate = repeated_prefixes(data, _window_start_mask(sizes, window), window)
    starts, ends = np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
    piece_offsets = np.cumsum(sizes) - sizes
    piece_idx = np.searchsorted(piece_offsets, starts, "right") - 1
    doc_offsets = (
        pieces.column("start").to_numpy()[piece_idx] + starts - piece_offsets[piece_idx]
    )
    return pieces.column("key").take(piece_idx), doc_offsets, ends - starts + window - 1


def _merged(ranges_df: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent ranges into ``spans``.

    With starts and ends sorted independently, a gap occurs where a start exceeds the previous end.
    """
    bounds = F.struct("start", (F.col("start") + F.col("length")).alias("end"))
    grouped_df = (
        ranges_df.groupBy("key")
        .agg(F.collect_set(bounds).alias("found"))
        .selectExpr(
            "key", "sort_array(found.start) AS starts", "sort_array(found.end) AS ends"
        )
    )
    starts_sql = "filter(starts, (start, i) -> i = 0 OR start > get(ends, i - 1))"
    ends_sql = "filter(ends, (last, i) -> coalesce(get(starts, i + 1) > last, true))"
    spans_sql = f"zip_with({starts_sql}, {ends_sql}, (a, b) -> named_struct('start', a, 'end', b))"
    return grouped_df.select("key", F.expr(spans_sql).alias("spans"))


def _remaining_data(whole_characters: bool = False) -> Column:
    """Concatenate the segments of ``data`` that fall outside ``spans``."""

    def concat_segments(data: Column) -> Column:
        def is_continuation_byte(offset: Column) -> Column:
            return F.substring(data, offset + 1, 1).between(
                F.lit(b"\x80"), F.lit(b"\xbf")
            )

        def align_to_char(offset: Column, step: int) -> Column:
            """Move to a character boundary. UTF-8 allows at most three continuation bytes."""
            return F.aggregate(
                F.lit([step] * 3),
                offset,
                lambda acc, x: acc + x * is_continuation_byte(acc).cast("int"),
            )

        def extract_segment(start: Column, end: Column) -> Column:
            if whole_characters:
                start = align_to_char(start, 1)
                end = align_to_char(end, -1)
            return F.substring(data, start + 1, end - start).cast("string")

        starts = F.array_prepend(F.col("spans.end"), 0)
        ends = F.array_append(F.col("spans.start"), F.length(data))
        return F.array_join(F.zip_with(starts, ends, extract_segment), "")

    return let(F.col("data"), concat_segments)
