"""Texts as NumPy arrays of bytes, for work inside tasks that touches every word."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickstream.llm.arrays import batch_slices, expand_ranges, mix64
from tickstream.session import ship_code_with_tasks

SPACE, LETTER, MARK = 0, 1, 2

# The class of each byte. Bytes of characters beyond ASCII count as letters, and so do digits.
_BYTE_CLASSES = bytes(
    (
        SPACE
        if bytes([byte]).isspace()
        else LETTER if byte > 127 or chr(byte).isalnum() else MARK
    )
    for byte in range(256)
)
_WORD_CLASSES = _BYTE_CLASSES.replace(bytes([MARK]), bytes([LETTER]))

# So much text is worked on at once. The arrays made from it then stay in the processor's cache.
_BATCH_BYTES = 256 << 10

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)


def map_batches(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """``mapInArrow`` for ``work`` that yields the columns of ``schema`` as arrays or lists."""
    ship_code_with_tasks()
    struct = StructType.fromDDL(schema)
    fields = to_arrow_schema(struct)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in work(batches):
            arrays = [
                pa.array(values, field.type) for values, field in zip(columns, fields)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=fields)

    return rows.mapInArrow(run, struct)


def text_batches(
    batches: Iterable[pa.RecordBatch], size: int = _BATCH_BYTES
) -> Iterator[tuple[pa.RecordBatch, TextBuffer]]:
    """Slices of about ``size`` bytes, each with its column ``text``. A text is never cut."""
    for batch in batches:
        column = batch.column("text")
        encoded = column.cast(pa.large_binary())
        bounds = np.frombuffer(
            encoded.buffers()[1], np.int64, len(column) + 1, 8 * encoded.offset
        )
        for part in batch_slices(np.diff(bounds) + 1, size):
            yield batch[part], TextBuffer.of(
                [text or b"" for text in encoded[part].to_pylist()]
            )


def text_score(score: Callable[[TextBuffer], np.ndarray]) -> Column:
    """The number that ``score`` gives the column ``text``. Other columns stay in the JVM."""
    ship_code_with_tasks()

    def apply(column: pa.Array) -> pa.Array:
        parts = text_batches([pa.record_batch({"text": column})])
        return pa.array(np.concatenate([[], *(score(texts) for _, texts in parts)]))

    # The optimizer would copy a deterministic function into each filter on its result.
    return F.arrow_udf(apply, "double").asNondeterministic()("text")


def bucket_counts(
    docs: DataFrame, buckets: Callable[[TextBuffer], np.ndarray], size: int
) -> np.ndarray:
    """How often ``buckets`` gives each number below ``size``, over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        counts = np.zeros(size, np.int64)
        for _, texts in text_batches(batches):
            np.add.at(counts, buckets(texts), 1)
        yield np.flatnonzero(counts), counts[counts > 0]

    by_task = map_batches(docs.select("text"), count, "bucket long, count long")
    summed = by_task.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    totals = np.zeros(size, np.int64)
    totals[summed["bucket"].to_numpy()] = summed["count"].to_numpy()
    return totals


@dataclass(frozen=True)
class Spans:
    """Stretches of the joined texts, and for each the number of the text that holds it."""

    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray

    def __getitem__(self, chosen: np.ndarray) -> Spans:
        return Spans(self.starts[chosen], self.ends[chosen], self.owners[chosen])


@dataclass(frozen=True)
class TextBuffer:
    """UTF-8 texts in one buffer, each followed by a space. Text ``i`` begins at ``bounds[i]``."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> TextBuffer:
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        return cls(
            b" ".join([*texts, b""]), np.concatenate([[0], np.cumsum(sizes + 1)])
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def lowered(self) -> TextBuffer:
        """The texts with A to Z in lower case."""
        return TextBuffer(self.data.lower(), self.bounds)

    def words(self) -> Spans:
        """The runs of anything but ASCII white space."""
        return self._runs(_WORD_CLASSES)[0]

    def tokens(self) -> tuple[Spans, np.ndarray]:
        """The runs of letters and the runs of marks, and which of them are letters."""
        spans, classes = self._runs(_BYTE_CLASSES)
        return spans, classes == LETTER

    def _runs(self, table: bytes) -> tuple[Spans, np.ndarray]:
        classes = np.frombuffer(bytes([SPACE]) + self.data.translate(table), np.uint8)
        changes = np.flatnonzero(classes[1:] != classes[:-1])
        entered = classes[changes + 1]
        filled = np.flatnonzero(entered)
        starts = changes[filled]
        owners = np.repeat(
            np.arange(len(self)), np.diff(np.searchsorted(starts, self.bounds))
        )
        return Spans(starts, changes[filled + 1], owners), entered[filled]

    def octets(self) -> np.ndarray:
        """For each place, the eight bytes from there on as a little-endian integer."""
        return np.ndarray(len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,))

    def hashes(self, spans: Spans) -> np.ndarray:
        """A 64-bit hash of all the bytes of each span. Spans must not be empty."""
        octets = self.octets()
        sizes = spans.ends - spans.starts
        totals = mix64(octets[spans.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        long = np.flatnonzero(sizes > 8)
        which, step = expand_ranges((sizes[long] - 1) // 8)
        span, skipped = long[which], 8 * (step + 1)
        left = np.minimum(sizes[span] - skipped, 8)
        more = octets[spans.starts[span] + skipped] & _LOW_BYTE_MASKS[left]
        np.add.at(totals, span, mix64(mix64(more) + skipped.astype(np.uint64)))
        return mix64(totals + sizes.astype(np.uint64))
