"""Read and write web archives (WARC 1.1) as chunk rows, so no record has to fit in memory.

Each row has ``record_id``, ``chunk_no`` (zero-based), ``is_last`` and ``data`` (a size-limited
slice of the payload), plus the record's ``headers`` and ``http_head``. An empty payload has one
empty chunk. Reads and writes both stream chunk by chunk. Tasks open archives through PyArrow, so
any file system that PyArrow supports can be used.
"""

from __future__ import annotations

import hashlib
import io
import uuid
import zlib
from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime, timezone
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.llm.texts import map_batches
from tickstream.operators.joins import lookup_join
from tickstream.session import shuffle_partitions
from tickstream.sources.filesystem import OwnedFolder
from tickstream.sources.workspace import materialize

CHUNK_BYTES = 64 << 10

# Name of the header that stores a record's page id.
PAGE_ID = "Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_RECORD_END = b"\r\n\r\n"

_MAX_HEADER_BYTES = 16 << 20
_BATCH_BYTES = 1 << 20

_MANIFEST_SCHEMA = "path string, records long"
_READ_CHUNK_SCHEMA = (
    "record_id string, chunk_no long, is_last boolean, headers map<string, string>, "
    "http_head binary, payload_bytes long, payload_digest string, data binary"
)


def page_records(
    pages: DataFrame, min_revisit_bytes: int = 1000, captured_at: datetime | None = None
) -> DataFrame:
    """Convert ``page_id``, ``url`` and ``html`` to WARC ``headers``, ``http_head`` and ``payload``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id becomes the response, and the rest become revisits that refer to it and have no payload. Null
    HTML is treated as empty, a null URL becomes ``about:blank``, and a null id sorts first.
    Duplicate input rows produce duplicate records.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    hashed_df = (
        pages.select("page_id", "url", payload.alias("payload"))
        .withColumn("digest", F.sha1("payload"))
        .withColumn("capture", F.struct("page_id", "digest"))
    )
    candidates = hashed_df.filter(F.length("payload") >= min_revisit_bytes)
    candidates = materialize(candidates.select("capture", "digest"))
    originals = candidates.groupBy("digest").agg(
        F.max("capture.page_id").alias("original")
    )
    revisits = lookup_join(candidates, materialize(originals), ["digest"])
    revisits = revisits.filter("NOT capture.page_id <=> original").select(
        "capture", "original"
    )
    joined_df = hashed_df.join(materialize(revisits.distinct()), "capture", "left")

    is_revisit = F.col("original").isNotNull()
    stored_payload = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    date = (captured_at or datetime.now()).astimezone(timezone.utc)
    url = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": F.lit(date.strftime("%Y-%m-%dT%H:%M:%SZ")),
        "WARC-Target-URI": F.coalesce(url, F.lit("about:blank")),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id("original")),
        PAGE_ID: F.col("page_id").cast("string"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": (
            F.length(stored_payload).cast("long") + len(_HTTP_HEAD)
        ).cast("string"),
    }
    headers = F.map_from_arrays(F.lit(list(fields)), F.array(*fields.values()))
    return joined_df.select(
        F.map_filter(headers, lambda _, value: value.isNotNull()).alias("headers"),
        F.lit(_HTTP_HEAD).alias("http_head"),
        stored_payload.alias("payload"),
    )


def _record_id(page_id_col: str) -> Column:
    hex_digest = F.md5(F.concat_ws("/", page_id_col, "digest"))
    return F.regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def chunk_records(records: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Split each record's ``payload`` into chunk rows."""
    last_chunk_no = f"greatest(length(payload) - 1, 0) DIV {chunk_bytes}"
    return records.selectExpr(
        "*", f"explode(sequence(0L, {last_chunk_no})) AS chunk_no"
    ).selectExpr(
        "headers['WARC-Record-ID'] AS record_id",
        "chunk_no",
        f"chunk_no = {last_chunk_no} AS is_last",
        "headers",
        "http_head",
        f"substring(payload, int(chunk_no * {chunk_bytes} + 1), {chunk_bytes}) AS data",
    )


def write_archives(
    chunks: DataFrame, path: str, archive_bytes: int = 256 << 20
) -> DataFrame:
    """Write chunks to a new folder of ``.warc.gz`` files, and return its saved ``manifest``.

    A record's chunks must be consecutive within a partition, as they are right after chunking or
    reading. Each record is a separate gzip member. Every task attempt uses new file names and the
    manifest lists only successful attempts, so retries after executor loss don't duplicate records.
    """
    spark = chunks.sparkSession
    output_dir = OwnedFolder(spark, path).path
    lines = F.transform(
        F.map_entries("headers"), lambda f: F.concat_ws(": ", f["key"], f["value"])
    )
    header_block = F.concat_ws("\r\n", F.lit("WARC/1.1"), lines, F.lit("\r\n")).cast(
        "binary"
    )
    prefix = F.when(
        F.col("chunk_no") == 0, F.concat(header_block, "http_head")
    ).otherwise(F.lit(b""))
    suffix = F.when(F.col("is_last"), F.lit(_RECORD_END)).otherwise(F.lit(b""))
    data = F.concat(prefix, "data", suffix).alias("data")
    framed_df = chunks.select("record_id", "chunk_no", "is_last", data)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        rows = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        for first_row in rows:
            uri = f"{quote(output_dir, safe=':/@')}/{uuid.uuid4().hex}.warc.gz"
            fs, file_path = FileSystem.from_uri(uri)
            with fs.open_output_stream(file_path, None, _BATCH_BYTES) as archive:
                record_count = _write_records(
                    archive, chain([first_row], rows), archive_bytes
                )
            yield [uri], [record_count]

    map_batches(framed_df, write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{output_dir}/manifest"
    )
    return read_manifest(spark, output_dir)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``path`` and number of ``records`` of each archive written by ``write_archives``."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")


def _write_records(
    archive: pa.NativeFile, chunks: Iterable[tuple], target_bytes: int
) -> int:
    """Write complete records until the archive reaches ``target_bytes``, and return their count."""
    record_count, expected_chunk = 0, None
    for record_id, chunk_no, is_last, data in chunks:
        if (record_id, chunk_no) != (expected_chunk or (record_id, 0)):
            raise ValueError(f"chunk {chunk_no} of record {record_id} is out of order")
        if chunk_no == 0:
            compressor = zlib.compressobj(zlib.Z_BEST_SPEED, wbits=16 + zlib.MAX_WBITS)
        archive.write(compressor.compress(data))
        expected_chunk = record_id, chunk_no + 1
        if is_last:
            archive.write(compressor.flush())
            record_count = record_count + 1
            expected_chunk = None
            if archive.tell() >= target_bytes:
                break
    if expected_chunk:
        raise ValueError(f"record {expected_chunk[0]} lacks its last chunk")
    return record_count


def read_archives(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read chunks from the plain or compressed archives whose URIs are in the ``path`` column.

    Each chunk also has ``payload_bytes`` and ``payload_digest``: the cumulative length and hex
    SHA-1 of the payload through that chunk. A corrupt or truncated archive fails the job.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for path in chain.from_iterable(
            batch.column("path").to_pylist() for batch in batches
        ):
            fs, file_path = FileSystem.from_uri(path)
            with io.BufferedReader(
                fs.open_input_stream(file_path), _BATCH_BYTES
            ) as archive:
                yield from _batch_chunks(_read_chunks(archive, chunk_bytes))

    n_partitions = shuffle_partitions(archives.sparkSession)
    return map_batches(
        archives.select("path").repartition(n_partitions, "path"),
        read_partition,
        _READ_CHUNK_SCHEMA,
    )


def _read_chunks(archive: BinaryIO, chunk_bytes: int) -> Iterator[tuple]:
    while header_block := _read_head(archive, _MAX_HEADER_BYTES):
        headers = _parse_head(header_block)
        fields = {name.lower(): value for name, value in headers.items()}
        content_length = int(fields["content-length"])
        http_head = b""
        if fields.get("content-type", "").startswith("application/http"):
            http_head = _read_head(archive, min(content_length, _MAX_HEADER_BYTES))
        payload_bytes = content_length - len(http_head)
        digest = hashlib.sha1(usedforsecurity=False)
        for chunk_no, start in enumerate(range(0, max(payload_bytes, 1), chunk_bytes)):
            end = min(start + chunk_bytes, payload_bytes)
            digest.update(data := archive.read(end - start))
            if len(data) < end - start or (
                end == payload_bytes and archive.read(4) != _RECORD_END
            ):
                raise ValueError(f"record {fields.get('warc-record-id')} is cut off")
            chunk_metadata = (
                fields.get("warc-record-id"),
                chunk_no,
                end == payload_bytes,
            )
            yield *chunk_metadata, headers, http_head, end, digest.hexdigest(), data


def _read_head(archive: BinaryIO, max_bytes: int) -> bytes:
    """Read a header block through the next blank line, up to ``max_bytes``."""
    header_block = bytearray()
    while line := archive.readline(max_bytes - len(header_block)):
        header_block += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(header_block)


def _parse_head(header_block: bytes) -> dict[str, str]:
    """Parse a record's WARC headers, joining the values of repeated fields with commas."""
    if not header_block.startswith(b"WARC/") or not header_block.endswith(_RECORD_END):
        raise ValueError(f"no WARC record begins at {header_block[:40]!r}")
    unfolded = (
        header_block.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    headers: dict[str, str] = {}
    for line in unfolded.split("\r\n")[1:-2]:
        name, _, value = line.partition(":")
        headers[name] = (
            f"{headers[name]}, {value.strip()}" if name in headers else value.strip()
        )
    return headers


def _batch_chunks(chunks: Iterator[tuple]) -> Iterator[Sequence]:
    """Group chunks into size-limited columnar batches."""
    rows, batch_bytes = [], 0
    for chunk in chunks:
        rows.append(chunk)
        batch_bytes += len(chunk[-1]) + 1024
        if batch_bytes >= _BATCH_BYTES:
            yield list(zip(*rows))
            rows, batch_bytes = [], 0
    if rows:
        yield list(zip(*rows))


def page_index(chunks: DataFrame) -> DataFrame:
    """Return each record's ``page_id``, ``payload_bytes``, ``payload_digest`` and ``record_type``.

    Revisits report the payload of their original response, with its page id in ``refers_to``.
    """
    records = materialize(
        chunks.filter("is_last").selectExpr(
            f"try_cast(headers['{PAGE_ID}'] AS BIGINT) AS page_id",
            "headers['WARC-Type'] AS record_type",
            "coalesce(headers['WARC-Refers-To'], record_id) AS holder",
            "payload_bytes",
            "payload_digest",
        )
    )
    is_revisit = F.col("record_type") == "revisit"
    responses = records.filter(~is_revisit)
    originals = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    revisits = records.filter(is_revisit).select("page_id", "record_type", "holder")
    resolved_revisits = lookup_join(revisits, originals, ["holder"], "left")
    return resolved_revisits.unionByName(responses, allowMissingColumns=True).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
