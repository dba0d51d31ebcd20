import gzip
import hashlib
import shutil

import pytest
from pyspark.errors import PythonException

from tests.llm.support import generate_text
from tests.support import assert_rows, create_df
from tickstream.llm import warc

PAGES_SCHEMA = "page_id long, url string, html string"

# Synthetic record that mimics the output of a third-party WARC writer.
THIRD_PARTY_WARC = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:a>\r\nNote: one\r\n two\r\n"
    b"Note: three\r\ncontent-length: 7\r\n\r\nab\r\n\r\nc\r\n\r\n"
)


def sha1(data):
    return hashlib.sha1(data).hexdigest()


def archive(spark, rows, output_dir, **options):
    records = warc.page_records(create_df(spark, PAGES_SCHEMA, rows))
    return warc.write_archives(
        warc.chunk_records(records, 300), str(output_dir), **options
    )


def read_file(spark, path, content):
    path.write_bytes(content)
    return warc.read_archives(create_df(spark, "path string", [(path.as_uri(),)]), 4)


def test_edge_case_pages_round_trip_and_large_duplicates_become_revisits(
    spark, tmp_path, as_if_huge
):
    large_html = "é" * 500
    small_html = "x" * 999
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    pages = [
        (1, "http://a.example/", large_html, 7),
        (7, None, large_html, None),
        (7, None, large_html, None),
        (3, "http://a.example/\r\nWARC-Type: request", large_html, 7),
        (3, "", large_html + "!", None),
        (None, "http://b.example/ü", large_html, 7),
        (4, "u", small_html, None),
        (5, "u", small_html, None),
        (8, "u", None, None),
        (9, "u", "", None),
        (10, "u", warc_like_html, None),
    ]
    manifest = archive(spark, [page[:3] for page in pages], tmp_path / "out")
    expected = [
        (
            page_id,
            len(data),
            sha1(data),
            "revisit" if original_id else "response",
            original_id,
        )
        for page_id, _, html, original_id in pages
        for data in [(html or "").encode()]
    ]
    assert_rows(warc.page_index(warc.read_archives(manifest)), expected)
    stored_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("out/*.gz")
    )
    assert stored_bytes.count(large_html.encode()) == 3


def test_large_payload_streams_in_chunks_with_running_digests(spark, tmp_path):
    html = generate_text(0, 50_000)
    manifest = archive(spark, [(1, "u", html)], tmp_path / "first")
    copy_manifest = warc.write_archives(
        warc.read_archives(manifest, 999), str(tmp_path / "a copy")
    )
    chunks = warc.read_archives(copy_manifest, 100_000).collect()
    assert b"".join(chunk.data for chunk in chunks) == html.encode()
    assert [(c.chunk_no, c.is_last) for c in chunks] == [(n, n == 3) for n in range(4)]
    for chunk in chunks:
        assert chunk.payload_digest == sha1(
            html.encode()[: (chunk.chunk_no + 1) * 100_000]
        )


def test_archives_roll_over_and_orphan_files_are_ignored(spark, tmp_path):
    rows = [(n, "u", generate_text(n, 200)) for n in range(12)]
    archive(spark, rows, tmp_path / "out", archive_bytes=1)
    shutil.copy(next(tmp_path.glob("out/*.gz")), tmp_path / "out/leftover.warc.gz")
    manifest = warc.read_manifest(spark, str(tmp_path / "out"))
    assert [row.records for row in manifest.collect()] == [1] * 12
    assert warc.read_archives(manifest).filter("is_last").count() == 12


def test_reads_third_party_archive_and_rejects_truncated_archive(spark, tmp_path):
    chunks = read_file(spark, tmp_path / "whole.warc", THIRD_PARTY_WARC)
    assert_rows(
        chunks.selectExpr("record_id", "chunk_no", "headers['Note']", "data"),
        [
            ("<urn:a>", 0, "one two, three", b"ab\r\n"),
            ("<urn:a>", 1, "one two, three", b"\r\nc"),
        ],
    )
    with pytest.raises(PythonException, match="cut off"):
        read_file(spark, tmp_path / "cut.warc", THIRD_PARTY_WARC[:-6]).collect()


def test_writing_record_with_missing_chunk_raises(spark, tmp_path):
    records = warc.page_records(create_df(spark, PAGES_SCHEMA, [(1, "u", "abcdef")]))
    chunks = warc.chunk_records(records, 2).filter("chunk_no != 1")
    with pytest.raises(Exception, match="out of order"):
        warc.write_archives(chunks, str(tmp_path / "out"))
