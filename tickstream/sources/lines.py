"""Streaming text sources for the word jobs. Each provides ``arrived_at`` and ``line`` columns."""

from __future__ import annotations

from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession

_ORIGIN_EXPRS = {
    "text": "struct(_metadata.file_path, _metadata.file_block_start)",
    "kafka": "struct(partition, offset)",
    "socket": "0",
}


def stream_lines(
    spark: SparkSession, address: str, with_origin: bool = False
) -> DataFrame:
    """Stream lines from ``address``, which has one of these forms:

    - a directory of text files, where ``arrived_at`` is the file modification time;
    - ``socket://host:port``, for testing only, as it cannot resume from a checkpoint;
    - ``kafka://host:port?subscribe=topic``, or with ``assign`` or ``subscribePattern``.

    The optional ``origin`` column orders input splits by file and position, or by Kafka offset.
    """
    source_format, options = parse_source_address(address)
    timestamp_col = (
        "_metadata.file_modification_time" if source_format == "text" else "timestamp"
    )
    stream_df = spark.readStream.format(source_format).options(**options).load()
    origin_exprs = [f"{_ORIGIN_EXPRS[source_format]} AS origin"] if with_origin else []
    return stream_df.selectExpr(
        f"{timestamp_col} AS arrived_at", "string(value) AS line", *origin_exprs
    )


def parse_source_address(address: str) -> tuple[str, dict[str, str]]:
    """Parse an address into a Spark source format and its reader options."""
    url = urlsplit(address)
    if url.scheme == "kafka":
        return "kafka", {
            "kafka.bootstrap.servers": url.netloc,
            **dict(parse_qsl(url.query)),
        }
    if url.scheme == "socket":
        host, _, port = url.netloc.rpartition(":")
        return "socket", {"host": host, "port": port, "includeTimestamp": "true"}
    return "text", {"path": address}
