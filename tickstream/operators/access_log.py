"""Parse and aggregate web server access logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Combined Log Format, capturing IP address, user, request and response size.
_LOG_LINE_PATTERN = (
    r"\A([\d.]+) \S+ (\S+) \[[\w:/]+\s[+\-]\d{4}\] "
    r'"([^\n]+?)" \d{3} ([\d\-]+) "[^"]+" "[^"]+"'
)
_NO_USER = '"-"'


def request_totals(lines: DataFrame) -> DataFrame:
    """Count requests and sum bytes per IP address, user and request.

    Malformed lines and lines without a user are grouped together with all three keys null.
    """
    # Extract all capture groups in one match, delimited by newlines, which no group can contain.
    # A line that does not match yields empty fields.
    captures = F.regexp_replace(
        "line", rf"(?s)(?:{_LOG_LINE_PATTERN}|\A).*", "$1\n$2\n$3\n$4"
    )
    ip, user, request, size = (F.col("fields")[i] for i in range(4))
    has_user = (user != "") & (user != _NO_USER)
    size = F.when(size.rlike(r"\d"), size.try_cast("bigint"))
    return (
        lines.select(F.split(captures, "\n").alias("fields"))
        .groupBy(
            F.when(has_user, ip).alias("ip"),
            F.when(has_user, user).alias("user_name"),
            F.when(has_user, request).alias("request"),
        )
        .agg(
            F.count("*").alias("request_count"),
            F.sum(F.coalesce(size, F.lit(0))).alias("total_bytes"),
        )
    )
