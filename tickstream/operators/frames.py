"""Parse raw feed frames into trade records, for batch and streaming.

A frame is an array of messages, an envelope whose ``data`` is the message, or a bare message.
Unpacking is not recursive. Messages are copied as JSON text, so ingestion never coerces an
invalid value (e.g. a fractional timestamp) into a valid one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.functions.json_text import (
    has_string_at,
    is_json_string,
    parse_json_text,
)
from tickstream.operators.messages import (
    TRADE_EVENT,
    CANONICAL_TRADE_PATTERN,
    with_message_fields,
)

# Matches the feed's most common frame format and captures its message without JSON parsing.
_CANONICAL_ENVELOPE_PATTERN = (
    rf'\A\{{"stream":"[\w@]*+","data":({CANONICAL_TRADE_PATTERN})\}}\z'
)


def extract_trade_records(frames: DataFrame) -> DataFrame:
    """Return one record per trade message with a symbol, without validating price or time.

    ``frame_text`` is replaced by ``element_no`` (the index in an array frame, otherwise 0),
    ``record_key`` (the symbol), ``record_value`` (the message), ``event_ms`` and ``price_text``.
    """
    return filter_accepted_records(explode_frames(frames))


def explode_frames(frames: DataFrame) -> DataFrame:
    """Return one row per candidate message, with its frame's ``shape`` and an ``accepted`` flag.

    A frame without candidates produces one row with a null ``element_no``.
    """
    return _extract_candidates(frames).select(
        *[name for name in frames.columns if name != "frame_text"],
        "element_no",
        F.col("symbol").alias("record_key"),
        F.col("candidate").alias("record_value"),
        "event_ms",
        "price_text",
        "shape",
        F.coalesce(_is_accepted(), F.lit(False)).alias("accepted"),
    )


def filter_accepted_records(exploded: DataFrame) -> DataFrame:
    return exploded.filter("accepted").drop("shape", "accepted")


def count_by_shape(frames: DataFrame) -> DataFrame:
    """Count frames, candidate messages and accepted trades per frame shape."""
    return (
        explode_frames(frames)
        .groupBy("shape")
        .agg(
            _frame_count().alias("frames"),
            F.count("element_no").alias("candidates"),
            F.count_if("accepted").alias("accepted"),
        )
    )


def count_outcomes(exploded: DataFrame) -> DataFrame:
    """Return one row with the earliest arrival time and frame and candidate counts by outcome."""
    unreadable_count = F.count_if(F.col("shape") == "unreadable")
    accepted_frame_count = F.count_distinct(
        F.when(F.col("accepted"), F.col("frame_id"))
    )
    return exploded.agg(
        F.min("arrived_at").alias("first_arrival"),
        _frame_count().alias("frames"),
        unreadable_count.alias("unreadable_frames"),
        (_frame_count() - unreadable_count - accepted_frame_count).alias(
            "rejected_frames"
        ),
        F.count_if("accepted").alias("published_records"),
        (F.count("element_no") - F.count_if("accepted")).alias("rejected_candidates"),
    )


def _frame_count() -> Column:
    return F.count_if(F.coalesce("element_no", F.lit(0)) == 0)


def _extract_candidates(frames: DataFrame) -> DataFrame:
    text = F.col("frame_text")
    canonical = F.col("_usual")
    data = F.col("_root.value.data")
    has_array_prefix = text.rlike(r"\A\s*\[")
    parsed = frames.withColumn(
        "_usual", F.regexp_extract(text, _CANONICAL_ENVELOPE_PATTERN, 1)
    ).withColumns(
        {
            "_array": F.when(
                (canonical == "") & has_array_prefix,
                parse_json_text(text, "array<string>"),
            ),
            "_root": F.when(
                (canonical == "") & ~has_array_prefix,
                parse_json_text(text, "struct<data: string>"),
            ),
        }
    )
    data_is_object = data.startswith("{") & ~(
        _may_contain_quoted_json(text) & has_string_at(text, "$.data")
    )
    shape = (
        F.when(canonical != "", "envelope")
        .when(F.col("_array.well_formed"), "array")
        .when(F.col("_root.well_formed").isNull(), "unreadable")
        .when(F.col("_root.value").isNull(), "scalar")
        .when(data_is_object, "envelope")
        .otherwise("bare")
    )
    candidates = (
        F.when(canonical != "", F.array(canonical))
        .when(
            F.col("shape") == "array",
            _nullify_string_elements(text, F.col("_array.value")),
        )
        .when(F.col("shape") == "envelope", F.array(data))
        .when(F.col("shape") == "bare", F.array(text))
    )
    exploded = parsed.withColumn("shape", shape).select(
        *frames.columns,
        "shape",
        F.posexplode_outer(candidates).alias("element_no", "candidate"),
    )
    return with_message_fields(exploded, "candidate")


def _may_contain_quoted_json(text: Column) -> Column:
    """Cheaply check whether a frame may contain a string that could be mistaken for an object.

    When read as text, the string ``"{}"`` and the object ``{}`` are indistinguishable. Only
    frames that match this check are parsed a second time to tell them apart.
    """
    return text.contains('"{') | text.contains('"\\u007')


def _nullify_string_elements(text: Column, elements: Column) -> Column:
    """Return an array frame's elements, nulling strings that could be mistaken for objects."""
    sanitized = F.zip_with(
        elements,
        F.from_json(text, "array<variant>"),
        lambda element, variant: F.when(~is_json_string(variant), element),
    )
    return F.coalesce(F.when(_may_contain_quoted_json(text), sanitized), elements)


def _is_accepted() -> Column:
    symbol = F.col("symbol")
    may_be_nested = symbol.startswith("{") | symbol.startswith("[")
    is_string = ~may_be_nested | has_string_at(F.col("candidate"), "$.s")
    return F.col("is_usual") | (
        (F.col("event_type") == TRADE_EVENT) & (symbol != "") & is_string
    )
