"""Extract JSON trade message fields into columns, for batch and streaming.

JSON parsing dominates the cost of every job that reads messages. Nearly all trades arrive in one
canonical format, so a fast path extracts their fields as substrings and only the remaining
messages fall back to the JSON parser. Both paths produce the same values.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.functions.json_text import with_column_evaluated_once, parse_json_object

TRADE_EVENT = "trade"

_TRADE_PREFIX = f'{{"e":"{TRADE_EVENT}","E":'
_TIMESTAMP_DIGITS = 13
_TIMESTAMP_PATTERN = rf"[1-9]\d{{{_TIMESTAMP_DIGITS - 1}}}"
_INTEGER_PATTERN = r"[1-9]\d*"
_DECIMAL_PATTERN = r"\d{1,18}+\.\d+"

# Matches a valid trade with a finite price in the feed's canonical format.
CANONICAL_TRADE_PATTERN = (
    rf'{re.escape(_TRADE_PREFIX)}{_TIMESTAMP_PATTERN},"s":"\w+","t":{_INTEGER_PATTERN},'
    rf'"p":"{_DECIMAL_PATTERN}","q":"{_DECIMAL_PATTERN}","T":{_INTEGER_PATTERN},"m":(?:true|false)\}}'
)

# Message schema: JSON key -> (column name, type).
_FIELDS = {
    "e": ("event_type", "string"),
    "E": ("event_ms", "bigint"),
    "s": ("symbol", "string"),
    "t": ("trade_no", "bigint"),
    "p": ("price", "variant"),
    "q": ("qty", "string"),
}


def with_message_fields(df: DataFrame, message_col: str) -> DataFrame:
    """Add a column per field of the message in ``message_col``, null if missing or unparseable.

    The fields are ``event_type``, ``event_ms``, ``symbol``, ``trade_no``, ``price`` and ``qty``.
    ``price_text`` is the price if it was sent as a string, ``is_object`` is true for a well-formed
    JSON object, and ``is_usual`` is true if the message matches ``CANONICAL_TRADE_PATTERN``.
    """
    text = F.col(message_col)
    fallback_parse = F.when(
        ~text.rlike(rf"\A{CANONICAL_TRADE_PATTERN}\z"), parse_json_object(text, _FIELDS)
    )
    is_canonical = f"_parsed IS NULL AND {message_col} IS NOT NULL"
    fast_exprs = _fast_path_field_exprs(message_col)
    parsed_exprs = _parsed_field_exprs("_parsed")
    fields = [
        f"if({is_canonical}, {fast_exprs[name]}, {parsed_exprs[name]}) AS {name}"
        for name in parsed_exprs
    ]
    return with_column_evaluated_once(df, "_parsed", fallback_parse).selectExpr(
        "* EXCEPT (_parsed)", *fields
    )


def _fast_path_field_exprs(message_col: str) -> dict[str, str]:
    """Build a SQL expression for each field of a message matching ``CANONICAL_TRADE_PATTERN``.

    The timestamp and symbol start at fixed positions. The other fields are closer to the end of
    the string, so they are searched for from the right.
    """

    def substring_between(prefix: str, suffix: str) -> str:
        return f"substring_index(substring_index({message_col}, '{prefix}', -1), '{suffix}', 1)"

    timestamp_pos = len(_TRADE_PREFIX) + 1
    symbol_pos = timestamp_pos + _TIMESTAMP_DIGITS + len(',"s":"')
    trade_no = substring_between('"t":', ",")
    price = substring_between('"p":"', '"')
    qty = substring_between('"q":"', '"')
    return {
        "is_usual": "true",
        "is_object": "true",
        "event_type": f"'{TRADE_EVENT}'",
        "event_ms": f"bigint(substring({message_col}, {timestamp_pos}, {_TIMESTAMP_DIGITS}))",
        "symbol": f"""substring_index(substring({message_col}, {symbol_pos}), '"', 1)""",
        "trade_no": f"try_cast({trade_no} AS BIGINT)",
        "price": f"double({price})",
        "price_text": price,
        "qty": f"double({qty})",
    }


def _parsed_field_exprs(parsed_col: str) -> dict[str, str]:
    """Build a SQL expression for each field of a message parsed by ``parse_json_object``."""
    price = f"{parsed_col}.value.price"
    return {
        "is_usual": "false",
        "is_object": f"{parsed_col}.well_formed AND {parsed_col}.value IS NOT NULL",
        "event_type": f"{parsed_col}.value.event_type",
        "event_ms": f"{parsed_col}.value.event_ms",
        "symbol": f"{parsed_col}.value.symbol",
        "trade_no": f"{parsed_col}.value.trade_no",
        "price": _parse_number_sql(f"string({price})"),
        "price_text": f"if(schema_of_variant({price}) = 'STRING', string({price}), NULL)",
        "qty": _parse_number_sql(f"{parsed_col}.value.qty"),
    }


def _parse_number_sql(expr: str) -> str:
    """Build a SQL expression that casts a price or quantity to double, or null if unparseable.

    Accepts decimal and scientific notation, with optional surrounding whitespace and a ``d`` or
    ``f`` suffix, as well as NaN and infinity. Rejects hexadecimal, which a plain cast would accept.
    """
    return f"if({expr} RLIKE '[xX]', NULL, try_cast({expr} AS DOUBLE))"
