"""Parse raw log messages into typed trades, for both batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.functions.times import from_epoch_ms
from tickstream.operators.messages import TRADE_EVENT, with_message_fields

VALID = "valid"

TRADE_FIELDS = ("symbol", "event_ms", "price", "qty", "trade_no")

# Messages that match on these fields are duplicates of the same trade.
TRADE_DEDUP_KEYS = ("symbol", "event_ms", "price", "trade_no")

# Conditions a message must satisfy, in evaluation order, keyed by failure reason.
_VALIDATION_RULES = {
    "not_object": "is_object",
    "not_trade": f"event_type = '{TRADE_EVENT}'",
    "no_symbol": "symbol IS NOT NULL",
    "bad_price": "price >= 0",
    "bad_time": "event_ms IS NOT NULL",
}


def parse_valid_trades(log_df: DataFrame) -> DataFrame:
    """Parse ``record_value`` into trades, silently dropping invalid records.

    The message is replaced by ``TRADE_FIELDS`` and ``event_time``; other log columns are
    preserved. NaN and infinite prices are valid. So are times outside the timestamp range: such
    trades have a null ``event_time`` and belong to no window.
    """
    return _parse_and_filter_trades(log_df, *_VALIDATION_RULES.values())


def parse_finite_trades(log_df: DataFrame) -> DataFrame:
    """Parse valid trades, excluding those with a NaN or infinite price."""
    return _parse_and_filter_trades(
        log_df, *_VALIDATION_RULES.values(), "price < double('Infinity')"
    )


def with_verdict(log_df: DataFrame) -> DataFrame:
    """Add a ``verdict`` column with each record's first failed validation rule, or ``valid``."""
    verdict = F.when(F.col("is_usual"), VALID)
    for failure_reason, rule in _VALIDATION_RULES.items():
        verdict = verdict.when(F.expr(f"({rule}) IS NOT TRUE"), failure_reason)
    messages_df = with_message_fields(log_df, "record_value")
    return messages_df.select(
        *log_df.columns, verdict.otherwise(VALID).alias("verdict")
    )


def _parse_and_filter_trades(log_df: DataFrame, *rules: str) -> DataFrame:
    return (
        with_message_fields(log_df, "record_value")
        .filter(f"is_usual OR ({' AND '.join(rules)})")
        .select(
            *[name for name in log_df.columns if name != "record_value"],
            *TRADE_FIELDS,
            from_epoch_ms(F.col("event_ms")).alias("event_time"),
        )
    )
