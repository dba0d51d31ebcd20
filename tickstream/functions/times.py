"""Epoch-based time arithmetic that is independent of the session time zone."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Timestamps are 64-bit microsecond counts. This limit leaves headroom for windows and time zones.
_MAX_ABS_EPOCH_MS = 9 * 10**15

_UNIT_MS = {
    "millisecond": 1,
    "second": SECOND_MS,
    "minute": MINUTE_MS,
    "hour": HOUR_MS,
    "day": DAY_MS,
    "week": 7 * DAY_MS,
}
_DURATION_PART_PATTERN = rf"(\d+(?:\.\d+)?)\s+({'|'.join(_UNIT_MS)})s?\s*"


def duration_ms(text: str) -> int:
    """Parse a duration such as ``"1 minute 30 seconds"`` into milliseconds."""
    normalized = text.strip().lower()
    if not re.fullmatch(f"(?:{_DURATION_PART_PATTERN})+", normalized):
        raise ValueError(f"{text!r} is not a duration such as '30 seconds'")
    parts = re.findall(_DURATION_PART_PATTERN, normalized)
    return round(sum(float(amount) * _UNIT_MS[unit] for amount, unit in parts))


def floor_to(number: Column, step: int) -> Column:
    """Round ``number`` down to a multiple of ``step`` using exact integer arithmetic."""
    return number - F.pmod(number, F.lit(step))


def from_epoch_ms(epoch_ms: Column) -> Column:
    """Convert untrusted epoch milliseconds to a timestamp, returning null if out of range."""
    return F.when(
        epoch_ms.between(-_MAX_ABS_EPOCH_MS, _MAX_ABS_EPOCH_MS),
        F.timestamp_millis(epoch_ms),
    )


def period_start(timestamp: Column | str, period_ms: int) -> Column:
    """Truncate a timestamp to an epoch-aligned period, such as a UTC second, minute or hour."""
    return F.timestamp_millis(floor_to(F.unix_millis(timestamp), period_ms))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_millis(timestamp) / DAY_MS).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return (F.pmod(F.unix_millis(timestamp), F.lit(DAY_MS)) / HOUR_MS).cast("int")


def window_bounds() -> list[Column]:
    """Flatten the ``F.window`` struct into ``window_start`` and ``window_end``."""
    return [
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
    ]
