"""Approximate quantiles from mergeable sketches, avoiding a full sort of each group."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PERCENTILES = (50, 95, 99)


def quantile_columns(value: Column, unit: str, rank_error: float) -> list[Column]:
    """Build the ``p50_<unit>``, ``p95_<unit>`` and ``p99_<unit>`` aggregates from one sketch.

    Each estimate is a value from the group, with a relative rank error of at most about
    ``rank_error``.
    """
    estimates = F.percentile_approx(
        value, [percentile / 100 for percentile in PERCENTILES], round(1 / rank_error)
    )
    return [
        estimates[index].alias(f"p{percentile}_{unit}")
        for index, percentile in enumerate(PERCENTILES)
    ]
