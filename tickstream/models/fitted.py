"""Shared result type for model fitting."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

logger = logging.getLogger(__name__)

SEED = 7


@dataclass(frozen=True)
class FitResult:
    """A model's scored rows and a report of its fitted parameters or metrics."""

    rows: DataFrame
    report: dict[str, Any]


def report_fit(model_name: str, scored_df: DataFrame, **report: Any) -> FitResult:
    """Log a model's report and bundle it with the scored rows."""
    logger.info("%s: %s", model_name, report)
    return FitResult(scored_df, report)
