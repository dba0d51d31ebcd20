"""Vector arithmetic on arrays of doubles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def constant_vector(values: Sequence[float]) -> Column:
    """Build an array literal of doubles. All values must be finite."""
    return F.expr(f"array({', '.join(f'{value!r}D' for value in values)})")


def dot(left: Column, right: Column) -> Column:
    return _total(F.zip_with(left, right, lambda a, b: a * b))


def squared_distance(left: Column, right: Column) -> Column:
    return _total(F.zip_with(left, right, lambda a, b: (a - b) * (a - b)))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
