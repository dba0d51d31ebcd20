"""Parse numbers and booleans from stored cells. Invalid input yields null instead of an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMERIC_CELL_PATTERN = (
    r"\A\s*[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|Infinity)\s*\z"
)


def cell_number(name: str) -> Column:
    """Parse decimal notation, scientific notation or ``Infinity``. ``NaN`` yields null."""
    return F.when(
        F.col(name).rlike(_NUMERIC_CELL_PATTERN), F.col(name).try_cast("double")
    )


def parse_finite_cell(name: str) -> Column:
    """Parse a cell as a finite double."""
    number = cell_number(name)
    return F.when(is_finite(number), number)


def cell_integer(name: str) -> Column:
    """Parse a cell as a 64-bit integer: an optional sign followed by digits."""
    return F.col(name).try_cast("bigint")


def cell_flag(name: str) -> Column:
    """Parse a cell as a boolean, accepting exactly ``true`` or ``false``."""
    return F.when(F.col(name) == "true", True).when(F.col(name) == "false", False)


def is_finite(number: Column) -> Column:
    """Check that a number is neither NaN nor infinite."""
    return F.abs(number) < float("inf")


def nan_as_null(number: Column) -> Column:
    """Replace NaN with null."""
    return F.nanvl(number, F.lit(None).cast("double"))
