"""User-defined scalar functions (UDFs) and table functions (UDTFs) callable from SQL."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SqlUdf:
    """A UDF defined by a SQL expression. Spark inlines it, so there is no call overhead.

    ``parameters`` is a SQL parameter list such as ``"price DOUBLE, qty DOUBLE"``. Return a struct
    for multiple outputs.
    """

    name: str
    parameters: str
    returns: str
    body: str

    def register(self, spark: SparkSession) -> None:
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {self.name}({self.parameters}) "
            f"RETURNS {self.returns} RETURN {self.body}"
        )


@dataclass(frozen=True)
class PandasUdf:
    """A vectorized Python UDF for logic that SQL cannot express.

    Type hints determine the UDF type, as with ``pandas_udf``: Series to Series, Series to
    DataFrame for multiple outputs, or iterators of these when initialization is expensive. Set
    ``deterministic=False`` to prevent the optimizer from duplicating or reordering calls.
    """

    name: str
    function: Callable[..., Any]
    returns: str
    deterministic: bool = True

    def register(self, spark: SparkSession) -> None:
        udf = F.pandas_udf(self.function, self.returns)
        if not self.deterministic:
            udf = udf.asNondeterministic()
        spark.udf.register(self.name, udf)


@dataclass(frozen=True)
class PythonUdf:
    """A row-at-a-time Python UDF. This is the slowest type; prefer ``SqlUdf`` or ``PandasUdf``."""

    name: str
    function: Callable[..., Any]
    returns: str

    def register(self, spark: SparkSession) -> None:
        spark.udf.register(self.name, F.udf(self.function, self.returns, useArrow=True))


@dataclass(frozen=True)
class SqlUdtf:
    """A UDTF defined by a SQL query, called as ``FROM t, LATERAL name(t.a, t.b)``."""

    name: str
    parameters: str
    columns: str
    query: str

    def register(self, spark: SparkSession) -> None:
        SqlUdf(
            self.name, self.parameters, f"TABLE({self.columns})", self.query
        ).register(spark)


@dataclass(frozen=True)
class PythonUdtf:
    """A Python UDTF, called like ``SqlUdtf`` or with a ``TABLE(...)`` argument.

    ``handler`` is a class whose ``eval`` yields rows with the schema ``columns`` for each input
    row. Its optional ``terminate`` method yields additional rows at the end of a partition.
    """

    name: str
    handler: type
    columns: str

    def register(self, spark: SparkSession) -> None:
        spark.udtf.register(self.name, F.udtf(self.handler, returnType=self.columns))


NOTIONAL = SqlUdf("notional", "price DOUBLE, qty DOUBLE", "DOUBLE", "price * qty")

CODE_POINTS = SqlUdf("code_points", "content STRING", "INT", "char_length(content)")

# Parse a valid date in exactly yyyy-MM-dd format, or return null. A plain cast is too lenient.
STRICT_DATE = SqlUdf(
    "strict_date",
    "written STRING",
    "DATE",
    r"if(written RLIKE r'\A(?!0000)\d{4}-\d{2}-\d{2}\z', try_cast(written AS DATE), NULL)",
)

# One row per day in the inclusive range, numbered from 1. A reversed or null range yields no rows.
CALENDAR_DAYS = SqlUdtf(
    "calendar_days",
    "first_day DATE, final_day DATE",
    "calendar_day DATE, day_no INT",
    """
    SELECT date_add(first_day, elapsed), elapsed + 1
    FROM explode(if(first_day <= final_day, sequence(0, datediff(final_day, first_day)), NULL))
      AS days(elapsed)
    """,
)
