"""Column helpers for operators that must pass through arbitrarily named columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

ROW_KEY_TYPE = "struct<doc_id: long, text_hash: long>"


def row_key() -> Column:
    """Return a join key that identifies a document's text, even with null or duplicate ids."""
    key = F.struct(F.col("doc_id").cast("long"), F.xxhash64(text_or_empty()))
    return key.cast(ROW_KEY_TYPE)


def nest_row(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest all columns in the struct ``row`` to avoid name collisions, and add ``temp_cols``."""
    aliased_cols = [column.alias(name) for name, column in temp_cols.items()]
    return df.select(F.struct("*").alias("row"), *aliased_cols)


def unnest_row(df: DataFrame, **result_cols: Column) -> DataFrame:
    """Flatten the struct ``row`` and append ``result_cols``, replacing columns of the same name."""
    fields = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *[F.col("row").getField(name).alias(name) for name in fields],
        *[column.alias(name) for name, column in result_cols.items()],
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even inside higher-order functions."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")
