"""Strict JSON parsing that supports field names differing only by case."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_text(text: Column, data_type: str) -> Column:
    """Parse ``text`` into ``struct<value, well_formed>``.

    ``from_json`` alone cannot distinguish malformed text from an empty object, and ignores
    trailing content. The text is therefore wrapped in an outer object, followed by a flag that
    the parser reaches only if the text is well formed. The text must also parse as the only
    element of an array, so it cannot inject fields into the wrapper. ``well_formed`` is true or
    null; ``value`` is null if the JSON does not match ``data_type``.
    """
    is_single_value = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    wrapped_json = F.concat(F.lit('{"value":'), text, F.lit(',"well_formed":true}'))
    guarded_json = F.when(is_single_value, wrapped_json).otherwise("{}")
    return F.from_json(
        guarded_json, f"value {data_type}, well_formed boolean", _STRICT_JSON_OPTIONS
    )


def parse_json_object(text: Column, fields: Mapping[str, tuple[str, str]]) -> Column:
    """Parse a JSON object with ``parse_json_text``.

    ``fields`` maps each JSON key to a column name and type. Fields are renamed by position, so
    ``e`` and ``E`` remain distinct in a case-insensitive session. A field of the wrong type is null.
    """
    source_ddl = ", ".join(
        f"`{key}`: {data_type}" for key, (_, data_type) in fields.items()
    )
    target_ddl = ", ".join(
        f"{column}: {data_type}" for column, data_type in fields.values()
    )
    parsed = parse_json_text(text, f"struct<{source_ddl}>")
    return parsed.cast(f"struct<value: struct<{target_ddl}>, well_formed: boolean>")


def is_json_string(value: Column) -> Column:
    """Check whether a variant holds a string. Never returns null."""
    return F.schema_of_variant(value).eqNullSafe("STRING")


def has_string_at(text: Column, path: str) -> Column:
    """Check for a JSON string at ``path``. This reparses the text, so evaluate it conditionally."""
    return is_json_string(F.try_variant_get(F.try_parse_json(text), path, "variant"))


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column whose expensive expression is evaluated only once per row.

    Predicate pushdown inlines a projected expression into every filter on it, which would parse
    a message once per rule. Wrapping the column in a generator blocks that pushdown.
    """
    pushdown_barrier = F.explode_outer(F.array(name)).alias(name)
    return df.withColumn(name, expr).select(*df.columns, pushdown_barrier)
