"""The metric table: one row of string cells per symbol and window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickstream.operators.cells import (
    CELL_TYPES,
    VERSIONED_TEXT,
    upsert_rows,
    stored_rows,
    versioned_rows,
)
from tickstream.store.keyed import KeyedTable


def build_row_schema(cell_type: str = "string") -> StructType:
    """Build a schema with ``row_key`` and one ``cell_type`` column per cell."""
    cells_ddl = ", ".join(f"{name} {cell_type}" for name in CELL_TYPES)
    return StructType.fromDDL(f"row_key string, {cells_ddl}")


class MetricTable(KeyedTable):
    """A last-write-wins table shared by the metrics job, backfills and the dashboard."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, build_row_schema(), ["row_key"])

    def upsert_metrics(self, metrics: DataFrame, label: str) -> bool:
        """Upsert window metrics. Missing or null asset columns keep their stored values."""
        return self.upsert(stored_rows(metrics), label)


class VersionedMetricTable:
    """A metric table that tolerates out-of-order and duplicate puts.

    Each cell is versioned by the batch and put that wrote it, and the highest version wins,
    so applying puts requires neither a table read nor streaming state.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        merge_rules = dict.fromkeys(CELL_TYPES, F.max)
        self.stored = MetricTable(spark, f"{path}/stored")
        self.written = KeyedTable(
            spark,
            f"{path}/written",
            build_row_schema(VERSIONED_TEXT),
            ["row_key"],
            merge_rules,
        )

    def start_from(self, initial_df: DataFrame) -> bool:
        """Seed the table once. The initial cells are unversioned, so any put overrides them."""
        return self.stored.upsert(initial_df, "start")

    def apply(self, puts: DataFrame, label: str) -> bool:
        """Apply a batch of puts, unless ``label`` was already applied."""
        return self.written.upsert(versioned_rows(puts), label)

    def read(self) -> DataFrame:
        """Read the current rows, with the same schema as ``MetricTable``."""
        text_exprs = [f"{name}.text AS {name}" for name in CELL_TYPES]
        updates_df = self.written.read().selectExpr("row_key", *text_exprs)
        return upsert_rows(self.stored.read(), updates_df).drop("outcome")
