"""Wide-column storage format for metrics: row keys, sparse string cells and writes ("puts")."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FAMILY = "m"

# Metric cells in storage order, mapped to the SQL types their string values encode.
CELL_TYPES = {
    "symbol": "string",
    "window_end_ms": "bigint",
    "avg_price": "double",
    "trade_count": "bigint",
    "min_price": "double",
    "max_price": "double",
    "price_range_pct": "double",
    "anomaly": "boolean",
    "asset_name": "string",
    "risk_tier": "string",
}

# A versioned cell value. Structs compare by batch_id, then put_id, so the maximum is the latest.
VERSIONED_TEXT = "struct<batch_id: bigint, put_id: bigint, text: string>"


def row_key(symbol: Column, window_end_ms: Column) -> Column:
    """Build a window's row key: ``symbol#window_end_ms``."""
    return F.concat(symbol, F.lit("#"), window_end_ms.cast("string"))


def stored_rows(metrics: DataFrame) -> DataFrame:
    """Serialize metrics to ``row_key`` and all cells as strings. Decimals keep their exact value.

    The timestamp comes from ``window_end``, or from ``event_time`` if that column is absent.
    """
    time_col = "window_end" if "window_end" in metrics.columns else "event_time"
    timestamped_df = metrics.withColumn("window_end_ms", F.unix_millis(time_col))
    keyed_df = timestamped_df.withColumn(
        "row_key", row_key(F.col("symbol"), F.col("window_end_ms"))
    )
    existing_cols = set(keyed_df.columns)
    cells = [
        f"string({name if name in existing_cols else 'NULL'}) AS {name}"
        for name in CELL_TYPES
    ]
    return keyed_df.selectExpr("row_key", *cells)


def typed_rows(stored_df: DataFrame) -> DataFrame:
    """Cast the string cells produced by ``stored_rows`` back to their declared types."""
    cells = [
        f"try_cast({name} AS {data_type}) AS {name}"
        for name, data_type in CELL_TYPES.items()
    ]
    return stored_df.selectExpr("row_key", *cells)


def upsert_rows(stored_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert ``updates_df`` into ``stored_df`` by ``row_key``. Null cells keep the stored value.

    ``outcome`` indicates whether a row was inserted, updated or kept.
    """
    old_df, new_df = (
        df.select("row_key", F.struct(*CELL_TYPES).alias(side))
        for df, side in ((stored_df, "old"), (updates_df, "new"))
    )
    return new_df.join(old_df, "row_key", "full").selectExpr(
        "row_key",
        *[f"coalesce(new.{name}, old.{name}) AS {name}" for name in CELL_TYPES],
        "if(old IS NULL, 'inserted', if(new IS NULL, 'kept', 'updated')) AS outcome",
    )


def as_puts(stored_df: DataFrame, family: str = FAMILY) -> DataFrame:
    """Convert stored rows to puts: ``row_key`` and non-null ``cells`` named ``family:column``."""
    cells = [
        F.struct(
            F.lit(f"{family}:{name}").alias("cell_name"), F.col(name).alias("cell_text")
        )
        for name in CELL_TYPES
    ]
    non_null_cells = F.filter(
        F.array(*cells), lambda cell: cell["cell_text"].isNotNull()
    )
    return stored_df.select("row_key", non_null_cells.alias("cells"))


def latest_cells(puts: DataFrame) -> DataFrame:
    """Return the latest value, its batch id and the version count per row key and cell name."""
    entries = puts.select("*", F.posexplode("cells").alias("place", "entry")).select(
        "*", "entry.*"
    )
    latest = F.max(F.struct("batch_id", "put_id", "place", "cell_text")).alias("newest")
    return (
        entries.dropna(subset=["cell_name", "cell_text"])
        .groupBy("row_key", "cell_name")
        .agg(latest, F.count("*").alias("versions"))
        .select(
            "row_key",
            "cell_name",
            F.substr("cell_name", F.instr("cell_name", ":") + 1).alias("column_name"),
            "newest.cell_text",
            "newest.batch_id",
            "versions",
        )
    )


def versioned_rows(puts: DataFrame, family: str = FAMILY) -> DataFrame:
    """Return one row per row key with the latest ``VERSIONED_TEXT`` for each metric cell.

    Cells in other families or columns are ignored, and keys with no metric cells are dropped.
    Puts are never exploded; if a put repeats a cell name, the last non-null entry is used.
    """
    cell_to_column = {f"{family}:{name}": name for name in CELL_TYPES}
    reversed_cells = F.reverse(
        F.filter("cells", lambda cell: cell["cell_text"].isNotNull())
    )
    names, texts = F.col("names"), F.col("texts")

    def get_latest_version(cell_name: str) -> Column:
        text = F.get(texts, F.array_position(names, cell_name).cast("int") - 1)
        return F.max(
            F.when(text.isNotNull(), F.struct("batch_id", "put_id", text.alias("text")))
        )

    return (
        puts.withColumn("cells", reversed_cells)
        .withColumns(
            {"names": F.col("cells.cell_name"), "texts": F.col("cells.cell_text")}
        )
        .groupBy("row_key")
        .agg(
            *[
                get_latest_version(cell_name).alias(name)
                for cell_name, name in cell_to_column.items()
            ]
        )
        .dropna(how="all", subset=list(CELL_TYPES))
    )
