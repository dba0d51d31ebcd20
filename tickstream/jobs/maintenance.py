"""Batch jobs on the metric table: backfill, re-enrichment, compaction of puts, and export.

Each job writes its result to ``path`` as one atomic commit and returns the committed data. The
input may be the current contents of that same path. Backfill and re-enrichment raise
``ConcurrentWriteError`` if the path contains a commit that their input does not read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.operators.assets import ASSET_CELLS, with_assets
from tickstream.operators.cells import (
    CELL_TYPES,
    as_puts,
    upsert_rows,
    latest_cells,
    stored_rows,
)
from tickstream.operators.joins import lookup_join
from tickstream.operators.metrics import window_metrics
from tickstream.operators.trades import parse_valid_trades
from tickstream.settings import DEFAULT_RULE, WindowRule
from tickstream.store.commits import CommitLog


def backfill(
    stored_df: DataFrame,
    trade_log: DataFrame,
    assets: DataFrame | None,
    path: str,
    rule: WindowRule = DEFAULT_RULE,
) -> DataFrame:
    """Recompute every window of ``trade_log`` and upsert it into the stored rows, cell by cell.

    Counts are overwritten, never incremented, and null asset cells keep their stored values, so
    the job is idempotent. ``outcome`` is inserted, updated or kept.
    """
    metrics = window_metrics(parse_valid_trades(trade_log), rule)
    updates = stored_rows(metrics if assets is None else with_assets(metrics, assets))
    return _publish(upsert_rows(stored_df, updates), path, "backfill", stored_df)


def reenrich(stored_df: DataFrame, assets: DataFrame, path: str) -> DataFrame:
    """Refresh each row's asset name and tier from ``assets``, falling back to the stored values.

    ``changed`` flags rows where either differs from the stored value. Other cells are untouched.
    """
    asset_lookup = assets.select("symbol", F.struct(*ASSET_CELLS).alias("listed"))
    refreshed_cols = {name: F.coalesce(f"listed.{name}", name) for name in ASSET_CELLS}
    is_unchanged = F.array(*refreshed_cols.values()).eqNullSafe(F.array(*ASSET_CELLS))
    updated = lookup_join(stored_df, asset_lookup, ["symbol"], "left").withColumns(
        {**refreshed_cols, "changed": ~is_unchanged}
    )
    return _publish(
        updated.select("row_key", *CELL_TYPES, "changed"), path, "reenrich", stored_df
    )


def compact_puts(puts: DataFrame, path: str) -> DataFrame:
    """Compact a write log to the latest version of each cell."""
    return _publish(latest_cells(puts), path, "compact")


def export_cells(stored_df: DataFrame, path: str) -> DataFrame:
    """Export stored rows as row keys with sparse text cells, to load into a wide-column store."""
    return _publish(as_puts(stored_df), path, "export")


def _publish(
    df: DataFrame, path: str, job: str, base_df: DataFrame | None = None
) -> DataFrame:
    table = CommitLog(df.sparkSession, path, df.schema)
    table.replace(df, f"{job}-{uuid.uuid4().hex}", base_df)
    return table.read()
