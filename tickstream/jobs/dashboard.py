"""Compute the panels for one dashboard refresh from a page of the metric table."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.functions.numbers import cell_flag, cell_integer
from tickstream.operators import series, serving
from tickstream.settings import Settings
from tickstream.sources.workspace import materialize


class Dashboard:
    """A snapshot of the ``limit`` stored rows with the highest row keys.

    Every panel is computed from this materialized page, so the panels stay consistent while the
    table is updated. ``now`` is a timezone-aware datetime and defaults to the current time.
    """

    def __init__(
        self,
        stored_df: DataFrame,
        limit: int = Settings.row_limit,
        horizon_seconds: int = Settings.horizon_seconds,
        now: datetime | None = None,
    ) -> None:
        self.now = now or datetime.now(timezone.utc)
        self.horizon_seconds = horizon_seconds
        page = materialize(
            serving.to_display_rows(serving.get_page_by_key(stored_df, limit))
        )
        self.rows = serving.with_default_symbol(page)

    def panels(self) -> dict[str, DataFrame]:
        """Return all panels, keyed by name."""
        return {
            "key_figures": self.key_figures(),
            "price_trend": self.price_trend(),
            "price_change": self.price_change(),
            "symbol_shares": self.symbol_shares(),
            "table": self.table(),
        }

    def publish(self, path: str) -> None:
        """Write each panel to a subdirectory of the new ``path``, for a front end to render."""
        for name, panel in self.panels().items():
            panel.write.parquet(f"{path}/{name}")

    def key_figures(self) -> DataFrame:
        """Return row and symbol counts, age, freshness and horizon; empty if the page is empty."""
        kpis = serving.key_figures(self.rows, self.now).filter(F.col("rows_loaded") > 0)
        return kpis.withColumn("horizon_seconds", F.lit(self.horizon_seconds))

    def price_trend(self) -> DataFrame:
        """Return the price per symbol and event time within the horizon."""
        return series.deduplicate_points(self._recent_points()).drop("row_key")

    def price_change(self) -> DataFrame:
        """Return price changes relative to each symbol's first point within the horizon."""
        changes = series.compute_price_changes(self._recent_points())
        return changes.select("symbol", "event_time", "price_change").dropna()

    def symbol_shares(self) -> DataFrame:
        """Return the five most frequent symbols in the page."""
        return serving.symbol_shares(self.rows)

    def table(self) -> DataFrame:
        """Return the page with display labels, in descending row key order."""
        return serving.apply_display_labels(self.rows.orderBy("place"))

    def annotated_rows(self) -> DataFrame:
        """Return the page denormalized, with the price change and key figures on each row."""
        changes = series.compute_price_changes(self._recent_points()).select(
            "row_key", "price_change"
        )
        kpis = serving.key_figures(self.rows, self.now).select(
            F.struct("rows_loaded", "tracked_symbols", "age_seconds", "freshness")
        )
        return (
            self.rows.join(changes, "row_key", "left")
            .withColumn("figures", kpis.scalar())
            .select(
                *[
                    "row_key",
                    "symbol",
                    "event_time",
                    "avg_price",
                    "price_change",
                    "figures.*",
                ],
                cell_integer("trade_count").alias("trade_count"),
                cell_flag("anomaly").alias("anomaly"),
                "risk_tier",
            )
        )

    def _recent_points(self) -> DataFrame:
        points = serving.filter_symbol_points(self.rows)
        return series.filter_within_horizon(points, self.horizon_seconds, self.now)
