"""Limit a multi-step job's peak disk usage to roughly that of its largest step."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tickstream.session import scoped_settings
from tickstream.sources.workspace import work_scope

# Without this setting, shuffle files stay on disk until garbage collection happens to run.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a ``work_scope`` in which Spark also deletes shuffle files after each step."""
    with scoped_settings(spark, _SHUFFLE_CLEANUP_CONF), work_scope() as retain:
        yield retain
