"""Work directories and intermediate tables on shared storage that survives executor loss."""

from __future__ import annotations

import atexit
import functools
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tickstream.session import on_one_machine
from tickstream.sources.filesystem import Folder, OwnedFolder

_SHARED_FOLDER = "spark.checkpoint.dir"

# Each row group is read by one task, so small row groups let reads use more tasks than the write.
SPLITTABLE = {"parquet.block.row.count.limit": "100000"}

_scoped_work_folders: ContextVar[list[OwnedFolder]] = ContextVar("work folders")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared directory configured for intermediate data.

    If none is configured, only a single-machine session falls back to a temporary directory,
    which is deleted when the process exits.
    """
    configured_dir = (
        spark.conf.get(_SHARED_FOLDER, None) or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not on_one_machine(spark):
        raise RuntimeError(
            f"set {_SHARED_FOLDER} to a folder that all executors can reach"
        )
    return _get_process_temp_dir()


def validate_shared_path(spark: SparkSession, path: str) -> None:
    """Reject a relative path that would resolve to a different directory on each cluster node."""
    is_relative = not path.startswith(("/", "file:"))
    if is_relative and not on_one_machine(spark) and Folder(spark, path).is_local:
        raise ValueError(
            f"{path} is local to each machine; name a folder that all can reach"
        )


@functools.cache
def _get_process_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="tickstream-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file:{temp_dir}"


def create_work_dir(spark: SparkSession, purpose: str) -> OwnedFolder:
    """Create an empty directory on shared storage. It persists unless made in a ``work_scope``."""
    folder = OwnedFolder(
        spark, f"{get_shared_folder(spark)}/tickstream/{purpose}-{uuid.uuid4().hex}"
    )
    _scoped_work_folders.get([]).append(folder)
    return folder


@contextmanager
def work_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete work directories created in the block on exit. Consume their data inside the block.

    Yields a variant of ``materialize`` whose result belongs to the parent scope and so survives.
    """
    parent_folders = _scoped_work_folders.get([])

    def materialize_in_parent_scope(df: DataFrame) -> DataFrame:
        materialized_df = materialize(df)
        parent_folders.append(_scoped_work_folders.get().pop())
        return materialized_df

    token = _scoped_work_folders.set([])
    try:
        yield materialize_in_parent_scope
    finally:
        created_folders = _scoped_work_folders.get()
        _scoped_work_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a work directory and return a scan of the files.

    This computes it once for reuse, truncates its lineage in a way that survives executor
    loss, and gives the optimizer accurate size statistics.
    """
    return _write_and_read_parquet(df, create_work_dir(df.sparkSession, "table"))


def materialize_and_measure(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize ``df`` and also return the aggregate ``metric``, observed during the write."""
    return IterationState().save_and_measure(df, metric)


class IterationState:
    """The table that an iterative job rewrites in each step. Only its latest version is kept."""

    def __init__(self) -> None:
        self._folder: OwnedFolder | None = None

    def save(self, df: DataFrame) -> DataFrame:
        """Materialize the next version, invalidating DataFrames that read the previous one."""
        folder = create_work_dir(df.sparkSession, "step")
        saved_df = _write_and_read_parquet(df, folder)
        if self._folder is not None:
            self._folder.remove()
        self._folder = folder
        return saved_df

    def save_and_measure(self, df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
        """Save ``df`` and also return the aggregate ``metric``, observed during the write."""
        observation = Observation()
        saved_df = self.save(df.observe(observation, metric.alias("measure")))
        return saved_df, observation.get["measure"]


def _write_and_read_parquet(df: DataFrame, folder: OwnedFolder) -> DataFrame:
    path = folder.child("rows")
    df.write.options(**SPLITTABLE).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
