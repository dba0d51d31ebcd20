"""Replay recorded data through a streaming job to reproduce its live behavior."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickstream.session import scoped_settings
from tickstream.sources.filesystem import Folder
from tickstream.sources.workspace import SPLITTABLE, create_work_dir
from tickstream.streaming.runner import BatchWriter, RunningJob

# No-data micro-batches would advance the watermark between slices nondeterministically.
_DISABLE_NO_DATA_BATCHES_CONF = {
    "spark.sql.streaming.noDataMicroBatches.enabled": "false"
}


class ReplayStream:
    """A stream of recorded rows that the caller releases one slice at a time.

    ``slice_number`` assigns each row an integer; slices arrive in ascending order. All slices are
    written up front in parallel and each is released with one rename, so it can be any size.
    """

    def __init__(self, df: DataFrame, slice_number: Column) -> None:
        spark = df.sparkSession
        self._folder = create_work_dir(spark, "replay")
        staging_dir = Folder(spark, self._folder.child("waiting"))
        source_dir = Folder(spark, self._folder.child("arrived")).create()
        sliced_df = df.withColumn("slice", slice_number)
        sliced_df.write.options(**SPLITTABLE).partitionBy("slice").parquet(
            staging_dir.path
        )
        slice_names = [
            name for name in staging_dir.names() if name.startswith("slice=")
        ]
        self._waiting = sorted(slice_names, key=_parse_slice_number)
        reader = spark.readStream.schema(df.schema).option("recursiveFileLookup", True)
        self.stream: DataFrame = reader.parquet(source_dir.path)

    @classmethod
    def in_equal_parts(
        cls, df: DataFrame, order_col: Column, num_slices: int
    ) -> ReplayStream:
        """Split ``df`` into roughly equal slices by quantiles of the numeric ``order_col``."""
        quantiles = [i / num_slices for i in range(1, num_slices)]
        bounds = df.agg(F.percentile_approx(order_col, quantiles, 100)).first()[0] or []
        return cls(
            df, sum(((order_col > bound).cast("int") for bound in bounds), F.lit(0))
        )

    def release(self) -> bool:
        """Release the next slice to the stream. Return False if none remain."""
        if not self._waiting:
            return False
        name = self._waiting.pop(0)
        self._folder.move(f"waiting/{name}", self._folder.child(f"arrived/{name}"))
        return True

    def play(self, start_job: Callable[[DataFrame], RunningJob]) -> DataFrame:
        """Start a new long-running job, feed it each slice as one micro-batch, and stop it.

        Returns the job's output.
        """
        return self.play_stages(lambda stream: [start_job(stream)])

    def play_stages(
        self,
        start_jobs: Callable[[DataFrame], Sequence[RunningJob]],
        on_slice_complete: Callable[[int], None] | None = None,
    ) -> DataFrame:
        """Replay the slices through chained jobs, as in ``play``, and return the last job's output.

        ``on_slice_complete`` is called with each slice number once all jobs have processed it.
        """
        with scoped_settings(self.stream.sparkSession, _DISABLE_NO_DATA_BATCHES_CONF):
            jobs = start_jobs(self.stream)
        try:
            for batch_id, name in enumerate(list(self._waiting)):
                self.release()
                for job in jobs:
                    _await_batch(job.query, batch_id)
                if on_slice_complete is not None:
                    on_slice_complete(_parse_slice_number(name))
        finally:
            for job in jobs:
                job.query.stop()
        return jobs[-1].result()


def redelivering(write: BatchWriter) -> BatchWriter:
    """Wrap ``write`` to deliver every batch twice, simulating a crash right after the write."""

    def write_twice(batch_df: DataFrame, label: str) -> None:
        write(batch_df, label)
        write(batch_df, label)

    return write_twice


def _parse_slice_number(name: str) -> int:
    return int(name.removeprefix("slice="))


def _await_batch(query: StreamingQuery, batch_id: int) -> None:
    # processAllAvailable() can return based on a file listing taken just before the slice arrived.
    while not _is_batch_complete(query, batch_id):
        query.processAllAvailable()
        if not query.isActive:
            raise RuntimeError("the query stopped before the replay had ended")


def _is_batch_complete(query: StreamingQuery, batch_id: int) -> bool:
    progress = query.lastProgress
    if progress is None:
        return False
    # An idle query reports the ID of the batch that it is waiting for.
    batch_executed = "addBatch" in progress.durationMs
    return progress.batchId > batch_id or (
        progress.batchId == batch_id and batch_executed
    )
