"""Apply a stream of puts (partial row updates) to the metric table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickstream.store.metric_table import VersionedMetricTable
from tickstream.streaming.runner import RunningJob, SinkConfig, start_foreach_batch


def stream_puts(
    puts: DataFrame, initial_df: DataFrame, target: SinkConfig
) -> RunningJob:
    """Apply ``puts`` to a copy of ``initial_df`` at ``target``, which is readable after each batch.

    The copy is made on the first run only.
    """
    table = VersionedMetricTable(puts.sparkSession, target.output)
    table.start_from(initial_df)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        if not batch_df.isEmpty():
            table.apply(batch_df, label)

    return RunningJob(
        start_foreach_batch(puts, "append", write_batch, "puts", target), table.read
    )
