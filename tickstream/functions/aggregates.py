"""User-defined aggregate functions (UDAFs) written in Python and callable from SQL.

Spark passes an entire group to a Python aggregate at once, so a high-volume symbol would
exhaust memory. These aggregates run in two phases instead: tasks compute partial aggregates
within their partitions, and only those are shuffled and merged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tickstream.session import ship_code_with_tasks

# Each task buffers this many rows before reducing, so it emits few partial aggregates per key.
ROWS_PER_PARTIAL = 1_000_000


@dataclass(frozen=True)
class TwoPhaseAggregate:
    """A two-phase aggregation of ``value`` by ``key``. Once registered as ``name``::

        SELECT key, name(state) FROM name_partials(TABLE(SELECT k, v FROM t)) GROUP BY key

    ``reduce`` aggregates an Arrow table of ``key`` and ``value`` to one row per key: ``key``,
    then the fields of the struct ``state_type``. ``combine`` merges an Arrow array of one key's
    states into a ``result_type`` value, and must not depend on how the rows were partitioned.
    """

    name: str
    reduce: Callable[[pa.Table], pa.Table]
    combine: Callable[[pa.StructArray], Any]
    state_type: str
    result_type: str
    key_type: str = "string"

    def register(self, spark: SparkSession) -> None:
        ship_code_with_tasks()
        spark.udtf.register(f"{self.name}_partials", self._partials())
        spark.udf.register(self.name, self._result())

    def _partials(self) -> Any:
        reduce_fn = self.reduce
        arrow_type = to_arrow_type(DataType.fromDDL(self.state_type))
        rows_per_partial = ROWS_PER_PARTIAL

        @F.arrow_udtf(returnType=f"key {self.key_type}, state {self.state_type}")
        class PartialAggregator:
            def __init__(self) -> None:
                self.batches: list[pa.RecordBatch] = []

            def eval(self, rows: pa.RecordBatch) -> Iterator[pa.Table]:
                self.batches.append(rows.rename_columns(["key", "value"]))
                if sum(map(len, self.batches)) >= rows_per_partial:
                    yield from self.terminate()

            def terminate(self) -> Iterator[pa.Table]:
                if self.batches:
                    reduced = reduce_fn(pa.Table.from_batches(self.batches))
                    self.batches = []
                    keys, *fields = (
                        column.combine_chunks() for column in reduced.columns
                    )
                    states = pa.StructArray.from_arrays(
                        fields, names=arrow_type.names
                    ).cast(arrow_type)
                    yield pa.table({"key": keys, "state": states})

        return PartialAggregator

    def _result(self) -> Any:
        combine_fn = self.combine
        arrow_type = to_arrow_type(DataType.fromDDL(self.result_type))

        @F.arrow_udf(self.result_type)
        def combine_states(states: pa.Array) -> pa.Scalar:
            return pa.scalar(combine_fn(states), arrow_type)

        return combine_states


def _summarize(rows: pa.Table) -> pa.Table:
    aggregations = [("value", agg_name) for agg_name in ("count", "sum", "min", "max")]
    return rows.group_by("key", use_threads=False).aggregate(aggregations)


def _combine_summaries(states: pa.StructArray) -> dict[str, Any]:
    count, total = (pc.sum(states.field(name)).as_py() for name in ("count", "total"))
    return {
        "count": count,
        "total": total,
        "mean": total / count if count else None,
        "lowest": pc.min(states.field("lowest")).as_py(),
        "highest": pc.max(states.field("highest")).as_py(),
    }


NUMBER_SUMMARY = TwoPhaseAggregate(
    "number_summary",
    _summarize,
    _combine_summaries,
    "struct<count: bigint, total: double, lowest: double, highest: double>",
    "struct<count: bigint, total: double, mean: double, lowest: double, highest: double>",
)
