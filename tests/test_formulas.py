"""Tests for calling UDFs, UDTFs and user-defined aggregates from SQL."""

from collections.abc import Iterator
from datetime import date

import pandas as pd
import pyarrow.compute as pc

from tests.support import assert_rows, create_df
from tickstream.functions import aggregates, formulas


def test_all_udf_types_work_in_projections_and_filters(spark):
    def divmod_by_two(values: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"half": values // 2, "rest": values % 2})

    def multiply(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for left, right in batches:
            yield left * right

    for udf in (
        formulas.SqlUdf("plus", "a LONG, b LONG", "LONG", "a + b"),
        formulas.PandasUdf("split_up", divmod_by_two, "half long, rest long"),
        formulas.PandasUdf("times", multiply, "long", deterministic=False),
        formulas.PythonUdf("is_large", lambda number: number > 2, "boolean"),
    ):
        udf.register(spark)
    result = spark.sql(
        "SELECT plus(id, 1), split_up(id).rest, times(id, id) FROM range(6) "
        "WHERE is_large(id) AND plus(id, id) < 10"
    )
    assert_rows(result, [(4, 1, 9), (5, 0, 16)])


def test_python_udtf_accepts_scalar_or_table_arguments(spark):
    class DigitsUdtf:
        def eval(self, number):
            yield from ((int(digit),) for digit in str(number))

    class SumIdsUdtf:
        seen = 0

        def eval(self, row):
            self.seen += row.id

        def terminate(self):
            yield (self.seen,)

    formulas.PythonUdtf("digits", DigitsUdtf, "digit int").register(spark)
    formulas.PythonUdtf("tally", SumIdsUdtf, "seen long").register(spark)
    assert_rows(
        spark.sql("SELECT digit FROM range(42, 43), LATERAL digits(id)"), [(4,), (2,)]
    )
    assert_rows(
        spark.sql("SELECT sum(seen) FROM tally(TABLE(SELECT id FROM range(5)))"),
        [(10,)],
    )


def test_calendar_days_expands_only_valid_strictly_formatted_dates(spark):
    formulas.STRICT_DATE.register(spark)
    formulas.CALENDAR_DAYS.register(spark)
    start_dates = [
        "2024-02-28",
        "2024-03-02",
        "2023-02-29",
        "2024-2-28",
        "2024-02-28 ",
        None,
    ]
    periods = create_df(
        spark, "written string", [(start_date,) for start_date in start_dates]
    )
    days = spark.sql(
        "SELECT calendar_day, day_no FROM (SELECT strict_date(written) AS begins FROM {periods}), "
        "LATERAL calendar_days(begins, DATE '2024-03-01')",
        periods=periods,
    )
    assert_rows(
        days, [(date(2024, 2, 28), 1), (date(2024, 2, 29), 2), (date(2024, 3, 1), 3)]
    )


def test_two_phase_aggregate_merges_partial_results(spark):
    aggregates.TwoPhaseAggregate(
        "spread",
        lambda batch: batch.group_by("key").aggregate(
            [("value", "min"), ("value", "max")]
        ),
        lambda states: pc.max(states.field("high")).as_py()
        - pc.min(states.field("low")).as_py(),
        state_type="struct<low: bigint, high: bigint>",
        result_type="bigint",
        key_type="bigint",
    ).register(spark)
    partials = "spread_partials(TABLE(SELECT id % 2 AS k, id FROM range(0, 100, 1, 3)))"
    assert_rows(spark.sql(f"SELECT count(*) FROM {partials}"), [(6,)])
    merged = spark.sql(f"SELECT key, spread(state) FROM {partials} GROUP BY key")
    assert_rows(merged, [(0, 98), (1, 98)])
