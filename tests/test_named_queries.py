"""Compare named queries with their DuckDB reference SQL."""

import importlib
import importlib.util
import json
from collections import Counter

import pytest

from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    collect_sorted_rows,
    sample_dir,
)
from tickstream.plans.catalog import discover_queries
from tickstream.plans.inputs_sql import ACCEPTED_MESSAGES

QUERIES = discover_queries()


def get_reference_sql(name):
    module_name = f"{QUERIES[name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), name.upper(), None)


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(spark, name):
    data_dir = sample_dir("sf0.001")
    assert_matches_sql(
        QUERIES[name](spark, data_dir), data_dir, get_reference_sql(name)
    )


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []


def test_ingested_records_match_accepted_messages_as_json(spark):
    data_dir = sample_dir("sf0.001")
    ingested_df = QUERIES["frame_ingest_job"](spark, data_dir)
    accepted = connect_duckdb(data_dir).sql(
        f"SELECT frame_id, element_no, message FROM {ACCEPTED_MESSAGES}"
    )

    def parse_payloads(rows):
        return [
            (frame_id, element_no, json.loads(text))
            for frame_id, element_no, text in collect_sorted_rows(rows)
        ]

    actual_df = ingested_df.select("frame_id", "element_no", "record_value")
    assert parse_payloads(actual_df) == parse_payloads(accepted.to_arrow_table())


def test_log_offsets_are_contiguous_and_in_feed_order(spark):
    data_dir = sample_dir("sf0.001")
    log_df = QUERIES["ordered_trade_log_job"](spark, data_dir)
    records_by_id = {row[:2]: row[2:] for row in collect_sorted_rows(log_df)}
    in_feed_order = connect_duckdb(data_dir).sql(
        f"""SELECT frame_id, element_no FROM {ACCEPTED_MESSAGES} JOIN feed_frames USING (frame_id)
            ORDER BY arrived_at, frame_id, element_no"""
    )
    counts, partition_by_key = Counter(), {}
    for record_id in in_feed_order.fetchall():
        key, partition, offset, position = records_by_id.pop(record_id)
        assert (partition, offset) == (
            partition_by_key.setdefault(key, partition),
            counts[partition],
        )
        counts.update([key, partition])
        assert position == counts[key]
    assert not records_by_id
