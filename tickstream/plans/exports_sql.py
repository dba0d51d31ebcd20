"""DuckDB SQL equivalents of the queries in ``exports``, computed from the source tables."""

from tickstream.plans.inputs_sql import TRADES, cell_integer

PARTITIONED_TRADE_ARCHIVE = f"""
SELECT event_time::DATE AS trade_date, hour(event_time)::INT AS trade_hour, symbol,
       count(*) AS trade_count, min(price) AS min_price, max(price) AS max_price,
       min(event_time) AS first_trade, max(event_time) AS last_trade
FROM {TRADES}
GROUP BY ALL
"""

BUCKETED_VIEW_TABLE = """
SELECT member_id, status, count(*) AS view_count, count(DISTINCT url) AS page_count,
       max(viewed_at) AS last_viewed_at
FROM page_views
GROUP BY ALL
"""

JSON_ROUND_TRIP = """
SELECT put_id, cell_no::INT AS cell_no, batch_id, row_key,
       cells[cell_no].cell_name AS cell_name, cells[cell_no].cell_text AS cell_text
FROM (
    SELECT *, unnest(generate_series(least(len(cells), 1), len(cells))) AS cell_no FROM metric_puts
)
"""

CSV_ROUND_TRIP = """
SELECT member_id, handle, full_name, age, trial_from, trial_to FROM member_profiles
"""

TEXT_ROUND_TRIP = """
SELECT line, count(*) AS copies
FROM (SELECT unnest(string_split(line, chr(10))) AS line FROM access_lines)
GROUP BY line
"""

ORC_LOOKUP_EXPORT = """
SELECT symbol, count(*) AS row_count, count(*) FILTER (anomaly = 'true') AS flagged_count,
       min(row_key) AS first_key, max(row_key) AS last_key
FROM metric_store
GROUP BY symbol
"""

DATABASE_ROUND_TRIP = f"""
SELECT row_key, symbol, {cell_integer("window_end_ms")} AS window_end_ms,
       {cell_integer("trade_count")} AS trade_count
FROM metric_store
WHERE anomaly = 'true'
"""
