"""DuckDB SQL equivalents of the queries in ``feed``."""

from tickstream.plans.inputs_sql import (
    ACCEPTED_MESSAGES,
    VALIDATED_LOG,
    LISTINGS,
    CLASSIFIED_FRAMES,
    TRADES,
)

FRAME_SHAPE_AUDIT = f"""
SELECT shape, frames, candidates, coalesce(accepted, 0) AS accepted
FROM (
    SELECT shape, count(*) AS frames, sum(len(messages))::BIGINT AS candidates
    FROM {CLASSIFIED_FRAMES} GROUP BY shape
)
LEFT JOIN (SELECT shape, count(*) AS accepted FROM {ACCEPTED_MESSAGES} GROUP BY shape) USING (shape)
"""

STREAM_INGEST_TRACE = f"""
SELECT date_trunc('hour', arrived_at) AS hour_start, count(*) AS frames,
       count(*) FILTER (shape = 'unreadable') AS unreadable_frames,
       count(*) FILTER (shape <> 'unreadable' AND accepted IS NULL) AS rejected_frames,
       coalesce(sum(accepted), 0)::BIGINT AS published_records,
       sum(len(messages) - coalesce(accepted, 0))::BIGINT AS rejected_candidates
FROM feed_frames
JOIN {CLASSIFIED_FRAMES} USING (frame_id)
LEFT JOIN (SELECT frame_id, count(*) AS accepted FROM {ACCEPTED_MESSAGES} GROUP BY frame_id)
    USING (frame_id)
GROUP BY ALL
"""

FEED_SUBSCRIPTION_JOB = r"""
SELECT count(*) AS symbol_count,
       string_agg(lower(symbol) || '@trade', '/' ORDER BY first_line) AS streams
FROM (
    SELECT regexp_replace(split_part(line, ',', 1), '^[\x00- ]+|[\x00- ]+$', '', 'g') AS symbol,
           min(line_no) AS first_line
    FROM asset_lines
    WHERE line_no > (SELECT min(line_no) FROM asset_lines)
    GROUP BY ALL
)
WHERE symbol <> ''
"""

ASSET_CSV_LOAD = f"SELECT symbol, asset_name, risk_tier FROM {LISTINGS}"

PARSE_TRADES = (
    f"SELECT log_partition, log_offset, symbol, event_time, price, qty FROM {TRADES}"
)

TRADE_REJECT_AUDIT = f"""
SELECT date_trunc('hour', logged_at) AS hour_start, verdict, count(*) AS messages,
       min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at
FROM {VALIDATED_LOG}
GROUP BY ALL
"""

SYMBOL_COVERAGE = f"""
SELECT symbol, coalesce(listed, 0) AS listings, coalesce(traded, 0) AS trade_count, last_trade,
       CASE WHEN listed IS NULL THEN 'unlisted' WHEN traded IS NULL THEN 'silent'
            WHEN listed > 1 THEN 'ambiguous' ELSE 'covered' END AS coverage
FROM (SELECT symbol, count(*) AS listed FROM {LISTINGS} WHERE symbol <> '' GROUP BY symbol)
FULL JOIN (
    SELECT symbol, count(*) AS traded, max(event_time) AS last_trade FROM {TRADES} GROUP BY symbol
) USING (symbol)
"""

LOG_OFFSET_GAPS = """
SELECT log_partition, lag(log_offset) OVER offsets + 1 AS first_missing,
       log_offset - 1 AS last_missing, log_offset - first_missing AS missing_count,
       lag(logged_at) OVER offsets AS logged_before, logged_at AS logged_after
FROM trade_log
WINDOW offsets AS (PARTITION BY log_partition ORDER BY log_offset)
QUALIFY missing_count > 0
"""

SKEWED_KEY_GROUPS = """
SELECT record_key, count(*) AS message_count, count(DISTINCT record_value) AS distinct_values,
       coalesce(sum(strlen(record_value)), 0)::BIGINT AS total_bytes,
       count(*) / (SELECT count(*) FROM trade_log) AS row_share
FROM trade_log
GROUP BY record_key
"""

RESENT_TRADES = f"""
SELECT symbol, count(*) FILTER (copy_no = 1) AS distinct_trades,
       count(*) FILTER (copy_no = 2) AS resent_trades,
       count(*) FILTER (copy_no > 1) AS surplus_messages
FROM (
    SELECT symbol, row_number() OVER (PARTITION BY symbol, event_ms, price, trade_no) AS copy_no
    FROM {TRADES}
)
GROUP BY symbol
HAVING max(copy_no) > 1
"""
