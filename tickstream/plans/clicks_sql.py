"""DuckDB reference SQL for the queries in ``clicks``."""

from tickstream.plans.inputs_sql import assign_sliding_windows

_SESSIONS = """
WITH events AS (
    SELECT member_id, epoch_us(viewed_at) AS start_us, event_type = 'CLOSE_SESSION' AS closes,
           start_us + CASE WHEN closes THEN 0 ELSE 5000000 END AS end_us,
           row_number() OVER (PARTITION BY member_id ORDER BY start_us, closes) AS event_no
    FROM page_views
    WHERE member_id IS NOT NULL AND viewed_at IS NOT NULL
      AND event_type IN ('NEW_EVENT', 'CLOSE_SESSION')
),
marked AS (
    SELECT *, start_us >= lag(end_us) OVER (PARTITION BY member_id ORDER BY event_no) AS opens
    FROM events
),
numbered AS (
    SELECT *, 1 + count(*) FILTER (opens) OVER (PARTITION BY member_id ORDER BY event_no)
                  AS session_no
    FROM marked
),
sessions AS (
    SELECT member_id, session_no, make_timestamp(min(start_us)) AS session_start,
           arg_max(end_us, event_no) AS last_end_us,
           (last_end_us - min(start_us)) // 1000 AS duration_ms,
           count(*) AS event_count, arg_max(closes, event_no) AS closed
    FROM numbered
    GROUP BY member_id, session_no
)
"""

_LOG_LINE_PATTERN = (
    r"^([\d.]+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "
    r'"(.+?)" (\d{3}) ([\d\-]+) "([^"]+)" "([^"]+)"'
)

STREAM_PAGE_COUNTS = """
SELECT date_trunc('second', arrived_at) AS interval_start, url, count(*) AS view_count
FROM page_views
GROUP BY ALL
"""

STREAM_SLIDING_PAGE_COUNTS = f"""
SELECT window_start, window_end, url, count(*) AS view_count
FROM {assign_sliding_windows("page_views", 10, 2)}
GROUP BY ALL
"""

STREAM_ZIP_ERROR_RATES = f"""
SELECT window_start, window_end, zip_code, count(*) AS view_count,
       count(*) FILTER (status IS DISTINCT FROM 200) AS error_count,
       error_count / view_count AS error_ratio, error_count * 20 > view_count AS flagged
FROM {assign_sliding_windows("page_views", 30, 2)}
GROUP BY window_start, window_end, zip_code
"""

STREAM_REMAINDER_COUNTS = """
SELECT date_trunc('second', arrived_at) AS interval_start,
       ((member_id % 10 + 10) % 10)::INT AS remainder, count(*) AS view_count
FROM page_views
WHERE member_id IS NOT NULL
GROUP BY ALL
"""

ACTIVE_USERS = f"""
SELECT window_start, window_end, count(DISTINCT member_id) AS active_users
FROM {assign_sliding_windows("page_views", 15, 2)}
GROUP BY ALL
"""

STREAM_KNOWN_MEMBERS_SEEN = """
SELECT view_id, member_id, arrived_at AS seen_at, handle, full_name
FROM page_views JOIN member_profiles USING (member_id)
"""

CLOSING_SESSIONS = f"""
{_SESSIONS}
SELECT member_id, session_no, session_start, duration_ms, event_count, closed FROM sessions
"""

STREAM_CLOSING_SESSIONS = f"""
{_SESSIONS}
SELECT member_id, session_start, duration_ms, event_count
FROM sessions
WHERE last_end_us < (SELECT max(start_us) FROM events) - 10000000
"""

ACCESS_LOG_ROLLUP = f"""
SELECT CASE WHEN named THEN regexp_extract(line, '{_LOG_LINE_PATTERN}', 1) END AS ip,
       CASE WHEN named THEN who END AS user_name,
       CASE WHEN named THEN regexp_extract(line, '{_LOG_LINE_PATTERN}', 5) END AS request,
       count(*) AS request_count,
       coalesce(sum(TRY_CAST(regexp_extract(line, '{_LOG_LINE_PATTERN}', 7) AS BIGINT)), 0)::BIGINT
           AS total_bytes
FROM (
    SELECT line, regexp_extract(line, '{_LOG_LINE_PATTERN}', 3) AS who, who NOT IN ('', '"-"') AS named
    FROM access_lines
)
GROUP BY ALL
"""
