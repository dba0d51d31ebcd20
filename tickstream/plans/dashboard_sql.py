"""DuckDB SQL equivalents of the queries in ``dashboard``."""

from datetime import datetime

from tickstream.plans.dashboard import (
    JUST_AFTER_LAST_WINDOW,
    JUST_BEFORE_LAST_WINDOWS,
    WATCH_LIST,
)
from tickstream.plans.inputs_sql import (
    POINTS,
    STORED_METRICS,
    cell_integer,
    cell_number,
)


def _to_epoch_ms(dt: datetime) -> int:
    return round(dt.timestamp() * 1000)


def _freshness_sql(latest_ms: str, now: datetime) -> str:
    age = f"trunc(({_to_epoch_ms(now)} - {latest_ms}) / 1000)::BIGINT"
    return f"""greatest({age}, 0) AS age_seconds,
               CASE WHEN {age} >= 0 THEN greatest(100 - {age}, 0)::INT END AS freshness"""


def _price_changes_sql(points: str) -> str:
    return f"""(
        SELECT *, CASE WHEN NOT isnan(avg_price - base_price) THEN avg_price - base_price END
                      AS price_change
        FROM (
            SELECT *, first_value(avg_price) OVER (PARTITION BY symbol ORDER BY event_time, row_key)
                          AS base_price
            FROM {points}
            QUALIFY row_key = max(row_key) OVER (PARTITION BY symbol, event_time)
        )
    )"""


def _pivot_sql(value_col: str) -> str:
    columns = [
        f"max({value_col}) FILTER (symbol = '{symbol}') AS {symbol.lower()}"
        for symbol in WATCH_LIST
    ]
    return f"SELECT event_time, {', '.join(columns)} FROM {_RECENT_PRICE_CHANGES} GROUP BY event_time"


_NOW_MS = _to_epoch_ms(JUST_AFTER_LAST_WINDOW)
_LATEST_MS = f"coalesce(max(window_end_ms) FILTER (avg_price IS NOT NULL), {_NOW_MS})"
_RECENT_PRICE_CHANGES = _price_changes_sql(
    f"(SELECT * FROM {POINTS} QUALIFY window_end_ms >= max(window_end_ms) OVER () - 120000)"
)

DASHBOARD_REFRESH_JOB = f"""
WITH loaded AS (SELECT * FROM {STORED_METRICS} ORDER BY row_key DESC LIMIT 500),
page AS (
    SELECT * REPLACE (CASE WHEN count(symbol) OVER () = 0 THEN 'UNKNOWN' ELSE symbol END AS symbol)
    FROM loaded
),
recent AS (
    SELECT * FROM page
    WHERE symbol IS NOT NULL AND avg_price IS NOT NULL AND window_end_ms >= {_NOW_MS} - 120000
),
figures AS (
    SELECT count(*) AS rows_loaded, count(DISTINCT symbol) AS tracked_symbols,
           {_freshness_sql(_LATEST_MS, JUST_AFTER_LAST_WINDOW)}
    FROM page
)
SELECT row_key, page.symbol, page.event_time, page.avg_price, price_change,
       (SELECT rows_loaded FROM figures) AS rows_loaded,
       (SELECT tracked_symbols FROM figures) AS tracked_symbols,
       (SELECT age_seconds FROM figures) AS age_seconds,
       (SELECT freshness FROM figures) AS freshness
FROM page LEFT JOIN {_price_changes_sql("recent")} USING (row_key)
"""

DASHBOARD_ROW_TABLE = f"""
SELECT row_key AS "Row Key",
       CASE WHEN count(symbol) OVER () = 0 THEN 'UNKNOWN' ELSE symbol END AS "Symbol",
       window_end_ms AS "Window End (ms)", event_time AS "Event Time (UTC)",
       avg_price AS "Avg Price", min_price AS "Min Price", max_price AS "Max Price",
       trade_count AS "Trade Count", price_range_pct AS "Price Range (%)", anomaly AS "Anomaly",
       asset_name AS "Asset Name", risk_tier AS "Risk Tier"
FROM (SELECT * FROM {STORED_METRICS} ORDER BY row_key DESC LIMIT 500)
"""

SERVING_FRAME = f"""
SELECT row_key,
       CASE WHEN (SELECT count(symbol) FROM metric_store) = 0 THEN 'UNKNOWN' ELSE symbol END
           AS symbol,
       window_end_ms, event_time, avg_price
FROM {STORED_METRICS}
WHERE event_time IS NOT NULL AND avg_price IS NOT NULL
"""

LATEST_ROWS_BY_KEY = f"""
SELECT (row_number() OVER (ORDER BY row_key DESC))::INT AS place, row_key, symbol, window_end_ms,
       event_time, avg_price, min_price, max_price, trade_count, price_range_pct, anomaly,
       asset_name, risk_tier
FROM {STORED_METRICS}
QUALIFY place <= 500
"""

LATEST_ROWS_BY_TIME = f"""
SELECT (row_number() OVER (ORDER BY window_end_ms DESC, row_key DESC))::INT AS place,
       row_key, symbol, event_time, avg_price
FROM {STORED_METRICS}
WHERE window_end_ms IS NOT NULL
QUALIFY place <= 500
"""

STORE_KPIS = f"""
SELECT count(*) AS rows_loaded, count(DISTINCT symbol) AS tracked_symbols,
       count(window_end_ms) FILTER (avg_price IS NOT NULL) AS chart_points,
       epoch_ms({_LATEST_MS}) AS latest_event, {_freshness_sql(_LATEST_MS, JUST_AFTER_LAST_WINDOW)}
FROM {STORED_METRICS}
"""

SYMBOL_FRESHNESS = f"""
SELECT symbol, event_time AS latest_event, avg_price AS latest_price,
       {_freshness_sql("window_end_ms", JUST_BEFORE_LAST_WINDOWS)}
FROM {POINTS}
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY event_time DESC, row_key DESC) = 1
"""

SYMBOL_DISTRIBUTION = """
SELECT (row_number() OVER (ORDER BY count(*) DESC, symbol))::INT AS place, symbol,
       count(*) AS row_count,
       trunc(count(*) / (SELECT count(*) FROM metric_store) * 100)::INT AS share_pct,
       greatest(trunc(count(*) / (SELECT count(*) FROM metric_store) * 100), 6)::INT AS bar_pct
FROM metric_store
WHERE symbol IS NOT NULL
GROUP BY symbol
QUALIFY place <= 5
"""

PRICE_TREND = f"SELECT symbol, event_time, avg_price FROM {_RECENT_PRICE_CHANGES}"

PRICE_DELTA = f"""
SELECT symbol, event_time, avg_price, base_price, price_change
FROM {_RECENT_PRICE_CHANGES}
WHERE price_change IS NOT NULL
"""

PRICE_WIDE = _pivot_sql("avg_price")

PRICE_DELTA_WIDE = _pivot_sql("price_change")

STORE_PRICES_LONG = f"""
SELECT row_key, measure, symbol, epoch_ms({cell_integer("window_end_ms")}) AS event_time,
       {cell_number("content")} AS price
FROM (UNPIVOT metric_store ON avg_price, min_price, max_price INTO NAME measure VALUE content)
WHERE event_time IS NOT NULL AND price IS NOT NULL
"""

TOP_MOVERS = f"""
SELECT hour_start,
       (row_number() OVER (PARTITION BY hour_start ORDER BY abs(change_pct) DESC, symbol))::INT
           AS place,
       symbol, first_price, last_price, change_pct
FROM (
    SELECT date_trunc('hour', event_time) AS hour_start, symbol,
           first(avg_price ORDER BY event_time, row_key) AS first_price,
           last(avg_price ORDER BY event_time, row_key) AS last_price,
           (last_price - first_price) / first_price * 100 AS change_pct
    FROM {POINTS}
    WHERE isfinite(avg_price) AND avg_price > 0
    GROUP BY hour_start, symbol
    HAVING count(*) > 1
)
QUALIFY place <= 5
"""

DAILY_SYMBOL_MEANS = f"""
SELECT symbol, event_time::DATE AS window_date, count(*) AS window_count,
       avg(range_pct) FILTER (isfinite(range_pct)) AS avg_range_pct,
       avg({cell_integer("trade_count")}) AS avg_trade_count
FROM (SELECT *, {cell_number("price_range_pct")} AS range_pct FROM {STORED_METRICS})
WHERE symbol IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL
"""
