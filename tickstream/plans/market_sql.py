"""DuckDB SQL equivalents of the queries in ``market``."""

from tickstream.plans.inputs_sql import (
    ASSET_DETAILS,
    FINITE_TRADES,
    POINTS,
    TRADES,
    windows,
)

PRICE_CANDLES = f"""
SELECT symbol, date_trunc('minute', event_time) AS minute_start,
       first(price ORDER BY event_ms, log_partition, log_offset) AS open_price,
       max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY event_ms, log_partition, log_offset) AS close_price,
       count(*) AS trade_count, coalesce(sum(amount), 0) AS volume,
       sum(price * amount) / sum(amount) AS weighted_price
FROM (SELECT *, CASE WHEN isfinite(qty) AND qty > 0 THEN qty END AS amount FROM {FINITE_TRADES})
GROUP BY ALL
"""

TRADE_BURST_SESSIONS = f"""
WITH marked AS (
    SELECT *, event_ms - lag(event_ms) OVER (PARTITION BY symbol ORDER BY event_ms) > 10000 AS opens
    FROM {TRADES}
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY symbol ORDER BY event_ms) AS burst
    FROM marked
)
SELECT symbol, min(event_time) AS session_start,
       max(event_time) + INTERVAL 10 SECOND AS session_end,
       count(*) AS trade_count, min(price) AS min_price, max(price) AS max_price
FROM numbered
GROUP BY symbol, burst
"""

TRADES_AGAINST_MOVING_AVERAGE = f"""
SELECT log_partition, log_offset, trades.symbol, event_time, price, window_end,
       avg_price AS moving_avg, price / nullif(avg_price, 0) AS price_ratio
FROM {FINITE_TRADES} AS trades
ASOF LEFT JOIN {windows(FINITE_TRADES)} AS averages
    ON trades.symbol = averages.symbol AND event_ms >= window_end_ms
"""

DEMEANED_PRICES = f"""
SELECT log_partition, log_offset, symbol, price,
       avg(price) OVER (PARTITION BY symbol) AS symbol_mean,
       CASE WHEN abs(price - symbol_mean) < symbol_mean * 1e-9 THEN 0
            ELSE price - symbol_mean END AS centred_price
FROM {FINITE_TRADES}
"""

ORDERED_SERIES_MERGE = f"""
SELECT symbol, slot_end, row_number() OVER (PARTITION BY symbol ORDER BY slot_end) AS step_no,
       avg_price, trade_count
FROM (
    SELECT symbol, event_time AS slot_end, arg_max(avg_price, row_key) AS avg_price
    FROM {POINTS} WHERE isfinite(avg_price) GROUP BY ALL
)
FULL JOIN (
    SELECT symbol, epoch_ms((event_ms // 10000 + 1) * 10000) AS slot_end, count(*) AS trade_count
    FROM {TRADES} GROUP BY ALL
) USING (symbol, slot_end)
"""

SYMBOL_RISK_PROFILE = f"""
SELECT symbol, risk_tier, count(*) AS trade_count,
       100 * sqrt(coalesce(sum(step * step), 0)) AS volatility_pct,
       max((peak - price) / peak * 100) AS max_drawdown_pct
FROM (
    SELECT *, ln(price / lag(price) OVER so_far) AS step, max(price) OVER so_far AS peak
    FROM {FINITE_TRADES}
    WHERE price > 0
    WINDOW so_far AS (PARTITION BY symbol ORDER BY event_ms, log_partition, log_offset)
)
LEFT JOIN {ASSET_DETAILS} USING (symbol)
GROUP BY ALL
"""
