"""DuckDB SQL equivalents of the queries in ``metrics``."""

from tickstream.plans.inputs_sql import (
    ACCEPTED_MESSAGES,
    ASSET_DETAILS,
    LISTINGS,
    TRADES,
    WINDOWS,
    validate_messages,
    windows,
)

_MEASURES = "avg_price, min_price, max_price, trade_count, price_range_pct, anomaly"
_WINDOW_METRIC_COLUMNS = f"symbol, window_start, window_end, {_MEASURES}"
_STORE_METRIC_COLUMNS = f"row_key, symbol, window_end_ms, {_MEASURES}"

_FRAME_TRADES = (
    f"(SELECT * FROM {validate_messages(ACCEPTED_MESSAGES)} WHERE verdict = 'valid')"
)
_DISTINCT_TRADES = f"(SELECT DISTINCT symbol, event_ms, price, trade_no FROM {TRADES})"

SLIDING_METRICS = f"SELECT {_WINDOW_METRIC_COLUMNS} FROM {WINDOWS}"

TUMBLING_METRICS = f"SELECT {_WINDOW_METRIC_COLUMNS} FROM {windows(TRADES, 30, 30)}"

ENRICHED_METRICS = f"""
SELECT {_WINDOW_METRIC_COLUMNS}, asset_name, risk_tier FROM {WINDOWS} LEFT JOIN {LISTINGS} USING (symbol)
"""

ANOMALY_WINDOWS = f"""
SELECT symbol, window_end, avg_price, trade_count, price_range_pct, asset_name, risk_tier
FROM {WINDOWS} LEFT JOIN {ASSET_DETAILS} USING (symbol)
WHERE anomaly
"""

ANOMALY_EPISODES = f"""
SELECT symbol, min(window_start) AS episode_start, max(window_end) AS episode_end,
       count(*) AS window_count, max(price_range_pct) AS peak_range_pct
FROM (
    SELECT *, window_end_ms - 10000 * row_number() OVER (PARTITION BY symbol ORDER BY window_end)
                  AS episode
    FROM {WINDOWS}
    WHERE anomaly
)
GROUP BY symbol, episode
"""

RISK_TIER_ANOMALY_RATES = f"""
SELECT date_trunc('hour', window_end) AS hour_start, risk_tier,
       count(DISTINCT symbol) AS symbol_count, count(*) AS window_count,
       count(*) FILTER (anomaly) AS anomaly_count, anomaly_count / window_count AS anomaly_rate
FROM {WINDOWS} LEFT JOIN {ASSET_DETAILS} USING (symbol)
GROUP BY hour_start, risk_tier
"""

TRADE_METRICS_JOB = f"""
SELECT {_STORE_METRIC_COLUMNS}, asset_name, risk_tier FROM {WINDOWS} LEFT JOIN {ASSET_DETAILS} USING (symbol)
"""

TRADE_METRICS_RESTART = TRADE_METRICS_JOB

TRADE_METRICS_CONFIGURED_JOB = (
    f"SELECT {_STORE_METRIC_COLUMNS} FROM {windows(TRADES, 60, 20, 0.5)}"
)

FRAMES_TO_STORE_JOB = f"""
SELECT {_STORE_METRIC_COLUMNS}, asset_name, risk_tier
FROM {windows(_FRAME_TRADES)} LEFT JOIN {ASSET_DETAILS} USING (symbol)
"""

TRADE_METRICS_LATE_DATA = f"""
WITH trades AS (SELECT *, date_trunc('hour', logged_at) AS batch FROM {TRADES}),
cutoffs AS (
    SELECT batch, max(newest) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING)
                      - 120000 AS cutoff
    FROM (SELECT DISTINCT date_trunc('hour', logged_at) AS batch FROM trade_log)
    LEFT JOIN (SELECT batch, max(event_ms) AS newest FROM trades GROUP BY batch) USING (batch)
),
placed AS (
    SELECT *, (event_ms // 10000 + unnest([1, 2, 3])) * 10000 AS end_ms
    FROM trades JOIN cutoffs USING (batch)
)
SELECT symbol, epoch_ms(end_ms - 30000) AS window_start, epoch_ms(end_ms) AS window_end,
       avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price,
       count(*) AS trade_count,
       CASE WHEN avg_price > 0 THEN (max_price - min_price) / avg_price * 100 ELSE 0 END
           AS price_range_pct,
       price_range_pct > 0.3::DOUBLE AS anomaly
FROM placed
WHERE cutoff IS NULL OR end_ms > cutoff
GROUP BY symbol, end_ms
"""

STREAM_ANOMALY_ALERTS = f"""
SELECT symbol, window_end, trade_count, price_range_pct, asset_name, risk_tier
FROM {WINDOWS} LEFT JOIN {ASSET_DETAILS} USING (symbol)
WHERE anomaly AND window_end_ms <= (SELECT max(event_ms) - 120000 FROM {TRADES})
"""

STREAM_DEDUPLICATED_METRICS = (
    f"SELECT {_WINDOW_METRIC_COLUMNS} FROM {windows(_DISTINCT_TRADES)}"
)

ANOMALY_THRESHOLD_SWEEP = f"""
SELECT threshold_pct, count(*) FILTER (price_range_pct > threshold_pct) AS flagged_windows,
       count(DISTINCT symbol) FILTER (price_range_pct > threshold_pct) AS flagged_symbols,
       flagged_windows / count(*) AS flagged_share
FROM (SELECT *, unnest([0.1, 0.2, 0.3, 0.5, 1, 2])::DOUBLE AS threshold_pct FROM {WINDOWS})
GROUP BY threshold_pct
"""

FEED_TO_DASHBOARD_JOB = f"""
WITH frames AS (SELECT frame_id, epoch_ms(date_trunc('hour', arrived_at)) + 3600000 AS batch
                FROM feed_frames),
trades AS (SELECT * FROM {_FRAME_TRADES} JOIN frames USING (frame_id)),
batches AS (
    SELECT batch, max(max(event_ms)) OVER (
                      ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING
                  ) - 120000 AS cutoff
    FROM frames LEFT JOIN trades USING (frame_id, batch)
    GROUP BY batch
),
counted AS (
    SELECT *, (event_ms // 10000 + step + 1) * 10000 AS end_ms
    FROM (SELECT *, unnest(range(3)) AS step FROM trades) JOIN batches USING (batch)
    WHERE cutoff IS NULL OR end_ms > cutoff
),
pages AS (
    SELECT refreshes.batch AS now_ms, symbol, end_ms, symbol || '#' || end_ms AS row_key,
           nullif(avg(price), 'NaN'::DOUBLE) AS avg_price, count(*) AS trade_count,
           avg(price) > 0 AND (max(price) - min(price)) / avg(price) * 100 > 0.3::DOUBLE AS anomaly,
           count(*) OVER (PARTITION BY refreshes.batch) AS stored_rows
    FROM counted JOIN batches AS refreshes ON counted.batch <= refreshes.batch
    GROUP BY refreshes.batch, symbol, end_ms
    QUALIFY row_number() OVER (PARTITION BY refreshes.batch ORDER BY row_key DESC) <= 500
),
changes AS (
    SELECT now_ms, row_key,
           avg_price - first(avg_price) OVER (PARTITION BY now_ms, symbol ORDER BY end_ms) AS change
    FROM pages
    WHERE avg_price IS NOT NULL AND end_ms >= now_ms - 120000
),
figures AS (
    SELECT now_ms, count(DISTINCT symbol) AS tracked_symbols,
           greatest((now_ms - max(end_ms) FILTER (avg_price IS NOT NULL)) // 1000, 0) AS age_seconds
    FROM pages
    GROUP BY now_ms
)
SELECT epoch_ms(now_ms) AS refreshed_at, row_key, avg_price, trade_count, anomaly, risk_tier,
       nullif(change, 'NaN'::DOUBLE) AS price_change, tracked_symbols, age_seconds, stored_rows
FROM pages
JOIN figures USING (now_ms)
LEFT JOIN changes USING (now_ms, row_key)
LEFT JOIN {ASSET_DETAILS} USING (symbol)
"""
