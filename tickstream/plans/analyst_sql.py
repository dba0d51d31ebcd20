"""DuckDB reference SQL for the queries in ``analyst``."""

from tickstream.plans.inputs_sql import FINITE_TRADES

MEMBER_AGE_REPORT = """
SELECT age, count(*) AS member_count, count(nullif(full_name, '')) AS named_count,
       age::BIGINT + 1 AS next_age, age >= 13 AND age <= 19 AS teenager, age > 21 AS over_21
FROM member_profiles
GROUP BY age
"""

TRIAL_DAYS = """
SELECT member_id, begins + elapsed::INT AS trial_day, elapsed::INT + 1 AS day_no
FROM (
    SELECT member_id, begins, unnest(generate_series(0, ends - begins)) AS elapsed
    FROM (
        SELECT *, TRY_CAST(trial_from AS DATE) AS begins, TRY_CAST(trial_to AS DATE) AS ends
        FROM member_profiles
    )
    WHERE begins::VARCHAR = trial_from AND ends::VARCHAR = trial_to
)
"""

TRADE_NOTIONAL = f"""
SELECT log_partition, log_offset, symbol, qty, price * qty AS notional,
       length(symbol)::INT AS symbol_length
FROM {FINITE_TRADES}
WHERE isfinite(qty) AND price * qty > 5
"""

SYMBOL_PRICE_SUMMARY = f"""
SELECT symbol, count(*) AS trade_count, sum(price) AS price_total, avg(price) AS avg_price,
       min(price) AS min_price, max(price) AS max_price
FROM {FINITE_TRADES}
GROUP BY symbol
"""
