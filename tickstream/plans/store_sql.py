"""DuckDB SQL equivalents of the queries in ``store``."""

from tickstream.operators.cells import CELL_TYPES
from tickstream.plans.inputs_sql import (
    ASSET_DETAILS,
    WINDOWS,
    cell_integer,
    cell_number,
)
from tickstream.plans.metrics_sql import TRADE_METRICS_JOB

STORE_BACKFILL_JOB = f"""
SELECT row_key,
       CASE WHEN kept.row_key IS NULL THEN 'inserted'
            WHEN fresh.row_key IS NULL THEN 'kept' ELSE 'updated' END AS outcome,
       coalesce(fresh.avg_price, {cell_number("kept.avg_price")},
                CASE WHEN kept.avg_price = 'NaN' THEN 'NaN'::DOUBLE END) AS avg_price,
       coalesce(fresh.trade_count, {cell_integer("kept.trade_count")}) AS trade_count,
       coalesce(fresh.anomaly, CASE kept.anomaly WHEN 'true' THEN true WHEN 'false' THEN false END)
           AS anomaly,
       coalesce(fresh.asset_name, kept.asset_name) AS asset_name,
       coalesce(fresh.risk_tier, kept.risk_tier) AS risk_tier
FROM ({TRADE_METRICS_JOB}) AS fresh FULL JOIN metric_store AS kept USING (row_key)
"""

STORE_REENRICHMENT = f"""
SELECT row_key, symbol,
       coalesce(listed.asset_name, kept.asset_name) AS asset_name,
       coalesce(listed.risk_tier, kept.risk_tier) AS risk_tier,
       coalesce(listed.asset_name, kept.asset_name) IS DISTINCT FROM kept.asset_name
           OR coalesce(listed.risk_tier, kept.risk_tier) IS DISTINCT FROM kept.risk_tier AS changed
FROM metric_store AS kept LEFT JOIN {ASSET_DETAILS} AS listed USING (symbol)
"""

STORE_COMPACTION = """
SELECT row_key, cell.cell_name, regexp_replace(cell.cell_name, '^[^:]*:', '') AS column_name,
       cell.cell_text, batch_id, count(*) OVER same_cell AS versions
FROM (SELECT *, unnest(cells) AS cell, generate_subscripts(cells, 1) AS place FROM metric_puts)
WHERE cell.cell_name IS NOT NULL AND cell.cell_text IS NOT NULL
WINDOW same_cell AS (PARTITION BY row_key, cell.cell_name)
QUALIFY row_number() OVER (same_cell ORDER BY batch_id DESC, put_id DESC, place DESC) = 1
"""

_UPSERT_COLUMNS = ", ".join(
    f"coalesce(max(cell_text) FILTER (cell_name = 'm:{name}'), max({name})) AS {name}"
    for name in CELL_TYPES
)
_CELL_NAMES = ", ".join(f"'m:{name}'" for name in CELL_TYPES)

STORE_UPSERT_STREAM = f"""
SELECT row_key, {_UPSERT_COLUMNS}
FROM metric_store
FULL JOIN (SELECT * FROM ({STORE_COMPACTION}) WHERE cell_name IN ({_CELL_NAMES})) USING (row_key)
GROUP BY row_key
"""

METRIC_CELLS = f"""
SELECT row_key, 'm:' || cell AS cell_name,
       CASE WHEN cell NOT LIKE '%price%' THEN content END AS cell_text,
       CASE WHEN cell LIKE '%price%' THEN content::DOUBLE END AS cell_number
FROM (
    UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM ({TRADE_METRICS_JOB}))
    ON COLUMNS(* EXCLUDE (row_key)) INTO NAME cell VALUE content
)
"""

_PARSE_CHECKS = {
    "string": "true",
    "bigint": f"{cell_integer('cell')} IS NOT NULL",
    "double": f"{cell_number('cell')} IS NOT NULL",
    "boolean": "cell IN ('true', 'false')",
}

STORE_CELL_AUDIT = "UNION ALL".join(f"""
    SELECT '{name}' AS column_name, count(*) FILTER (cell IS NULL) AS absent,
           count(*) FILTER (cell = '') AS empty,
           count(*) FILTER (cell <> '' AND NOT ({_PARSE_CHECKS[data_type]})) AS unreadable,
           count(*) FILTER (cell <> '' AND {_PARSE_CHECKS[data_type]}) AS readable
    FROM (SELECT {name} AS cell FROM metric_store)
    """ for name, data_type in CELL_TYPES.items())

STORE_DRIFT_AUDIT = f"""
SELECT date_trunc('hour', window_end) AS hour_start, count(*) AS window_count,
       count(*) - count(old.row_key) AS missing_count,
       count(old.row_key) FILTER (
           {cell_integer("old.trade_count")} IS DISTINCT FROM new.trade_count
       ) AS miscounted_count
FROM {WINDOWS} AS new LEFT JOIN metric_store AS old ON old.row_key = new.row_key
GROUP BY ALL
"""
