"""DuckDB SQL for shared query inputs. Each input is a parenthesized subquery."""

_DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def feed_number(expr: str) -> str:
    """Return SQL that parses a feed price or quantity string as a DOUBLE."""
    pattern = rf"^\s*({_DECIMAL_PATTERN})[dDfF]?\s*$"
    non_finite_pattern = r"(?i)\s*[+-]?(nan|inf|infinity)\s*"
    return f"""TRY_CAST(CASE WHEN regexp_full_match({expr}, '{non_finite_pattern}') THEN trim({expr})
                             ELSE regexp_extract({expr}, '{pattern}', 1) END AS DOUBLE)"""


def cell_number(cell: str) -> str:
    """Return SQL that parses a stored cell as a DOUBLE, or NULL if it is invalid."""
    pattern = rf"\s*({_DECIMAL_PATTERN}|[+-]?Infinity)\s*"
    return f"CASE WHEN regexp_full_match({cell}, '{pattern}') THEN TRY_CAST({cell} AS DOUBLE) END"


def cell_integer(cell: str) -> str:
    """Return SQL that parses a stored cell as a BIGINT, or NULL if it is invalid."""
    pattern = r"\s*[+-]?[0-9]+\s*"
    return f"CASE WHEN regexp_full_match({cell}, '{pattern}') THEN TRY_CAST({cell} AS BIGINT) END"


def json_integer(field: str) -> str:
    """Return SQL that extracts a field of ``message``, or NULL if it is not a JSON integer."""
    return f"""CASE WHEN json_type(message, '$.{field}') IN ('BIGINT', 'UBIGINT')
                    THEN TRY_CAST(message ->> '$.{field}' AS BIGINT) END"""


def validate_messages(relation: str) -> str:
    """Return SQL that adds typed fields and a validation result for each JSON ``message``."""
    return f"""(
        SELECT *, CASE WHEN json_type(message) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
                       WHEN (message ->> '$.e') IS DISTINCT FROM 'trade' THEN 'not_trade'
                       WHEN symbol IS NULL THEN 'no_symbol'
                       WHEN price IS NULL OR price < 0 THEN 'bad_price'
                       WHEN event_ms IS NULL THEN 'bad_time'
                       ELSE 'valid' END AS verdict
        FROM (
            SELECT *, message ->> '$.s' AS symbol,
                   {json_integer("E")} AS event_ms,
                   {json_integer("t")} AS trade_no,
                   {feed_number("(message ->> '$.p')")} AS price,
                   {feed_number("(message ->> '$.q')")} AS qty
            FROM {relation}
        )
    )"""


def windows(
    trades: str, length_s: int = 30, slide_s: int = 10, threshold: float = 0.3
) -> str:
    """Return SQL that aggregates price metrics per symbol and window."""
    return f"""(
        SELECT symbol || '#' || window_end_ms AS row_key,
               epoch_ms(window_end_ms - {length_s}000) AS window_start,
               epoch_ms(window_end_ms) AS window_end, *,
               CASE WHEN avg_price > 0 THEN (max_price - min_price) / avg_price * 100 ELSE 0 END
                   AS price_range_pct,
               price_range_pct > {threshold}::DOUBLE AS anomaly
        FROM (
            SELECT symbol, (event_ms // {slide_s}000 + step + 1) * {slide_s}000 AS window_end_ms,
                   avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price,
                   count(*) AS trade_count
            FROM (SELECT *, unnest(range({length_s // slide_s})) AS step FROM {trades})
            GROUP BY ALL
        )
    )"""


def assign_sliding_windows(relation: str, length_s: int, slide_s: int) -> str:
    """Return SQL that emits each row once per sliding window containing its ``arrived_at``."""
    return f"""(
        SELECT *,
               epoch_ms((epoch_us(arrived_at) // {slide_s}000000 - step) * {slide_s}000)
                   AS window_start,
               window_start + INTERVAL {length_s} SECOND AS window_end
        FROM (SELECT *, unnest(range({length_s // slide_s + 1})) AS step FROM {relation})
        WHERE epoch_us(arrived_at) < epoch_us(window_end)
    )"""


VALIDATED_LOG = validate_messages(
    "(SELECT *, TRY_CAST(record_value AS JSON) AS message FROM trade_log)"
)

TRADES = f"(SELECT *, epoch_ms(event_ms) AS event_time FROM {VALIDATED_LOG} WHERE verdict = 'valid')"

FINITE_TRADES = f"(SELECT * FROM {TRADES} WHERE isfinite(price))"

WINDOWS = windows(TRADES)

CLASSIFIED_FRAMES = """(
    SELECT *, CASE shape WHEN 'array' THEN json_extract(root, '$[*]')
                         WHEN 'envelope' THEN [root -> '$.data']
                         WHEN 'bare' THEN [root] ELSE [] END AS messages
    FROM (
        SELECT frame_id, TRY_CAST(frame_text AS JSON) AS root,
               CASE WHEN root IS NULL THEN 'unreadable'
                    WHEN json_type(root) = 'ARRAY' THEN 'array'
                    WHEN json_type(root) <> 'OBJECT' THEN 'scalar'
                    WHEN json_type(root, '$.data') = 'OBJECT' THEN 'envelope'
                    ELSE 'bare' END AS shape
        FROM feed_frames
    )
)"""

ACCEPTED_MESSAGES = f"""(
    SELECT * FROM (
        SELECT frame_id, shape, unnest(messages) AS message,
               (generate_subscripts(messages, 1) - 1)::INT AS element_no
        FROM {CLASSIFIED_FRAMES}
    )
    WHERE (message ->> '$.e') = 'trade' AND (message ->> '$.s') <> ''
      AND json_type(message, '$.s') NOT IN ('OBJECT', 'ARRAY')
)"""

LISTINGS = r"""(
    SELECT line_no, fields[1] AS symbol, fields[2] AS asset_name, fields[4] AS risk_tier
    FROM (
        SELECT line_no,
               [nullif(trim(field, '"'), '')
                FOR field IN regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1)] AS fields
        FROM asset_lines
        WHERE line_no > (SELECT min(line_no) FROM asset_lines) AND regexp_matches(line, '\S')
    )
)"""

ASSET_DETAILS = f"""(
    SELECT symbol, arg_max(asset_name, line_no) AS asset_name,
           arg_max(risk_tier, line_no) AS risk_tier
    FROM {LISTINGS}
    GROUP BY symbol
)"""

STORED_METRICS = f"""(
    SELECT * REPLACE ({cell_integer("window_end_ms")} AS window_end_ms,
                      {cell_number("avg_price")} AS avg_price),
           epoch_ms({cell_integer("window_end_ms")}) AS event_time
    FROM metric_store
)"""

POINTS = f"""(
    SELECT * FROM {STORED_METRICS}
    WHERE symbol IS NOT NULL AND event_time IS NOT NULL AND avg_price IS NOT NULL
)"""
