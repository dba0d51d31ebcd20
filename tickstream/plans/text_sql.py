"""DuckDB SQL equivalents of the queries in ``text``."""

from tickstream.plans.inputs_sql import assign_sliding_windows

_WORDS = "(SELECT arrived_at, unnest(string_split(line, ' ')) AS word FROM chat_lines)"

WORD_COUNT = """
SELECT word, count(*) AS occurrences
FROM (SELECT unnest(string_split(replace(text, chr(10), ' '), ' ')) AS word FROM documents)
GROUP BY word
"""

SORT_NUMBERS = f"""
SELECT row_number() OVER (ORDER BY word::BIGINT) AS place, word::BIGINT AS number
FROM {_WORDS}
WHERE regexp_full_match(word, '[+-]?[0-9]{{1,18}}')
"""

STREAM_WORD_COUNT = f"SELECT word, count(*) AS occurrences FROM {_WORDS} GROUP BY word"

STREAM_WINDOWED_WORD_COUNT = f"""
SELECT window_start, window_end, word, count(*) AS occurrences
FROM {assign_sliding_windows(_WORDS, 10, 5)}
GROUP BY ALL
"""

STREAM_RUNNING_WORD_COUNT = f"""
SELECT word, count(*) AS running_count
FROM (SELECT word FROM {_WORDS} UNION ALL SELECT unnest(['hello', 'world']))
GROUP BY word
"""

STREAM_WORD_SESSIONS = f"""
WITH marked AS (
    SELECT *, epoch_us(arrived_at) - lag(epoch_us(arrived_at))
                  OVER (PARTITION BY word ORDER BY arrived_at) > 10000000 AS opens
    FROM {_WORDS}
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY word ORDER BY arrived_at) AS session_no
    FROM marked
)
SELECT word, min(arrived_at) AS session_start, max(arrived_at) + INTERVAL 10 SECOND AS session_end,
       epoch_us(session_end) // 1000000 - epoch_us(session_start) // 1000000 AS duration_seconds,
       count(*) AS event_count
FROM numbered
GROUP BY word, session_no
"""

STREAM_IDLE_TIMEOUT_SESSIONS = f"""
SELECT word, count(*) AS event_count, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
FROM {_WORDS}
GROUP BY word
"""

STREAM_HAPPIEST_WORDS = f"""
SELECT interval_start,
       (row_number() OVER (PARTITION BY interval_start ORDER BY score * occurrences DESC, word))
           ::INT
           AS place,
       word, occurrences, score * occurrences AS happiness
FROM (
    SELECT window_start AS interval_start, word, count(*) AS occurrences
    FROM {assign_sliding_windows(_WORDS, 5, 5)}
    GROUP BY ALL
)
JOIN word_scores USING (word)
WHERE score IS NOT NULL
QUALIFY place <= 5
"""

STREAM_INTERVAL_WORD_REPORT = f"""
SELECT date_trunc('second', arrived_at) AS interval_start, word, count(*) AS total
FROM {_WORDS}
GROUP BY ALL
"""

RECOVERABLE_WORD_COUNT = f"""
SELECT interval_start, word, total AS occurrences,
       (sum(CASE WHEN word IN ('a', 'b', 'c') THEN total ELSE 0 END)
            OVER (ORDER BY interval_start))::BIGINT AS dropped_so_far
FROM ({STREAM_INTERVAL_WORD_REPORT})
QUALIFY word NOT IN ('a', 'b', 'c')
"""
