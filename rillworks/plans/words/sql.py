"""DuckDB reference queries for the word plans, written for readability rather than scale."""

from rillworks.plans.sql import DECODED_MESSAGES_SQL

_WORDS_CTE = f"""messages AS ({DECODED_MESSAGES_SQL}), words AS (
    SELECT event_at, arrival_at, unnest(string_split(text, ' ')) AS value FROM messages)"""

WORD_COUNTS_SQL = (
    f"WITH {_WORDS_CTE} SELECT value, count(*) AS n FROM words GROUP BY value"
)

STATE_AND_PUBLISHED_COUNTS_SQL = (
    f"SELECT value, n, n AS n_published FROM ({WORD_COUNTS_SQL})"
)

COUNTS_AT_STOP_SQL = f"""
WITH {_WORDS_CTE}
SELECT value, count(*) FILTER (arrival_at < TIMESTAMP '2024-03-06') AS n_at_stop, count(*) AS n
FROM words GROUP BY value"""

COUNTS_BY_DATE_SQL = f"""
WITH {_WORDS_CTE}, dates AS (SELECT DISTINCT arrival_at::DATE AS arrival_date FROM messages)
SELECT arrival_date, value, count(*) AS n
FROM words JOIN dates ON arrival_at::DATE <= arrival_date GROUP BY ALL"""

COUNT_TABLE_SQL = f"""
WITH {_WORDS_CTE}
SELECT value, count(*) AS n, min(event_at) AS first_seen, max(event_at) AS last_seen
FROM words GROUP BY value"""

TOP_WORDS_SQL = f"""
SELECT row_number() OVER (ORDER BY n DESC, value)::INT AS place, value, n
FROM ({WORD_COUNTS_SQL}) QUALIFY place <= 20"""

CLOSED_DAY_COUNTS_SQL = f"""
WITH {_WORDS_CTE}
SELECT event_at::DATE::TIMESTAMP AS window_start, value, count(*) AS n
FROM words
WHERE window_start + INTERVAL 1 DAY <= (SELECT max(event_at) - INTERVAL 1 DAY FROM messages)
GROUP BY ALL"""

TRENDING_WORDS_SQL = f"""
WITH {_WORDS_CTE}, placed AS (
    SELECT value, time_bucket(INTERVAL 3 HOUR, event_at) - to_hours(unnest([0, 3])) AS window_start
    FROM words
), windows AS (SELECT window_start, value, count(*) AS n FROM placed GROUP BY ALL),
lifted AS (
    SELECT now.*, coalesce(earlier.n, 0) AS n_before, now.n / (n_before + 1) AS lift
    FROM windows now LEFT JOIN windows earlier
      ON earlier.value = now.value AND earlier.window_start = now.window_start - INTERVAL 6 HOUR)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY lift DESC, value)::INT AS place,
       value, n, n_before, lift
FROM lifted QUALIFY place <= 10"""
