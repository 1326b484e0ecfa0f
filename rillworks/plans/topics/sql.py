"""DuckDB reference queries for the topic plans, written for readability rather than scale."""

from rillworks.plans.sql import DECODED_MESSAGES_SQL, DECODED_PEOPLE_SQL

_MESSAGES_CTE = f"messages AS ({DECODED_MESSAGES_SQL})"

_BOTH_TOPICS_CTE = f"""both_topics AS (
    SELECT 'text_messages' AS feed, * FROM ({DECODED_MESSAGES_SQL})
    UNION ALL SELECT 'person_messages', * FROM ({DECODED_PEOPLE_SQL}))"""

_POSITIONS_CTE = """positions AS (
    SELECT reader, partition_no, first(next_offset ORDER BY saved_at DESC, next_offset)
               AS next_offset
    FROM reader_offsets GROUP BY ALL)"""

TEXT_SQL = f"WITH {_MESSAGES_CTE} SELECT text AS value FROM messages"

ARCHIVE_SQL = f"""
WITH {_MESSAGES_CTE}
SELECT partition_no, offset_no, arrival_at::DATE AS arrival_date, event_at AS "timestamp",
       sender, text AS value
FROM messages"""

DEDUPLICATED_MESSAGES_SQL = f"""
WITH {_MESSAGES_CTE}, once AS (SELECT DISTINCT key, value, event_at, sender, text FROM messages)
SELECT sender, event_at AS "timestamp", text AS value FROM once"""

AFTER_SUBSCRIBING_SQL = f"""
WITH {_MESSAGES_CTE}, ends AS (
    SELECT partition_no, max(offset_no) AS last_skipped
    FROM messages WHERE arrival_at < TIMESTAMP '2024-03-04' GROUP BY ALL)
SELECT partition_no, offset_no, text AS value
FROM messages LEFT JOIN ends USING (partition_no)
WHERE last_skipped IS NULL OR offset_no > last_skipped"""

RESUME_FROM_OFFSETS_SQL = f"""
WITH {_MESSAGES_CTE}, {_POSITIONS_CTE}
SELECT partition_no, offset_no, text AS value
FROM messages LEFT JOIN (FROM positions WHERE reader = 'archive') USING (partition_no)
WHERE next_offset IS NULL OR offset_no >= next_offset"""

READER_LAG_SQL = f"""
WITH {_POSITIONS_CTE}, offered AS (
    SELECT unnest((SELECT list(DISTINCT reader) FROM reader_offsets)) AS reader, *
    FROM text_messages
), marked AS (
    SELECT *, next_offset IS NULL OR offset_no >= next_offset AS is_unread
    FROM offered LEFT JOIN positions USING (reader, partition_no))
SELECT reader, partition_no, next_offset, max(offset_no) AS last_offset,
       count(*) FILTER (is_unread) AS unread,
       make_timestamp(epoch_us(min(arrived_at) FILTER (is_unread))) AS oldest_unread_at
FROM marked GROUP BY reader, partition_no, next_offset"""

OFFSET_GAPS_SQL = f"""
WITH {_BOTH_TOPICS_CTE}, steps AS (
    SELECT feed, partition_no, offset_no,
           lead(offset_no) OVER (PARTITION BY feed, partition_no ORDER BY offset_no) AS next_no
    FROM both_topics)
SELECT feed, partition_no, offset_no + 1 AS first_missing, next_no - 1 AS last_missing,
       next_no - offset_no - 1 AS missing
FROM steps WHERE next_no > offset_no + 1"""

HOURLY_TRAFFIC_SQL = f"""
WITH {_BOTH_TOPICS_CTE}
SELECT topic, partition_no, date_trunc('hour', arrival_at) AS hour_start, count(*) AS records,
       count(*) FILTER (value IS NULL) AS null_values,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes,
       min(offset_no) AS first_offset, max(offset_no) AS last_offset
FROM both_topics GROUP BY ALL"""

WATERMARK_LOSSES_SQL = f"""
WITH {_BOTH_TOPICS_CTE}, lags AS (
    SELECT feed, max(epoch_us(event_at)) OVER (
               PARTITION BY feed ORDER BY epoch_us(arrival_at)
               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - epoch_us(event_at) AS behind
    FROM both_topics
), tried AS (SELECT *, unnest([10, 60, 360, 1440, 4320]) AS delay_minutes FROM lags)
SELECT feed, delay_minutes, count(*) AS records,
       count(*) FILTER (behind > delay_minutes::BIGINT * 60000000) AS late_records,
       late_records / records AS late_share
FROM tried GROUP BY feed, delay_minutes"""

CLOCK_FAULTS_SQL = f"""
WITH {_BOTH_TOPICS_CTE}, clocks AS (
    SELECT *, event_at > arrival_at AS ahead, year(event_at) <= 1970 AS unset FROM both_topics)
SELECT sender, count(*) FILTER (ahead) AS records_ahead,
       max(epoch_us(event_at) - epoch_us(arrival_at)) FILTER (ahead) // 1000 AS greatest_lead_ms,
       count(*) FILTER (unset) AS records_unset, max(arrival_at) AS last_fault_at
FROM clocks WHERE ahead OR unset GROUP BY sender"""

PARTITION_SKEW_SQL = f"""
WITH {_BOTH_TOPICS_CTE}, sent AS (
    SELECT topic, partition_no, sender, count(*) AS n FROM both_topics GROUP BY ALL)
SELECT topic, partition_no, sum(n)::BIGINT AS records,
       sum(n) / avg(sum(n)) OVER (PARTITION BY topic) AS "load",
       first(sender ORDER BY n DESC, sender) FILTER (sender IS NOT NULL) AS top_sender,
       max(n) FILTER (sender IS NOT NULL) / sum(n) AS top_sender_share
FROM sent GROUP BY topic, partition_no"""

SESSIONS_SQL = f"""
WITH {_MESSAGES_CTE}, paused AS (
    SELECT sender, event_at, text,
           event_at > lag(event_at) OVER (PARTITION BY sender ORDER BY event_at)
                      + INTERVAL 30 MINUTE AS after_pause
    FROM messages WHERE sender IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY sender ORDER BY event_at) AS no
    FROM paused)
SELECT sender, min(event_at) AS first_at, max(event_at) AS last_at, count(*) AS messages,
       coalesce(sum(len(string_split(text, ' '))), 0)::BIGINT AS words
FROM numbered GROUP BY sender, no"""
