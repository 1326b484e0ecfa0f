"""DuckDB reference queries for the person results, written for readability rather than scale."""

from rillworks.plans.sql import DECODED_MESSAGES_SQL, DECODED_PEOPLE_SQL

_MESSAGES_CTE = f"messages AS ({DECODED_MESSAGES_SQL})"
_FIELDS = "firstName, lastName, birthDate"
_INSTANT_PATTERN = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}[+-]((0\d|1[0-7])[0-5]\d|1800)"


def _last_field_sql(name: str) -> str:
    return f"list_reverse(texts)[list_position(list_reverse(names), '{name}')]"


_PEOPLE_CTE = f"""objects AS (
    SELECT *, CASE WHEN json_valid(text) THEN if(json_type(text) = 'OBJECT', text, NULL) END AS body
    FROM ({DECODED_PEOPLE_SQL})
), entries AS (
    SELECT *, json_keys(body) AS names, json_extract_string(body, '$.*') AS texts,
           json_type(body, '$.*') AS types
    FROM objects
), written AS (
    SELECT *, {_last_field_sql("firstName")} AS firstName, {_last_field_sql("lastName")} AS lastName,
           {_last_field_sql("birthDate")} AS born
    FROM entries
), people AS (
    SELECT *, CASE WHEN regexp_full_match(born, '{_INSTANT_PATTERN}') AND born NOT LIKE '0000%'
                   THEN make_timestamp(epoch_us(try_strptime(born, '%Y-%m-%dT%H:%M:%S.%g%z')))
              END AS birthDate
    FROM written)"""

_UPDATES_CTE = f"""{_PEOPLE_CTE}, updates AS (
    SELECT *, value IS NULL AS deleted FROM people
    WHERE sender IS NOT NULL AND (
        value IS NULL OR firstName IS NOT NULL OR lastName IS NOT NULL OR birthDate IS NOT NULL))"""

_DELIVERED_CTE = f"""{_PEOPLE_CTE}, delivered AS (
    SELECT *, max(event_at) OVER (
        ORDER BY arrival_at::DATE RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
    ) - INTERVAL 1 DAY AS watermark
    FROM people)"""

PARSED_PEOPLE_SQL = f"WITH {_PEOPLE_CTE} SELECT {_FIELDS} FROM people"

BIRTH_YEAR_COUNTS_SQL = f"""
WITH {_PEOPLE_CTE} SELECT year(birthDate)::INT AS birth_year, count(*) AS n FROM people GROUP BY ALL"""

RECORD_STATUSES_SQL = f"""
WITH {_PEOPLE_CTE}
SELECT partition_no, offset_no,
       CASE WHEN value IS NULL THEN 'no_value'
            WHEN body IS NULL THEN 'not_object'
            WHEN regexp_full_match(coalesce(firstName, ''), ' *')
              OR regexp_full_match(coalesce(lastName, ''), ' *') THEN 'missing_name'
            WHEN birthDate IS NULL THEN 'bad_birth_date' ELSE 'ok' END AS status,
       {_FIELDS}
FROM people"""


def _resolve_field_sql(name: str) -> str:
    is_variant = f"lower(replace(names[no], '_', '')) = '{name.lower()}'"
    variant_values = f"[texts[no] FOR no IN range(1, len(names) + 1) IF {is_variant}]"
    return f"""CASE WHEN list_contains(names, '{name}') THEN {_last_field_sql(name)}
        WHEN list_unique({variant_values}) = 1 AND list_count({variant_values}) = len({variant_values})
        THEN {variant_values}[1] END"""


REPAIRED_RECORDS_SQL = rf"""
WITH {_PEOPLE_CTE}, held AS (
    SELECT partition_no, offset_no, key, event_at, status AS reason, texts, names
    FROM people JOIN ({RECORD_STATUSES_SQL}) USING (partition_no, offset_no) WHERE status <> 'ok'
), renamed AS (
    SELECT *, {_resolve_field_sql("firstName")} AS firstName, {_resolve_field_sql("lastName")} AS lastName,
           {_resolve_field_sql("birthDate")} AS born,
           try_cast(if(len(born) = 10, born || 'T00:00:00Z', born) AS TIMESTAMPTZ) AS instant
    FROM held)
SELECT partition_no, offset_no, key, event_at AS "timestamp", reason, firstName, lastName,
       make_timestamp(epoch_us(instant)) AS birthDate
FROM renamed
WHERE trim(firstName, ' ') <> '' AND trim(lastName, ' ') <> '' AND instant IS NOT NULL
  AND born SIMILAR TO '\d{{4}}-\d\d-\d\d(T\d\d:\d\d:\d\d(\.\d{{3}})?(Z|[+-]\d\d:?\d\d))?'"""

FIELD_PROFILE_SQL = f"""
WITH {_PEOPLE_CTE}, listed AS (
    SELECT arrival_at, names, types, unnest(list_distinct(names)) AS field_name FROM entries
), typed AS (
    SELECT arrival_at, field_name,
           list_reverse(types)[list_position(list_reverse(names), field_name)] AS kind,
           CASE WHEN kind = 'VARCHAR' THEN 'string'
                WHEN kind IN ('NULL', 'BOOLEAN', 'OBJECT', 'ARRAY') THEN lower(kind)
                ELSE 'number' END AS json_type
    FROM listed)
SELECT field_name, json_type, count(*) AS records, min(arrival_at) AS first_arrived_at,
       field_name IN ('firstName', 'lastName', 'birthDate') AND json_type = 'string' AS declared
FROM typed GROUP BY field_name, json_type"""

CLOSED_DAY_COUNTS_SQL = f"""
WITH {_DELIVERED_CTE}
SELECT event_at::DATE::TIMESTAMP AS window_start, count(*) AS n
FROM delivered
WHERE (watermark IS NULL OR window_start + INTERVAL 1 DAY > watermark)
  AND window_start + INTERVAL 1 DAY <= (SELECT max(event_at) - INTERVAL 1 DAY FROM people)
GROUP BY ALL"""

DROPPED_AS_LATE_SQL = f"""
WITH {_DELIVERED_CTE}
SELECT count(*) AS late_records FROM delivered WHERE event_at::DATE + INTERVAL 1 DAY <= watermark"""

TIMELY_PEOPLE_SQL = f"""
WITH {_DELIVERED_CTE}
SELECT partition_no, offset_no, {_FIELDS}
FROM delivered WHERE watermark IS NULL OR event_at >= watermark"""

CURRENT_PROFILES_SQL = f"""
WITH {_UPDATES_CTE}
SELECT sender, {_FIELDS}, event_at AS updated_at
FROM updates
QUALIFY NOT deleted AND row_number() OVER (
    PARTITION BY sender ORDER BY event_at DESC, partition_no DESC, offset_no DESC) = 1"""

CHANGE_HISTORY_SQL = f"""
WITH {_UPDATES_CTE}, changes AS (
    SELECT * FROM updates
    WINDOW own AS (PARTITION BY sender ORDER BY event_at, partition_no, offset_no)
    QUALIFY deleted OR coalesce(lag(deleted) OVER own, true)
         OR firstName IS DISTINCT FROM lag(firstName) OVER own
         OR lastName IS DISTINCT FROM lag(lastName) OVER own
         OR birthDate IS DISTINCT FROM lag(birthDate) OVER own)
SELECT sender, count(*) FILTER (NOT deleted) OVER own AS version_no, {_FIELDS},
       event_at AS valid_from, lead(event_at) OVER own AS valid_to
FROM changes
WINDOW own AS (PARTITION BY sender ORDER BY event_at, partition_no, offset_no)
QUALIFY NOT deleted"""

SENDER_NAMES_SQL = f"""
WITH {_UPDATES_CTE}, {_MESSAGES_CTE}, known AS (
    SELECT sender, event_at, firstName, lastName FROM updates
    QUALIFY row_number() OVER (
        PARTITION BY sender, event_at ORDER BY partition_no DESC, offset_no DESC) = 1)
SELECT partition_no, offset_no, messages.sender, firstName, lastName
FROM messages ASOF LEFT JOIN known
  ON messages.sender = known.sender AND messages.event_at >= known.event_at"""

FOLLOW_UPS_SQL = f"""
WITH {_MESSAGES_CTE}
SELECT person.partition_no, person.offset_no, person.sender,
       count(later.event_at) AS messages, min(later.event_at) AS first_message_at
FROM ({DECODED_PEOPLE_SQL}) person LEFT JOIN messages later
  ON later.sender = person.sender
 AND later.event_at BETWEEN person.event_at AND person.event_at + INTERVAL 1 HOUR
WHERE person.key IS NOT NULL AND person.value IS NOT NULL GROUP BY ALL"""

LINKED_SENDERS_SQL = f"""
WITH RECURSIVE {_PEOPLE_CTE},
claims AS (SELECT DISTINCT sender, {_FIELDS} FROM people WHERE sender <> 'gateway-main'),
links AS (
    SELECT DISTINCT one.sender, other.sender AS linked
    FROM claims one JOIN claims other USING ({_FIELDS})
), reach(sender, reached) AS (
    SELECT DISTINCT sender, sender FROM claims
    UNION SELECT reach.sender, linked FROM reach JOIN links ON links.sender = reach.reached)
SELECT sender, min(reached) AS group_sender, count(*) AS group_size FROM reach GROUP BY sender"""
