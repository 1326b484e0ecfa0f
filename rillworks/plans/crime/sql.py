"""DuckDB reference queries for the crime results, written for readability rather than scale."""

_FIELD_NAMES = "city_code, city, major_category, minor_category, value, year, month"
_SERIES_KEY = "city_code, major_category, minor_category"
_HAS_SERIES_KEY = "city_code IS NOT NULL AND major_category IS NOT NULL AND minor_category IS NOT NULL"
_IS_FIGURE = (
    f"{_HAS_SERIES_KEY} AND y IS NOT NULL AND m IS NOT NULL AND number IS NOT NULL"
)

_NUMERIC_COLUMNS = r"""
    CASE WHEN regexp_full_match(value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
          AND isfinite(try_cast(value AS DOUBLE)) THEN try_cast(value AS DOUBLE) END AS number,
    CASE WHEN regexp_full_match(year, '[0-9]{4}') THEN try_cast(year AS INT) END AS y,
    CASE WHEN regexp_full_match(month, '[0-9]{1,2}') AND try_cast(month AS INT) BETWEEN 1 AND 12
         THEN try_cast(month AS INT) END AS m"""

_HISTORY_CTE = f"history AS (SELECT *, {_NUMERIC_COLUMNS} FROM crime_records)"

_DROPPED_CTE = rf"""cut AS (
    SELECT *, list_transform(
        regexp_extract_all(csv_line || ',', '("[^"]*"|[^,]*),', 1),
        lambda field: nullif(regexp_replace(field, '^"(.*)"$', '\1'), '')) AS f
    FROM crime_drop_lines WHERE NOT regexp_full_match(csv_line, '[ \t]*')
), named AS (
    SELECT *, f[1] AS city_code, f[2] AS city, f[3] AS major_category, f[4] AS minor_category,
           f[5] AS value, f[6] AS year, f[7] AS month
    FROM cut
), dropped AS (SELECT *, {_NUMERIC_COLUMNS} FROM named)"""

_FILES_CTE = """files AS (
    SELECT file_name, make_timestamp(epoch_us(min(dropped_at))) AS landed_at,
           row_number() OVER (ORDER BY min(dropped_at), file_name) - 1 AS file_no
    FROM crime_drop_lines GROUP BY file_name)"""

CONVICTIONS_SQL = (
    f"WITH {_DROPPED_CTE} SELECT city, year, month, value AS convictions FROM dropped"
)

LOADS_PER_FILE_SQL = f"""
WITH {_DROPPED_CTE}, {_FILES_CTE}
SELECT file_name, if(landed_at < TIMESTAMP '2024-03-06', 1, 2) AS run_no,
       count(*) AS records, sum(number) AS convictions
FROM dropped JOIN files USING (file_name) GROUP BY ALL"""

YEAR_SELECTION_SQL = (
    "SELECT major_category, value FROM crime_records WHERE year = '2016'"
)

CATEGORY_TOTALS_SQL = f"""
WITH {_DROPPED_CTE}
SELECT major_category, sum(number) AS convictions FROM dropped WHERE year = '2016' GROUP BY ALL"""

CATEGORY_TOTALS_BY_BATCH_SQL = f"""
WITH {_DROPPED_CTE}, {_FILES_CTE}, batches AS (SELECT DISTINCT file_no // 2 AS batch_no FROM files)
SELECT batch_no, major_category, sum(number) AS convictions
FROM dropped JOIN files USING (file_name) JOIN batches ON file_no // 2 <= batch_no
WHERE year = '2016' GROUP BY ALL"""

YEAR_TOTALS_SQL = f"""
WITH {_HISTORY_CTE}
SELECT year, major_category, count(*) AS records, sum(number) AS convictions
FROM history GROUP BY ALL"""

CITY_MONTH_TOTALS_SQL = f"""
WITH {_HISTORY_CTE}
SELECT city, y AS year, m AS month, count(*) AS records,
       count(*) FILTER (number IS NULL) AS unread_values, sum(number) AS convictions
FROM history WHERE y IS NOT NULL AND m IS NOT NULL GROUP BY city, y, m"""

CURRENT_FIGURES_SQL = f"""
WITH {_HISTORY_CTE}, {_DROPPED_CTE}, restated AS (
    SELECT {_SERIES_KEY}, y, m, number, file_name FROM dropped WHERE {_IS_FIGURE}
    QUALIFY row_number() OVER (
        PARTITION BY {_SERIES_KEY}, y, m ORDER BY dropped_at DESC, file_name DESC, line_no DESC) = 1
), earlier AS (
    SELECT {_SERIES_KEY}, y, m, max(number) AS highest FROM history WHERE {_IS_FIGURE} GROUP BY ALL)
SELECT {_SERIES_KEY}, y AS year, m AS month, coalesce(number, highest) AS convictions,
       file_name AS source_file
FROM restated FULL JOIN earlier USING ({_SERIES_KEY}, y, m)"""

RESTATED_TOTALS_SQL = f"""
WITH {_DROPPED_CTE}, stated AS (
    SELECT *, row_number() OVER (
        PARTITION BY {_SERIES_KEY}, m ORDER BY dropped_at DESC, file_name DESC, line_no DESC
    ) = 1 AS wins
    FROM dropped WHERE {_IS_FIGURE} AND y = 2016)
SELECT major_category, count(*) FILTER (wins) AS figures, count(*) AS statements,
       sum(number) AS delivered, sum(number) FILTER (wins) AS restated,
       delivered - restated AS overcount
FROM stated GROUP BY major_category"""

NUMBERED_LINES_SQL = """
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS line_no, csv_line
FROM crime_drop_lines"""

USUAL_CITY_SQL = f"""
WITH {_DROPPED_CTE}, usual AS (
    SELECT city_code, city AS usual_city FROM crime_records WHERE city IS NOT NULL
    GROUP BY city_code, city
    QUALIFY row_number() OVER (PARTITION BY city_code ORDER BY count(*) DESC, city) = 1)
SELECT file_name, line_no, city_code, city AS reported_city, coalesce(usual_city, city) AS city,
       usual_city IS NOT NULL AS known_area, value AS convictions
FROM dropped LEFT JOIN usual USING (city_code)"""

RECORD_HIGHS_SQL = f"""
WITH {_HISTORY_CTE}, {_DROPPED_CTE},
     highs AS (SELECT {_SERIES_KEY}, max(number) AS previous_high FROM history GROUP BY ALL)
SELECT file_name, line_no, {_SERIES_KEY}, number AS convictions, previous_high
FROM dropped JOIN highs USING ({_SERIES_KEY}) WHERE number > previous_high"""

LINE_STATUSES_SQL = f"""
WITH {_DROPPED_CTE}, checked AS (
    SELECT *, CASE WHEN len(f) <> 7 THEN 'field_count'
                   WHEN f IS NOT DISTINCT FROM string_split('{_FIELD_NAMES}', ', ') THEN 'header'
                   WHEN list_count(f) < 7 THEN 'missing_field'
                   WHEN y IS NULL OR m IS NULL THEN 'bad_period'
                   WHEN number IS NULL THEN 'bad_value' ELSE 'ok' END AS status
    FROM dropped)
SELECT file_name, line_no, status, if(status = 'ok', y, NULL) AS year,
       if(status = 'ok', m, NULL) AS month, if(status = 'ok', number, NULL) AS convictions
FROM checked"""

REPORT_BY_RUN_SQL = f"""
WITH {_DROPPED_CTE}, {_FILES_CTE}, current AS (
    SELECT run_no, city, major_category, y, number
    FROM dropped JOIN files USING (file_name) JOIN ({LINE_STATUSES_SQL}) USING (file_name, line_no)
    JOIN (VALUES (1), (2)) runs(run_no) ON run_no = 2 OR landed_at < TIMESTAMP '2024-03-06'
    WHERE status = 'ok'
    QUALIFY row_number() OVER (
        PARTITION BY run_no, {_SERIES_KEY}, y, m ORDER BY file_no DESC, line_no DESC) = 1)
SELECT run_no, city, major_category, y AS year, count(*) AS figures, sum(number) AS convictions
FROM current GROUP BY ALL"""

CRIME_MESSAGES_SQL = f"""
WITH {_DROPPED_CTE}
SELECT file_name, line_no, city_code AS key,
       '{{"file_name":' || to_json(file_name) || ',"line_no":' || line_no || array_to_string(
           [',"' || name || '":' || to_json(f[no])
            FOR name, no IN string_split('{_FIELD_NAMES}', ', ')]
           || ['}}'], '') AS value
FROM dropped"""

REPAIRED_LINES_SQL = rf"""
WITH {_DROPPED_CTE}, held AS (
    SELECT file_name, line_no, status AS reason, dropped_at,
           csv_line SIMILAR TO '([^;"]*;){{6}}[^;"]*' AS semicolons,
           if(semicolons, string_split(csv_line, ';'), f) AS g
    FROM dropped JOIN ({LINE_STATUSES_SQL}) USING (file_name, line_no) WHERE status <> 'ok'
), mended AS (
    SELECT *, g[1] AS city_code, g[2] AS city, g[3] AS major_category, g[4] AS minor_category,
           g[6] SIMILAR TO '[0-2]\d' AS short_year,
           if(g[5] SIMILAR TO '[1-9]\d?\d?,\d\d\d(\.\d+)?' AND NOT semicolons AND NOT short_year,
              replace(g[5], ',', ''), g[5]) AS value,
           if(short_year, '20' || g[6], regexp_replace(trim(g[6], ' '), '\.0$', '')) AS year,
           g[7] AS month
    FROM held
    WHERE len([x FOR x IN g[:7] IF x <> '']) = 7
      AND len([x FOR x IN g[8:] IF x SIMILAR TO '[ +.,-]*\d[ 0-9.,]*']) = 0)
SELECT file_name, line_no, reason, city_code, city, major_category, minor_category,
       y AS year, m AS month, number AS convictions
FROM (SELECT *, {_NUMERIC_COLUMNS} FROM mended)
WHERE {_IS_FIGURE} AND make_date(y, m, 1) <= make_timestamp(epoch_us(dropped_at))"""

FILE_AUDIT_SQL = rf"""
WITH {_FILES_CTE}, lines AS (
    SELECT *, regexp_full_match(csv_line, '[ \t]*') AS blank,
           min(file_no) OVER (PARTITION BY csv_line) AS first_file_no
    FROM crime_drop_lines JOIN files USING (file_name)
), contents AS (
    SELECT file_name, file_no, landed_at, count(*) AS line_count,
           count(*) FILTER (blank) AS blank_lines,
           count(*) FILTER (NOT blank AND first_file_no < file_no) AS seen_before,
           list(csv_line ORDER BY line_no) AS content
    FROM lines GROUP BY ALL)
SELECT file_name, landed_at AS dropped_at, line_count, blank_lines, seen_before,
       nullif(first(file_name) OVER (PARTITION BY content ORDER BY file_no), file_name) AS copy_of
FROM contents"""

REPORTING_GAPS_SQL = f"""
WITH {_HISTORY_CTE}, {_DROPPED_CTE}, reported AS (
    SELECT {_SERIES_KEY}, y * 12 + m - 1 AS month_no FROM history WHERE {_IS_FIGURE}
    UNION SELECT {_SERIES_KEY}, y * 12 + m - 1 FROM dropped WHERE {_IS_FIGURE})
SELECT {_SERIES_KEY}, (month_no + 1) // 12 AS from_year, (month_no + 1) % 12 + 1 AS from_month,
       lead(month_no) OVER (PARTITION BY {_SERIES_KEY} ORDER BY month_no) - month_no - 1
           AS months_missing
FROM reported QUALIFY months_missing > 0"""

YEAR_TREND_SQL = f"""
WITH {_HISTORY_CTE}, totals AS (
    SELECT major_category, y, sum(number) AS total
    FROM history WHERE y IS NOT NULL AND number IS NOT NULL GROUP BY ALL)
SELECT now.major_category, now.y AS year, now.total AS convictions,
       now.total / nullif(sum(now.total) OVER (PARTITION BY now.y), 0) AS share,
       earlier.total AS previous_convictions,
       (now.total - earlier.total) / nullif(earlier.total, 0) AS growth
FROM totals now LEFT JOIN totals earlier
  ON earlier.y = now.y - 1 AND earlier.major_category IS NOT DISTINCT FROM now.major_category"""

CATEGORY_ROLLUP_SQL = f"""
WITH {_HISTORY_CTE}
SELECT (3 - grouping(major_category) - grouping(minor_category) - grouping(city))::INT AS depth,
       major_category, minor_category, city, count(*) AS records, sum(number) AS convictions
FROM history WHERE year = '2016'
GROUP BY ROLLUP (major_category, minor_category, city) HAVING count(*) > 0"""

TOP_AREAS_SQL = f"""
WITH {_HISTORY_CTE}
SELECT major_category,
       row_number() OVER (PARTITION BY major_category ORDER BY sum(number) DESC, city_code)::INT
           AS place,
       city_code, sum(number) AS convictions
FROM history
WHERE year = '2016' AND city_code IS NOT NULL AND major_category IS NOT NULL AND number IS NOT NULL
GROUP BY major_category, city_code QUALIFY place <= 10"""

ROLLING_YEAR_SQL = f"""
WITH {_HISTORY_CTE}, months AS (
    SELECT city_code, y, m, y * 12 + m AS month_no, sum(number) AS total FROM history
    WHERE city_code IS NOT NULL AND y IS NOT NULL AND m IS NOT NULL AND number IS NOT NULL
    GROUP BY ALL)
SELECT now.city_code, now.y AS year, now.m AS month, now.total AS convictions,
       sum(recent.total) AS trailing_convictions, count(*)::INT AS months_reported
FROM months now JOIN months recent
  ON recent.city_code = now.city_code AND now.month_no - recent.month_no BETWEEN 0 AND 11
GROUP BY ALL"""
