"""DuckDB reference query for the result of ``run_configured_jobs``."""

from rillworks.plans.crime.sql import CATEGORY_TOTALS_SQL, CONVICTIONS_SQL
from rillworks.plans.words.sql import WORD_COUNTS_SQL

OUTPUT_SIZES_SQL = f"""
SELECT job, n AS output_rows, n AS rows_after_rerun FROM (
    SELECT 'crime_convictions_stream' AS job, count(*) AS n FROM ({CONVICTIONS_SQL})
    UNION ALL SELECT 'crime_category_totals_stream', count(*) FROM ({CATEGORY_TOTALS_SQL})
    UNION ALL SELECT 'topic_text_stream', count(*) FROM text_messages
    UNION ALL SELECT 'word_counts_stream', count(*) FROM ({WORD_COUNTS_SQL})
    UNION ALL SELECT 'person_json_stream', count(*) FROM person_messages)"""
