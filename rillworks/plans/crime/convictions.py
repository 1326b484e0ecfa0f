"""Ingest raw crime records from the drop folder or through user-supplied SQL."""

from __future__ import annotations

import threading
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from rillworks.functions.numbers import parse_finite_number
from rillworks.plans.crime.records import REPORT_YEAR
from rillworks.sources.drop_folder import source_file_name
from rillworks.sources.tables import CRIME_RECORDS
from rillworks.streaming.console import ConsoleSink
from rillworks.streaming.feeds import Feeds
from rillworks.streaming.jobs import stream_job
from rillworks.streaming.replay import DELIVERY_CUTOFF, Replay
from rillworks.streaming.sinks import AppendSink

CRIME_VIEW = "crime_feed"
DEFAULT_SELECTION_SQL = (
    "SELECT major_category, value FROM IDENTIFIER(:view) WHERE year = :year"
)

# Jobs that start concurrently register different streams under the same temp view name.
_TEMP_VIEW_LOCK = threading.Lock()


def select_convictions(records: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select the city, year, month and convictions as raw strings, plus any ``extra_cols``."""
    return records.select(
        "city", "year", "month", col("value").alias("convictions"), *extra_cols
    )


def select_by_sql(
    records: DataFrame,
    sql: str = DEFAULT_SELECTION_SQL,
    view: str = CRIME_VIEW,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Register ``records`` as the temp view ``view`` and run ``sql``, which may use ``:year``."""
    with _TEMP_VIEW_LOCK:
        records.createOrReplaceTempView(view)
        selected = records.sparkSession.sql(sql, args={"view": view, "year": str(year)})
    if records.isStreaming and not selected.isStreaming:
        raise ValueError(f"the SQL does not select from the stream {view}: {sql}")
    return selected


@stream_job(
    "crime_convictions_stream", AppendSink(), console=ConsoleSink(10, truncate=False)
)
def convictions_job(feeds: Feeds) -> DataFrame:
    """Append the city, year, month and convictions of every record in the drop folder."""
    return select_convictions(feeds.crime_files())


def crime_convictions_stream(
    spark: SparkSession, data_dir: str, max_files: int = 2
) -> DataFrame:
    """Replay the recorded CSV files through the drop folder, loading one row per non-blank line."""
    return (
        Replay(spark, data_dir, max_files=max_files)
        .with_dropped_files()
        .run(convictions_job)
    )


def summarize_file_loads(loaded: DataFrame) -> DataFrame:
    """Return the record count and total convictions for each source file and run."""
    return loaded.groupBy("file_name", "run_no").agg(
        count("*").alias("records"),
        F.sum(parse_finite_number(col("convictions"))).alias("convictions"),
    )


@stream_job("crime_convictions_restart", AppendSink(), view=summarize_file_loads)
def convictions_lineage_job(feeds: Feeds) -> DataFrame:
    """Load the drop folder, tagging each record with its source file and run number."""
    run_no = lit(feeds.count_run()).alias("run_no")
    return select_convictions(
        feeds.crime_files(), source_file_name().alias("file_name"), run_no
    )


def crime_convictions_restart(
    spark: SparkSession,
    data_dir: str,
    stop_at: datetime = DELIVERY_CUTOFF,
    max_files: int = 2,
) -> DataFrame:
    """Load the files delivered before ``stop_at``, then restart the job and load the rest.

    Processed files stay in the folder. Each file appears once in the result, with its run number.
    """
    replay = Replay(spark, data_dir, max_files=max_files)
    return replay.run_with_stop(
        convictions_lineage_job, replay.drop_files_split_at(stop_at)
    )


@stream_job("crime_sql_view_stream", AppendSink())
def selection_job(
    feeds: Feeds,
    sql: str = DEFAULT_SELECTION_SQL,
    view: str = CRIME_VIEW,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Run user-supplied SQL on the stream of crime records and append the results."""
    return select_by_sql(feeds.table_stream(CRIME_RECORDS), sql, view, year)


def crime_sql_view_stream(
    spark: SparkSession, data_dir: str, **job_params: Any
) -> DataFrame:
    """Stream the crime history through ``sql``. The default selects 2016 categories and values."""
    return Replay(spark, data_dir).run(selection_job, **job_params)
