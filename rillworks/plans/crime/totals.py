"""Running totals of convictions. Non-numeric values are skipped rather than failing the job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc_nulls_last

from rillworks.functions.numbers import parse_finite_number
from rillworks.plans.crime.convictions import select_by_sql
from rillworks.plans.crime.records import REPORT_YEAR, filter_valid_months
from rillworks.sources.tables import CRIME_RECORDS
from rillworks.streaming.console import ConsoleSink
from rillworks.streaming.feeds import Feeds
from rillworks.streaming.jobs import stream_job
from rillworks.streaming.replay import Replay
from rillworks.streaming.sinks import SnapshotHistorySink, OverwriteSink, UpsertSink


def compute_category_totals(records: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Filter to one year using SQL and sum convictions per major category."""
    total = F.sum(parse_finite_number(col("value"))).alias("convictions")
    return select_by_sql(records, year=year).groupBy("major_category").agg(total)


def sort_by_convictions_desc(totals: DataFrame) -> DataFrame:
    return totals.orderBy(desc_nulls_last("convictions"))


@stream_job(
    "crime_category_totals_stream",
    OverwriteSink(),
    view=sort_by_convictions_desc,
    console=ConsoleSink(30, truncate=False),
    few_groups=True,
)
def category_totals_job(feeds: Feeds, year: int = REPORT_YEAR) -> DataFrame:
    """Maintain one year's convictions per major category from the drop folder, largest first."""
    return sort_by_convictions_desc(compute_category_totals(feeds.crime_files(), year))


def crime_category_totals_stream(
    spark: SparkSession, data_dir: str, max_files: int = 2
) -> DataFrame:
    """Replay the recorded CSV files and return the 2016 totals published after the last batch."""
    replay = Replay(spark, data_dir, max_files=max_files)
    return replay.with_dropped_files().run(category_totals_job)


@stream_job("crime_category_totals_by_batch", SnapshotHistorySink(), few_groups=True)
def category_history_job(feeds: Feeds, year: int = REPORT_YEAR) -> DataFrame:
    """Snapshot one year's category totals after each batch of input files."""
    return compute_category_totals(feeds.crime_files(), year)


def crime_category_totals_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded files two at a time, oldest first, and return every batch's totals."""
    replay = Replay(spark, data_dir)
    return replay.run(category_history_job, replay.drop_files_in_order())


@stream_job("crime_totals_snapshot_table", OverwriteSink(), few_groups=True)
def year_totals_job(feeds: Feeds) -> DataFrame:
    """Maintain record counts and conviction totals by raw year and major category values."""
    grouped = feeds.table_stream(CRIME_RECORDS).groupBy("year", "major_category")
    return grouped.agg(
        count("*").alias("records"),
        F.sum(parse_finite_number(col("value"))).alias("convictions"),
    )


def crime_totals_snapshot_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the crime history in several batches, overwriting the totals table after each."""
    return Replay(spark, data_dir).run_in_batches(year_totals_job, CRIME_RECORDS)


def compute_city_month_totals(records: DataFrame) -> DataFrame:
    """Count records and unparseable values, and sum convictions, per city and calendar month."""
    parsed = filter_valid_months(records).withColumn(
        "convictions", parse_finite_number(col("value"))
    )
    return parsed.groupBy("city", "year", "month").agg(
        count("*").alias("records"),
        (count("*") - count("convictions")).alias("unread_values"),
        F.sum("convictions").alias("convictions"),
    )


# A month's record count increases monotonically, so the row with the higher count is newer.
@stream_job(
    "crime_city_month_totals_stream",
    UpsertSink(["city", "year", "month"], rank=["records"]),
    few_groups=True,
)
def city_month_totals_job(feeds: Feeds) -> DataFrame:
    """Maintain convictions per city and month, emitting only the totals updated by each batch."""
    return compute_city_month_totals(feeds.table_stream(CRIME_RECORDS))


def crime_city_month_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the crime history in several batches and return the table of monthly city totals."""
    return Replay(spark, data_dir).run_in_batches(city_month_totals_job, CRIME_RECORDS)
