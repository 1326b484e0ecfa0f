"""JSON parsing for the person topic, and jobs that only need the parsed fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, year
from pyspark.sql.types import StringType, StructField, StructType

from rillworks.functions.evaluation import evaluate_once
from rillworks.functions.instants import parse_offset_timestamp, utc_date
from rillworks.functions.json import field_text, is_object, parse_json_object
from rillworks.functions.text import decode_utf8
from rillworks.sources.tables import PERSON_MESSAGES
from rillworks.streaming.console import ConsoleSink
from rillworks.streaming.feeds import Feeds
from rillworks.streaming.jobs import stream_job
from rillworks.streaming.replay import Replay
from rillworks.streaming.sinks import AppendSink, OverwriteSink

# The declared fields of a person record. In the JSON all three are strings.
PERSON_FIELDS = ("firstName", "lastName", "birthDate")
PERSON_SCHEMA = StructType([StructField(name, StringType()) for name in PERSON_FIELDS])

# The columns that identify a record within its topic.
RECORD_KEY = ("partition_no", "offset_no")


def with_person_fields(records: DataFrame) -> DataFrame:
    """Add the person fields (null if unparseable) and an ``is_object`` flag for the JSON value."""
    parsed = evaluate_once(parse_json_object(decode_utf8(col("value")), PERSON_SCHEMA))
    person = col("person")
    return records.withColumn("person", parsed).select(
        *records.columns,
        field_text(person["firstName"]).alias("firstName"),
        field_text(person["lastName"]).alias("lastName"),
        parse_offset_timestamp(person["birthDate"]).alias("birthDate"),
        is_object(person).alias("is_object"),
    )


def with_sender(records: DataFrame) -> DataFrame:
    """Drop records with a null key and decode the key into a ``sender`` column."""
    return records.filter(col("key").isNotNull()).withColumn(
        "sender", decode_utf8(col("key"))
    )


def get_person_updates(records: DataFrame) -> DataFrame:
    """Return keyed records that have a parsed person field or are tombstones (``deleted``)."""
    parsed = with_person_fields(with_sender(records)).withColumn(
        "deleted", col("value").isNull()
    )
    has_name = coalesce("firstName", "lastName").isNotNull()
    return parsed.filter(col("deleted") | has_name | col("birthDate").isNotNull())


@stream_job("person_json_stream", AppendSink(), console=ConsoleSink(30, truncate=False))
def person_job(feeds: Feeds, delay: str = "1 day") -> DataFrame:
    """Append the names and birth timestamp from every record of the person topic.

    The watermark tracks event time in the job's progress. It drops nothing because the job is
    stateless; use ``person_late_filter`` to filter out late records.
    """
    records = feeds.topic(PERSON_MESSAGES).withWatermark("timestamp", delay)
    return with_person_fields(records).select(*PERSON_FIELDS)


def person_json_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the recorded person topic and return one parsed row per record."""
    return Replay(spark, data_dir).run(person_job)


@stream_job("person_birth_year_counts_stream", OverwriteSink(), few_groups=True)
def birth_year_job(feeds: Feeds) -> DataFrame:
    """Count person records per UTC birth year, grouping missing or invalid dates under null."""
    birth_year = year(utc_date(col("birthDate"))).alias("birth_year")
    people = with_person_fields(feeds.topic(PERSON_MESSAGES))
    return people.groupBy(birth_year).agg(count("*").alias("n"))


def person_birth_year_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the recorded person topic and return the counts per year of birth."""
    return Replay(spark, data_dir).run(birth_year_job)
