"""Person topic data quality: detect schema drift and records that would silently parse as nulls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, inline, sort_array, trim, when

from rillworks.functions.evaluation import evaluate_once
from rillworks.functions.json import infer_field_types
from rillworks.functions.text import decode_utf8
from rillworks.plans.people.records import PERSON_FIELDS, RECORD_KEY, with_person_fields
from rillworks.sources.tables import PERSON_MESSAGES
from rillworks.streaming.feeds import Feeds
from rillworks.streaming.jobs import stream_job
from rillworks.streaming.quarantine import QuarantineSink, route_by_status
from rillworks.streaming.replay import Replay


def with_status(records: DataFrame) -> DataFrame:
    """Parse the records and add ``status``: the first failed validation check, or ``ok``."""
    has_names = (trim("firstName") != "") & (trim("lastName") != "")
    status = (
        when(col("value").isNull(), "no_value")
        .when(~col("is_object"), "not_object")
        .when(~has_names.eqNullSafe(True), "missing_name")
        .when(col("birthDate").isNull(), "bad_birth_date")
        .otherwise("ok")
    )
    return with_person_fields(records).withColumn("status", status)


def select_record_statuses(stored: DataFrame) -> DataFrame:
    return stored.select(*RECORD_KEY, "status", *PERSON_FIELDS)


@stream_job("person_validate_quarantine", QuarantineSink(), view=select_record_statuses)
def validation_job(feeds: Feeds) -> DataFrame:
    """Load valid person records into a typed table, and quarantine the rest with their raw bytes.

    Quarantined records also keep any successfully parsed fields to make repair easier.
    """
    validated = with_status(feeds.topic(PERSON_MESSAGES))
    return route_by_status(
        validated,
        [*RECORD_KEY, "key", "timestamp", *PERSON_FIELDS],
        typed=[],
        raw=["value"],
    )


def person_validate_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and load the recorded person topic, and return each record's status."""
    return Replay(spark, data_dir).run(validation_job)


def profile_json_fields(records: DataFrame) -> DataFrame:
    """Count records per top-level JSON field and type, using the last of any duplicate keys.

    Most records share a few schemas, so they are aggregated by schema before exploding the fields.
    """

    def is_last_occurrence(field: Column, index: Column) -> Column:
        return ~get("by_name", index + 1)["field_name"].eqNullSafe(field["field_name"])

    schema_counts = records.groupBy(
        infer_field_types(decode_utf8(col("value"))).alias("fields")
    ).agg(count("*").alias("records"), F.min("arrived_at").alias("arrived_at"))
    fields = schema_counts.withColumn(
        "by_name", evaluate_once(sort_array("fields"))
    ).select("records", "arrived_at", inline(F.filter("by_name", is_last_occurrence)))
    is_declared = col("field_name").isin(*PERSON_FIELDS) & (
        col("json_type") == "string"
    )
    return (
        fields.groupBy("field_name", "json_type")
        .agg(
            F.sum("records").alias("records"),
            F.min("arrived_at").alias("first_arrived_at"),
        )
        .withColumn("declared", is_declared)
    )


def person_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift: report the observed JSON fields and types, and when each appeared."""
    return profile_json_fields(PERSON_MESSAGES.read(spark, data_dir))
