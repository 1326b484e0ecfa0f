"""Recover quarantined person records with nonstandard field names or timestamp formats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    element_at,
    inline,
    lit,
    lower,
    replace,
    size,
    struct,
    transform,
    trim,
    when,
)

from rillworks.functions.evaluation import evaluate_once
from rillworks.functions.instants import parse_offset_timestamp
from rillworks.functions.json import json_entries
from rillworks.functions.text import apply_regex_replacements, decode_utf8
from rillworks.plans.people.quality import validation_job
from rillworks.plans.people.records import PERSON_FIELDS, RECORD_KEY
from rillworks.streaming.feeds import Feeds
from rillworks.streaming.jobs import stream_job
from rillworks.streaming.quarantine import get_quarantined_rows
from rillworks.streaming.replay import Replay
from rillworks.streaming.sinks import AppendSink

# Regex replacements that normalize alternative ISO 8601 formats, applied in order.
INSTANT_REPAIRS = (
    # A date without a time, treated as midnight UTC.
    (r"\A([0-9-]{10})\z", "$1T00:00:00Z"),
    # A time without milliseconds.
    ("(T[0-9:]{8})([Z+-])", "$1.000$2"),
    # An offset written as "Z" or with a colon.
    (r"Z\z", "+0000"),
    (r"([+-][0-9]{2}):([0-9]{2})\z", "$1$2"),
)


def _resolve_field(name: str) -> Column:
    """Return the declared field or, if absent, the value its case/underscore variants agree on."""

    def get_matching_values(key_predicate) -> Column:
        matching_entries = F.filter(
            "entries", lambda entry: key_predicate(entry["key"])
        )
        return transform(matching_entries, lambda entry: entry["value"])

    exact_values = get_matching_values(lambda key: key == name)
    variant_values = get_matching_values(
        lambda key: lower(replace(key, lit("_"))) == name.lower()
    )
    fallback = when(size(array_distinct(variant_values)) == 1, variant_values[0])
    return when(size(exact_values) > 0, element_at(exact_values, -1)).otherwise(
        fallback
    )


def repair_records(quarantined: DataFrame) -> DataFrame:
    """Return the records that are valid after lenient parsing, ready to merge into profiles."""
    metadata_cols = (*RECORD_KEY, "key", "timestamp", "reason")
    fields = struct(*(_resolve_field(name).alias(name) for name in PERSON_FIELDS))
    return (
        quarantined.select(
            *metadata_cols,
            evaluate_once(json_entries(decode_utf8(col("value")))).alias("entries"),
        )
        .select(*metadata_cols, inline(array(fields)))
        .withColumn(
            "birthDate",
            parse_offset_timestamp(
                apply_regex_replacements(col("birthDate"), INSTANT_REPAIRS)
            ),
        )
        .filter((trim("firstName") != "") & (trim("lastName") != ""))
        .filter(col("birthDate").isNotNull())
    )


@stream_job("person_quarantine_repair", AppendSink())
def repair_job(feeds: Feeds) -> DataFrame:
    """Stream the records quarantined by person_validate_quarantine and append the repaired ones."""
    return repair_records(get_quarantined_rows(validation_job.output_stream(feeds)))


def person_quarantine_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the recorded person topic, and return the records recovered from the quarantine."""
    replay = Replay(spark, data_dir)
    replay.play(validation_job)
    return replay.run(repair_job)
