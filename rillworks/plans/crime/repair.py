"""Recover quarantined lines that are malformed but unambiguous."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    exists,
    get,
    lit,
    make_date,
    regexp_replace,
    replace,
    size,
    split,
    trim,
    when,
)

from rillworks.functions.evaluation import evaluate_once
from rillworks.functions.instants import utc_date
from rillworks.functions.numbers import parse_finite_number, parse_month, parse_year
from rillworks.functions.text import split_csv_line, parse_csv_field
from rillworks.plans.crime.quality import TYPED_COLUMNS, validation_job
from rillworks.plans.crime.records import LINE_KEY, filter_not_null
from rillworks.sources.tables import CRIME_FIELDS
from rillworks.streaming.feeds import Feeds
from rillworks.streaming.jobs import stream_job
from rillworks.streaming.quarantine import get_quarantined_rows
from rillworks.streaming.replay import Replay
from rillworks.streaming.sinks import AppendSink

_SEMICOLON_LINE_PATTERN = r'\A(?:[^;"]*+;){6}[^;"]*+\z'
_THOUSANDS_SEPARATOR_PATTERN = r"\A[1-9][0-9]{0,2},[0-9]{3}(?:\.[0-9]+)?\z"
_TWO_DIGIT_YEAR_PATTERN = r"\A[0-2][0-9]\z"
_NUMERIC_PATTERN = r"\A[ +.,-]*+[0-9][ 0-9.,]*+\z"


def repair_lines(quarantined_df: DataFrame) -> DataFrame:
    """Return typed records for the quarantined lines that can be repaired unambiguously.

    Accepts semicolon delimiters, free text after the seventh field, and years that are padded or
    end in ``.0``. At most one inference is made per line: the century of a two-digit year, or that
    a comma is a thousands separator. The latter is skipped for semicolon-delimited lines, where it
    could be a decimal comma. A line stays quarantined if a number follows its seventh field, which
    suggests shifted fields or concatenated records, or if its month began after its file arrived.
    """
    line = col("csv_line")
    value = col("value")
    year = col("year")
    is_semicolon_delimited = line.rlike(_SEMICOLON_LINE_PATTERN)
    fields = when(is_semicolon_delimited, split(line, ";")).otherwise(
        split_csv_line(line)
    )
    split_df = quarantined_df.select(
        *LINE_KEY, "reason", "dropped_at", line, evaluate_once(fields).alias("fields")
    )
    parsed_df = split_df.withColumns(
        {name: parse_csv_field(get("fields", i)) for i, name in enumerate(CRIME_FIELDS)}
    )

    extra_fields = F.slice("fields", len(CRIME_FIELDS) + 1, size("fields"))
    is_two_digit_year = year.rlike(_TWO_DIGIT_YEAR_PATTERN)
    has_thousands_sep = (
        value.rlike(_THOUSANDS_SEPARATOR_PATTERN)
        & ~is_semicolon_delimited
        & ~is_two_digit_year
    )
    cleaned_value = when(has_thousands_sep, replace(value, lit(","))).otherwise(value)
    cleaned_year = when(is_two_digit_year, concat(lit("20"), year)).otherwise(
        regexp_replace(trim(year), r"\.0\z", "")
    )
    repaired_df = parsed_df.filter(
        ~exists(extra_fields, lambda field: field.rlike(_NUMERIC_PATTERN))
    ).withColumns(
        {
            "year": parse_year(cleaned_year),
            "month": parse_month(col("month")),
            "convictions": parse_finite_number(cleaned_value),
        }
    )
    month_has_started = make_date("year", "month", lit(1)) <= utc_date(
        col("dropped_at")
    )
    return (
        filter_not_null(repaired_df, TYPED_COLUMNS)
        .filter(month_has_started)
        .select(*LINE_KEY, "reason", *TYPED_COLUMNS)
    )


@stream_job("crime_quarantine_repair", AppendSink())
def repair_job(feeds: Feeds) -> DataFrame:
    """Stream the lines quarantined by crime_drop_validate_load and append the repaired records."""
    return repair_lines(get_quarantined_rows(validation_job.output_stream(feeds)))


def crime_quarantine_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the lines in the drop folder and return the records recovered from quarantine."""
    replay = Replay(spark, data_dir)
    replay.play(validation_job)
    return replay.run(repair_job)
