"""Validate raw crime records (seven string columns) and parse them into typed monthly figures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rillworks.functions.numbers import is_finite_number, is_month, is_year

# The columns that identify a line of a file in the drop folder.
LINE_KEY = ("file_name", "line_no")

# The columns that identify a monthly time series: one offence type in one area.
SERIES_KEY = ("city_code", "major_category", "minor_category")
REPORT_YEAR = 2016


def filter_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``, using filters that allow predicate pushdown."""
    for name in columns:
        df = df.filter(col(name).isNotNull())
    return df


def filter_valid_months(records: DataFrame) -> DataFrame:
    """Keep records with a valid ``year`` and ``month``, and cast both to integers."""
    year, month = col("year"), col("month")
    valid_df = records.filter(is_year(year) & is_month(month))
    return valid_df.withColumns(
        {"year": year.try_cast("int"), "month": month.try_cast("int")}
    )


def filter_numeric_values(records: DataFrame) -> DataFrame:
    """Keep records whose ``value`` is a finite number, and add that number as ``convictions``."""
    value = col("value")
    valid_df = records.filter(is_finite_number(value))
    return valid_df.withColumn("convictions", value.try_cast("double"))


def get_monthly_figures(records: DataFrame) -> DataFrame:
    """Return records with a complete series key, a valid year and month, and a numeric value."""
    return filter_numeric_values(
        filter_valid_months(filter_not_null(records, SERIES_KEY))
    )
