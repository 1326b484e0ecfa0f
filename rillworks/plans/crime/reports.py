"""Crime history reports. Each pre-aggregates so that windows and rollups only process totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_count,
    broadcast,
    col,
    count,
    desc,
    first,
    grouping_id,
    try_divide,
)

from rillworks.functions.numbers import parse_finite_number, is_year
from rillworks.operators.ranking import top_n_per_group
from rillworks.plans.crime.records import (
    REPORT_YEAR,
    filter_valid_months,
    filter_not_null,
    filter_numeric_values,
)
from rillworks.sources.tables import CRIME_RECORDS


def _sum_convictions(records: DataFrame, *keys: str) -> DataFrame:
    """Sum convictions by ``keys``, omitting groups with no numeric values."""
    return (
        filter_numeric_values(records)
        .groupBy(*keys)
        .agg(F.sum("convictions").alias("convictions"))
    )


def compute_year_trend(records: DataFrame) -> DataFrame:
    """Return each category's annual convictions, share of the year and year-over-year growth."""
    year = col("year")
    valid_df = records.filter(is_year(year)).withColumn("year", year.try_cast("int"))
    totals = _sum_convictions(valid_df, "major_category", "year")
    # Years have four digits, so there are at most 10,000 of them to broadcast or to sort.
    year_totals = totals.groupBy("year").agg(F.sum("convictions").alias("year_total"))
    previous_year_window = (
        Window.partitionBy("major_category").orderBy("year").rangeBetween(-1, -1)
    )
    previous = first("convictions").over(previous_year_window)
    return totals.join(broadcast(year_totals), "year").select(
        "major_category",
        "year",
        "convictions",
        try_divide("convictions", "year_total").alias("share"),
        previous.alias("previous_convictions"),
        try_divide(col("convictions") - previous, previous).alias("growth"),
    )


def crime_category_year_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the category totals for every year, with shares and year-over-year growth."""
    return compute_year_trend(CRIME_RECORDS.read(spark, data_dir))


def compute_category_rollup(records: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Roll up one year's totals at four levels: overall, major category, minor category and city.

    ``depth`` distinguishes a subtotal from a group whose key is null in the data.
    """
    levels = ("major_category", "minor_category", "city")
    leaf_totals = (
        records.filter(col("year") == str(year))
        .groupBy(*levels)
        .agg(
            count("*").alias("rows"),
            F.sum(parse_finite_number(col("value"))).alias("sum"),
        )
    )
    depth = len(levels) - bit_count(grouping_id())
    rolled_up = leaf_totals.rollup(*levels).agg(
        depth.alias("depth"),
        F.sum("rows").alias("records"),
        F.sum("sum").alias("convictions"),
    )
    return rolled_up.select("depth", *levels, "records", "convictions")


def crime_category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break the 2016 convictions down by category and city, with subtotals and a grand total."""
    return compute_category_rollup(CRIME_RECORDS.read(spark, data_dir))


def rank_top_areas(
    records: DataFrame, year: int = REPORT_YEAR, places: int = 10
) -> DataFrame:
    """Rank the top areas per major category by convictions in ``year``; area code breaks ties."""
    keys = ("major_category", "city_code")
    totals = _sum_convictions(
        filter_not_null(records, keys).filter(col("year") == str(year)), *keys
    )
    order = [desc("convictions"), asc("city_code")]
    ranked = top_n_per_group(totals, ["major_category"], order, places)
    return ranked.select("major_category", "place", "city_code", "convictions")


def crime_top_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten areas with the most convictions in 2016 for each major category."""
    return rank_top_areas(CRIME_RECORDS.read(spark, data_dir))


def compute_rolling_year_totals(records: DataFrame) -> DataFrame:
    """Return each area's monthly convictions and their rolling sum over 12 calendar months."""
    monthly_totals = _sum_convictions(
        filter_valid_months(filter_not_null(records, ["city_code"])),
        "city_code",
        "year",
        "month",
    )
    month_index = col("year") * 12 + col("month")
    trailing_window = (
        Window.partitionBy("city_code").orderBy(month_index).rangeBetween(-11, 0)
    )
    return monthly_totals.withColumns(
        {
            "trailing_convictions": F.sum("convictions").over(trailing_window),
            "months_reported": count("*").over(trailing_window).cast("int"),
        }
    )


def crime_rolling_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly convictions per area, with a trailing 12-month total to smooth seasonality."""
    return compute_rolling_year_totals(CRIME_RECORDS.read(spark, data_dir))
