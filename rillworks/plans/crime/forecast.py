"""Forecast one year of monthly convictions for every series.

The model is (level + trend) x seasonal factor. Seasonality is pooled by major category, because a
single series has too few convictions to estimate it. Level and trend are fitted per series by
weighted linear regression on seasonally adjusted values. Recent years get more weight, and the
slope is shrunk towards zero unless many convictions support it. Fitting needs only sums, computed
in two passes over the history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
)

from rillworks.operators.lookup import LookupTable
from rillworks.plans.crime.records import REPORT_YEAR, SERIES_KEY, get_monthly_figures
from rillworks.sources.tables import CRIME_RECORDS

# Weights decay exponentially per year. Age is capped so that they never underflow to zero.
YEARLY_DECAY = 0.7
MAX_AGE = 40

# Prior strength for no seasonality (in convictions) and no trend (in convictions x years squared).
SEASON_PRIOR = 10.0
TREND_PRIOR = 200.0

# Values are clipped to this magnitude so that sums cannot overflow.
_MAX_FIGURE = 1e100
_DECIMALS = 6


def compute_seasonal_factors(history: DataFrame) -> DataFrame:
    """Return ``seasons`` per major category: a map from month to its ratio to the overall mean."""
    monthly_totals = history.groupBy("major_category", "month").agg(
        F.sum(F.abs("convictions")).alias("sum"), count("*").alias("rows")
    )
    category_window = Window.partitionBy("major_category")
    baseline = (
        col("rows")
        * F.sum("sum").over(category_window)
        / F.sum("rows").over(category_window)
    )
    factor = (col("sum") + SEASON_PRIOR) / (baseline + SEASON_PRIOR)
    return (
        monthly_totals.withColumn("factor", factor)
        .groupBy("major_category")
        .agg(map_from_entries(collect_list(struct("month", "factor"))).alias("seasons"))
    )


def _seasonal_factor() -> Column:
    return coalesce(try_element_at("seasons", "month"), lit(1.0))


def _month_midpoint(year_offset: Column) -> Column:
    """Return the midpoint of the month, in years from the start of the forecast year."""
    return year_offset + (col("month") - 0.5) / 12


def fit_trend_lines(history_with_factors: DataFrame, year: int) -> DataFrame:
    """Fit each series' ``level`` at time ``centre`` and its relative ``slope`` per year."""
    weight = F.pow(lit(YEARLY_DECAY), least(year - 1 - col("year"), lit(MAX_AGE)))
    time = _month_midpoint(col("year") - year)
    exposure = weight * _seasonal_factor()
    observed = weight * col("convictions")
    sums = history_with_factors.groupBy(*SERIES_KEY).agg(
        F.sum(exposure).alias("exposure"),
        F.sum(exposure * time).alias("exposure_time"),
        F.sum(exposure * time * time).alias("exposure_time2"),
        F.sum(observed).alias("observed"),
        F.sum(observed * time).alias("observed_time"),
    )
    level = col("observed") / col("exposure")
    centre = col("exposure_time") / col("exposure")
    sum_squares = col("exposure_time2") - col("exposure_time") * centre
    sum_cross_products = col("observed_time") - col("observed") * centre
    slope = sum_cross_products / (F.abs(level * sum_squares) + TREND_PRIOR)
    return sums.select(
        *SERIES_KEY, level.alias("level"), centre.alias("centre"), slope.alias("slope")
    )


def forecast_year(records: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Forecast each month of ``year`` for every series with prior data, using only prior years."""
    clipped = least(greatest("convictions", lit(-_MAX_FIGURE)), lit(_MAX_FIGURE))
    history = (
        get_monthly_figures(records)
        .filter(col("year") < year)
        .withColumn("convictions", clipped)
    )
    seasonal_lookup = LookupTable.stored(
        compute_seasonal_factors(history), ["major_category"]
    )
    trend_lines = fit_trend_lines(
        seasonal_lookup.join(history, spread_by=[*SERIES_KEY, "year", "month"]), year
    )

    months = seasonal_lookup.join(trend_lines, spread_by=SERIES_KEY).withColumn(
        "month", explode(sequence(lit(1), lit(12)))
    )
    trend = F.abs("level") * col("slope") * (_month_midpoint(lit(0)) - col("centre"))
    forecast = greatest((col("level") + trend) * _seasonal_factor(), lit(0.0))
    # Round the result, because the last digits of a floating-point sum depend on row order.
    return months.select(
        *SERIES_KEY, "month", bround(forecast, _DECIMALS).alias("forecast")
    )


def crime_area_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each area's monthly convictions per category in 2016 from earlier years."""
    return forecast_year(CRIME_RECORDS.read(spark, data_dir))
