"""Cluster areas by their distribution of convictions across categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rillworks.operators.clustering import cluster_points
from rillworks.plans.crime.records import filter_not_null, filter_numeric_values
from rillworks.sources.tables import CRIME_RECORDS
from rillworks.storage import materialize

NUM_AREA_CLUSTERS = 5


def compute_area_shares(records: DataFrame) -> DataFrame:
    """Return each area's total ``convictions`` and each major category's ``share`` of it."""
    keys = ["city_code", "major_category"]
    positive_records = filter_numeric_values(filter_not_null(records, keys)).filter(
        col("convictions") > 0
    )
    category_totals = positive_records.groupBy(*keys).agg(
        F.sum("convictions").alias("sum")
    )
    area_totals = category_totals.groupBy("city_code").agg(
        F.sum("sum").alias("convictions")
    )
    share = (col("sum") / col("convictions")).alias("share")
    return category_totals.join(area_totals, "city_code").select(
        *keys, "convictions", share
    )


def cluster_areas(records: DataFrame, types: int = NUM_AREA_CLUSTERS) -> DataFrame:
    """Return each area's ``cluster`` and the squared ``distance`` of its shares to the centroid."""
    shares = materialize(compute_area_shares(records), "area-shares")
    features = shares.select("city_code", "major_category", "share").toDF(
        "point", "axis", "value"
    )
    assignments = cluster_points(features, types).withColumnRenamed(
        "point", "city_code"
    )
    return (
        shares.select("city_code", "convictions")
        .distinct()
        .join(assignments, "city_code")
    )


def crime_area_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group areas into five clusters by their share of convictions in each major category."""
    return cluster_areas(CRIME_RECORDS.read(spark, data_dir))
