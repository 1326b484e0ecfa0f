"""Helpers for increasing parallelism when a single Spark job would leave cores idle."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, spark_partition_id

Result = TypeVar("Result")

SALT_BUCKETS = 64

# Thread-local properties for the job group, description, cancellation and scheduler pool.
_JOB_PROPERTIES = (
    "spark.jobGroup.id",
    "spark.job.description",
    "spark.job.interruptOnCancel",
    "spark.scheduler.pool",
)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ensure_scan_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ``df`` only if scanning it would leave at least half the cores idle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if 2 * df.rdd.getNumPartitions() <= cores else df


def salt_key() -> Column:
    """Return a salt column that spreads input partitions across ``SALT_BUCKETS`` groups.

    Every task emits one sketch per group regardless of its row count, so with many tasks a single
    reducer cannot merge them all. Salting merges in two stages: per bucket, then across buckets.
    """
    return pmod(spark_partition_id(), lit(SALT_BUCKETS)).alias("lane")


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent actions concurrently in the caller's job group and return their results."""
    context = spark.sparkContext
    properties = {name: context.getLocalProperty(name) for name in _JOB_PROPERTIES}

    def run(action: Callable[[], Result]) -> Result:
        for name, value in properties.items():
            context.setLocalProperty(name, value)
        return action()

    with ThreadPoolExecutor(len(actions)) as pool:
        return list(pool.map(run, actions))
