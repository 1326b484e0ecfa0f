"""Skew-resistant joins of group aggregates back to their source rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, lit, struct, when

from rillworks.operators.parallelism import get_shuffle_partitions

GROUP_SIZE = "group_size"

# Smaller groups cannot overload a task, whatever fraction of the table they make up.
_MIN_HOT_KEY_ROWS = 1000


def aggregate_by_key(df: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Return one row per ``key`` with the named ``aggregates`` and a ``GROUP_SIZE`` column."""
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return df.groupBy(key).agg(count("*").alias(GROUP_SIZE), *agg_exprs)


def join_group_aggregates(
    df: DataFrame, aggregates_df: DataFrame, key: str, total_rows: int
) -> DataFrame:
    """Left join ``aggregates_df``, whose group sizes sum to at most ``total_rows``, to ``df``.

    A key is hot if it would fill more than one shuffle partition, so there are fewer hot keys than
    partitions. Their aggregates are broadcast, and their rows are salted to avoid join skew.
    """
    agg_cols = [name for name in aggregates_df.columns if name not in (key, GROUP_SIZE)]
    if total_rows <= _MIN_HOT_KEY_ROWS:
        return df.join(aggregates_df.drop(GROUP_SIZE), key, "left")
    hot_key_threshold = max(
        total_rows / get_shuffle_partitions(df.sparkSession), _MIN_HOT_KEY_ROWS
    )
    hot_keys_df = aggregates_df.filter(col(GROUP_SIZE) > hot_key_threshold).select(
        key, struct(*agg_cols).alias("_hub")
    )
    all_keys_df = aggregates_df.select(
        key, lit(0).alias("_salt"), struct(*agg_cols).alias("_other")
    )
    salt = when(col("_hub").isNull(), 0).otherwise(F.hash(*df.columns))
    return (
        df.join(broadcast(hot_keys_df), key, "left")
        .withColumn("_salt", salt)
        .join(all_keys_df, [key, "_salt"], "left")
        .select(
            *df.columns,
            *(coalesce("_hub", "_other")[name].alias(name) for name in agg_cols),
        )
    )
