"""Top-N selection and deduplication per group, with rows pruned in each task before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, xxhash64


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str | Column],
    order: Sequence[Column],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Keep the first ``n`` rows of each group and add their 1-based rank as ``rank_col``.

    Spark plans a filter on ``row_number`` as a window group limit on both sides of the shuffle, so
    a task sends at most ``n`` rows per group. This optimisation applies for ``n`` up to 1,000.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in ``order``."""
    # Lead with a hash: Spark sorts numbers much faster than strings with a common prefix.
    return top_n_per_group(df, [xxhash64(keys[0]), *keys], order, 1, "_place").drop(
        "_place"
    )


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``order_cols`` (nulls lowest)."""
    return first_per_key(df, keys, [desc(name) for name in order_cols])
