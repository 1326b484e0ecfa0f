"""Gap detection for integer sequences, such as offsets or months."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_get,
    bit_or,
    bitwise_not,
    call_function,
    col,
    inline,
    lag,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
)

_BLOCK_BITS = 6
_BLOCK_SIZE = 2**_BLOCK_BITS
_LEVEL_BITS = 22


def find_missing_ranges(
    df: DataFrame, keys: Sequence[str], sequence_col: Column, bits: int = 64
) -> DataFrame:
    """Return one row per key and maximal gap, from ``first_missing`` to ``last_missing``.

    Only gaps between two present values are reported. ``bits`` is the values' maximum bit width.

    Adjacent spans of present values are compared within buckets of 2**22 values. Each bucket is
    then reduced to its min and max, which are compared within buckets 2**22 times as wide, until
    one bucket covers the key. This caps window partitions at 2**22 rows regardless of key skew.
    """
    spans_df = _find_present_ranges(df, keys, sequence_col.cast("long"))
    gap_dfs = []
    for shift in range(_LEVEL_BITS, bits, _LEVEL_BITS):
        bucketed_df = spans_df.withColumn("range", shiftright("first", shift))
        gap_dfs.append(
            _find_gaps_between_spans(bucketed_df, [*keys, "range"]).drop("range")
        )
        spans_df = bucketed_df.groupBy(*keys, "range").agg(
            F.min("first").alias("first"), F.max("last").alias("last")
        )
    return reduce(
        DataFrame.unionByName, gap_dfs, _find_gaps_between_spans(spans_df, keys)
    )


def _find_present_ranges(
    df: DataFrame, keys: Sequence[str], sequence_col: Column
) -> DataFrame:
    """Return spans of consecutive values, shuffling them as bitmaps of 64 values per row."""
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(sequence_col, _BLOCK_SIZE).cast("int")
    )
    bitmaps_df = df.groupBy(
        *keys, shiftright(sequence_col, _BLOCK_BITS).alias("block")
    ).agg(bit_or(bit_mask).alias("present"))

    def find_boundaries(shifted_bitmap: Column) -> Column:
        boundary_bits = col("present").bitwiseAND(bitwise_not(shifted_bitmap))
        positions = sequence(lit(0), lit(_BLOCK_SIZE - 1))
        return F.filter(positions, lambda pos: bit_get(boundary_bits, pos) == 1)

    spans = arrays_zip(
        find_boundaries(shiftleft("present", 1)).alias("first"),
        find_boundaries(shiftrightunsigned("present", 1)).alias("last"),
    )
    block_start = col("block") * _BLOCK_SIZE
    return bitmaps_df.select(*keys, "block", inline(spans)).select(
        *keys,
        (block_start + col("first")).alias("first"),
        (block_start + col("last")).alias("last"),
    )


def _find_gaps_between_spans(
    spans_df: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    previous_end = lag("last").over(
        Window.partitionBy(*partition_cols).orderBy("first")
    )
    return spans_df.select(
        *partition_cols,
        (previous_end + 1).alias("first_missing"),
        (col("first") - 1).alias("last_missing"),
    ).filter(col("first_missing") <= col("last_missing"))
