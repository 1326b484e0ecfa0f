"""Data-skipping filters that limit a scan of sorted history to the ranges a batch affects.

Parquet predicate pushdown works with literals but not joins, and a filter can hold only a limited
number of them. The affected ranges are therefore covered by a capped number of bounding boxes:
exact when there are few ranges, coarser when there are many. The filter may match extra rows but
never misses one. Boxes are merged when their union is also a box, since every predicate has to be
planned, compiled and evaluated for each row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, lit

from rillworks.operators.ranking import top_n_per_group

MAX_BOXES = 256

# Candidate bit shifts for rounding bounds. The last keeps only the sign, so it always fits the cap.
_ROUNDING_SHIFTS = (0, 1, 2, 3, 4, 6, 8, 12, 20, 63)

# Inclusive (min, max) bounds for each dimension.
Box = tuple[tuple[int, int], ...]


def compute_bounding_boxes(
    df: DataFrame, *dimensions: tuple[str | Column, str | Column]
) -> list[Box]:
    """Cover all rows' integer (min, max) ranges at the finest resolution within ``MAX_BOXES``."""
    bounds_df = df.select(
        array(*(bound for dimension in dimensions for bound in dimension)).alias(
            "edges"
        )
    )
    rounded_df = (
        bounds_df.distinct()
        .withColumn("bits", explode(lit(list(_ROUNDING_SHIFTS))))
        .withColumn(
            "edges", expr("transform(edges, edge -> shiftright(bigint(edge), bits))")
        )
        .distinct()
    )
    candidates = top_n_per_group(
        rounded_df, ["bits"], [col("edges")], MAX_BOXES + 1
    ).collect()
    shift = min(
        set(_ROUNDING_SHIFTS)
        - {row.bits for row in candidates if row.place > MAX_BOXES}
    )
    return merge_adjacent_boxes(
        tuple(
            (low << shift, (high + 1 << shift) - 1)
            for low, high in zip(bounds[::2], bounds[1::2])
        )
        for bounds in (row.edges for row in candidates if row.bits == shift)
    )


def merge_adjacent_boxes(boxes: Iterable[Box]) -> list[Box]:
    """Merge boxes that are adjacent or overlapping in one dimension and identical in the rest."""
    boxes = list(boxes)
    for _ in range(len(boxes[0]) if boxes else 0):
        merged: list[Box] = []
        for *other_dims, (low, high) in sorted(boxes):
            if (
                merged
                and merged[-1][1:] == tuple(other_dims)
                and low <= merged[-1][0][1] + 1
            ):
                (low, previous_high), *_ = merged.pop()
                high = max(high, previous_high)
            # Rotate the processed dimension to the front so that each is last in exactly one pass.
            merged.append(((low, high), *other_dims))
        boxes = merged
    return sorted(boxes)


def any_of(conditions: Iterable[str]) -> Column:
    return expr(" OR ".join(conditions) or "false")


def is_in_any_box(boxes: Iterable[Box], *columns: str) -> Column:
    """Build a predicate matching rows whose ``columns`` fall within any of the ``boxes``."""
    return any_of(
        " AND ".join(
            f"`{name}` BETWEEN {low} AND {high}"
            for name, (low, high) in zip(columns, box)
        )
        for box in boxes
    )
