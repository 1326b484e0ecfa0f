"""Running window aggregates for skewed keys that are too large for one task.

A window partitioned by key sends all rows of a key to one task. ``SlicedOrder`` samples the data,
range-partitions each hot key into slices of similar size, and partitions the window by key and
slice. Contributions from other slices are aggregated to one row per slice and merged afterwards.
Sampling only determines the slice boundaries; results are exact for any boundaries.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    from_json,
    get,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from rillworks.storage import materialize

# Target rows per slice. Slices grow larger if more than ``MAX_CUTS`` boundaries would be needed.
SLICE_ROWS_SETTING = "spark.rillworks.sliceRows"
DEFAULT_SLICE_ROWS = 30_000
MAX_CUTS = 16_383
SLICE_NO = "_slice_no"

_SAMPLES_PER_SLICE = 8

# Below this many slices, finding the boundaries takes longer than using a single task.
_MIN_SLICES = 8


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate of ``column`` over ``frame``. Partial results ``combine`` in any order."""

    column: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    frame: Callable[[WindowSpec, Sequence[str]], WindowSpec]


def _preceding_frame(group: WindowSpec, order: Sequence[str]) -> WindowSpec:
    return group.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)


def _following_frame(group: WindowSpec, order: Sequence[str]) -> WindowSpec:
    # An unboundedFollowing frame takes quadratic time, so reverse the sort order instead.
    return group.orderBy(*map(desc, order)).rowsBetween(Window.unboundedPreceding, -1)


def _partition_frame(group: WindowSpec, order: Sequence[str]) -> WindowSpec:
    return group


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left, lit(0)) + coalesce(right, lit(0))


def sum_before(column: Column) -> WindowAggregate:
    """Return the sum over the key's preceding rows, or 0 if there are none."""
    return WindowAggregate(column, F.sum, _null_safe_add, _preceding_frame)


def max_before(column: Column) -> WindowAggregate:
    """Return the maximum over the key's preceding rows, or null if there is none."""
    return WindowAggregate(column, F.max, greatest, _preceding_frame)


def sum_after(column: Column) -> WindowAggregate:
    """Return the sum over the key's following rows, or 0 if there are none."""
    return WindowAggregate(column, F.sum, _null_safe_add, _following_frame)


def min_after(column: Column) -> WindowAggregate:
    """Return the minimum over the key's following rows, or null if there is none."""
    return WindowAggregate(column, F.min, least, _following_frame)


def sum_overall(column: Column) -> WindowAggregate:
    """Return the sum over all rows of the key."""
    return WindowAggregate(column, F.sum, _null_safe_add, _partition_frame)


def min_overall(column: Column) -> WindowAggregate:
    """Return the minimum over all rows of the key."""
    return WindowAggregate(column, F.min, least, _partition_frame)


class SlicedOrder:
    """A per-key row ordering in which hot keys are range-partitioned into slices.

    The constructor eagerly counts and samples ``rows``. ``scan`` then accepts any DataFrame with
    similarly distributed ``keys`` and ``order`` columns, such as ``rows`` after an expensive
    filter. The ``order`` columns must be integers or strings, and jointly unique within a key.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self._keys = list(keys)
        self._order = list(order)
        key_hash = xxhash64(lit(0), *keys)
        self._place = struct(key_hash.alias("key_hash"), *order)
        sort_keys = rows.select(self._place.alias("place")).select("place.*")
        self._place_type: StructType = sort_keys.schema
        self._cuts = _sample_slice_boundaries(sort_keys)
        self._is_cut = key_hash.isin(
            sorted({boundary.key_hash for boundary in self._cuts})
        )

    def previous(self, value: Column) -> WindowAggregate:
        """Return the key's last preceding non-null ``value``, as the struct field ``value``."""
        return max_before(
            when(value.isNotNull(), struct(*self._order, value.alias("value")))
        )

    def prepared(self, rows: DataFrame) -> DataFrame:
        """Materialize expensive ``rows`` if a key is sliced, as ``scan`` then reads them twice."""
        return materialize(rows, "sliced") if self._cuts else rows

    def sliced(self, rows: DataFrame) -> DataFrame:
        """Add ``SLICE_NO``: the number of boundaries at or before a row, or 0 for unsliced keys.

        The binary search is unrolled into one projection per bit so that Spark can compile it.
        """
        sort_key = when(self._is_cut, self._place)
        sliced_df = rows.withColumns({"_place": sort_key, SLICE_NO: lit(0)})
        for bit in reversed(range(len(self._cuts).bit_length())):
            midpoints = self._literal(self._cuts[2**bit - 1 :: 2 ** (bit + 1)])
            bit_value = when(get(midpoints, SLICE_NO) <= col("_place"), 1).otherwise(0)
            sliced_df = sliced_df.withColumn(SLICE_NO, 2 * col(SLICE_NO) + bit_value)
        return sliced_df.drop("_place")

    def scan(self, rows: DataFrame, **aggs: WindowAggregate) -> DataFrame:
        """Add one column per window aggregate, shuffling ``rows`` once."""
        if self._cuts:
            group = [SLICE_NO, *self._keys]
            within_slice = self._within(
                self.sliced(rows), [xxhash64(*group), *group], aggs
            )
            # The broadcast side has one row per slice of a hot key: at most 2 * MAX_CUTS rows.
            other_slices = broadcast(self._from_other_slices(rows, aggs))
            partials = within_slice.withColumn("_slice", self._slice()).join(
                other_slices, "_slice", "left"
            )
            cross_slice = {name: col("_outside")[name] for name in aggs}
        else:
            partials = self._within(rows, self._keys, aggs)
            cross_slice = dict.fromkeys(aggs, lit(None))
        combined = {
            name: agg.combine(col(name), cross_slice[name])
            for name, agg in aggs.items()
        }
        return partials.withColumns(combined).select(*rows.columns, *aggs)

    def _within(
        self,
        rows: DataFrame,
        group: Sequence[str | Column],
        aggs: dict[str, WindowAggregate],
    ) -> DataFrame:
        window = Window.partitionBy(*group)
        return rows.withColumns(
            {
                name: agg.aggregate(agg.column).over(agg.frame(window, self._order))
                for name, agg in aggs.items()
            }
        )

    def _literal(self, boundaries: Sequence[Row]) -> Column:
        as_json = json.dumps([boundary.asDict() for boundary in boundaries])
        return from_json(lit(as_json), ArrayType(self._place_type))

    def _slice(self) -> Column:
        """Return the slice number and key columns as a struct, for use as a null-safe join key."""
        return struct(SLICE_NO, *self._keys)

    def _from_other_slices(
        self, rows: DataFrame, aggs: dict[str, WindowAggregate]
    ) -> DataFrame:
        per_slice = (
            self.sliced(rows.filter(self._is_cut))
            .groupBy(SLICE_NO, *self._keys)
            .agg(*(agg.aggregate(agg.column).alias(name) for name, agg in aggs.items()))
        )
        key_window = Window.partitionBy(*self._keys)

        def aggregate_other_slices(name: str, agg: WindowAggregate) -> Column:
            frames = (
                (_preceding_frame, _following_frame)
                if agg.frame is _partition_frame
                else (agg.frame,)
            )
            partials = (
                agg.aggregate(col(name)).over(frame(key_window, [SLICE_NO]))
                for frame in frames
            )
            return reduce(agg.combine, partials).alias(name)

        cross_slice = struct(
            *(aggregate_other_slices(name, agg) for name, agg in aggs.items())
        )
        return per_slice.select(
            self._slice().alias("_slice"), cross_slice.alias("_outside")
        )


def _sample_slice_boundaries(sort_keys: DataFrame) -> list[Row]:
    """Return sorted, evenly spaced boundaries from a sample. Keys smaller than a slice get none."""
    rows_per_slice = int(
        sort_keys.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))
    )
    row_count = sort_keys.count()
    num_slices = min(row_count // rows_per_slice, MAX_CUTS + 1)
    if num_slices < _MIN_SLICES:
        return []
    sample_size = num_slices * _SAMPLES_PER_SLICE
    oversampled = sort_keys.sample(
        fraction=min(2 * sample_size / row_count, 1.0), seed=0
    )
    sample = oversampled.orderBy(xxhash64(*sort_keys.columns)).limit(sample_size)
    sorted_sample = sample.orderBy(*sort_keys.columns).collect()
    samples_by_key = (
        list(samples)
        for _, samples in groupby(sorted_sample, key=lambda row: row.key_hash)
    )
    return [
        row
        for samples in samples_by_key
        for row in samples[_SAMPLES_PER_SLICE::_SAMPLES_PER_SLICE]
    ]
