"""Incremental recomputation of results that arbitrarily late input can change.

A state store would have to retain all input for such results, with each key in a single task. The
input is stored in Parquet instead, sorted by event-time ``PERIOD`` so scans skip unaffected periods.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from rillworks.storage import Location
from rillworks.streaming.pruning import (
    compute_bounding_boxes,
    merge_adjacent_boxes,
    is_in_any_box,
)
from rillworks.streaming.sinks import (
    BatchSink,
    BatchWriter,
    Transform,
    UpsertSink,
    identity,
)
from rillworks.streaming.versions import (
    VersionedTable,
    union_with_versions,
    select_versions_to_compact,
)

PERIOD = "period"
IS_NEW = "is_new"

_BATCH_NO = "_batch_no"


class AffectedPeriods:
    """The periods containing rows of ``new_df``. May include nearby periods if there are many."""

    def __init__(self, new_df: DataFrame):
        self._ranges = [
            period_range
            for (period_range,) in compute_bounding_boxes(new_df, (PERIOD, PERIOD))
        ]

    def around(self, before: int, after: int, column: str = PERIOD) -> Column:
        """Match ``column`` against the affected periods, widened by ``before`` and ``after``."""
        widened_ranges = [
            ((first - before, last + after),) for first, last in self._ranges
        ]
        return is_in_any_box(merge_adjacent_boxes(widened_ranges), column)


@dataclass(frozen=True)
class IncrementalRecomputeSink(BatchSink):
    """Store the input, reduced by ``condense``, and upsert the results that each batch changes.

    ``compute`` handles the first batch and returns all results, one row per key. ``revise``
    receives all input with an ``IS_NEW`` column and must return at least the results changed by
    the new rows. The stored input files are sorted by ``sort_by``.
    """

    keys: Sequence[str]
    compute: Transform
    revise: Transform
    condense: Transform = identity
    sort_by: Sequence[str] = (PERIOD,)
    mode = "append"

    @property
    def _results(self) -> UpsertSink:
        return UpsertSink(self.keys, rank=[_BATCH_NO])

    def open(self, folder: Location) -> BatchWriter:
        input_table = VersionedTable(folder / "inputs")
        upsert = self._results.open(folder / "results")

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_id_col = lit(batch_id).cast("long")
            previous_versions = input_table.versions(before=batch_id)
            versions_to_compact = select_versions_to_compact(previous_versions)
            new_df = self.condense(batch_df).withColumn(_BATCH_NO, batch_id_col)
            merged_df = union_with_versions(
                new_df, versions_to_compact
            ).sortWithinPartitions(*self.sort_by)
            input_table.write(batch_id, merged_df, replacing=versions_to_compact)

            history_df = input_table.read(new_df.schema).withColumn(
                IS_NEW, col(_BATCH_NO) == batch_id_col
            )
            updates_df = (self.revise if previous_versions else self.compute)(
                history_df.drop(_BATCH_NO)
            )
            upsert(updates_df.withColumn(_BATCH_NO, batch_id_col), batch_id)

        return write_batch

    def read(self, folder: Location) -> DataFrame:
        return self._results.read(folder / "results").drop(_BATCH_NO)

    def tables(self, folder: Location) -> list[VersionedTable]:
        return [VersionedTable(folder / "inputs"), VersionedTable(folder / "results")]

    def preview(self, batch_df: DataFrame) -> DataFrame:
        return self.condense(batch_df)
