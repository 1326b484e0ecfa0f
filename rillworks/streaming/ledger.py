"""Persistent late data metrics: the watermark and late record count for each batch."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, min_by, timestamp_micros

from rillworks.functions.instants import utc_date
from rillworks.storage import Location
from rillworks.streaming.versions import NoOutputError

log = logging.getLogger(__name__)

_SCHEMA = (
    "batch_no long, run_no int, arrival_date date, watermark long, records long, "
    "late_records long, late_so_far long, emitted long, closed_on date"
)
_INITIAL_ENTRY = {
    "run_no": 0,
    "arrival_date": None,
    "next_watermark": None,
    "late_so_far": 0,
}


def build_ledger_aggregates(
    candidate_watermark: Column, is_late: Column
) -> list[Column]:
    """Build the aggregates for a ``BatchLedger``. Rows with ``arrived_at`` set count as records."""
    return [
        count("arrived_at").alias("records"),
        utc_date(F.max("arrived_at")).cast("string").alias("arrival_date"),
        count_if(is_late).alias("late_records"),
        F.max(candidate_watermark).alias("next_watermark"),
    ]


class BatchLedger:
    """Stores one JSON file per batch in a job's output folder. Timestamps are epoch microseconds.

    Each entry is derived from its batch and the previous entry, so a retried batch uses the same
    watermark as its first attempt and is recorded only once.
    """

    def __init__(self, output: Location):
        self._folder = output / "_ledger"
        self._run_no: int | None = None

    def exists(self) -> bool:
        return self._folder.exists()

    def watermark(self, batch_id: int) -> Column:
        """Return the watermark from prior batches. The first batch gets null and drops nothing."""
        return lit(self._entry(batch_id - 1)["next_watermark"]).cast("long")

    def enter(
        self, batch_id: int, metrics: Mapping[str, Any], emits_late: bool = False
    ) -> None:
        """Record a batch's metrics from ``build_ledger_aggregates``, plus ``emitted`` if present.

        Set ``emits_late`` if the job emits a window one batch after the records that closed it.
        """
        previous_entry = self._entry(batch_id - 1)
        self._run_no = self._run_no or previous_entry["run_no"] + 1
        watermarks = {previous_entry["next_watermark"], metrics["next_watermark"]} - {
            None
        }
        arrival_date = metrics["arrival_date"] or previous_entry["arrival_date"]
        entry = {
            **metrics,
            "batch_no": batch_id,
            "run_no": self._run_no,
            "arrival_date": arrival_date,
            "closed_on": previous_entry["arrival_date"] if emits_late else arrival_date,
            "watermark": previous_entry["next_watermark"],
            "next_watermark": max(watermarks, default=None),
            "late_so_far": previous_entry["late_so_far"] + metrics["late_records"],
        }
        (self._folder / f"{batch_id}.json").write_text(json.dumps(entry))
        log.info("%s: %s", self._folder.path, entry)

    def total(self) -> int:
        """Return the total late record count across all batches."""
        batch_ids = (int(name.removesuffix(".json")) for name in self._folder.names())
        return self._entry(max(batch_ids, default=-1))["late_so_far"]

    def read(self) -> DataFrame:
        if not self.exists():
            raise NoOutputError(f"there is no ledger at {self._folder.path}")
        entries_df = self._folder.spark.read.schema(_SCHEMA).json(
            (self._folder / "*.json").path
        )
        return entries_df.withColumn(
            "watermark", timestamp_micros("watermark")
        ).orderBy("batch_no")

    def _entry(self, batch_id: int) -> Mapping[str, Any]:
        if batch_id < 0:
            return _INITIAL_ENTRY
        return json.loads((self._folder / f"{batch_id}.json").read_text())


def summarize_by_arrival_date(ledger_df: DataFrame) -> DataFrame:
    """Summarize the ledger for each arrival date that has records.

    Each row has the date's first run and watermark, and its input, dropped and emitted row counts.
    """
    arrivals_df = (
        ledger_df.filter("records > 0")
        .groupBy("arrival_date")
        .agg(
            F.min("run_no").alias("run_no"),
            F.sum("records").alias("records"),
            min_by("watermark", "batch_no").alias("watermark"),
            F.sum("late_records").alias("dropped"),
        )
    )
    by_close_date = ledger_df.groupBy(col("closed_on").alias("arrival_date"))
    emitted_df = by_close_date.agg(F.sum("emitted").alias("emitted"))
    return arrivals_df.join(emitted_df, "arrival_date", "left").fillna({"emitted": 0})
