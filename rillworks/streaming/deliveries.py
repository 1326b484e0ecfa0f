"""Staging of recorded rows as numbered deliveries: groups of files released to a job together."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros

from rillworks.functions.numbers import floor_divide
from rillworks.operators.lookup import LookupTable
from rillworks.operators.ordered import SlicedOrder, sum_before
from rillworks.sources.drop_folder import LANDED
from rillworks.storage import OwnedLocation

DELIVERY = "delivery"


@dataclass(frozen=True)
class Delivery:
    """A group of files in ``staged``, to be moved to the subfolder ``name`` of ``inbox``."""

    staged: OwnedLocation
    inbox: OwnedLocation
    name: str
    number: int

    def arrive(self) -> None:
        """Move the staged files to the inbox. An empty delivery still triggers a batch."""
        if self.staged.exists():
            self.staged.move_to(self.inbox / self.name)
        else:
            (self.inbox / self.name / "empty").write_text("")

    def withdraw(self) -> None:
        """Delete the replayed copies from the inbox after the job has processed them."""
        (self.inbox / self.name).remove()

    def empty_successor(self) -> Delivery:
        """Return an empty follow-up delivery for the same inbox."""
        return replace(self, staged=self.staged / "nothing", name=f"{self.name}-next")

    def empty_predecessor(self) -> Delivery:
        return replace(
            self, staged=self.staged / "nothing", name=f"{self.name}-previous"
        )


def list_staged_deliveries(
    staging_folder: OwnedLocation, inbox: OwnedLocation, count: int | None
) -> list[Delivery]:
    """List the deliveries in a folder partitioned by ``DELIVERY``, in order.

    If ``count`` is set, return deliveries 0 to ``count - 1``. Otherwise return the non-empty
    deliveries, or a single empty one if there are none.
    """
    inbox.make_folder()
    prefix = f"{DELIVERY}="
    staged_numbers = (
        int(name.removeprefix(prefix))
        for name in staging_folder.names()
        if name.startswith(prefix)
    )
    numbers = range(count) if count else sorted(staged_numbers) or [0]
    return [
        Delivery(staging_folder / f"{prefix}{n}", inbox, f"{DELIVERY}-{n}", n)
        for n in numbers
    ]


def assign_deliveries_by_cutoff(lines: DataFrame, cutoff: datetime) -> DataFrame:
    """Add ``LANDED`` and ``DELIVERY``, which is 0 if the file arrived before ``cutoff``, else 1."""
    files = _get_file_arrival_times(lines).withColumn(
        DELIVERY, (col("landed_at") >= cutoff).cast("int")
    )
    return _with_delivery(lines, files, unix_micros("landed_at").alias(LANDED))


def assign_deliveries_by_file_count(
    lines: DataFrame, files_per_delivery: int
) -> DataFrame:
    """Add ``DELIVERY`` by splitting files into fixed-size groups, ordered by arrival time and name."""
    files = _get_file_arrival_times(lines).withColumn(
        "landed_at", unix_micros("landed_at")
    )
    arrival_order = SlicedOrder(files, [], ["landed_at", "file_name"])
    ranked_files = arrival_order.scan(
        arrival_order.prepared(files), ahead=sum_before(lit(1))
    )
    delivery_number = floor_divide(col("ahead"), files_per_delivery)
    return _with_delivery(lines, ranked_files.withColumn(DELIVERY, delivery_number))


def _get_file_arrival_times(lines: DataFrame) -> DataFrame:
    return lines.groupBy("file_name").agg(F.min("dropped_at").alias("landed_at"))


def _with_delivery(
    lines: DataFrame, files: DataFrame, *extra_cols: Column
) -> DataFrame:
    lookup = LookupTable.stored(
        files.select("file_name", DELIVERY, *extra_cols), ["file_name"]
    )
    return lookup.join(lines, spread_by=["line_no"])
