"""Late data handling: watermarked daily counts and a sink that stores late records separately."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, greatest, lit, unix_micros, when, window

from rillworks.functions.instants import DAY, parse_duration_micros, period_start
from rillworks.storage import Location
from rillworks.streaming.ledger import BatchLedger, build_ledger_aggregates
from rillworks.streaming.plain import AppendOnlyTable
from rillworks.streaming.quarantine import OUTCOME
from rillworks.streaming.sinks import (
    BatchWriter,
    AppendOnlyTableSink,
    Transform,
    identity,
)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# To support chained stateful operators, Spark filters late rows by the previous batch's watermark.
# This setting makes it use the current one, so a window accepts no records once it can be closed.
CURRENT_WATERMARK_CONF = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}

# By default, Spark runs a no-data batch when the watermark advances, to close windows immediately.
ONLY_DATA_BATCHES_CONF = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}

_DAY_END, _MOVES_TO = "_day_end", "_moves_to"


def count_per_day(
    records_df: DataFrame,
    watermark_delay: str,
    *keys: str,
    counted: Transform = identity,
) -> DataFrame:
    """Count the rows returned by ``counted`` per UTC day and key, for ``ClosedDaysSink``.

    A daily window is emitted when the watermark, lagging by ``watermark_delay``, reaches its end.
    Spark's watermark starts at the Unix epoch and would drop older records even in the first batch,
    so their event time is clamped to the epoch while their ``window_start`` is preserved.

    Spark only reports the number of dropped groups, and only in memory. The stream therefore also
    has a narrow row per record, so the sink can count late records in the job that writes the batch.
    """
    events_df = records_df.withColumns(
        {
            "window_start": period_start(col("timestamp"), DAY),
            "event_time": greatest("timestamp", lit(EPOCH)),
        }
    )
    counts_df = (
        counted(events_df.withWatermark("event_time", watermark_delay))
        .groupBy(window("event_time", "1 day"), "window_start", *keys)
        .agg(count("*").alias("n"))
        .drop("window")
    )
    arrivals_df = events_df.select(
        "arrived_at",
        (unix_micros(period_start(col("event_time"), DAY)) + DAY).alias(_DAY_END),
        (unix_micros("event_time") - parse_duration_micros(watermark_delay)).alias(
            _MOVES_TO
        ),
    )
    return counts_df.unionByName(arrivals_df, allowMissingColumns=True)


class ClosedDaysSink(AppendOnlyTableSink):
    """Append windows closed by ``count_per_day`` and count dropped records in a ``BatchLedger``."""

    def open(self, folder: Location) -> BatchWriter:
        table = AppendOnlyTable(folder)
        ledger = BatchLedger(folder)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            observation = Observation()
            is_late = col(_DAY_END) <= ledger.watermark(batch_id)
            aggregates = [
                *build_ledger_aggregates(col(_MOVES_TO), is_late),
                count("n").alias("emitted"),
            ]
            table.add(
                batch_id, self.preview(batch_df.observe(observation, *aggregates))
            )
            ledger.enter(batch_id, observation.get, emits_late=True)

        return write_batch

    def preview(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.filter(col("n").isNotNull()).drop(
            "arrived_at", _DAY_END, _MOVES_TO
        )


@dataclass(frozen=True)
class LateRecordRoutingSink(AppendOnlyTableSink):
    """Append on-time records (parsed ``timely`` columns) and late records to separate partitions.

    A record is late if its ``timestamp`` is more than ``delay`` microseconds behind the maximum of
    all previous batches. Late records keep their ``raw`` columns. Spark's watermark cannot do this:
    it drops nothing from a stateless stream and does not expose rows dropped from a stateful one.
    All state is in the ``BatchLedger``. Each batch is read and written once, without a shuffle.
    """

    delay: int
    parse: Transform
    timely: Sequence[str]
    raw: Sequence[str]

    def open(self, folder: Location) -> BatchWriter:
        table = AppendOnlyTable(folder)
        ledger = BatchLedger(folder)
        event_micros = unix_micros("timestamp")

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            observation = Observation()
            is_late = (event_micros < ledger.watermark(batch_id)).eqNullSafe(True)
            parsed_df = self.parse(
                batch_df.observe(
                    observation,
                    *build_ledger_aggregates(event_micros - self.delay, is_late),
                )
            )
            column_conditions = {name: ~is_late for name in self.timely}
            column_conditions |= {
                name: is_late | column_conditions.get(name, False) for name in self.raw
            }
            routed_df = parsed_df.select(
                *(
                    when(condition, col(name)).alias(name)
                    for name, condition in column_conditions.items()
                ),
                when(is_late, "late").otherwise("timely").alias(OUTCOME),
            )
            table.add(batch_id, routed_df, OUTCOME)
            ledger.enter(batch_id, observation.get)

        return write_batch

    def read(self, folder: Location) -> DataFrame:
        return (
            super().read(folder).filter(col(OUTCOME) == "timely").select(*self.timely)
        )

    def read_aside(self, folder: Location) -> DataFrame:
        return super().read(folder).filter(col(OUTCOME) == "late").select(*self.raw)

    def preview(self, batch_df: DataFrame) -> DataFrame:
        return self.parse(batch_df).select(*self.timely)
