"""Route validated rows to a typed table or to quarantine.

Both are partitions of a single output, partitioned by ``OUTCOME``. The input is therefore parsed
once and one commit covers both, so a crash cannot leave a row in both partitions or in neither.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from rillworks.storage import Location
from rillworks.streaming.sinks import AppendSink

OUTCOME = "outcome"
TYPED = "typed"
QUARANTINE = "quarantine"


class QuarantineSink(AppendSink):
    """Append rows from ``route_by_status``, partitioned by outcome and then ``partition_by``."""

    def __init__(self, partition_by: Sequence[str] = ()):
        super().__init__([OUTCOME, *partition_by])

    def read_aside(self, folder: Location) -> DataFrame:
        return get_quarantined_rows(self.read(folder))


def route_by_status(
    validated_df: DataFrame,
    lineage_columns: Sequence[str],
    typed: Sequence[str],
    raw: Sequence[str],
) -> DataFrame:
    """Keep the ``typed`` columns where ``status`` is ``ok``, and the ``raw`` columns otherwise.

    Every row keeps its ``status`` and the ``lineage_columns`` that identify its source.
    """
    is_valid = col("status") == "ok"
    return validated_df.select(
        when(is_valid, TYPED).otherwise(QUARANTINE).alias(OUTCOME),
        *lineage_columns,
        "status",
        *(when(is_valid, col(name)).alias(name) for name in typed),
        *(when(~is_valid, col(name)).alias(name) for name in raw),
    )


def get_typed_rows(stored_df: DataFrame) -> DataFrame:
    """Return the typed rows, scanning only their partition."""
    return stored_df.filter(col(OUTCOME) == TYPED).drop(OUTCOME, "status")


def get_quarantined_rows(stored_df: DataFrame) -> DataFrame:
    """Return the quarantined rows with their failure ``reason``, scanning only their partition."""
    quarantined_df = stored_df.filter(col(OUTCOME) == QUARANTINE)
    return quarantined_df.drop(OUTCOME).withColumnRenamed("status", "reason")
