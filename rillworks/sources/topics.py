"""Kafka topic streams, and starting offsets for topics that are read from files.

A positions table has one row per ``partition_no`` with ``next_offset``, the first offset to
read. A partition without a row is read from the earliest offset.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, when
from pyspark.sql.streaming import DataStreamWriter

from rillworks.operators.lookup import LookupTable

log = logging.getLogger(__name__)

CONNECTOR = "kafka"

# Kafka's codes for the earliest offset and for a broker-assigned (LogAppendTime) timestamp.
_EARLIEST_OFFSET = -2
_LOG_APPEND_TIME = 1


def read_broker_stream(
    spark: SparkSession,
    broker: str,
    topics: Sequence[str],
    start: str = "latest",
    max_records: int | None = None,
    options: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Subscribe to ``topics`` and return their records with the columns of ``RECORD_SCHEMA``.

    ``start`` is ``latest``, ``earliest`` or JSON from ``format_starting_offsets``. The connector
    saves it in the query's checkpoint, so it applies to the first run only.
    """
    reader = (
        spark.readStream.format(CONNECTOR)
        .options(**(options or {}))
        .option("kafka.bootstrap.servers", broker)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", start)
    )
    if max_records is not None:
        reader = reader.option("maxOffsetsPerTrigger", max_records)

    log.warning(
        "Unless %s has message.timestamp.type=LogAppendTime, arrived_at is the time of reading: "
        "a backlog then counts under the wrong hour and day of arrival.",
        " and ".join(topics),
    )
    is_log_append_time = col("timestampType") == _LOG_APPEND_TIME
    arrived_at = when(is_log_append_time, col("timestamp")).otherwise(
        current_timestamp()
    )
    return reader.load().select(
        "key",
        "value",
        "topic",
        col("partition").cast("long").alias("partition_no"),
        col("offset").alias("offset_no"),
        "timestamp",
        col("timestampType").alias("timestamp_type"),
        arrived_at.alias("arrived_at"),
    )


def broker_writer(
    records: DataFrame, broker: str, topic: str, options: Mapping[str, Any]
) -> DataStreamWriter:
    """Return a writer that publishes ``key`` and ``value`` to ``topic`` with at-least-once delivery."""
    writer = records.writeStream.format(CONNECTOR).options(**options)
    return writer.option("kafka.bootstrap.servers", broker).option("topic", topic)


def format_starting_offsets(topic: str, positions: DataFrame, partitions: int) -> str:
    """Format ``positions`` as ``startingOffsets`` JSON, which must list every partition."""
    rows = positions.filter(col("partition_no").between(0, partitions - 1)).collect()
    offsets = {row.partition_no: row.next_offset for row in rows}
    return json.dumps(
        {topic: {i: offsets.get(i, _EARLIEST_OFFSET) for i in range(partitions)}}
    )


def get_end_positions(records: DataFrame) -> DataFrame:
    """Return the end offset (last offset + 1) of each partition in ``records``."""
    return records.groupBy("partition_no").agg(
        (F.max("offset_no") + 1).alias("next_offset")
    )


def filter_from_positions(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Keep the records at or after their partition's starting offset."""
    lookup = LookupTable.measured(
        positions.select("partition_no", "next_offset"), ["partition_no"]
    )
    return (
        lookup.join(records, spread_by=["offset_no"], how="left")
        .filter(col("next_offset").isNull() | (col("offset_no") >= col("next_offset")))
        .select(*records.columns)
    )
