"""Topic offsets: starting positions, consumer lag and gap detection."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    asc,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    desc_nulls_last,
    explode,
    lit,
    pmod,
)

from rillworks.functions.text import decode_utf8
from rillworks.operators.gaps import find_missing_ranges
from rillworks.operators.lookup import LookupTable
from rillworks.operators.ranking import first_per_key
from rillworks.sources.tables import READER_OFFSETS, TEXT_MESSAGES, TOPICS, union_topics
from rillworks.storage import materialize
from rillworks.streaming.feeds import Feeds
from rillworks.streaming.jobs import stream_job
from rillworks.streaming.replay import Replay
from rillworks.streaming.sinks import AppendSink

_READER_BUCKETS = 64


def select_text_with_offsets(records: DataFrame) -> DataFrame:
    return records.select(
        "partition_no", "offset_no", decode_utf8(col("value")).alias("value")
    )


@stream_job("topic_start_latest", AppendSink())
def subscriber_job(feeds: Feeds) -> DataFrame:
    """Append the text topic's records, with their offsets, from the configured start position."""
    return select_text_with_offsets(feeds.topic(TEXT_MESSAGES))


def topic_start_latest(
    spark: SparkSession,
    data_dir: str,
    subscribe_at: datetime = datetime(2024, 3, 4, tzinfo=UTC),
    start: str = "latest",
) -> DataFrame:
    """Subscribe to the topic as of ``subscribe_at`` and return the delivered records.

    The reader stops right after subscribing, and the remaining records arrive while it is down.
    It still receives them on restart because its starting offsets were saved.
    """
    replay = Replay(spark, data_dir, start)
    return replay.run_with_stop(
        subscriber_job, replay.split_at(TEXT_MESSAGES, subscribe_at)
    )


def get_latest_positions(saves: DataFrame) -> DataFrame:
    """Return the latest committed offset per reader and partition; ties go to the safer, lower one."""
    order = [desc("saved_at"), asc("next_offset")]
    latest = first_per_key(saves, ["reader", "partition_no"], order)
    return latest.select("reader", "partition_no", "next_offset")


@stream_job("topic_replay_from_offsets", AppendSink())
def resume_from_offsets_job(
    feeds: Feeds, reader: str = "archive", partitions: int | None = None
) -> DataFrame:
    """Append the text topic, resuming from a stopped reader's last committed offsets."""
    positions = get_latest_positions(
        feeds.table(READER_OFFSETS).filter(col("reader") == reader)
    )
    return select_text_with_offsets(
        feeds.topic_from(TEXT_MESSAGES, positions, partitions)
    )


def topic_replay_from_offsets(
    spark: SparkSession, data_dir: str, reader: str = "archive"
) -> DataFrame:
    """Replay the text topic from the offsets committed by ``reader`` and return the records."""
    return Replay(spark, data_dir).run(resume_from_offsets_job, reader=reader)


def compute_reader_lag(records: DataFrame, saves: DataFrame) -> DataFrame:
    """Return the offset, unread count and oldest unread arrival time per reader and partition.

    The committed offsets split each partition into ranges. Records are counted per range in one
    pass, regardless of the number of readers; a reader's lag is the sum over its unread ranges.
    """
    positions = materialize(get_latest_positions(saves), "reader-positions")
    offset_ranges = materialize(
        _aggregate_offset_ranges(records, positions), "stretches"
    )
    last_offsets = offset_ranges.groupBy("partition_no").agg(
        F.max("last_offset").alias("last_offset")
    )
    readers = _cross_join_readers(last_offsets, positions).join(
        positions, ["reader", "partition_no"], "left"
    )

    # With n readers, each window partition holds n reader rows and at most n + 1 offset ranges.
    unread_window = Window.partitionBy("partition_no").orderBy(
        desc_nulls_last("next_offset")
    )
    return (
        readers.unionByName(offset_ranges, allowMissingColumns=True)
        .select(
            "reader",
            "partition_no",
            "next_offset",
            "last_offset",
            coalesce(F.sum("records").over(unread_window), lit(0)).alias("unread"),
            F.min("oldest_at").over(unread_window).alias("oldest_unread_at"),
        )
        .filter(col("reader").isNotNull())
    )


def _aggregate_offset_ranges(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Aggregate records between consecutive ``next_offset`` values; null is the partition start."""
    boundaries = positions.groupBy("partition_no").agg(
        collect_set("next_offset").alias("marks")
    )
    lower_bounds = F.filter("marks", lambda boundary: boundary <= col("offset_no"))
    return (
        LookupTable.stored(boundaries, ["partition_no"])
        .join(records, spread_by=["offset_no"], how="left")
        .groupBy("partition_no", array_max(lower_bounds).alias("next_offset"))
        .agg(
            count("*").alias("records"),
            F.min("arrived_at").alias("oldest_at"),
            F.max("offset_no").alias("last_offset"),
        )
    )


def _cross_join_readers(partitions: DataFrame, positions: DataFrame) -> DataFrame:
    """Cross join readers and partitions via hash buckets, so neither side has to be broadcast."""
    bucket = pmod(F.hash("reader"), lit(_READER_BUCKETS))
    readers = positions.select("reader").distinct().withColumn("block", bucket)
    replicated = partitions.withColumn(
        "block", explode(lit(list(range(_READER_BUCKETS))))
    )
    return replicated.join(readers, "block").drop("block")


def topic_reader_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each reader's lag on every partition of the text topic."""
    return compute_reader_lag(
        TEXT_MESSAGES.read(spark, data_dir), READER_OFFSETS.read(spark, data_dir)
    )


def find_offset_gaps(messages: DataFrame, people: DataFrame) -> DataFrame:
    """Return the missing offset ranges between the records of each feed and partition."""
    gaps = find_missing_ranges(
        union_topics(messages, people), ["feed", "partition_no"], col("offset_no")
    )
    return gaps.withColumn("missing", col("last_missing") - col("first_missing") + 1)


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check both topics for lost records by listing the offsets missing from each partition."""
    return find_offset_gaps(*(topic.read(spark, data_dir) for topic in TOPICS))
