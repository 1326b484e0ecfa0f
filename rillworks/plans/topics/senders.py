"""Detect senders that have faulty clocks or cause partition skew."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, struct, when

from rillworks.functions.instants import milliseconds_between
from rillworks.functions.text import decode_utf8
from rillworks.sources.tables import TOPICS
from rillworks.streaming.feeds import Feeds
from rillworks.streaming.jobs import stream_job
from rillworks.streaming.replay import Replay
from rillworks.streaming.sinks import UpsertSink
from rillworks.streaming.tuning import LARGE_STATE_CONF

# An unset clock starts at the Unix epoch (1970).
UNSET_CLOCK_CUTOFF = datetime(1971, 1, 1, tzinfo=UTC)


def count_clock_faults(records: DataFrame) -> DataFrame:
    """Count each sender's records stamped by a clock that was unset or ahead of the broker's."""
    is_ahead = col("timestamp") > col("arrived_at")
    is_unset = col("timestamp") < UNSET_CLOCK_CUTOFF
    lead_ms = when(is_ahead, milliseconds_between(col("arrived_at"), col("timestamp")))
    by_sender = records.filter(is_ahead | is_unset).groupBy(
        decode_utf8(col("key")).alias("sender")
    )
    return by_sender.agg(
        count_if(is_ahead).alias("records_ahead"),
        F.max(lead_ms).alias("greatest_lead_ms"),
        count_if(is_unset).alias("records_unset"),
        F.max("arrived_at").alias("last_fault_at"),
    )


@stream_job(
    "sender_clock_faults",
    UpsertSink(["sender"], rank=["records_ahead", "records_unset"]),
    conf=LARGE_STATE_CONF,
)
def clock_faults_job(feeds: Feeds) -> DataFrame:
    """Maintain a table of senders with faulty clocks on either topic.

    A single fast clock advances the global watermark, making other senders' records late.
    """
    return count_clock_faults(feeds.topic(*TOPICS))


def sender_clock_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both topics and return senders with faulty clocks; a null sender means no key."""
    return Replay(spark, data_dir).run(clock_faults_job)


def compute_partition_skew(messages: DataFrame, people: DataFrame) -> DataFrame:
    """Return each partition's ``load`` relative to the topic mean, and its top sender by count.

    Records without a key count towards the load but have no sender. Ties are broken by sender
    name, ascending.
    """
    sender = decode_utf8(col("key")).alias("sender")
    sender_counts = (
        messages.unionByName(people).groupBy("topic", "partition_no", sender).count()
    )
    sort_key = struct((-col("count")).alias("negated"), "sender")
    partitions = sender_counts.groupBy("topic", "partition_no").agg(
        F.sum("count").alias("records"),
        F.min(when(col("sender").isNotNull(), sort_key)).alias("top"),
    )
    topic_mean = avg("records").over(Window.partitionBy("topic"))
    return partitions.select(
        "topic",
        "partition_no",
        "records",
        (col("records") / topic_mean).alias("load"),
        col("top.sender").alias("top_sender"),
        (-col("top.negated") / col("records")).alias("top_sender_share"),
    )


def topic_partition_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report partition skew on both topics, along with each partition's top sender."""
    return compute_partition_skew(*(topic.read(spark, data_dir) for topic in TOPICS))
