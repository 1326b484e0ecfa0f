"""Monitor both topics: throughput, arrival delay and the records a watermark would drop."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    get,
    inline,
    lit,
    octet_length,
    percentile_approx,
    struct,
    unix_micros,
)

from rillworks.functions.instants import (
    HOUR,
    MINUTE,
    milliseconds_between,
    period_start,
    utc_date,
)
from rillworks.operators.ordered import SlicedOrder, max_before
from rillworks.sources.tables import TOPICS, union_topics
from rillworks.streaming.feeds import Feeds
from rillworks.streaming.jobs import stream_job
from rillworks.streaming.replay import Replay
from rillworks.streaming.sinks import OverwriteSink, UpsertSink

CANDIDATE_DELAY_MINUTES = (10, 60, 360, 1440, 4320)
PERCENTILES = (50, 95, 99)

# The relative rank error of a reported percentile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def compute_hourly_traffic(records: DataFrame) -> DataFrame:
    """Return the record count, bytes and offset range per topic, partition and UTC arrival hour."""
    hour_start = period_start(col("arrived_at"), HOUR).alias("hour_start")
    return records.groupBy("topic", "partition_no", hour_start).agg(
        count("*").alias("records"),
        count_if(col("value").isNull()).alias("null_values"),
        coalesce(F.sum(octet_length("value")), lit(0)).alias("value_bytes"),
        F.min("offset_no").alias("first_offset"),
        F.max("offset_no").alias("last_offset"),
    )


@stream_job(
    "topic_hourly_traffic_stream",
    UpsertSink(["topic", "partition_no", "hour_start"], rank=["records"]),
    few_groups=True,
)
def traffic_job(feeds: Feeds) -> DataFrame:
    """Read both topics as one stream and upsert their traffic per partition and hour."""
    return compute_hourly_traffic(feeds.topic(*TOPICS))


def topic_hourly_traffic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both topics and return their hourly traffic, including the latest hour."""
    return Replay(spark, data_dir).run(traffic_job)


def compute_delay_quantiles(records: DataFrame) -> DataFrame:
    """Compute percentiles of the event-to-arrival delay in ms, per topic and UTC arrival date.

    Each group stores a quantile sketch, built per task and then merged, instead of the raw delays.
    """
    delay_ms = milliseconds_between(col("timestamp"), col("arrived_at"))
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    daily_stats = records.groupBy(
        "topic", utc_date(col("arrived_at")).alias("arrival_date")
    ).agg(
        count("*").alias("records"),
        percentile_approx(delay_ms, probabilities, QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
        F.max(delay_ms).alias("max_ms"),
    )
    quantiles = (
        get("quantiles", i).alias(f"p{p}_ms") for i, p in enumerate(PERCENTILES)
    )
    return daily_stats.select("topic", "arrival_date", "records", *quantiles, "max_ms")


@stream_job("topic_delay_quantiles_approx", OverwriteSink(), few_groups=True)
def delay_quantiles_job(feeds: Feeds) -> DataFrame:
    """Monitor each topic's arrival delay: median, 95th and 99th percentile per day."""
    return compute_delay_quantiles(feeds.topic(*TOPICS))


def topic_delay_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both topics and return their approximate daily delay percentiles."""
    return Replay(spark, data_dir).run(delay_quantiles_job)


def count_watermark_losses(
    messages: DataFrame,
    people: DataFrame,
    delay_minutes: Sequence[int] = CANDIDATE_DELAY_MINUTES,
) -> DataFrame:
    """Count late records per feed and candidate watermark delay.

    A record is late if it trails the maximum event time of earlier arrivals by more than the delay.
    Records with the same arrival time are ordered by event time, so none makes another late.
    """
    order = ["arrival", "event", "partition_no", "offset_no"]
    micros = {"arrival": unix_micros("arrived_at"), "event": unix_micros("timestamp")}
    times = union_topics(messages, people).withColumns(micros).select("feed", *order)
    with_running_max = SlicedOrder(times, ["feed"], order).scan(
        times, newest=max_before(col("event"))
    )
    lateness = col("newest") - col("event")
    late_counts = (
        struct(
            lit(minutes).alias("delay_minutes"),
            count_if(lateness > minutes * MINUTE).alias("late_records"),
        )
        for minutes in delay_minutes
    )
    late_share = (col("late_records") / col("records")).alias("late_share")
    return (
        with_running_max.groupBy("feed")
        .agg(count("*").alias("records"), array(*late_counts).alias("losses"))
        .select("feed", "records", inline("losses"))
        .select("feed", "delay_minutes", "records", "late_records", late_share)
    )


def watermark_delay_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records each candidate delay would drop per topic, to help choose a watermark."""
    return count_watermark_losses(*(topic.read(spark, data_dir) for topic in TOPICS))
