"""Current profile and change history for each sender."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, timestamp_micros, unix_micros

from rillworks.operators.ordered import SlicedOrder, min_after, sum_before
from rillworks.plans.people.records import (
    PERSON_FIELDS,
    RECORD_KEY,
    get_person_updates,
    with_sender,
)
from rillworks.sources.tables import PERSON_MESSAGES
from rillworks.storage import materialize
from rillworks.streaming.feeds import Feeds
from rillworks.streaming.jobs import stream_job
from rillworks.streaming.replay import Replay
from rillworks.streaming.sinks import UpsertSink


def filter_active_profiles(stored: DataFrame) -> DataFrame:
    """Filter out deleted senders. Tombstones stay stored so late records cannot restore them."""
    updated_at = col("timestamp").alias("updated_at")
    return stored.filter(~col("deleted")).select("sender", *PERSON_FIELDS, updated_at)


@stream_job(
    "person_latest_upsert",
    UpsertSink(["sender"], rank=["timestamp", *RECORD_KEY], mode="append"),
    view=filter_active_profiles,
)
def profiles_job(feeds: Feeds) -> DataFrame:
    """Maintain each sender's current profile, applying updates and deletes in event-time order."""
    updates = get_person_updates(feeds.topic(PERSON_MESSAGES))
    return updates.select("sender", *PERSON_FIELDS, "deleted", "timestamp", *RECORD_KEY)


def person_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the recorded person topic into the table, in several batches over two runs."""
    return Replay(spark, data_dir).run_in_batches(
        profiles_job, PERSON_MESSAGES, with_stop=True
    )


def build_change_history(records: DataFrame) -> DataFrame:
    """Return one row per profile version, valid until the next change or deletion (SCD Type 2)."""
    events = records.withColumn("at", unix_micros("timestamp"))
    timeline = SlicedOrder(with_sender(events), ["sender"], ["at", *RECORD_KEY])

    # Only tombstones have all three fields null, so comparing the fields detects every change.
    state = struct(*PERSON_FIELDS)
    updates = get_person_updates(events).select(
        "sender", "at", *RECORD_KEY, *PERSON_FIELDS, "deleted"
    )
    changes = timeline.scan(
        timeline.prepared(updates), previous=timeline.previous(state)
    ).filter(~state.eqNullSafe(col("previous.value")))
    versions = timeline.scan(
        timeline.prepared(changes.drop("previous")),
        earlier_versions=sum_before((~col("deleted")).cast("int")),
        next_change=min_after(col("at")),
    )
    return versions.filter(~col("deleted")).select(
        "sender",
        (col("earlier_versions") + 1).alias("version_no"),
        *PERSON_FIELDS,
        timestamp_micros("at").alias("valid_from"),
        timestamp_micros("next_change").alias("valid_to"),
    )


def person_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the recorded person topic as an SCD Type 2 history table and return it."""
    return materialize(
        build_change_history(PERSON_MESSAGES.read(spark, data_dir)), "person-history"
    )
