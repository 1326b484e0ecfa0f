"""Decode the text topic, archive it by day and deduplicate producer retries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    octet_length,
    sha2,
    unhex,
    unix_micros,
)

from rillworks.functions.instants import DAY, utc_date
from rillworks.functions.numbers import floor_divide
from rillworks.functions.text import decode_utf8
from rillworks.sources.tables import TEXT_MESSAGES
from rillworks.storage import Location
from rillworks.streaming.feeds import Feeds
from rillworks.streaming.jobs import stream_job
from rillworks.streaming.plain import AppendOnlyTable
from rillworks.streaming.replay import DELIVERY_CUTOFF, Replay
from rillworks.streaming.revision import PERIOD, AffectedPeriods
from rillworks.streaming.sinks import AppendSink, BatchWriter, AppendOnlyTableSink
from rillworks.streaming.versions import (
    VersionedTable,
    read_versions,
    union_with_versions,
    select_versions_to_compact,
)


@stream_job("topic_text_stream", AppendSink())
def text_job(feeds: Feeds) -> DataFrame:
    """Append the decoded value of every record on the text topic."""
    return feeds.topic(TEXT_MESSAGES).select(decode_utf8(col("value")).alias("value"))


def topic_text_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the text topic from the earliest offset and return the decoded values."""
    return Replay(spark, data_dir).run(text_job)


@stream_job("topic_text_archive_restart", AppendSink(partition_by=["arrival_date"]))
def archive_job(feeds: Feeds) -> DataFrame:
    """Archive each record of the text topic exactly once, partitioned by arrival date."""
    return feeds.topic(TEXT_MESSAGES).select(
        "partition_no",
        "offset_no",
        utc_date(col("arrived_at")).alias("arrival_date"),
        "timestamp",
        decode_utf8(col("key")).alias("sender"),
        decode_utf8(col("value")).alias("value"),
    )


def topic_text_archive_restart(
    spark: SparkSession, data_dir: str, crash_at: datetime = DELIVERY_CUTOFF
) -> DataFrame:
    """Simulate a crash of the archive job and return the archive, which must be unaffected.

    The first run writes the records that arrived before ``crash_at``, but its commit is lost.
    The second run therefore reprocesses that batch before the remaining records.
    """
    replay = Replay(spark, data_dir)
    before, after = replay.split_at(TEXT_MESSAGES, crash_at)
    replay.play(archive_job, [before])
    replay.lose_last_commit(archive_job)
    return replay.run(archive_job, [after])


def message_digest() -> Column:
    """Return the SHA-256 of timestamp, key and value; length prefixes disambiguate the fields."""
    lengths = (coalesce(octet_length(name), lit(-1)) for name in ("key", "value"))
    contents = (col(name).cast("string") for name in ("key", "value"))
    return unhex(
        sha2(concat_ws(":", unix_micros("timestamp"), *lengths, *contents), 256)
    )


def _event_day() -> Column:
    return floor_divide(unix_micros("timestamp"), DAY).alias(PERIOD)


def deduplicate_messages(records: DataFrame) -> DataFrame:
    """Deduplicate on raw key, raw value and timestamp, and add the digest and event day.

    Each task deduplicates before the shuffle, so a burst of duplicates costs one row per task.
    """
    return (
        records.select("key", "value", "timestamp")
        .distinct()
        .select(
            decode_utf8(col("key")).alias("sender"),
            "timestamp",
            decode_utf8(col("value")).alias("value"),
            message_digest().alias("digest"),
            _event_day(),
        )
    )


class DeduplicatingSink(AppendOnlyTableSink):
    """Append only messages not seen in an earlier batch.

    A retry can arrive arbitrarily late, so a table stores the digest of every message. Retries
    keep their original timestamp, so a batch reads only the digests for its own event days.
    """

    def open(self, folder: Location) -> BatchWriter:
        table = AppendOnlyTable(folder)
        digest_table = self.tables(folder)[-1]

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            new_messages = deduplicate_messages(batch)
            prior_versions = digest_table.versions(before=batch_id)
            if prior_versions:
                day_filter = AffectedPeriods(batch.select(_event_day())).around(0, 0)
                seen_digests = read_versions(folder, prior_versions).filter(day_filter)
                new_messages = new_messages.join(seen_digests, "digest", "anti")
            new_messages.persist()
            try:
                table.add(batch_id, new_messages.drop("digest", PERIOD))
                to_compact = select_versions_to_compact(prior_versions)
                digests = union_with_versions(
                    new_messages.select(PERIOD, "digest"), to_compact
                )
                digest_table.write(
                    batch_id, digests.sortWithinPartitions(PERIOD), replacing=to_compact
                )
            finally:
                new_messages.unpersist()

        return write_batch

    def tables(self, folder: Location) -> list[VersionedTable]:
        return [*super().tables(folder), VersionedTable(folder / "_digests")]

    def preview(self, batch: DataFrame) -> DataFrame:
        return deduplicate_messages(batch).drop("digest", PERIOD)


@stream_job("topic_drop_resends", DeduplicatingSink())
def deduplication_job(feeds: Feeds) -> DataFrame:
    """Append each message of the text topic once, no matter how often or how late it is retried."""
    return feeds.topic(TEXT_MESSAGES).select("key", "value", "timestamp")


def topic_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the text topic over two runs and return the deduplicated messages."""
    replay = Replay(spark, data_dir)
    return replay.run_in_batches(
        deduplication_job, TEXT_MESSAGES, batches=2, with_stop=True
    )
