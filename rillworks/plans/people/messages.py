"""As-of and interval joins between the person and text topics, by sender and event time.

Neither join builds record pairs, which would take quadratic work in one task for a hot sender.
Both union the topics into one timeline per sender and compute running aggregates over it. Late
records are never dropped, so each batch recomputes the earlier results it affects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from rillworks.functions.instants import DAY, HOUR
from rillworks.functions.numbers import floor_divide
from rillworks.functions.text import decode_utf8
from rillworks.operators.lookup import LookupTable
from rillworks.operators.ordered import SlicedOrder, min_after, sum_after
from rillworks.plans.people.records import RECORD_KEY, get_person_updates, with_sender
from rillworks.sources.tables import PERSON_MESSAGES, TEXT_MESSAGES, TOPICS
from rillworks.streaming.feeds import Feeds
from rillworks.streaming.jobs import stream_job
from rillworks.streaming.pruning import compute_bounding_boxes, is_in_any_box
from rillworks.streaming.replay import Replay
from rillworks.streaming.revision import (
    IS_NEW,
    PERIOD,
    IncrementalRecomputeSink,
    AffectedPeriods,
)

FOLLOW_UP_SPAN = HOUR

# Stored events are sorted by a hash bucket of the sender so scans can skip unrelated senders.
BUCKET = "bucket"
_NUM_BUCKETS = 4096

_NAME_FIELDS = ("firstName", "lastName")
_MAX_TIMESTAMP = 2**62

# Tie-break order for markers with the same timestamp; makes both window bounds inclusive.
_OPENS, _MESSAGE, _CLOSES = range(3)

# Number of time slots per bitmap. Each bit flags whether one slot is affected.
_SLOTS_PER_BITMAP = 48


def _to_events(records: DataFrame, is_message: bool, *extra_cols: str) -> DataFrame:
    event_time = unix_micros("timestamp")
    return records.select(
        "sender",
        event_time.alias("at"),
        floor_divide(event_time, DAY).alias(PERIOD),
        lit(is_message).alias("is_message"),
        *RECORD_KEY,
        *extra_cols,
    )


def build_name_events(messages: DataFrame, people: DataFrame) -> DataFrame:
    """Build events from all messages and the person records that set or delete a name."""
    message_events = _to_events(
        messages.withColumn("sender", decode_utf8(col("key"))), True
    )
    name_events = _to_events(get_person_updates(people), False, *_NAME_FIELDS)
    bucket = pmod(xxhash64("sender"), lit(_NUM_BUCKETS))
    return message_events.unionByName(name_events, allowMissingColumns=True).withColumn(
        BUCKET, bucket
    )


def _with_last_update(
    events: DataFrame, like: DataFrame, *update_cols: str
) -> DataFrame:
    """Return messages with ``update_cols`` of the person record then in effect as ``update``.

    Timeline slice boundaries are sampled from ``like``: similar events that are cheap to read.
    """
    timeline = SlicedOrder(like, ["sender"], ["at", "is_message", *RECORD_KEY])
    last_update = timeline.previous(when(~col("is_message"), struct(*update_cols)))
    messages = timeline.scan(events, update=last_update).filter("is_message")
    return messages.withColumn("update", col("update.value"))


def _select_labels(messages: DataFrame) -> DataFrame:
    return messages.select(
        *RECORD_KEY, "sender", *(f"update.{name}" for name in _NAME_FIELDS)
    )


def label_messages(events: DataFrame) -> DataFrame:
    """Label each message with the name in its sender's latest person record at or before it."""
    return _select_labels(_with_last_update(events, events, *_NAME_FIELDS))


def _validity_intervals(people: DataFrame) -> DataFrame:
    """Return the new person records, each valid ``until`` its sender's next record."""
    timeline = SlicedOrder(people, ["sender"], ["at", *RECORD_KEY])
    intervals = timeline.scan(people, until=min_after(col("at"))).filter(IS_NEW)
    return intervals.select(
        "sender", BUCKET, PERIOD, coalesce("until", lit(_MAX_TIMESTAMP)).alias("until")
    )


def filter_relevant_history(events: DataFrame) -> DataFrame:
    """Select the historical events a batch needs, using filters that push down to the scan.

    These are the person records in the buckets of the batch's senders, and the messages in the
    buckets and days covered by the validity interval of a new person record.
    """
    is_message = col("is_message")
    is_old = ~col(IS_NEW)
    is_related = ~is_message & is_in_any_box(
        compute_bounding_boxes(events.filter(IS_NEW), (BUCKET, BUCKET)), BUCKET
    )
    last_period = floor_divide(col("until"), DAY)
    affected_boxes = compute_bounding_boxes(
        _validity_intervals(events.filter(is_related)),
        (BUCKET, BUCKET),
        (PERIOD, last_period),
    )
    return events.filter(
        is_old
        & (is_related | is_message & is_in_any_box(affected_boxes, BUCKET, PERIOD))
    )


def relabel_messages(events: DataFrame) -> DataFrame:
    """Label new messages and relabel old ones whose effective person record is new."""
    new_events = events.filter(IS_NEW)
    history = filter_relevant_history(events)
    senders = LookupTable.measured(new_events.select("sender").distinct(), ["sender"])
    relevant_events = new_events.unionByName(
        senders.join(history, RECORD_KEY, "left_semi")
    )
    messages = _with_last_update(
        relevant_events, new_events.unionByName(history), *_NAME_FIELDS, IS_NEW
    )
    return _select_labels(messages.filter(col(IS_NEW) | col("update")[IS_NEW]))


@stream_job(
    "messages_with_sender_name",
    IncrementalRecomputeSink(
        RECORD_KEY,
        label_messages,
        relabel_messages,
        sort_by=("is_message", BUCKET, PERIOD),
    ),
)
def sender_names_job(feeds: Feeds) -> DataFrame:
    """Label every text message with its sender's name as of the message's event time."""
    return build_name_events(feeds.topic(TEXT_MESSAGES), feeds.topic(PERSON_MESSAGES))


def messages_with_sender_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both recorded topics over two runs; return each message with its sender's name."""
    return Replay(spark, data_dir).run_in_halves(sender_names_job, *TOPICS)


def build_follow_up_events(messages: DataFrame, people: DataFrame) -> DataFrame:
    """Build events from messages with a sender and person records with a sender and a value."""
    updates = with_sender(people).filter(col("value").isNotNull())
    return _to_events(with_sender(messages), True).union(_to_events(updates, False))


def _explode_timeline_markers(events: DataFrame) -> DataFrame:
    event_time = col("at")
    marker_kinds = when(col("is_message"), lit([_MESSAGE])).otherwise(
        lit([_OPENS, _CLOSES])
    )
    return events.withColumn("kind", explode(marker_kinds)).withColumn(
        "mark_at",
        when(col("kind") == _CLOSES, event_time + FOLLOW_UP_SPAN).otherwise(event_time),
    )


def count_follow_ups(events: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Return the sender's message count and first message time in each follow-up window.

    Each person record adds a window start and end marker to the timeline. The count is the number
    of messages after the start minus the number after the end. If ``events`` is expensive to
    compute, slice boundaries can be sampled from ``like``: similar events that are cheap to read.
    """
    event_time = col("at")
    is_message = col("is_message")
    markers = _explode_timeline_markers(events)
    sample_source = markers if like is None else _explode_timeline_markers(like)
    scanned = SlicedOrder(
        sample_source, ["sender"], ["mark_at", "kind", *RECORD_KEY]
    ).scan(
        markers,
        later=sum_after(is_message.cast("int")),
        next_at=min_after(when(is_message, event_time)),
    )
    message_count = F.max("later") - F.min("later")
    first_message_at = when(message_count > 0, timestamp_micros(F.min("next_at")))
    windows = scanned.filter(~is_message).groupBy(*RECORD_KEY, "sender")
    return windows.agg(
        message_count.alias("messages"), first_message_at.alias("first_message_at")
    )


def _bitmap_position(slot: Column) -> dict[str, Column]:
    bit_index = pmod(slot, lit(_SLOTS_PER_BITMAP)).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    return {"stretch": floor_divide(slot, _SLOTS_PER_BITMAP), "bit": bit_mask}


def recount_follow_ups(events: DataFrame) -> DataFrame:
    """Count follow-ups for new person records and old ones whose window may hold a new message.

    Time is divided into slots one window long. Affected records fall in the same slot as a new
    event from their sender, or in the previous slot; their messages can extend one slot further.
    Only old events are joined to the lookup table, which has one row per sender and bitmap index
    (``stretch``), with one bit per slot.
    """
    new_events = events.filter(IS_NEW)
    slot = floor_divide(col("at"), FOLLOW_UP_SPAN)
    slot_offset = col("step")
    bit_mask = col("bit")
    neighbors = new_events.withColumn("step", explode(lit([-1, 0, 1])))
    bitmaps = (
        neighbors.withColumns(_bitmap_position(slot + slot_offset))
        .groupBy("sender", "stretch")
        .agg(
            bit_or(bit_mask).alias("read"),
            bit_or(when(slot_offset <= 0, bit_mask)).alias("recounted"),
        )
    )
    candidates = events.filter(AffectedPeriods(new_events).around(1, 1))
    old_events = candidates.filter(~col(IS_NEW)).withColumns(_bitmap_position(slot))
    matched = LookupTable.measured(bitmaps, ["sender", "stretch"]).join(
        old_events, spread_by=RECORD_KEY
    )
    required_slots = when(col("is_message"), col("read")).otherwise(col("recounted"))
    history = matched.filter(required_slots.bitwiseAND(bit_mask) != 0).select(
        *events.columns
    )
    return count_follow_ups(new_events.union(history), like=candidates)


@stream_job(
    "person_update_followups_stream",
    IncrementalRecomputeSink(RECORD_KEY, count_follow_ups, recount_follow_ups),
)
def follow_ups_job(feeds: Feeds) -> DataFrame:
    """Count a sender's messages in the hour after each of its person records."""
    return build_follow_up_events(
        feeds.topic(TEXT_MESSAGES), feeds.topic(PERSON_MESSAGES)
    )


def person_update_followups_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both recorded topics over two runs; return every person record's follow-ups."""
    return Replay(spark, data_dir).run_in_halves(follow_ups_job, *TOPICS)
