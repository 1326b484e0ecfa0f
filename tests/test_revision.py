"""A batch recomputes only the results it affects. All senders and names are synthetic."""

from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from rillworks.operators.lookup import BROADCAST_BYTES_SETTING
from rillworks.plans.people import messages
from rillworks.session import temporary_conf
from rillworks.sources.tables import RECORD_SCHEMA
from rillworks.storage import materialize
from rillworks.streaming.pruning import (
    MAX_BOXES,
    compute_bounding_boxes,
    merge_adjacent_boxes,
)
from rillworks.streaming.revision import IS_NEW, PERIOD, AffectedPeriods
from tests.comparison import collect_rows
from tests.running import physical_plan, track_task_metric
from tests.tables import at, person, record

FIRST_NEW_OFFSET = 1_000
INTERVALS = st.builds(
    lambda low, extent: (low, low + extent), st.integers(-3, 3), st.integers(0, 2)
)


def make_events(spark, build_events, texts, people):
    topic_dfs = (
        spark.createDataFrame(records, RECORD_SCHEMA) for records in (texts, people)
    )
    return build_events(*topic_dfs).withColumn(
        IS_NEW, col("offset_no") >= FIRST_NEW_OFFSET
    )


def enumerate_box_points(boxes):
    return {
        point for box in boxes for point in product(*(range(a, b + 1) for a, b in box))
    }


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(INTERVALS, INTERVALS), max_size=30))
def test_merged_boxes_cover_same_points(boxes):
    assert enumerate_box_points(merge_adjacent_boxes(boxes)) == enumerate_box_points(
        boxes
    )
    assert len(merge_adjacent_boxes(boxes)) <= len(set(boxes))


def test_full_grid_yields_single_bounding_box(spark):
    grid_df = spark.range(4096).selectExpr("id % 512 AS x", "id div 512 AS y")
    assert compute_bounding_boxes(grid_df, ("x", "x"), ("y", "y")) == [
        ((0, 511), (0, 7))
    ]


def test_reads_only_affected_and_nearby_periods(spark):
    periods_df = spark.range(-20, 8 * MAX_BOXES).toDF(PERIOD)

    def get_scanned_periods(batch_df):
        pruned_df = periods_df.filter(AffectedPeriods(batch_df).around(1, 2))
        return [period for (period,) in collect_rows(pruned_df)]

    sparse_df = periods_df.filter(col(PERIOD).isin(-9, 4, 7))
    assert get_scanned_periods(sparse_df) == [-10, -9, -8, -7, *range(3, 10)]
    assert get_scanned_periods(periods_df.limit(0)) == []
    affected = range(100, 100 + 3 * MAX_BOXES)
    scanned = get_scanned_periods(
        periods_df.filter(col(PERIOD).between(affected[0], affected[-1]))
    )
    assert set(affected) < set(scanned) and len(scanned) < len(affected) + 20


def test_name_update_relabels_only_affected_messages(spark):
    texts = [record("hi", day, timestamp=at(day)) for day in range(6)]
    texts += [
        record("hi", 9, "bob", at(3)),
        record("hi", FIRST_NEW_OFFSET, "bob", at(1)),
    ]
    people = [
        record(person("Bob", "Oak"), 0, "bob"),
        record(person("Ann", "Elm"), 1, timestamp=at(4)),
        record(person("Ann", "Ash"), FIRST_NEW_OFFSET, timestamp=at(2)),
    ]
    revised_df = messages.relabel_messages(
        make_events(spark, messages.build_name_events, texts, people)
    )
    labels = sorted(collect_rows(revised_df.select("offset_no", "lastName")))
    assert labels == [(2, "Ash"), (3, "Ash"), (FIRST_NEW_OFFSET, "Oak")]


def test_new_message_recounts_only_person_records_in_preceding_hour(spark):
    people = [record("", i, timestamp=at(hours=i, minutes=30)) for i in range(72)]
    texts = [record("old", i, timestamp=at(hours=i, minutes=20)) for i in range(72)]
    texts.append(record("new", FIRST_NEW_OFFSET, timestamp=at(1, minutes=10)))
    revised_df = messages.recount_follow_ups(
        make_events(spark, messages.build_follow_up_events, texts, people)
    )
    assert sorted(collect_rows(revised_df.select("offset_no", "messages"))) == [
        (23, 2),
        (24, 1),
    ]


def test_shuffle_stays_bounded_when_batch_is_too_large_to_broadcast(spark):
    def make_records(count, step_minutes):
        return [
            record(
                "",
                i // 2 + i % 2 * FIRST_NEW_OFFSET,
                f"s{i % 25}",
                at(minutes=step_minutes * i),
            )
            for i in range(count)
        ]

    events_df = make_events(
        spark,
        messages.build_follow_up_events,
        make_records(2_000, 2),
        make_records(1_000, 3),
    )
    events_df = materialize(events_df, "events")
    with temporary_conf(spark, {BROADCAST_BYTES_SETTING: "-1"}):
        get_shuffled_row_count = track_task_metric(spark, "shuffleWriteRecords")
        revised_rows = collect_rows(messages.recount_follow_ups(events_df))
        assert get_shuffled_row_count() < 3 * 3_000
    previous_rows = collect_rows(
        messages.count_follow_ups(events_df.filter(~col(IS_NEW)))
    )
    latest_by_key = {row[:2]: row for row in previous_rows + revised_rows}
    assert sorted(latest_by_key.values()) == sorted(
        collect_rows(messages.count_follow_ups(events_df))
    )
    assert not set(previous_rows) <= set(latest_by_key.values())


def test_1970_timestamp_scans_history_only_up_to_senders_next_record(spark):
    texts = [record("hi", day, timestamp=at(day)) for day in range(100)]
    texts += [record("hi", 100 + day, "bob", at(day)) for day in range(100)]
    people = [
        record(person("Ann", "Elm"), 500, timestamp=at(1)),
        record(person("Bob", "Oak"), 501, "bob"),
        record(
            person("Ann", "Old"), FIRST_NEW_OFFSET, timestamp=at().replace(year=1970)
        ),
        record(person("Ann", "New"), FIRST_NEW_OFFSET + 1, timestamp=at(98)),
    ]
    events_df = make_events(spark, messages.build_name_events, texts, people)
    events_df = materialize(events_df, "events")
    history_df = messages.filter_relevant_history(events_df).select("offset_no")
    with temporary_conf(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        pushed_filters = (
            physical_plan(history_df).split("PushedFilters")[1].split("ReadSchema")[0]
        )
    assert "(bucket," in pushed_filters and "(period," in pushed_filters
    assert sorted(collect_rows(history_df)) == [(0,), (1,), (98,), (99,), (500,)]
    labels_df = messages.relabel_messages(events_df).select("offset_no", "lastName")
    assert sorted(collect_rows(labels_df)) == [(0, "Old"), (98, "New"), (99, "New")]
