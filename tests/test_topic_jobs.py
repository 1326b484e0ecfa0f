"""Tests for topic jobs across successive runs, using synthetic messages and person records."""

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException

from rillworks.plans.people import messages, profiles, quality, records
from rillworks.plans.topics import positions, text
from rillworks.plans.words import counts, windows
from rillworks.plans.words.sql import TRENDING_WORDS_SQL
from rillworks.settings import TopicSettings
from rillworks.sources.tables import PERSON_MESSAGES, RECORD_SCHEMA, TEXT_MESSAGES
from rillworks.streaming.quarantine import get_quarantined_rows, get_typed_rows
from rillworks.streaming.sinks import AppendSink
from tests.comparison import assert_matches_sql, collect_rows
from tests.running import append_input_rows, run_to_completion
from tests.tables import at, person, record


@pytest.fixture
def run_after(spark, settings):
    """Append records to either topic, run a job to completion, and return its sorted rows."""

    def run(job, texts=(), people=()):
        append_input_rows(settings, TEXT_MESSAGES, texts)
        append_input_rows(settings, PERSON_MESSAGES, people)
        return sorted(collect_rows(run_to_completion(spark, settings, job)), key=repr)

    return run


def naive_at(days=0, **kwargs):
    return at(days, **kwargs).replace(tzinfo=None)


def test_each_run_reads_incrementally_and_publishes_cumulative_counts(spark, settings):
    expected_counts = Counter()
    for lines in (["rain", "rain again", "Rain"], ["it's  dry"], ["rain", ""]):
        append_input_rows(
            settings, TEXT_MESSAGES, [record(line, i) for i, line in enumerate(lines)]
        )
        with counts.word_counts_job.start(spark, settings) as running_job:
            running_job.catch_up()
        assert sum(
            batch.numInputRows for batch in running_job.query.recentProgress
        ) == len(lines)
        expected_counts.update(word for line in lines for word in line.split(" "))
        assert (
            dict(collect_rows(counts.word_counts_job.result(spark, settings)))
            == expected_counts
        )


def test_running_counts_reject_append_output_mode(spark, settings):
    append_input_rows(settings, TEXT_MESSAGES, [])
    with pytest.raises(
        AnalysisException, match="STREAMING_OUTPUT_MODE.UNSUPPORTED_OPERATION"
    ):
        replace(counts.word_counts_job, sink=AppendSink()).start(spark, settings)


def test_new_top_word_includes_counts_from_earlier_runs(run_after):
    top_words = " ".join(f"w{i:02}" for i in range(20))
    first_run = run_after(
        counts.top_words_job, [record(f"{top_words} {top_words} late", 0)]
    )
    assert len(first_run) == 20 and (20, "w19", 2) in first_run
    second_run = run_after(counts.top_words_job, [record("late late", 1)])
    assert len(second_run) == 20 and {
        (1, "late", 3),
        (2, "w00", 2),
        (20, "w18", 2),
    } < set(second_run)


def test_late_record_updates_nearby_windows_and_preserves_others(spark, settings):
    hourly_records = [
        record(f"w{hour % 13} steady", hour, timestamp=at(hours=hour))
        for hour in range(72)
    ]
    for batch in (
        hourly_records,
        [record("burst burst burst steady", 99, timestamp=at(hours=34))],
    ):
        append_input_rows(settings, TEXT_MESSAGES, batch)
        trending_df = run_to_completion(spark, settings, windows.trending_job)
        assert_matches_sql(trending_df, TRENDING_WORDS_SQL, settings.tables_folder())


def test_starting_offsets_apply_only_to_first_run(spark, settings):
    def consume_values(job, start):
        result_df = run_to_completion(
            spark, replace(settings, topics=TopicSettings(start=start)), job
        )
        return sorted(value for (value,) in collect_rows(result_df.select("value")))

    append_input_rows(settings, TEXT_MESSAGES, [record("old", 5)])
    assert consume_values(positions.subscriber_job, TopicSettings().start) == []
    assert consume_values(text.text_job, "earliest") == ["old"]
    append_input_rows(
        settings, TEXT_MESSAGES, [record("new", 6), record("elsewhere", 0, partition=1)]
    )
    assert consume_values(positions.subscriber_job, "earliest") == ["elsewhere", "new"]
    assert consume_values(text.text_job, "latest") == ["elsewhere", "new", "old"]


def test_deduplicates_retries_by_raw_bytes_after_restart(run_after):
    distinct_records = [
        record(value, i) for i, value in enumerate([b"\xe9", b"\xfc", b"", None])
    ]
    first_run = run_after(text.deduplication_job, distinct_records)
    assert len(first_run) == 4
    retries = [record(b"\xe9", 7, arrived_at=at(900), partition=3), record(None, 8)]
    assert run_after(text.deduplication_job, retries) == first_run


def test_deduplicates_large_batch_of_identical_messages(run_after):
    duplicates = [record("again", i) for i in range(50_000)]
    assert run_after(text.deduplication_job, duplicates) == [
        ("ann", naive_at(), "again")
    ]


def test_archive_is_partitioned_by_utc_arrival_date(spark, settings, run_after):
    arrival_times = [at(), at(1, microseconds=-1), at(2)]
    run_after(
        text.archive_job,
        [record("a", i, arrived_at=ts) for i, ts in enumerate(arrival_times)],
    )
    partition_dirs = [
        name
        for name in text.archive_job.output(spark, settings).names()
        if name[0] != "_"
    ]
    assert partition_dirs == ["arrival_date=2024-03-01", "arrival_date=2024-03-03"]


def test_deduplication_respects_key_value_boundary(run_after):
    key_value_pairs = [
        ("a:b", "c"),
        ("a", "b:c"),
        (None, "a"),
        ("a", None),
        ("", "a"),
        ("a", ""),
    ]
    input_records = [
        record(value, i, key) for i, (key, value) in enumerate(key_value_pairs)
    ]
    assert len(run_after(text.deduplication_job, input_records)) == len(key_value_pairs)


def test_daily_window_stays_in_state_until_closed_and_is_appended_once(
    spark, settings, run_after
):
    assert run_after(windows.daily_counts_job, [record("a a", 0)]) == []
    closing_batch = [record("a", 1), record(None, 2, timestamp=at(2))]
    assert run_after(windows.daily_counts_job, closing_batch) == [(naive_at(), "a", 3)]
    assert run_after(windows.daily_counts_job, [record("a b", 3)]) == [
        (naive_at(), "a", 3)
    ]
    ledger_df = windows.daily_counts_job.ledger(spark, settings).filter("records > 0")
    assert collect_rows(ledger_df.select("watermark", "late_records")) == [
        (None, 0),
        (naive_at(-1), 0),
        (naive_at(1), 1),
    ]


def test_parsing_job_watermark_does_not_drop_late_records(run_after):
    run_after(
        records.person_job, people=[record(person("New", "One"), 0, timestamp=at(30))]
    )
    parsed_rows = run_after(
        records.person_job, people=[record(person("Old", "One"), 1)]
    )
    assert [first_name for first_name, *_ in parsed_rows] == ["New", "Old"]


def test_parsing_job_has_one_day_watermark_delay(spark, settings):
    append_input_rows(settings, PERSON_MESSAGES, [record("{}", 0, timestamp=at(30))])
    with records.person_job.start(spark, settings) as running_job:
        running_job.catch_up()
    append_input_rows(settings, PERSON_MESSAGES, [record("{}", 1)])
    with records.person_job.start(spark, settings) as running_job:
        running_job.catch_up()
    assert (
        running_job.query.recentProgress[-1].eventTime["watermark"]
        == "2024-03-30T00:00:00.000Z"
    )


def test_numbers_in_name_fields_preserve_original_text(spark):
    values = [
        "12345678.5",
        "0.1234567890123456789012",
        "1e999",
        "-1.50",
        "7",
        '{"a":[1.0,"2.0}"]}',
    ]
    malformed = [
        '{"firstName": 01.5}',
        '{"firstName": 1.}',
        '{"firstName": "x", 1.5: 2.5}',
    ]
    payloads = [
        f'{{"lastName": "\\" 1.0,", "firstName": {value} }}' for value in values
    ] + malformed
    input_df = spark.createDataFrame(
        [record(payload, 0) for payload in payloads], RECORD_SCHEMA
    )
    names = collect_rows(
        records.with_person_fields(input_df).select("firstName", "lastName")
    )
    assert names == [(value, '" 1.0,') for value in values] + [(None, None)] * len(
        malformed
    )


def test_late_update_does_not_restore_deleted_sender(run_after):
    def upsert_and_get_names(value, offset, days):
        update = record(value, offset, timestamp=at(days))
        return [row[1] for row in run_after(profiles.profiles_job, people=[update])]

    assert upsert_and_get_names(person("Ada", "Ash"), 0, days=0) == ["Ada"]
    assert upsert_and_get_names(None, 1, days=2) == []
    assert upsert_and_get_names(person("Late", "Ash"), 2, days=1) == []
    assert upsert_and_get_names(person("Back", "Ash"), 3, days=2) == ["Back"]


def test_late_person_record_relabels_subsequent_messages(run_after):
    texts = [record("hi", day, timestamp=at(day)) for day in range(4)]
    run_after(messages.sender_names_job, texts, [record(None, 0, timestamp=at(3))])
    late_record = record(person("Ada", "Ash"), 1, timestamp=at(1))
    labelled_rows = run_after(messages.sender_names_job, people=[late_record])
    assert [row[3] for row in labelled_rows] == [None, "Ada", "Ada", None]


def test_follow_up_window_bounds_are_inclusive_regardless_of_arrival_order(run_after):
    outside_window = [
        record("x", 0, timestamp=at(microseconds=-1)),
        record("x", 1, timestamp=at(hours=2)),
    ]
    assert run_after(messages.follow_ups_job, outside_window, [record("", 0)]) == [
        (0, 0, "ann", 0, None)
    ]
    upper_bound_rows = run_after(
        messages.follow_ups_job, [record(None, 2, timestamp=at(hours=1))]
    )
    assert upper_bound_rows == [(0, 0, "ann", 1, naive_at(hours=1))]
    assert run_after(messages.follow_ups_job, [record("x", 3)]) == [
        (0, 0, "ann", 2, naive_at())
    ]


def test_json_profiling_keeps_last_duplicate_key_in_wide_record(spark):
    fields = [
        f'"f{i % 20_000}": {"1" if i < 20_000 else "null"}' for i in range(30_000)
    ]
    wide_df = spark.createDataFrame(
        [record("{" + ", ".join(fields) + "}", 0)], RECORD_SCHEMA
    )
    type_counts_df = (
        quality.profile_json_fields(wide_df).groupBy("json_type").sum("records")
    )
    assert dict(collect_rows(type_counts_df)) == {"number": 10_000, "null": 10_000}


def test_quarantined_records_keep_their_raw_bytes(spark, settings, run_after):
    run_after(
        quality.validation_job,
        people=[record(person("A", "B"), 0), record(b"{\xe9", 1)],
    )
    stored_df = quality.validation_job.stored(spark, settings)
    assert collect_rows(get_typed_rows(stored_df).select("offset_no", "firstName")) == [
        (0, "A")
    ]
    quarantined_df = get_quarantined_rows(stored_df).select(
        "partition_no", "offset_no", "reason", "value"
    )
    assert collect_rows(quarantined_df) == [(0, 1, "not_object", b"{\xe9")]
