"""Tests for replay staging, batch counts and cleanup. All rows are synthetic."""

from pathlib import Path

import pytest

from rillworks.plans.crime import sql as crime_sql
from rillworks.plans.crime.convictions import convictions_job
from rillworks.plans.crime.totals import crime_category_totals_by_batch
from rillworks.plans.recording import crime_drop_intake
from rillworks.plans.words.counts import count_table_job
from rillworks.plans.words.sql import COUNT_TABLE_SQL
from rillworks.sources import drop_folder
from rillworks.sources.tables import TEXT_MESSAGES
from rillworks.streaming import replay as replays
from rillworks.streaming.replay import Replay
from tests.comparison import assert_matches_sql
from tests.tables import at, record, write_file, write_tables


def count_committed_batches(replay, job):
    commits_dir = job.checkpoint(replay.spark, replay.settings) / "commits"
    return len(commits_dir.names())


def test_multi_file_table_can_be_streamed_in_place(spark, tmp_path):
    for i in range(12):
        path = tmp_path / "text_messages.parquet" / f"part [{i}] 100%.parquet"
        write_file(
            path, TEXT_MESSAGES.name, [record(f"all own{i % 3}", i, timestamp=at(i))]
        )
    replay = Replay(spark, str(tmp_path))
    counts_df = replay.run_in_place(count_table_job, TEXT_MESSAGES, 2, with_stop=True)
    assert_matches_sql(counts_df, COUNT_TABLE_SQL, tmp_path)
    assert not replay.settings.tables
    assert count_committed_batches(replay, count_table_job) in (3, 4)


@pytest.mark.parametrize(("limit", "batches"), [({}, 24), ({"max_files": 16}, 3)])
def test_backlog_uses_two_files_per_batch_unless_overridden(
    spark, tmp_path, limit, batches
):
    lines = [
        (f"{i}.csv", 1, at(), f"Z1,Aton,Taking,Carts,{i},2016,5") for i in range(48)
    ]
    replay = Replay(spark, write_tables(tmp_path, crime_drop_lines=lines), **limit)
    replay.with_dropped_files()
    assert_matches_sql(replay.run(convictions_job), crime_sql.CONVICTIONS_SQL, tmp_path)
    assert count_committed_batches(replay, convictions_job) == batches
    assert not Path(replay.settings.drop_folder()).exists()


def test_batch_boundaries_are_preserved_without_atomic_moves(
    spark, recorded_dir, monkeypatch
):
    monkeypatch.setattr(replays, "ATOMIC_MOVES", ())
    totals_df = crime_category_totals_by_batch(spark, recorded_dir)
    assert_matches_sql(totals_df, crime_sql.CATEGORY_TOTALS_BY_BATCH_SQL, recorded_dir)


def test_removing_earlier_deliveries_does_not_change_batch_results(
    spark, recorded_dir, monkeypatch
):
    monkeypatch.setattr(replays, "DELIVERIES_PER_RUN", 2)
    totals_df = crime_category_totals_by_batch(spark, recorded_dir)
    assert_matches_sql(totals_df, crime_sql.CATEGORY_TOTALS_BY_BATCH_SQL, recorded_dir)


def test_stages_files_with_max_length_names(spark, tmp_path):
    lines = [(name, 1, at(), "Z1") for name in ("n" * 255, "é" * 125, "n" * 100, "n")]
    folder = write_tables(tmp_path, crime_drop_lines=lines)
    assert_matches_sql(
        crime_drop_intake(spark, folder), crime_sql.NUMBERED_LINES_SQL, folder
    )
