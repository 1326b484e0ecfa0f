"""Tests for versioned output: read visibility, compaction and retention."""

from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from rillworks.plans.crime.sql import YEAR_TOTALS_SQL
from rillworks.plans.crime.totals import year_totals_job
from rillworks.plans.words.counts import top_words_job
from rillworks.plans.words.sql import TRENDING_WORDS_SQL, TOP_WORDS_SQL
from rillworks.plans.words.windows import trending_job
from rillworks.sources.tables import CRIME_RECORDS, TEXT_MESSAGES
from rillworks.storage import Location
from rillworks.streaming import versions
from rillworks.streaming.replay import Replay
from rillworks.streaming.sinks import VIEW_FILE, UpsertSink
from rillworks.streaming.versions import (
    SMALL_VERSION_BYTES,
    WRITES_BEFORE_REMOVAL,
    NoOutputError,
    VersionedTable,
    select_versions_to_compact,
)
from tests.comparison import assert_matches_sql, collect_rows
from tests.running import physical_plan


@pytest.fixture
def root(spark, tmp_path):
    return Location(spark, str(tmp_path))


def make_single_row_df(spark, value):
    return spark.range(value, value + 1, numPartitions=1)


def test_reading_table_without_batches_raises(root):
    with pytest.raises(NoOutputError):
        VersionedTable(root).read()


def test_read_ignores_uncommitted_write(spark, root, tmp_path):
    VersionedTable(root).replace(0, make_single_row_df(spark, 0))
    uncommitted_dir = tmp_path / "batches_0_to_1-abc"
    uncommitted_dir.mkdir()
    (uncommitted_dir / "part-0.parquet").write_text(
        "made-up remains of a crashed write"
    )
    assert collect_rows(VersionedTable(root).read()) == [(0,)]


def test_batch_writes_are_idempotent(spark, root):
    for batch_id in (0, 1, 1, 2):
        VersionedTable(root).write(batch_id, make_single_row_df(spark, batch_id))
    assert sorted(collect_rows(VersionedTable(root).read())) == [(0,), (1,), (2,)]


def test_cleanup_removes_only_old_versions_from_current_run(spark, root, tmp_path):
    (tmp_path / "notes.txt").write_text("kept by somebody else")
    VersionedTable(root).replace(0, make_single_row_df(spark, 0))
    existing_paths = set(tmp_path.iterdir())
    table = VersionedTable(root)
    for batch_id in range(1, 8):
        table.replace(batch_id, make_single_row_df(spark, batch_id))
    assert existing_paths < set(tmp_path.iterdir())
    assert len(set(tmp_path.iterdir()) - existing_paths) == WRITES_BEFORE_REMOVAL + 1
    assert collect_rows(VersionedTable(root).read()) == [(7,)]


@pytest.mark.parametrize(
    ("job", "sql"),
    [(top_words_job, TOP_WORDS_SQL), (trending_job, TRENDING_WORDS_SQL)],
    ids=["replaced", "revised"],
)
def test_crashed_job_recovers_after_stale_versions_are_removed(
    spark, awkward_dir, job, sql
):
    replay = Replay(spark, awkward_dir)
    *initial_batches, last_batch = replay.in_parts(TEXT_MESSAGES, 4)
    replay.play(job, initial_batches)
    replay.lose_last_commit(job)
    stale_dirs = job.leftovers(spark, replay.settings)
    assert stale_dirs
    for stale_dir in stale_dirs:
        (replay.work / stale_dir.path.removeprefix(f"{replay.work.path}/")).remove()
    assert_matches_sql(replay.run(job, [last_batch]), sql, awkward_dir)


def test_compaction_skips_large_base_and_bounds_version_count():
    batch_bytes = 10 * SMALL_VERSION_BYTES
    base_version = SimpleNamespace(size=10_000 * batch_bytes)
    version_chain, bytes_written = [base_version], 0
    for _ in range(1_000):
        to_compact = select_versions_to_compact(version_chain)
        compacted = SimpleNamespace(
            size=batch_bytes + sum(version.size for version in to_compact)
        )
        version_chain = [
            *version_chain[: len(version_chain) - len(to_compact)],
            compacted,
        ]
        bytes_written += compacted.size
        assert version_chain[0] is base_version and len(version_chain) <= 12
    assert bytes_written < 10 * 1_000 * batch_bytes


def test_overwritten_table_is_readable_as_parquet_after_mid_swap_crash_recovery(
    spark, awkward_dir, monkeypatch
):
    replay = Replay(spark, awkward_dir)
    original_move_to = Location.move_to
    *initial_batches, failing_batch, last_batch = replay.in_parts(CRIME_RECORDS, 4)
    replay.play(year_totals_job, initial_batches)
    failing_batch.arrive()

    def move_and_fail(source, target):
        original_move_to(source, target)
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Location, "move_to", move_and_fail)
        replay.play(year_totals_job)
    replay.play(year_totals_job, [last_batch])
    path = year_totals_job.output(spark, replay.settings).path
    for recursive in (False, True):
        published_df = spark.read.parquet(path, recursiveFileLookup=recursive)
        assert_matches_sql(published_df, YEAR_TOTALS_SQL, awkward_dir)


@pytest.mark.parametrize(
    ("session", "broadcast"), [("spark", True), ("strained_spark", False)]
)
def test_upsert_view_returns_current_rows_in_plain_spark_sql(
    request, tmp_path, monkeypatch, session, broadcast
):
    monkeypatch.setattr(versions, "SMALL_VERSION_BYTES", 0)
    spark = request.getfixturevalue(session)
    upsert_batch = UpsertSink(["key"], ["rank"]).open(Location(spark, str(tmp_path)))
    base_rows = [(key, 5) for key in range(1_000)]
    for batch_id, rows in enumerate(
        [[*base_rows, (None, 5)], [(0, 6), (1, 4)], [(None, 7), (-1, 0)]]
    ):
        upsert_batch(
            spark.createDataFrame(rows, "key int, rank int").coalesce(1), batch_id
        )
    current_df = spark.sql((tmp_path / VIEW_FILE).read_text())
    assert sorted(collect_rows(current_df), key=str) == sorted(
        [(None, 7), (-1, 0), (0, 6), *base_rows[1:]], key=str
    )
    assert (
        "LeftAnti, BuildRight" in physical_plan(current_df).split("Exchange")[0]
    ) == broadcast
