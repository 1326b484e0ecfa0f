"""Tests that results are independent of batch boundaries, arrival order, restarts and retries."""

import subprocess
import sys
from datetime import timedelta
from itertools import groupby
from pathlib import Path

import pytest

from rillworks.catalog import JOBS
from rillworks.plans.sql import DECODED_MESSAGES_SQL
from rillworks.plans.words import sql as word_sql
from rillworks.plans.words.counts import audit_counts
from rillworks.sources.tables import PERSON_MESSAGES, TEXT_MESSAGES
from rillworks.streaming import versions
from rillworks.streaming.replay import Replay
from tests.comparison import assert_matches_sql, collect_rows, run_sql
from tests.running import append_input_rows, run_to_completion
from tests.tables import record

MESSAGE_TABLES = [TEXT_MESSAGES, PERSON_MESSAGES]


def test_batch_is_reprocessed_after_lost_commit(spark, awkward_dir):
    job = JOBS["word_counts_stream"]
    replay = Replay(spark, awkward_dir)
    replay.play(job)
    replay.lose_last_commit(job)
    (rerun,) = replay.play(job)
    progress = rerun.query.recentProgress[0]
    assert progress.batchId == 0 and progress.numInputRows > 0
    assert_matches_sql(
        job.result(spark, replay.settings), word_sql.WORD_COUNTS_SQL, awkward_dir
    )


def test_new_process_restores_offsets_and_counts_from_checkpoint(
    spark, settings, tmp_path
):
    append_input_rows(
        settings, TEXT_MESSAGES, [record("rain rain", 0), record("hail", 1)]
    )
    run_to_completion(spark, settings, JOBS["word_counts_stream"])
    append_input_rows(settings, TEXT_MESSAGES, [record("rain snow", 2)])
    folders_toml = "".join(
        f'{name} = "{path}"\n' for name, path in vars(settings.folders).items()
    )
    settings_file = tmp_path / "settings.toml"
    settings_file.write_text(
        f'[folders]\n{folders_toml}[spark]\n"spark.ui.enabled" = false'
    )
    command = [
        "run",
        "word_counts_stream",
        "--until-drained",
        "--settings",
        settings_file,
    ]
    subprocess.run(
        [sys.executable, "-m", "rillworks", *command],
        cwd=Path(__file__).parents[1],
        check=True,
        timeout=300,
    )
    audit_rows = sorted(collect_rows(audit_counts(spark, settings)))
    assert audit_rows == [("hail", 1, 1), ("rain", 3, 3), ("snow", 1, 1)]


def compute_closed_sessions(folder):
    """Return closed sessions as (sender, first_ts, last_ts, count) and the late record count."""
    query = f"SELECT arrival_at::DATE, sender, event_at FROM ({DECODED_MESSAGES_SQL}) ORDER BY 1"
    records = [
        row
        for row in zip(*run_sql(query, folder).to_pydict().values())
        if row[1] is not None
    ]
    gap, watermark, open_sessions, closed_sessions, late_count = (
        timedelta(minutes=30),
        None,
        [],
        [],
        0,
    )
    for _, batch in groupby(records, key=lambda row: row[0]):
        events = [(sender, event_ts, event_ts, 1) for _, sender, event_ts in batch]
        on_time = [
            event for event in events if watermark is None or event[1] + gap > watermark
        ]
        late_count += len(events) - len(on_time)
        batch_watermark = max(event[1] for event in events) - timedelta(days=1)
        watermark, merged = max(watermark or batch_watermark, batch_watermark), []
        for sender, first_ts, last_ts, count in sorted(open_sessions + on_time):
            if merged and merged[-1][0] == sender and first_ts <= merged[-1][2] + gap:
                _, first_ts, prev_last_ts, prev_count = merged.pop()
                last_ts = max(last_ts, prev_last_ts)
                count = count + prev_count
            merged.append((sender, first_ts, last_ts, count))
        closed_sessions += [
            session for session in merged if session[2] + gap <= watermark
        ]
        open_sessions = [session for session in merged if session[2] + gap > watermark]
    return sorted(closed_sessions), late_count
