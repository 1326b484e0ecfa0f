"""Tests for settings, credentials, the CLI, console output and job directory validation."""

import inspect
import re
import shutil
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import raise_error

from rillworks import cli
from rillworks.catalog import JOBS, REPORTS, run_jobs
from rillworks.plans.topics.text import text_job
from rillworks.plans.words.counts import word_counts_job
from rillworks.settings import SettingsError, parse_credentials, parse_settings
from rillworks.sources.tables import CRIME_RECORDS, PERSON_MESSAGES, TEXT_MESSAGES
from rillworks.storage import get_scratch_root
from tests.comparison import collect_rows
from tests.running import append_input_rows, run_to_completion
from tests.tables import person, record

FOLDERS_CONFIG = '[folders]\noutput = "out"\ncheckpoints = "kept"\n'

# Synthetic test message.
LONG_LINE = "a line that is longer than twenty characters"


def test_example_settings_are_valid():
    settings = parse_settings(
        (Path(__file__).parents[1] / "settings.example.toml").read_text()
    )
    assert settings.drop_folder().startswith("s3a://")
    assert settings.table_path(TEXT_MESSAGES).endswith("/text_topic_recording")
    assert set(settings.jobs) <= {*JOBS, *REPORTS}


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("[folders", "not valid TOML"),
        ('[folders]\noutput = "out"', "incomplete"),
        ('[folders]\noutput = "out"\ncheckpoints = "out/"', "must differ"),
        (FOLDERS_CONFIG + 'dorp = "x"', "unknown entries"),
        (FOLDERS_CONFIG + '[topics]\nstart = "middle"', "topics.start"),
        (FOLDERS_CONFIG + '[tables]\ntexts = "x"', "unknown entries"),
        (FOLDERS_CONFIG + "[batches]\nmax_files = 0", "positive"),
        # The secret key is a dummy value.
        (
            FOLDERS_CONFIG + '[spark]\n"spark.hadoop.fs.s3a.secret.key" = "made-up"',
            "do not belong",
        ),
    ],
)
def test_rejects_invalid_settings(text, complaint):
    with pytest.raises(SettingsError, match=complaint):
        parse_settings(text)


def test_credentials_map_to_s3a_config():
    # Both keys are dummy values.
    assert parse_credentials(
        'access_key = "made-up-id"\nsecret_key = "made-up-key"'
    ) == {
        "spark.hadoop.fs.s3a.access.key": "made-up-id",
        "spark.hadoop.fs.s3a.secret.key": "made-up-key",
    }


def test_rejects_unknown_jobs_and_parameters(spark, settings):
    for jobs in ({"no_such_job": {}}, {text_job.name: {"colour": "red"}}):
        with pytest.raises(SettingsError, match="no_such_job|colour"):
            run_to_completion(spark, replace(settings, jobs=jobs), text_job)


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert get_scratch_root(session).path == "hdfs:///shared"


@pytest.mark.parametrize("lost", ["output", "checkpoints"])
def test_resume_fails_when_output_or_checkpoint_dir_is_missing(
    spark, settings, tmp_path, lost
):
    append_input_rows(settings, TEXT_MESSAGES, [record("a", 0)])
    run_to_completion(spark, settings, text_job)
    shutil.rmtree(tmp_path / lost)
    with pytest.raises(SettingsError):
        run_to_completion(spark, settings, text_job)


def test_job_leaves_session_config_unchanged(spark, settings):
    append_input_rows(settings, TEXT_MESSAGES, [record("a", 0)])
    original_conf = spark.conf.getAll
    run_to_completion(spark, settings, replace(word_counts_job, few_groups=True))
    assert spark.conf.getAll == original_conf


def test_job_failure_stops_other_jobs(spark, settings):
    def build_failing_plan(sources):
        return sources.topic(TEXT_MESSAGES).select(
            raise_error("made-up fault").cast("int")
        )

    append_input_rows(settings, TEXT_MESSAGES, [record("a", 0)])
    with pytest.raises(StreamingQueryException, match="made-up fault"):
        run_jobs(
            spark,
            settings,
            [text_job, replace(text_job, name="failing", plan=build_failing_plan)],
        )
    assert not spark.streams.active


@pytest.fixture
def printed_by(spark, settings, tmp_path, capsys):
    """Return a CLI runner that captures stdout and configures all folders as file:// URLs."""
    paths = vars(settings.folders)
    folders_toml = "".join(
        f'{name} = "file://{path}"\n' for name, path in paths.items()
    )
    settings_file = tmp_path / "settings.toml"
    settings_file.write_text(f'[folders]\n{folders_toml}[topics]\nstart = "earliest"')

    def run_cli(*args):
        cli.main([*args, "--settings", str(settings_file)])
        return capsys.readouterr().out

    return run_cli


def test_cli_reports_missing_input_in_one_line(printed_by, capsys):
    with pytest.raises(SystemExit):
        printed_by("report", "crime_top_areas")
    assert "crime_records.parquet" in capsys.readouterr().err.splitlines()[-1]


def test_cli_shows_quarantined_records(settings, printed_by):
    append_input_rows(
        settings, PERSON_MESSAGES, [record(person("Ada", "Ash"), 0), record("{", 1)]
    )
    printed_by("run", "person_validate_quarantine", "--until-drained")
    output = printed_by("show", "person_validate_quarantine", "--set-aside")
    assert "not_object" in output and "Ada" not in output


def test_cli_follows_running_job(spark, settings, printed_by, monkeypatch, capsys):
    pending_batches = [[record("rain", 0)], [], [record("rain", 1)]]

    def process_next_batch(seconds):
        if not pending_batches:
            raise KeyboardInterrupt
        if records := pending_batches.pop(0):
            append_input_rows(settings, TEXT_MESSAGES, records)
            run_to_completion(spark, settings, word_counts_job)

    monkeypatch.setattr(cli, "sleep", process_next_batch)
    with pytest.raises(SystemExit):
        printed_by("show", "word_counts_stream", "--follow")
    batch_counts = re.findall(
        r"After batch (\d+):.*?rain \|(\d+)", capsys.readouterr().out, re.DOTALL
    )
    assert batch_counts == [("0", "1"), ("1", "2")]
    (superseded_path,) = printed_by("leftovers", "word_counts_stream").split()
    assert "word_counts_stream.work/superseded" in superseded_path


def test_cli_list_run_watch_show_and_report_commands(
    spark, settings, printed_by, tmp_path, capsys
):
    append_input_rows(
        settings, TEXT_MESSAGES, [record(LONG_LINE, 0), record("second", 5)]
    )
    append_input_rows(settings, PERSON_MESSAGES, [])
    cli.main(["list"])
    assert set(capsys.readouterr().out.split()) >= {*JOBS, *REPORTS}
    with pytest.raises(SystemExit):
        printed_by("show", "topic_text_stream")

    watch_output = printed_by(
        "watch", "topic_text_stream", "--until-drained", "--rows", "1"
    )
    assert "Batch: 0" in watch_output and "only showing top 1 row" in watch_output
    assert f"{LONG_LINE[:17]}..." in watch_output and "second" not in watch_output
    assert "Batch" not in printed_by("watch", "topic_text_stream", "--until-drained")
    assert "second" in printed_by(
        "watch", "topic_text_stream", "--until-drained", "--afresh"
    )
    assert "total_words" in printed_by(
        "watch", "frequent_words_approx", "--until-drained"
    )
    for _ in range(2):
        printed_by("run", "topic_text_stream", "word_counts_stream", "--until-drained")
        assert printed_by("show", "topic_text_stream").count(LONG_LINE) == 1

    printed_by("report", "topic_offset_gaps", "--output", str(tmp_path / "gaps"))
    assert collect_rows(spark.read.parquet(str(tmp_path / "gaps"))) == [
        ("text_messages", 0, 1, 4, 4)
    ]


def test_report_uses_table_path_and_parameters_from_settings(spark, settings, tmp_path):
    report = REPORTS["crime_top_areas"]
    settings = replace(
        settings,
        tables={CRIME_RECORDS.name: str(tmp_path / "elsewhere")},
        jobs={report.name: {"year": 2015, "places": 1}},
    )
    area_values = [("Z1", "3", "2015"), ("Z2", "5", "2015"), ("Z1", "9", "2016")]
    rows = [
        (area, "Aton", "Taking", "Carts", value, year, "5")
        for area, value, year in area_values
    ]
    append_input_rows(settings, CRIME_RECORDS, rows)
    assert collect_rows(report.compute(spark, settings)) == [("Taking", 1, "Z2", 5.0)]


@pytest.mark.parametrize("report", REPORTS.values(), ids=REPORTS)
def test_report_tables_match_plan_signature(report):
    inspect.signature(report.plan).bind(*report.tables)


def test_untruncated_console_output_shows_full_values(spark, settings):
    append_input_rows(
        settings, PERSON_MESSAGES, [record(person(LONG_LINE, "two\nlines"), 0)]
    )
    (row,) = run_to_completion(
        spark, settings, JOBS["person_json_stream"].watched()
    ).collect()
    assert f"|{LONG_LINE}|two\\nlines|" in row.screen
