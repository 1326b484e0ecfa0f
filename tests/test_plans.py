"""Tests for physical plan properties that matter at scale but are not visible in query results."""

import re

import pytest

from rillworks.catalog import JOBS
from rillworks.plans.crime import reports
from rillworks.plans.crime.records import get_monthly_figures
from rillworks.plans.people.profiles import build_change_history
from rillworks.plans.people.records import get_person_updates
from rillworks.plans.topics.positions import topic_offset_gaps, topic_reader_lag
from rillworks.sources.drop_folder import parse_lines
from rillworks.sources.tables import CRIME_DROP_LINES, PERSON_MESSAGES
from rillworks.streaming.replay import Replay
from tests.running import physical_plan


def last_batch_plan(replay, job_name, capsys):
    (run,) = replay.play(JOBS[job_name])
    capsys.readouterr()
    run.query.explain()
    return capsys.readouterr().out


def test_stream_scan_pushes_down_year_filter_and_prunes_columns(
    spark, awkward_dir, capsys
):
    plan = last_batch_plan(Replay(spark, awkward_dir), "crime_sql_view_stream", capsys)
    assert "EqualTo(year,2016)" in plan
    assert "ReadSchema: struct<major_category:string,value:string,year:string>" in plan


def test_word_counts_are_partially_aggregated_before_single_shuffle(
    spark, awkward_dir, capsys
):
    plan = last_batch_plan(Replay(spark, awkward_dir), "word_counts_stream", capsys)
    _, pre_shuffle_plan = plan.split("Exchange")
    assert "partial_count" in pre_shuffle_plan


@pytest.mark.parametrize(
    "report", [reports.crime_category_rollup, reports.crime_top_areas]
)
def test_single_year_reports_push_down_year_filter(spark, awkward_dir, report):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    assert "EqualTo(year,2016)" in physical_plan(report(session, awkward_dir))


def test_value_is_parsed_once_when_filtering_on_multiple_fields(spark, awkward_dir):
    updates_df = get_person_updates(PERSON_MESSAGES.read(spark, awkward_dir))
    assert physical_plan(updates_df).count("from_json") == 1
    monthly_df = get_monthly_figures(
        parse_lines(CRIME_DROP_LINES.read(spark, awkward_dir))
    )
    assert physical_plan(monthly_df).count("regexp_extract_all") == 1


def test_line_parser_codegen_stays_within_jit_method_size_limit(
    spark, awkward_dir, capsys
):
    get_monthly_figures(parse_lines(CRIME_DROP_LINES.read(spark, awkward_dir))).explain(
        "codegen"
    )
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) <= 8_000


def test_change_history_windows_share_one_shuffle(spark, awkward_dir):
    history_df = build_change_history(PERSON_MESSAGES.read(spark, awkward_dir))
    assert physical_plan(history_df).count("Exchange") == 1


@pytest.mark.parametrize("report", [topic_offset_gaps, topic_reader_lag])
def test_offset_reports_prune_value_column_and_stay_distributed(
    strained_spark, awkward_dir, report
):
    plan = physical_plan(report(strained_spark, awkward_dir))
    assert not re.search("value:binary|SinglePartition|Cartesian|Broadcast", plan)
