"""Tests for the crime jobs on a real drop folder. All lines, valid or malformed, are synthetic."""

import os
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from rillworks.plans.crime import convictions, totals
from rillworks.plans.recording import intake_job
from rillworks.settings import BatchSettings
from rillworks.sources.tables import CRIME_FIELDS
from rillworks.streaming.sinks import UpsertSink
from tests.comparison import collect_rows
from tests.running import run_to_completion
from tests.tables import at, write_tables


def drop(settings, file_name, *lines, days=0):
    path = Path(settings.folders.drop) / file_name
    path.write_text("".join(f"{line}\n" for line in lines))
    os.utime(path, (at(days).timestamp(),) * 2)


def make_csv_line(category, value, year=2016):
    return f"Z1,Aton,{category},Carts,{value},{year},5"


def test_keeps_malformed_rows_and_skips_blank_lines(spark, settings, capsys):
    drop(
        settings,
        "a.csv",
        "Z1,Short",
        'Z1,"Beck, Upper",a,b, 2 ,16,05,extra',
        ",,,,,,",
        "",
        " \t",
    )
    result_df = run_to_completion(spark, settings, convictions.convictions_job)
    assert collect_rows(result_df) == [
        ("Short", None, None, None),
        ("Beck, Upper", "16", "05", " 2 "),
        (None, None, None, None),
    ]
    output = capsys.readouterr().out
    assert all(
        f" |-- {name}: string (nullable = true)" in output for name in CRIME_FIELDS
    )
    assert "The source is a stream: True" in output


def test_keeps_lines_with_control_characters_or_excessive_fields(spark, settings):
    drop(settings, "a.csv", "\x1a", "\x0c", " \x00", "Z1,Wide" + ",x" * 300_000)
    result_df = run_to_completion(spark, settings, convictions.convictions_job)
    assert collect_rows(result_df) == [(None, None, None, None)] * 3 + [
        ("Wide", "x", "x", "x")
    ]


@pytest.mark.parametrize(
    ("batches", "running_totals"),
    [(BatchSettings(), [3, 15, 31]), (BatchSettings(max_files=3), [7, 31])],
)
def test_batch_reads_oldest_files_up_to_max_files(
    spark, settings, batches, running_totals
):
    for i, name in enumerate("edcba"):
        drop(
            settings,
            f"{name}.csv",
            make_csv_line("Taking", 2**i),
            make_csv_line("Taking", 9, 2015),
            days=i,
        )
    history_df = run_to_completion(
        spark, replace(settings, batches=batches), totals.category_history_job
    )
    assert sorted(collect_rows(history_df)) == [
        (i, "Taking", total) for i, total in enumerate(running_totals)
    ]


def test_totals_are_sorted_descending_with_nulls_last(spark, settings):
    drop(
        settings,
        "a.csv",
        make_csv_line("None", "n/a"),
        make_csv_line("Low", -1),
        make_csv_line("High", 2),
    )
    drop(
        settings,
        "b.csv",
        make_csv_line("High", "NaN"),
        make_csv_line("High", "1e1"),
        make_csv_line("", 3),
    )
    expected = [("High", 12.0), (None, 3.0), ("Low", -1.0), ("None", None)]
    assert (
        collect_rows(run_to_completion(spark, settings, totals.category_totals_job))
        == expected
    )
    assert collect_rows(totals.category_totals_job.stored(spark, settings)) == expected


def test_sorted_totals_fail_in_update_mode(spark, settings):
    job = replace(
        totals.category_totals_job, sink=UpsertSink(["major_category"], ["convictions"])
    )
    with pytest.raises(AnalysisException, match="Sorting is not supported"):
        job.start(spark, settings)


def test_restart_loads_only_new_files_regardless_of_mtime(spark, settings):
    drop(settings, "first 100%+.csv", make_csv_line("Taking", 4), days=400)
    run_to_completion(spark, settings, convictions.convictions_lineage_job)
    drop(settings, "same content.csv", make_csv_line("Taking", 4))
    lineage_df = run_to_completion(spark, settings, convictions.convictions_lineage_job)
    assert sorted(collect_rows(lineage_df)) == [
        ("first 100%+.csv", 1, 1, 4),
        ("same content.csv", 2, 1, 4),
    ]


def test_files_with_glob_characters_in_names_are_loaded_once(spark, settings):
    for i, name in enumerate(
        ["export[1].csv", "export1.csv", "{a,b}*.csv", "export[2].csv"]
    ):
        drop(settings, name, make_csv_line("Taking", 10**i), days=i)
    assert collect_rows(
        run_to_completion(spark, settings, totals.category_totals_job)
    ) == [("Taking", 1111.0)]


def test_ignores_files_not_matching_glob_pattern(spark, settings):
    drop(settings, "done.csv", make_csv_line("Taking", 4))
    drop(settings, "uploading.csv.part", make_csv_line("Taking", 5))
    csv_settings = replace(settings, patterns={"drop": "*.csv"})
    assert collect_rows(
        run_to_completion(spark, csv_settings, totals.category_totals_job)
    ) == [("Taking", 4.0)]


def test_sql_view_supports_custom_query_and_view_name(spark, tmp_path):
    rows = [
        ("Z1", city, "Taking", "Carts", "1", "2015", "5") for city in ("Aton", "Beck")
    ]
    folder = write_tables(tmp_path, crime_records=rows)
    sql = "SELECT upper(city) AS city, month FROM mine WHERE city LIKE 'B%'"
    result_df = convictions.crime_sql_view_stream(spark, folder, sql=sql, view="mine")
    assert collect_rows(result_df) == [("BECK", "5")]
    with pytest.raises(ValueError, match="does not select from the stream"):
        convictions.crime_sql_view_stream(spark, folder, sql="SELECT 1")


def test_intake_numbers_lines_across_splits_and_ingests_each_file_once(spark, settings):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    lines = ["" if i % 9 == 0 else f"line {i}" for i in range(1, 500)]
    for name in ("a.csv", "b.csv"):
        drop(settings, name, *lines)
        ingested_df = run_to_completion(session, settings, intake_job)
    dropped_at = at().replace(tzinfo=None)
    expected = [
        (file, i, dropped_at, line)
        for file in ("a.csv", "b.csv")
        for i, line in enumerate(lines, 1)
    ]
    assert sorted(collect_rows(ingested_df)) == expected
