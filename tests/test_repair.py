"""Tests for repairing quarantined input. All CSV lines and person records are synthetic."""

from datetime import datetime

import pytest
from rillworks.plans.crime import repair as crime_repair
from rillworks.plans.people import repair as person_repair
from tests.comparison import collect_rows
from tests.tables import at, person


def test_repairs_only_unambiguous_lines(spark):
    expected = {
        "Z1;Beck, Upper;Taking;Carts;3;2016;5": ("Beck, Upper", 2016, 3.0),
        "Z1,Aton,Taking,Carts,3,2016,5,": ("Aton", 2016, 3.0),
        '"Z1","Aton","Taking","Carts","3","09","5","checked","desk 4"': (
            "Aton",
            2009,
            3.0,
        ),
        'Z1,"Beck, Upper",Taking,Carts,"1,204.5", 2016,5': (
            "Beck, Upper",
            2016,
            1204.5,
        ),
        "Z1,Aton,Taking,Carts,12,2016.0,12": ("Aton", 2016, 12.0),
    }
    ambiguous = [
        "Z1,Aton,Taking,Carts,3,FY2016,5",
        "Z1,Aton,Taking,Carts,3,99,5",
        'Z1,Aton,Taking,Carts,"0,125",2016,5',
        "Z1,Aton,Taking,Carts,1,204,2016,5",
        "Z1,Beck, Upper,Taking,Carts,12,2016,5",
        "Z1,Aton,Taking,Carts,12,2016",
        "Z1,Aton,Taking,Carts,3,2016,5,Z2,Beck,Taking,Carts,4,2016,5",
        "Z1,Aton,Taking,Carts,2,25,12,5",
        "Z1,Aton,Taking,Carts,2,15,12,5",
        "Z1;Aton;Taking;Carts;2,500;2016;5",
        'Z1,Aton,Taking,Carts,"2,500",16,5',
        "Z1,Aton,Taking,Carts,3,29,5",
        "Z1,Aton,Taking,Carts,3,24,4",
    ]
    rows = [(line, 1, "made-up", line, at()) for line in [*expected, *ambiguous]]
    quarantined_df = spark.createDataFrame(
        rows, ["file_name", "line_no", "reason", "csv_line", "dropped_at"]
    )
    repaired_df = crime_repair.repair_lines(quarantined_df).select(
        "file_name", "city", "year", "convictions"
    )
    assert {row[0]: row[1:] for row in collect_rows(repaired_df)} == expected


def test_repairs_alternative_field_names_and_timestamp_formats(spark):
    birth_date = datetime(1990, 5, 17)
    birth_ts = datetime(1990, 5, 17, 3)
    expected = {
        person("Ada", "Ash", "1990-05-17T03:00:00.000Z"): birth_ts,
        person("Ada", "Ash", "1990-05-17T08:30:00+05:30"): birth_ts,
        person("Ada", "Ash", "1990-05-16T19:00:00-0800"): birth_ts,
        '{"FirstName": "Ada", "last_name" : "Ash", "birth_date": "1990-05-17"}': birth_date,
        person("Ada", "Ash", "1990-05-17T03:00:00.000Z")[:-1]
        + ', "last_name": "OLD"}': birth_ts,
    }
    unrepairable = [
        person("A", "B", "1990-02-30"),
        person("A", " "),
        person("A", "B", 5),
        None,
    ]
    unrepairable += [
        '{"firstName": "A", "last_name": "B", "LASTNAME": "C", "birthDate": "1990-05-17"}'
    ]
    rows = [
        (0, i, "made-up", value, b"ann", at())
        for i, value in enumerate([*expected, *unrepairable])
    ]
    quarantined_df = spark.createDataFrame(
        rows, ["partition_no", "offset_no", "reason", "value", "key", "timestamp"]
    )
    repaired_df = person_repair.repair_records(quarantined_df).drop(
        "partition_no", "reason"
    )
    key_and_timestamp = (b"ann", at().replace(tzinfo=None))
    assert collect_rows(repaired_df) == [
        (i, *key_and_timestamp, "Ada", "Ash", ts)
        for i, ts in enumerate(expected.values())
    ]
