"""Tests for column functions on malformed input. All corrupted values are synthetic."""

import random
from datetime import UTC, date, datetime

from pyspark.sql.functions import col, transform

from rillworks.functions.instants import (
    HOUR,
    parse_offset_timestamp,
    period_start,
    utc_date,
)
from rillworks.functions.json import infer_field_types
from rillworks.functions.numbers import (
    parse_finite_number,
    floor_divide,
    parse_month,
    parse_year,
)
from rillworks.functions.text import (
    split_csv_line,
    parse_csv_field,
    is_blank,
    decode_utf8,
    word_count,
    words,
)
from rillworks.plans.people.records import PERSON_FIELDS, with_person_fields
from tests.comparison import collect_rows
from tests.tables import person


def assert_maps(spark, column_fn, expected, input_type="string"):
    input_df = spark.createDataFrame(
        [(value,) for value in expected], f"given {input_type}"
    )
    results = collect_rows(input_df.select(column_fn(col("given"))))
    assert {
        value: result for value, (result,) in zip(expected, results, strict=True)
    } == expected


def test_utf8_decoding_and_word_count_match_python(spark):
    rng = random.Random(0)
    alphabet = b" A\x80\xbf\xc0\xc2\xe0\xa0\xed\x9f\xef\xf0\x90\xf4\x8f\xff"
    samples = [bytes(rng.choices(alphabet, k=rng.randrange(7))) for _ in range(3000)]
    assert_maps(
        spark,
        decode_utf8,
        {raw: raw.decode(errors="replace") for raw in samples},
        "binary",
    )
    assert_maps(
        spark, word_count, {raw: raw.count(b" ") + 1 for raw in samples}, "binary"
    )


def test_words_are_split_on_single_spaces_only(spark):
    expected = {
        "a  b": ["a", "", "b"],
        "": [""],
        "x ": ["x", ""],
        "a\tb\n": ["a\tb\n"],
        None: None,
    }
    assert_maps(spark, words, expected)


def test_only_spaces_and_tabs_are_blank(spark):
    assert_maps(spark, is_blank, {"": True, " \t ": True, "\u00a0": False, ",": False})


def test_csv_lines_are_split_on_unquoted_commas(spark):
    expected = {
        'a,"b,c", d ': ["a", "b,c", " d "],
        ',"",': [None, None, None],
        '"say ""hi""","x\\"': ['say "hi"', "x\\"],
        "a;b": ["a;b"],
    }
    assert_maps(
        spark, lambda line: transform(split_csv_line(line), parse_csv_field), expected
    )


def test_number_parsing_accepts_only_finite_decimals(spark):
    valid = {"0": 0.0, " 2 ": 2.0, "-1": -1.0, "+.5": 0.5, "3.": 3.0, "1E-1": 0.1}
    invalid = [
        "",
        "n/a",
        "<3",
        "1,204",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x1",
        "4\n",
        "٣",
        None,
    ]
    assert_maps(spark, parse_finite_number, valid | dict.fromkeys(invalid))


def test_years_and_months_are_parsed_strictly(spark):
    invalid_years = dict.fromkeys(["16", "2016.0", " 2016", "2016\n", "FY2016", "٢٠١٦"])
    assert_maps(spark, parse_year, {"2016": 2016, "0007": 7} | invalid_years)
    invalid_months = dict.fromkeys(["0", "00", "13", "005", " 5", "Q2"])
    assert_maps(spark, parse_month, {"5": 5, "05": 5, "12": 12} | invalid_months)


def test_floor_divide_is_exact(spark):
    expected = {number: number // 1000 for number in (-1001, -1, 0, 999, 2**62 + 1)}
    assert_maps(spark, lambda number: floor_divide(number, 1000), expected, "long")


def test_periods_use_utc_regardless_of_session_time_zone(spark):
    late_evening = datetime(1969, 12, 31, 23, 40, tzinfo=UTC)
    assert_maps(spark, utc_date, {late_evening: date(1969, 12, 31)}, "timestamp")
    expected_hour = {late_evening: datetime(1969, 12, 31, 23)}
    assert_maps(spark, lambda ts: period_start(ts, HOUR), expected_hour, "timestamp")


def test_timestamps_require_milliseconds_and_hhmm_offset(spark):
    valid = {
        "1990-05-17T08:30:00.250+0000": datetime(1990, 5, 17, 8, 30, 0, 250_000),
        "2000-01-01T01:00:00.000+0530": datetime(1999, 12, 31, 19, 30),
    }
    suffixes = [
        "00.250Z",
        "00.250+05:30",
        "00+0000",
        "00.25+0000",
        "60.000+0000",
        "00.250+1900",
    ]
    invalid = [f"1990-05-17T08:30:{suffix}" for suffix in suffixes]
    invalid += ["1990-02-30T08:30:00.250+0000", "1990-05-17", "unknown", None]
    assert_maps(spark, parse_offset_timestamp, valid | dict.fromkeys(invalid))


def test_malformed_person_json_yields_nulls_without_dropping_rows(spark):
    non_objects = [
        None,
        "",
        "words",
        "[]",
        f"[{person('A', 'B')}]",
        person("A", "B")[:-3],
        "null",
    ]
    expected = dict.fromkeys(non_objects, (None, None, None, False)) | {
        "{}": (None, None, None, True),
        '{"FIRSTNAME": "A", "lastName": " B\\u00e9", "age": 3}': (
            None,
            " Bé",
            None,
            True,
        ),
        '{"firstName": {"a": 1}, "lastName": 5}': ('{"a":1}', "5", None, True),
        '{"firstName": "A", "firstName": "B"}': ("B", None, None, True),
    }
    input_df = spark.createDataFrame([(text,) for text in expected], "value string")
    parsed = collect_rows(
        with_person_fields(input_df).select(*PERSON_FIELDS, "is_object")
    )
    assert dict(zip(expected, parsed, strict=True)) == expected


def test_type_inference_distinguishes_strings_from_other_json_types(spark):
    escaped_quotes = '\\"' * 50_000
    expected = {
        '{"a": "5", "b": 5, "c": "null", "d": null}': [
            "string",
            "number",
            "string",
            "null",
        ],
        '{"a": "{", "b": {"c": ""}, "d": [], "e": false}': [
            "string",
            "object",
            "array",
            "boolean",
        ],
        f'{{"a": "{escaped_quotes}"}}': ["string"],
        f'{{"a": "{escaped_quotes}': None,
        "[1]": None,
    }
    assert_maps(spark, lambda text: infer_field_types(text)["json_type"], expected)
