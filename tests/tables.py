"""Builders for small test tables. All names, messages and corrupted values are synthetic."""

from __future__ import annotations

import json
import random
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rillworks.sources.tables import CRIME_FIELDS

START = datetime(2024, 3, 1, tzinfo=UTC)

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_RECORD_COLUMNS = {
    "key": pa.binary(),
    "value": pa.binary(),
    "topic": pa.string(),
    "partition_no": pa.int64(),
    "offset_no": pa.int64(),
    "timestamp": _TIMESTAMP_TYPE,
    "timestamp_type": pa.int32(),
    "arrived_at": _TIMESTAMP_TYPE,
}
COLUMNS = {
    "crime_records": dict.fromkeys(CRIME_FIELDS, pa.string()),
    "crime_drop_lines": {
        "file_name": pa.string(),
        "line_no": pa.int64(),
        "dropped_at": _TIMESTAMP_TYPE,
        "csv_line": pa.string(),
    },
    "text_messages": _RECORD_COLUMNS,
    "person_messages": _RECORD_COLUMNS,
    "reader_offsets": {
        "reader": pa.string(),
        "partition_no": pa.int64(),
        "next_offset": pa.int64(),
        "saved_at": _TIMESTAMP_TYPE,
    },
}


def write_file(path: Path, table: str, rows: Iterable[tuple]) -> None:
    columns = COLUMNS[table]
    row_dicts = [dict(zip(columns, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(row_dicts, pa.schema(columns)), path)


def write_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write all five tables and return their directory. Omitted tables are written empty."""
    for name in COLUMNS:
        write_file(data_dir / f"{name}.parquet", name, tables.get(name, ()))
    return str(data_dir)


def at(days: float = 0, **timedelta_kwargs: float) -> datetime:
    return START + timedelta(days=days, **timedelta_kwargs)


def record(
    value: str | bytes | None,
    offset: int,
    key: str | bytes | None = "ann",
    timestamp: datetime = START,
    arrived_at: datetime | None = None,
    partition: int = 0,
    topic: str = "made-up",
) -> tuple:
    key, value = (
        field.encode() if isinstance(field, str) else field for field in (key, value)
    )
    return key, value, topic, partition, offset, timestamp, 0, arrived_at or timestamp


def person(
    first_name: object,
    last_name: object,
    birth_date: object = "1990-05-17T08:30:00.250+0530",
) -> str:
    return json.dumps(
        {"firstName": first_name, "lastName": last_name, "birthDate": birth_date}
    )


_KEYS = [b"hot"] * 8 + [
    b"gateway-main",
    None,
    None,
    b"",
    b"x\xe9",
    b"x\xfc",
    "é".encode(),
]
_KEYS += [f"user-{i}".encode() for i in range(9)]
_WORDS = [
    b"a",
    b"a",
    b"a",
    b"A",
    b"",
    b"b\tc",
    b"d\n",
    b"\xe9",
    b"\xfc",
    b"\xf0\x9f",
    b"\x00",
]
_WORDS += [word.encode() for word in ("é", "é", "￮", "😀", '"q"', "x y")]
_EDGE_CASE_PEOPLE = [
    None,
    None,
    "",
    "  ",
    "null",
    "7",
    "plain words",
    "{}",
    "[]",
    f"[{person('In', 'Array')}]",
    person("Cut", "Off")[:-9],
    person(" ", "Blank"),
    person("\t", ""),
    person(None, "Only"),
    person({"given": ["a", 1]}, 12),
    person(True, "Truth", 5),
    person("Zulu", "Time", "1990-05-17T08:30:00.250Z"),
    person("Colon", "Time", "1990-05-17T08:30:00.250+05:30"),
    person("Short", "Time", "1990-05-17T08:30:00.25+0530"),
    person("No", "Day", "1990-02-30T08:30:00.250+0000"),
    person("New", "Year", "2000-01-01T01:00:00.000+0530"),
    person("Very", "Old", "1500-03-01T00:00:00.000-0800"),
    person(None, None, "1970-01-01T00:00:00.000+0000"),
    person("Bad", "Bytes").encode().replace(b"ad", b"\xe9d"),
    '{"firstName": "First", "firstName": 2, "lastName": "Twice", "lastName": null}',
    '{"FirstName": "Case", "": 1.5, "a\\"b\\u00e9": "5", "in": {"lastName": "x", "lastName": 1}}',
    '{"note": "ends in a backslash\\\\", "_unreadable": "{[", "tags": ["t"], "lastName": "Odd"}',
]
_VALUES = ["0", "1", "2", "7", " 2 ", "2.5", "-1", "1e1", "+.5", "3."] * 3
_VALUES += [
    None,
    "n/a",
    "1,204",
    "NaN",
    "Infinity",
    "1e999",
    "1d",
    "0x1",
    "\t4",
    "٣",
    " ",
]
_YEARS = (
    ["2016"] * 10
    + ["2015"] * 6
    + ["2013", "0000", "16", " 2016", "2016.0", "٢٠١٦", None]
)
_MONTHS = [str(month) for month in range(1, 13)] * 2 + [
    "05",
    "0",
    "13",
    "Q2",
    "005",
    " 5",
    None,
]
_FILE_NAMES = [
    "a.csv",
    "B.csv",
    "_hidden",
    ".dot",
    "in/sub:dir",
    "ü %41+[x]*.csv",
    "",
    "007",
]
_EDGE_CASE_LINES = [
    "",
    " \t ",
    ",,,,,,",
    ",".join(CRIME_FIELDS),
    "a;b;c",
    "#note,x",
    '"",""',
    "x\\,y",
]


def _shuffled(rows: list[tuple]) -> list[tuple]:
    return random.Random(0).sample(rows, len(rows))


def _make_crime_record(rng: random.Random) -> tuple:
    return (
        rng.choice(["hot"] * 7 + [f"Z{i}" for i in range(13)] + ["z1", None]),
        rng.choice(["Aton", "aton", "Beck, Upper", "Żel ", "😀", "￮", None]),
        rng.choice(["Taking"] * 4 + ["Disorder, Public"] * 2 + [" taking", None]),
        rng.choice(["Carts"] * 5 + ["Bags\\", None]),
        *map(rng.choice, (_VALUES, _YEARS, _MONTHS)),
    )


def _make_csv_line(rng: random.Random) -> str:
    if rng.random() < 0.1:
        return rng.choice(_EDGE_CASE_LINES)
    fields = [*_make_crime_record(rng), None, "extra"][
        : rng.choice([7] * 12 + [3, 6, 8, 9])
    ]
    quote_all = rng.random() < 0.2
    texts = (field or "" for field in fields)
    return ",".join(f'"{text}"' if quote_all or "," in text else text for text in texts)


def _make_drop_folder_lines(rng: random.Random) -> list[tuple]:
    files = {name: [_make_csv_line(rng) for _ in range(60)] for name in _FILE_NAMES}
    files["large.csv"] = [_make_csv_line(rng) for _ in range(300)] + [
        ",".join(["wide"] * 30_000)
    ]
    files["blank.csv"] = ["", " "]
    files["copy.csv"] = files["renumbered.csv"] = files["a.csv"]
    files["reversed.csv"] = files["a.csv"][::-1]
    rows = []
    for name, lines in files.items():
        arrival_day = rng.choice([0, 2, 5, 5, 8])
        step = 900_001 if name == "renumbered.csv" else 1
        for i, line in enumerate(lines):
            rows.append((name, 1 + i * step, at(arrival_day + (i % 7 == 3)), line))
    return _shuffled(rows)


def _topic(rng: random.Random, topic: str, values: list) -> list[tuple]:
    """Generate records with tied, late and invalid timestamps, unordered offsets and many duplicates."""
    offsets = {0: 5_000_000_000, 1: 2**22 - 40, 2: 2**44 - 40, 2**33: 0}
    invalid_timestamps = [datetime(year, 1, 1, tzinfo=UTC) for year in (1969, 1970)]
    rows = []
    for value in values:
        partition = rng.choice(list(offsets))
        offsets[partition] += rng.choice([1] * 8 + [2, 65, 200])
        arrived_at = at(rng.choice([0, 2, 3, 5]), minutes=30 * rng.randrange(6))
        lag = timedelta(hours=rng.choice([0] * 6 + [-3, 1, 24, 48, 72, 96]))
        timestamp = (
            arrived_at - lag + timedelta(microseconds=rng.choice([0, 0, 0, 1, -1]))
        )
        if rng.random() < 0.03:
            timestamp = rng.choice(invalid_timestamps)
        key = rng.choice(_KEYS)
        if rng.random() < 0.2:
            key, value, timestamp = b"hot", values[0], at(2)
        rows.append(
            record(
                value, offsets[partition], key, timestamp, arrived_at, partition, topic
            )
        )
    return _shuffled(rows)


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> str:
    """Write tables that consist mostly of edge cases and are skewed toward one hot key."""
    rng = random.Random(seed)
    texts = [b" ".join(rng.choices(_WORDS, k=rng.randrange(6))) for _ in range(500)]
    people = [
        person("Ada", rng.choice(["Ash", "Oak"])) for _ in range(8)
    ] + _EDGE_CASE_PEOPLE * 8
    messages = _topic(rng, "chat", [*texts, *[None] * 20])
    messages.append(record(None, 0, timestamp=at(7), partition=9, topic="chat"))
    chained_records = [
        record(
            person("Chain", str(i // 2)),
            i,
            f"link-{(i + 1) // 2 * 7 % 23}",
            partition=7,
        )
        for i in range(40)
    ]
    saved_offsets = [
        (reader, row[3], row[4] + rng.randrange(2), at(rng.randrange(3)))
        for reader, count in (("archive", 6), ("Archive", 2), ("word-count", 30))
        for row in rng.sample(messages, count)
    ]
    return write_tables(
        data_dir,
        crime_records=[_make_crime_record(rng) for _ in range(600)],
        crime_drop_lines=_make_drop_folder_lines(rng),
        text_messages=messages,
        person_messages=[*_topic(rng, "people", people), *chained_records],
        reader_offsets=[
            *saved_offsets,
            *saved_offsets[:3],
            ("lost", 99, 1, at()),
            ("ahead", 0, 2**40, at()),
        ],
    )
