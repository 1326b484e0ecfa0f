"""Helpers to compare Spark and DuckDB results by column names, types and unordered rows."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run ``sql`` in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "**" / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _plain(column: pa.ChunkedArray) -> pa.ChunkedArray:
    return (
        column.cast(pa.timestamp("us"))
        if pa.types.is_timestamp(column.type)
        else column
    )


def _column_values(column: pa.ChunkedArray) -> list:
    values = _plain(column).to_pylist()
    if pa.types.is_floating(column.type):
        return [value and float(f"{value:.11g}") for value in values]
    return values


def row_counts(table: pa.Table) -> Counter:
    return Counter(zip(*map(_column_values, table.columns), strict=True))


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, preserving order and converting timestamps to naive UTC."""
    return list(zip(*map(_column_values, df.toArrow().columns), strict=True))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    types = [
        [_plain(column).type for column in table.columns]
        for table in (actual, expected)
    ]
    assert types[0] == types[1], types
    actual_counts = row_counts(actual)
    expected_counts = row_counts(expected)
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not extra and not missing, f"surplus: {extra[:5]}, missing: {missing[:5]}"
