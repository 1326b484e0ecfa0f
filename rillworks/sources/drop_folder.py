"""Streaming source for the drop folder, which holds headerless CSV files of crime records.

A file is written either whole, under its own name, or in chunks as ``name0=KEY/piece=N/*``, where
KEY is "x" followed by the hex-encoded file name, which is safe on any file system. Long names
continue in ``name1=KEY`` and so on. Chunking lets many tasks write one very large file in parallel.
Each chunk counts as one file towards the per-batch limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    count,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    timestamp_micros,
    unhex,
    url_decode,
    when,
)

from rillworks.functions.evaluation import evaluate_once
from rillworks.functions.numbers import floor_divide
from rillworks.functions.text import split_csv_line, parse_csv_field, is_blank
from rillworks.operators.lookup import LookupTable
from rillworks.sources.tables import CRIME_FIELDS, file_stream_reader
from rillworks.storage import SUCCESS_MARKER_OPTION

LINES_PER_CHUNK = 250_000

# A ``landed=MICROSECONDS`` partition folder records the original arrival time of a replayed file.
LANDED = "landed"

_NAME_COLUMN = "name"
_DIGITS_PER_FOLDER = 200
_CHUNK_COLUMN = "piece"
_SPLIT_KEY = ("file_name", "piece", "path", "start")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``csv_line`` into the seven crime fields and add ``field_count``, dropping blank lines.

    Empty and missing fields become null. Any number of extra fields is ignored.
    """
    line = col("csv_line")
    tokenized = lines.filter(~is_blank(line)).withColumn(
        "fields", evaluate_once(split_csv_line(line))
    )
    field_cols = (
        parse_csv_field(get("fields", i)).alias(name)
        for i, name in enumerate(CRIME_FIELDS)
    )
    return tokenized.select(
        *lines.columns, *field_cols, size("fields").alias("field_count")
    )


def _read_line_stream(
    spark: SparkSession, folder: str, max_files: int, pattern: str | None
) -> DataFrame:
    reader = file_stream_reader(spark, "csv_line string", pattern).option(
        "maxFilesPerTrigger", max_files
    )
    return reader.text(folder, recursiveFileLookup=True)


def read_crime_csv_stream(
    spark: SparkSession, folder: str, max_files: int = 2, pattern: str | None = None
) -> DataFrame:
    """Stream crime records from ``folder``, reading up to ``max_files`` new files per batch.

    Lines are parsed here because Spark's CSV reader skips lines made up of control characters
    and fails unrecoverably on lines with too many fields.
    """
    return parse_lines(_read_line_stream(spark, folder, max_files, pattern)).select(
        *CRIME_FIELDS
    )


def read_raw_line_stream(
    spark: SparkSession, folder: str, max_files: int, pattern: str | None = None
) -> DataFrame:
    """Stream raw lines from the files in ``folder``, with their input split metadata."""
    path = col("_metadata.file_path")
    chunk_index, landed_micros = (
        regexp_extract(path, rf"/{partition_col}=(-?[0-9]+)/", 1).try_cast("long")
        for partition_col in (_CHUNK_COLUMN, LANDED)
    )
    dropped_at = coalesce(
        timestamp_micros(landed_micros), "_metadata.file_modification_time"
    )
    return _read_line_stream(spark, folder, max_files, pattern).select(
        source_file_name().alias("file_name"),
        coalesce(chunk_index, lit(0)).alias("piece"),
        path.alias("path"),
        col("_metadata.file_block_start").alias("start"),
        dropped_at.alias("dropped_at"),
        "csv_line",
    )


def assign_line_numbers(batch: DataFrame, whole_files: bool = True) -> DataFrame:
    """Number the lines of a ``read_raw_line_stream`` batch, producing ``crime_drop_lines`` rows.

    A large file is read by many tasks, so no task knows its starting line number. Lines are counted
    per split and offset by the total of the preceding splits. A batch has the same splits on every
    read, so ``row_id`` is deterministic. If ``whole_files`` is false, the batch may hold partial
    files, so each chunk is numbered from its own starting line.
    """
    lines = batch.withColumn("row_id", monotonically_increasing_id())
    split_stats = lines.groupBy(*_SPLIT_KEY).agg(
        count("*").alias("size"), F.min("row_id").alias("first")
    )
    window = Window.partitionBy(
        ["file_name"] if whole_files else ["file_name", "piece"]
    )
    first_line_no = (
        1 if whole_files else greatest(col("piece") * LINES_PER_CHUNK, lit(1))
    )
    preceding_lines = F.sum("size").over(window.orderBy(*_SPLIT_KEY)) - col("size")
    offsets = split_stats.select(
        *_SPLIT_KEY, (preceding_lines - col("first") + first_line_no).alias("shift")
    )
    with_offsets = LookupTable.measured(offsets, _SPLIT_KEY).join(
        lines, spread_by=["row_id"]
    )
    line_no = (col("row_id") + col("shift")).alias("line_no")
    return with_offsets.select("file_name", line_no, "dropped_at", "csv_line")


def describe_source(source: DataFrame) -> str:
    """Return a printable summary of the source's schema and whether it is streaming."""
    return f"{source.schema.treeString()}The source is a stream: {source.isStreaming}"


def write_in_chunks(lines: DataFrame, folder: str, *outer_partition_cols: str) -> None:
    """Write ``crime_drop_lines`` rows as chunked files, partitioned first by ``outer_partition_cols``.

    None of those columns may be constant, or Spark would replace the line-order sort with its own.
    """
    max_hex_length = 2 * (lines.agg(F.max(octet_length("file_name"))).first()[0] or 1)
    name_cols = {
        f"{_NAME_COLUMN}{i}": concat(
            lit("x"), F.hex("file_name").substr(start, _DIGITS_PER_FOLDER)
        )
        for i, start in enumerate(range(1, max_hex_length, _DIGITS_PER_FOLDER))
    }
    partition_cols = [*outer_partition_cols, *name_cols, _CHUNK_COLUMN]
    (
        lines.withColumns(name_cols)
        .withColumn(_CHUNK_COLUMN, floor_divide(col("line_no"), LINES_PER_CHUNK))
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, "line_no")
        .select(*partition_cols, "csv_line")
        .write.option(SUCCESS_MARKER_OPTION, "false")
        .partitionBy(*partition_cols)
        .text(folder)
    )


def source_file_name() -> Column:
    """Return the original file name of a row read from the drop folder."""
    path = col("_metadata.file_path")
    hex_parts = regexp_extract_all(path, lit(rf"/{_NAME_COLUMN}[0-9]+=x([0-9A-F]*)"), 1)
    # Spark reports a URI-encoded name, where "+" is literal and must not be decoded as a space.
    unchunked_name = url_decode(
        replace(col("_metadata.file_name"), lit("+"), lit("%2B"))
    )
    chunked_name = unhex(array_join(hex_parts, "")).cast("string")
    return when(path.contains(f"/{_NAME_COLUMN}0=x"), chunked_name).otherwise(
        unchunked_name
    )
