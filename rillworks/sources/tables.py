"""Stored table definitions, their schemas, and batch and streaming readers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from rillworks.storage import Location

# Crime record fields in CSV column order. All are nullable strings.
CRIME_FIELDS = (
    "city_code",
    "city",
    "major_category",
    "minor_category",
    "value",
    "year",
    "month",
)
CRIME_SCHEMA = ", ".join(f"{name} string" for name in CRIME_FIELDS)

# A Kafka record, plus the time at which the broker received it.
RECORD_SCHEMA = (
    "key binary, value binary, topic string, partition_no bigint, offset_no bigint, "
    "timestamp timestamp, timestamp_type int, arrived_at timestamp"
)


def file_stream_reader(
    spark: SparkSession, schema: str | StructType, pattern: str | None = None
) -> DataStreamReader:
    """Return a stream reader for new files, optionally filtered by the file name glob ``pattern``.

    By default Spark skips files over a week older than the newest one. ``maxFileAge`` is raised so
    that files copied in with an old modification time are still loaded.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return reader.option("pathGlobFilter", pattern) if pattern else reader


@dataclass(frozen=True)
class Table:
    """A Parquet table, stored as a single file or a folder of files."""

    name: str
    schema: str

    @property
    def columns(self) -> list[str]:
        return [column_def.split()[0] for column_def in self.schema.split(",")]

    def path_in(self, folder: str) -> str:
        return f"{folder.rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the table from ``NAME.parquet`` in ``folder``."""
        return self.read_path(spark, self.path_in(folder))

    def read_path(self, spark: SparkSession, path: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(path)

    def stream(
        self,
        spark: SparkSession,
        path: str,
        max_bytes: int | None = None,
        pattern: str | None = None,
    ) -> DataFrame:
        """Stream existing and new files at ``path``, reading about ``max_bytes`` per batch."""
        reader = file_stream_reader(spark, self.schema, pattern)
        if Location(spark, path).is_flat():
            # With partition discovery enabled, Spark cannot stream a single file, and it reads
            # a batch's files several times if any file name contains a character such as "[".
            reader = reader.option("recursiveFileLookup", "true")
        if max_bytes is not None:
            reader = reader.option("maxBytesPerTrigger", max_bytes)
        return reader.parquet(path)


CRIME_RECORDS = Table("crime_records", CRIME_SCHEMA)
CRIME_DROP_LINES = Table(
    "crime_drop_lines",
    "file_name string, line_no bigint, dropped_at timestamp, csv_line string",
)
TEXT_MESSAGES = Table("text_messages", RECORD_SCHEMA)
PERSON_MESSAGES = Table("person_messages", RECORD_SCHEMA)
READER_OFFSETS = Table(
    "reader_offsets",
    "reader string, partition_no bigint, next_offset bigint, saved_at timestamp",
)

TOPICS = (TEXT_MESSAGES, PERSON_MESSAGES)
TABLE_NAMES = [
    table.name for table in (CRIME_RECORDS, CRIME_DROP_LINES, *TOPICS, READER_OFFSETS)
]


def union_topics(text_records: DataFrame, person_records: DataFrame) -> DataFrame:
    """Union the text and person topics, adding the source table name as ``feed``."""
    return text_records.withColumn("feed", lit(TEXT_MESSAGES.name)).unionByName(
        person_records.withColumn("feed", lit(PERSON_MESSAGES.name))
    )
