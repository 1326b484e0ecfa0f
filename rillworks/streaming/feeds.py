"""A job's input sources, resolved from the settings."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from rillworks.settings import Settings
from rillworks.sources import topics
from rillworks.sources.drop_folder import (
    read_crime_csv_stream,
    describe_source,
    read_raw_line_stream,
)
from rillworks.sources.tables import PERSON_MESSAGES, TEXT_MESSAGES, Table
from rillworks.storage import Location
from rillworks.streaming.versions import BEFORE_FIRST_BATCH, VersionedTable


class Feeds:
    """Opens streams and tables for a job, decoupling its plan from the source locations.

    A topic is identified by its recorded table. ``checkpoint`` is the job's durable checkpoint folder.
    """

    def __init__(self, spark: SparkSession, settings: Settings, checkpoint: Location):
        self.spark = spark
        self.settings = settings
        self.checkpoint = checkpoint

    @property
    def is_restart(self) -> bool:
        """Whether Spark has started a query on this checkpoint before."""
        return (self.checkpoint / "metadata").exists()

    def count_run(self) -> int:
        """Record this run in the checkpoint and return its 1-based run number."""
        runs_folder = self.checkpoint / "runs"
        run_number = len(runs_folder.names()) + 1
        (runs_folder / str(run_number)).write_text("")
        return run_number

    def kept(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return a table that is computed on the job's first run and persisted with its checkpoint."""
        table = VersionedTable(self.checkpoint / name)
        if not table.versions():
            table.write(BEFORE_FIRST_BATCH, compute())
        return table.read()

    def table(self, table: Table) -> DataFrame:
        """Read a stored table as a static DataFrame."""
        return table.read_path(self.spark, self.settings.table_path(table))

    def table_stream(self, table: Table) -> DataFrame:
        """Read a stored table as a file stream."""
        path = self.settings.table_path(table)
        pattern = self.settings.patterns.get(table.name)
        return table.stream(self.spark, path, self.settings.batches.max_bytes, pattern)

    def crime_files(self) -> DataFrame:
        """Stream crime records from the drop folder and print the schema and streaming status."""
        folder = self.settings.drop_folder()
        pattern = self.settings.patterns.get("drop")
        stream = read_crime_csv_stream(
            self.spark, folder, self.settings.batches.max_files, pattern
        )
        print(describe_source(stream), flush=True)
        return stream

    def dropped_lines(self, max_files: int) -> DataFrame:
        """Stream raw lines from the drop folder. The settings can only increase ``max_files``."""
        folder = self.settings.drop_folder()
        pattern = self.settings.patterns.get("drop")
        files_per_batch = max(max_files, self.settings.batches.max_files)
        return read_raw_line_stream(self.spark, folder, files_per_batch, pattern)

    def topic(self, *tables: Table) -> DataFrame:
        """Read one or more topics as a single stream, from the configured start position."""
        if self.settings.topics.broker:
            return self._subscribe(tables, self.settings.topics.start)
        return reduce(DataFrame.unionByName, map(self._recording, tables))

    def topic_from(
        self, table: Table, positions: DataFrame, num_partitions: int | None
    ) -> DataFrame:
        """Stream a topic from the offsets in ``positions``, as saved on the job's first run.

        Seeking in Kafka requires the topic's ``num_partitions``. Without it, the topic is read
        from the earliest offset and the earlier records are filtered out.
        """
        saved_positions = self.kept(f"start_of_{table.name}", lambda: positions)
        if not self.settings.topics.broker:
            return topics.filter_from_positions(
                self.table_stream(table), saved_positions
            )
        if num_partitions is None:
            return topics.filter_from_positions(
                self._subscribe([table], "earliest"), saved_positions
            )
        starting_offsets = topics.format_starting_offsets(
            self._topic_name(table), saved_positions, num_partitions
        )
        return self._subscribe([table], starting_offsets)

    def _recording(self, table: Table) -> DataFrame:
        records = self.table_stream(table)
        positions_name = f"start_of_{table.name}"
        # As with Kafka, the first run fixes the start position; later setting changes have no effect.
        if self.is_restart:
            skip_backlog = (self.checkpoint / positions_name).exists()
        else:
            skip_backlog = self.settings.topics.start == "latest"
        if not skip_backlog:
            return records
        saved_positions = self.kept(
            positions_name, lambda: topics.get_end_positions(self.table(table))
        )
        return topics.filter_from_positions(records, saved_positions)

    def _subscribe(self, tables: Sequence[Table], starting_offsets: str) -> DataFrame:
        return topics.read_broker_stream(
            self.spark,
            self.settings.topics.broker,
            [self._topic_name(table) for table in tables],
            starting_offsets,
            self.settings.batches.max_records,
            self.settings.topics.options,
        )

    def _topic_name(self, table: Table) -> str:
        topic_settings = self.settings.topics
        return {
            TEXT_MESSAGES: topic_settings.text,
            PERSON_MESSAGES: topic_settings.person,
        }[table]
