"""Streaming sinks. All are idempotent: replaying a micro-batch produces the same result."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from rillworks.operators.lookup import BYTES_PER_HASHED_ROW, get_broadcast_limit
from rillworks.operators.ranking import max_row_per_key
from rillworks.settings import Settings, TopicSettings
from rillworks.sources.tables import file_stream_reader
from rillworks.sources.topics import broker_writer
from rillworks.storage import Location
from rillworks.streaming.feeds import Feeds
from rillworks.streaming.plain import (
    AppendOnlyTable,
    OverwriteTable,
    read_plain_table,
    save_schema,
    load_schema,
)
from rillworks.streaming.versions import (
    BEFORE_FIRST_BATCH,
    NoOutputError,
    Version,
    VersionedTable,
    read_versions,
    union_with_versions,
    select_versions_to_compact,
)

Transform = Callable[[DataFrame], DataFrame]
BatchWriter = Callable[[DataFrame, int], None]

# File containing the Spark SQL query that returns a versioned table's current rows.
VIEW_FILE = "current.sql"


def identity(rows: DataFrame) -> DataFrame:
    return rows


class Sink(ABC):
    """Base class for writing a stream to a folder. ``mode`` is the required output mode."""

    mode: str

    def prepare(self, folder: Location, feeds: Feeds) -> None:
        """Write any data required before the first batch. Called on every stream start."""

    @abstractmethod
    def writer(
        self, stream: DataFrame, folder: Location, settings: Settings
    ) -> DataStreamWriter:
        """Return a writer that writes ``stream`` to ``folder``."""

    @abstractmethod
    def read(self, folder: Location) -> DataFrame:
        """Read the result as of the last completed batch."""

    def read_aside(self, folder: Location) -> DataFrame:
        """Read the rows that were quarantined as invalid or late."""
        raise NoOutputError(f"nothing is set aside in {folder.path}")

    def read_stream(self, folder: Location) -> DataFrame:
        """Read the output as a streaming DataFrame."""
        raise NoOutputError(f"the rows in {folder.path} cannot be streamed")

    def tables(self, folder: Location) -> list[VersionedTable]:
        """Return the versioned tables that the sink maintains in ``folder``."""
        return []

    def leftovers(self, folder: Location, last_batch: int) -> list[Location]:
        """Return stale folders not needed by readers or by a restart after ``last_batch``."""
        return [
            stale
            for table in self.tables(folder)
            for stale in table.leftovers(last_batch)
        ]

    def preview(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows to display on the console for an input batch."""
        return batch_df


class BatchSink(Sink):
    """A sink that receives each micro-batch as a static DataFrame via ``foreachBatch``."""

    @abstractmethod
    def open(self, folder: Location) -> BatchWriter:
        """Return the write callback for one run, which takes a batch and its batch number."""

    def writer(
        self, stream: DataFrame, folder: Location, settings: Settings
    ) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.open(folder))

    def read(self, folder: Location) -> DataFrame:
        return VersionedTable(folder).read()

    def tables(self, folder: Location) -> list[VersionedTable]:
        return [VersionedTable(folder)]


@dataclass(frozen=True)
class AppendSink(Sink):
    """Append each batch to a Parquet table using Spark's exactly-once file sink."""

    partition_by: Sequence[str] = ()
    mode = "append"

    def writer(
        self, stream: DataFrame, folder: Location, settings: Settings
    ) -> DataStreamWriter:
        save_schema(folder, stream.schema)
        writer = stream.writeStream.format("parquet").option("path", folder.path)
        return writer.partitionBy(*self.partition_by)

    def read(self, folder: Location) -> DataFrame:
        return read_plain_table(folder)

    def read_stream(self, folder: Location) -> DataFrame:
        return file_stream_reader(folder.spark, load_schema(folder)).parquet(
            folder.path
        )


class TopicSink(AppendSink):
    """Publish records to the configured ``topic``, or append to Parquet if no broker is set."""

    def __init__(self, topic: Callable[[TopicSettings], str]):
        super().__init__()
        self._topic = topic

    def writer(
        self, stream: DataFrame, folder: Location, settings: Settings
    ) -> DataStreamWriter:
        topics = settings.topics
        if not topics.broker:
            return super().writer(stream, folder, settings)
        return broker_writer(stream, topics.broker, self._topic(topics), topics.options)


class AppendOnlyTableSink(BatchSink):
    """A sink that appends its batches to an ``AppendOnlyTable``."""

    mode = "append"

    def read(self, folder: Location) -> DataFrame:
        return read_plain_table(folder)

    def tables(self, folder: Location) -> list[VersionedTable]:
        return [AppendOnlyTable(folder).staging]


@dataclass(frozen=True)
class BatchAppendSink(AppendOnlyTableSink):
    """Append each batch to a plain Parquet table after the batch-only transform ``finish``."""

    finish: Transform

    def open(self, folder: Location) -> BatchWriter:
        table = AppendOnlyTable(folder)
        return lambda batch_df, batch_no: table.add(batch_no, self.finish(batch_df))

    def preview(self, batch_df: DataFrame) -> DataFrame:
        return self.finish(batch_df)


@dataclass(frozen=True)
class OverwriteSink(BatchSink):
    """Overwrite a plain Parquet table with the complete result after every batch.

    ``finish`` applies final transforms that streaming does not support, such as window functions.
    """

    finish: Transform = identity
    mode = "complete"

    def open(self, folder: Location) -> BatchWriter:
        table = OverwriteTable(folder)
        return lambda batch_df, batch_no: table.replace(self.finish(batch_df))

    def read(self, folder: Location) -> DataFrame:
        return OverwriteTable(folder).read()

    def leftovers(self, folder: Location, last_batch: int) -> list[Location]:
        return OverwriteTable(folder).leftovers()

    def preview(self, batch_df: DataFrame) -> DataFrame:
        return self.finish(batch_df)


@dataclass(frozen=True)
class SnapshotHistorySink(BatchSink):
    """Write a full snapshot per batch to a plain table partitioned by ``label``.

    The partition value is the batch number, or the maximum of the ``label_from`` column if set. A
    later batch with the same value overwrites the partition. The value is computed on the rows
    before ``finish`` is applied.
    """

    label: str = "batch_no"
    label_from: str | None = None
    finish: Transform = identity
    mode = "complete"

    def open(self, folder: Location) -> BatchWriter:
        table = OverwriteTable(folder)

        def write_batch(batch_df: DataFrame, batch_no: int) -> None:
            observation = Observation()
            label_col = self._label_of(batch_no)
            df = self.finish(batch_df.observe(observation, label_col)).drop(
                self.label_from or self.label
            )
            save_schema(
                folder, StructType([*batch_df.select(label_col).schema, *df.schema])
            )
            staging_folder = table.stage(df)
            if (partition_value := observation.get[self.label]) is None:
                staging_folder.remove()
            else:
                table.swap_in(staging_folder, f"{self.label}={partition_value}")

        return write_batch

    def _label_of(self, batch_no: int) -> Column:
        return F.max(self.label_from or lit(batch_no).cast("long")).alias(self.label)

    def read(self, folder: Location) -> DataFrame:
        return read_plain_table(folder)

    def leftovers(self, folder: Location, last_batch: int) -> list[Location]:
        return OverwriteTable(folder).leftovers()

    def preview(self, batch_df: DataFrame) -> DataFrame:
        return self.finish(batch_df)


@dataclass(frozen=True)
class AccumulatingSink(BatchSink):
    """Replace a small result with ``step(updated rows, previous result or None)`` on each batch."""

    step: Callable[[DataFrame, DataFrame | None], DataFrame]
    mode = "update"

    def open(self, folder: Location) -> BatchWriter:
        table = VersionedTable(folder)

        def write_batch(batch_df: DataFrame, batch_no: int) -> None:
            versions = table.versions(before=batch_no)
            previous_df = read_versions(folder, versions) if versions else None
            table.replace(batch_no, self.step(batch_df, previous_df))
            (folder / VIEW_FILE).write_text(_build_select_sql(*table.versions()))

        return write_batch

    def preview(self, batch_df: DataFrame) -> DataFrame:
        return self.step(batch_df, None)


@dataclass(frozen=True)
class UpsertSink(BatchSink):
    """Upsert each batch into a table, keeping the row with the highest ``rank`` values per key.

    The rank comes from the data, so batch order does not matter. Each batch is compacted with the
    table's small, recent versions on write. Large, older versions are rewritten only when worth
    the cost; until then, the query in ``VIEW_FILE`` merges them on read, for this library and any
    other Spark application.

    ``mode`` is ``update`` for an aggregated stream and ``append`` for raw rows. ``seed`` provides
    the initial rows, one per key. A key whose row fails the SQL predicate ``live`` is treated as
    deleted. Files are sorted by ``sort_by`` to enable data skipping.
    """

    keys: Sequence[str]
    rank: Sequence[str]
    mode: str = "update"
    seed: Callable[[Feeds], DataFrame] | None = None
    live: str = "true"
    sort_by: Sequence[str] = ()

    def prepare(self, folder: Location, feeds: Feeds) -> None:
        table = VersionedTable(folder)
        if self.seed and not table.versions():
            table.write(BEFORE_FIRST_BATCH, self.seed(feeds))
            self._publish(folder, table.versions())

    def open(self, folder: Location) -> BatchWriter:
        table = VersionedTable(folder)

        def upsert_batch(batch_df: DataFrame, batch_no: int) -> None:
            versions_to_compact = select_versions_to_compact(
                table.versions(before=batch_no)
            )
            merged_df = union_with_versions(batch_df, versions_to_compact)
            if versions_to_compact or self.mode == "append":
                merged_df = max_row_per_key(merged_df, self.keys, self.rank)
            if self.sort_by:
                merged_df = merged_df.sortWithinPartitions(*self.sort_by)
            table.write(batch_no, merged_df, replacing=versions_to_compact)
            self._publish(folder, table.versions())

        return upsert_batch

    def read(self, folder: Location) -> DataFrame:
        if not (versions := VersionedTable(folder).versions()):
            raise NoOutputError(f"no batch has been written to {folder.path}")
        return folder.spark.sql(self._view(folder, versions))

    def read_before(
        self, folder: Location, batch_no: int, prefilter: Transform
    ) -> DataFrame:
        """Read a filtered snapshot of the table as it was before ``batch_no``.

        If ``prefilter`` keeps a row, it must also keep the rows that supersede it.
        """
        df = read_versions(folder, VersionedTable(folder).versions(before=batch_no))
        return max_row_per_key(prefilter(df), self.keys, self.rank).filter(self.live)

    def _publish(self, folder: Location, versions: Sequence[Version]) -> None:
        (folder / VIEW_FILE).write_text(self._view(folder, versions))

    def _view(self, folder: Location, versions: Sequence[Version]) -> str:
        """Build the merge-on-read query for ``versions``.

        If the newer versions' keys fit in a broadcast, unaffected base rows avoid a shuffle.
        """
        base_sql, *delta_sqls = map(_build_select_sql, versions)
        if not delta_sqls:
            return f"{base_sql} WHERE {self.live}"
        keys = ", ".join(map(_quote_identifier, self.keys))
        order_by = ", ".join(f"{_quote_identifier(name)} DESC" for name in self.rank)
        key_bytes = read_versions(folder, versions[1:]).count() * BYTES_PER_HASHED_ROW
        if key_bytes <= get_broadcast_limit(folder.spark):
            passthrough_sql, merge_candidates_sql = (
                f"SELECT /*+ BROADCAST(touched) */ * FROM base {join_type} JOIN touched "
                f"ON xxhash64({keys}) = _key"
                for join_type in ("ANTI", "SEMI")
            )
        else:
            passthrough_sql = "SELECT * FROM base WHERE false"
            merge_candidates_sql = "SELECT * FROM base"
        return _VIEW_SQL_TEMPLATE.format(
            base=base_sql,
            newer=" UNION ALL ".join(delta_sqls),
            keys=keys,
            order=order_by,
            settled=passthrough_sql,
            contested=merge_candidates_sql,
            live=self.live,
        )


_VIEW_SQL_TEMPLATE = """WITH base AS ({base}),
newer AS ({newer}),
touched AS (SELECT xxhash64({keys}) AS _key FROM newer),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {order}) AS _place
    FROM ({contested} UNION ALL SELECT * FROM newer)
)
SELECT * FROM ({settled} UNION ALL SELECT * EXCEPT (_place) FROM ranked WHERE _place = 1)
WHERE {live}
"""


def _build_select_sql(version: Version) -> str:
    return f"SELECT * FROM parquet.{_quote_identifier(version.folder.path)}"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
