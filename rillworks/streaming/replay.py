"""Replay recorded tables through a job to backfill a result or test restart recovery.

A replay only supplies ``Settings`` that point to scratch space; the job is the same one that runs
live. Tables are streamed in place. When a result depends on batch boundaries, Spark first stages
the table as deliveries, which are then moved into the job's input folder one at a time.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime
from typing import Any, Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, unix_date, xxhash64

from rillworks.functions.instants import utc_date
from rillworks.session import SESSION_DEFAULTS, temporary_defaults
from rillworks.settings import BatchSettings, FolderSettings, Settings, TopicSettings
from rillworks.sources.drop_folder import LANDED, write_in_chunks
from rillworks.sources.tables import CRIME_DROP_LINES, Table
from rillworks.storage import Location, create_scratch_folder
from rillworks.streaming.deliveries import (
    DELIVERY,
    Delivery,
    assign_deliveries_by_file_count,
    assign_deliveries_by_cutoff,
    list_staged_deliveries,
)
from rillworks.streaming.jobs import RunningJob, StreamJob, await_jobs

# Default cutoff at which a replay stops to simulate a restart.
DELIVERY_CUTOFF = datetime(2024, 3, 6, tzinfo=UTC)

# A job lists its entire input folder on every batch. To keep long replays from slowing down, it is
# briefly stopped after this many deliveries and the processed ones are removed from the folder.
DELIVERIES_PER_RUN = 32

# File systems that support atomic directory renames.
ATOMIC_MOVES = ("file", "hdfs", "viewfs")

# Listing is also fast on those. A Spark job to list all earlier deliveries would slow every batch.
_MANY_DELIVERIES_CONF = {
    **SESSION_DEFAULTS,
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
}


class Replay:
    """Runs jobs over the full contents of the tables in ``data_dir``.

    Results are read lazily from scratch space and stay valid until the application ends. Each batch
    reads up to ``max_files`` files from the drop folder; increase it to process a large backlog.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        start: str = "earliest",
        max_files: int = BatchSettings.max_files,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.work = create_scratch_folder(spark, "replay")
        self._input = self.work / "input"
        self._drop = self._input / "drop"
        scratch_folders = (self.work / "output", self.work / "checkpoints", self._drop)
        folders = FolderSettings(
            *(folder.path for folder in scratch_folders), tables=data_dir
        )
        self.settings = Settings(
            folders, TopicSettings(start=start), BatchSettings(max_files)
        )

    # Running a job

    def run(
        self, job: StreamJob, deliveries: Sequence[Delivery] = (), **params: Any
    ) -> DataFrame:
        """Finish the replay: ``play`` the job, delete the staged input, and return the result."""
        self.play(job, deliveries, **params)
        self.free_input()
        return self.result(job)

    def run_with_stop(
        self, job: StreamJob, deliveries: Sequence[Delivery]
    ) -> DataFrame:
        """Like ``run``, but stop after the first delivery and resume from the checkpoint."""
        self.play(job, deliveries[:1])
        return self.run(job, deliveries[1:])

    def run_in_halves(
        self, job: StreamJob, *topics: Table, stop_at: datetime = DELIVERY_CUTOFF
    ) -> DataFrame:
        """Run on the ``topics`` records that arrived before ``stop_at``, then resume on the rest."""
        for run_deliveries in zip(*[self.split_at(topic, stop_at) for topic in topics]):
            for delivery in run_deliveries:
                delivery.arrive()
            self.play(job)
        self.free_input()
        return self.result(job)

    def run_in_batches(
        self, job: StreamJob, table: Table, batches: int = 3, with_stop: bool = False
    ) -> DataFrame:
        """Run the job over a copy of ``table`` split into ``batches`` batches.

        The job must tolerate any batch boundaries. ``with_stop`` restarts it after the first batch.
        """
        run = self.run_with_stop if with_stop else self.run
        return run(job, self.in_parts(table, batches))

    def run_in_place(
        self, job: StreamJob, table: Table, batches: int = 3, with_stop: bool = False
    ) -> DataFrame:
        """Like ``run_in_batches``, but without a copy: batches are split on file boundaries."""
        source = Location(self.spark, table.path_in(self.data_dir))
        self._limit_batches(max_bytes=math.ceil(source.size() / batches))
        if with_stop:
            first_file_glob = _first_file_pattern(self._read(table))
            self._drain(
                job, replace(self.settings, patterns={table.name: first_file_glob})
            )
        return self.run(job)

    def play(
        self, job: StreamJob, deliveries: Sequence[Delivery] = (), **params: Any
    ) -> list[RunningJob]:
        """Start or resume ``job``, process each delivery before the next arrives, and stop."""
        settings = replace(self.settings, jobs={job.name: params})
        runs = self._deliver(job, settings, deliveries[:DELIVERIES_PER_RUN])
        for offset in range(DELIVERIES_PER_RUN, len(deliveries), DELIVERIES_PER_RUN):
            for delivery in deliveries[offset - DELIVERIES_PER_RUN : offset]:
                delivery.withdraw()
            runs += self._deliver(
                job, settings, deliveries[offset : offset + DELIVERIES_PER_RUN]
            )
        return runs

    def _deliver(
        self, job: StreamJob, settings: Settings, deliveries: Sequence[Delivery]
    ) -> list[RunningJob]:
        if len(deliveries) > 1 and self.work.scheme in ATOMIC_MOVES:
            conf_context = temporary_defaults(self.spark, _MANY_DELIVERIES_CONF)
            with conf_context, job.start(self.spark, settings) as running_job:
                for delivery in deliveries:
                    delivery.arrive()
                    running_job.catch_up()
            return [running_job]
        # Folder moves are not atomic on object stores, so the job must be stopped during each move.
        runs = []
        for delivery in deliveries:
            delivery.arrive()
            runs.append(self._drain(job, settings))
        return runs or [self._drain(job, settings)]

    def result(self, job: StreamJob) -> DataFrame:
        return job.result(self.spark, self.settings)

    def lose_last_commit(self, job: StreamJob) -> None:
        """Delete the last commit to simulate a crash between writing and committing a batch."""
        batch_id = job.last_batch(self.spark, self.settings)
        (self.work / "checkpoints" / job.name / "commits" / str(batch_id)).remove()

    def free_input(self) -> None:
        """Delete the table copies and CSV files written by this replay."""
        self._input.remove()

    def _drain(self, job: StreamJob, settings: Settings) -> RunningJob:
        spark = self.spark
        with temporary_defaults(spark), job.start(
            spark, settings, until_drained=True
        ) as running_job:
            await_jobs([running_job])
        return running_job

    # Staging a table

    def daily(self, topic: Table, *needed: str) -> list[Delivery]:
        """Stage one delivery per UTC arrival date, oldest first.

        If ``needed`` columns are given, only those are copied and the others are read as null.
        """
        epoch_day = unix_date(utc_date(col("arrived_at")))
        return self._stage_table(topic, epoch_day, needed=needed)

    def split_at(self, topic: Table, cutoff: datetime) -> list[Delivery]:
        """Stage two deliveries: records that arrived before ``cutoff``, and the rest."""
        return self._stage_table(
            topic, (col("arrived_at") >= cutoff).cast("int"), count=2
        )

    def in_parts(self, table: Table, num_parts: int = 3) -> list[Delivery]:
        """Hash-partition rows into ``num_parts`` deliveries, for order-independent jobs."""
        return self._stage_table(
            table, pmod(xxhash64("*"), lit(num_parts)), count=num_parts
        )

    def _read(self, table: Table) -> DataFrame:
        return table.read(self.spark, self.data_dir)

    def _stage_table(
        self,
        table: Table,
        number: Column,
        count: int | None = None,
        needed: Sequence[str] = (),
    ) -> list[Delivery]:
        staging_folder = self._input / "staged" / table.name
        input_folder = self._input / table.name
        df = self._read(table).select(*(needed or ["*"]), number.alias(DELIVERY))
        with temporary_defaults(self.spark):
            df.write.partitionBy(DELIVERY).parquet(staging_folder.path)
        tables = {**self.settings.tables, table.name: (input_folder / "*").path}
        self.settings = replace(self.settings, tables=tables)
        return list_staged_deliveries(staging_folder, input_folder, count)

    # Staging files for the drop folder

    def with_dropped_files(self) -> Self:
        """Write all recorded CSV files to the drop folder, or one empty file if there are none."""
        write_in_chunks(self._read(CRIME_DROP_LINES), self._drop.path)
        if not self._drop.file_count():
            (self._drop / "empty").write_text("")
        return self

    def drop_files_split_at(self, cutoff: datetime) -> list[Delivery]:
        """Stage two deliveries: files that landed before ``cutoff``, and the rest."""
        lines_df = assign_deliveries_by_cutoff(self._read(CRIME_DROP_LINES), cutoff)
        return self._stage_files(lines_df, LANDED, count=2)

    def drop_files_in_order(self) -> list[Delivery]:
        """Stage files ordered by landing time and then name, with one batch per delivery."""
        lines_df = assign_deliveries_by_file_count(
            self._read(CRIME_DROP_LINES), self.settings.batches.max_files
        )
        deliveries = self._stage_files(lines_df)
        # Spark counts each chunk of a large file separately, but a delivery must fit in one batch.
        self._limit_batches(
            max_files=max(1, *(delivery.staged.file_count() for delivery in deliveries))
        )
        return deliveries

    def _stage_files(
        self, lines_df: DataFrame, *folders: str, count: int | None = None
    ) -> list[Delivery]:
        staging_folder = self._input / "staged" / "drop"
        write_in_chunks(lines_df, staging_folder.path, DELIVERY, *folders)
        return list_staged_deliveries(staging_folder, self._drop, count)

    def _limit_batches(self, **limits: int) -> None:
        self.settings = replace(
            self.settings, batches=replace(self.settings.batches, **limits)
        )


def _first_file_pattern(df: DataFrame) -> str:
    """Return a glob matching the first non-empty file's name, or ``*`` if there are no rows."""
    first_row = df.select("_metadata.file_name").first()
    return (
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(first_row.file_name))
        if first_row
        else "*"
    )
