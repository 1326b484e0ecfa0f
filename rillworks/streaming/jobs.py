"""Streaming job definitions: a named query plan and sink, started from the shared settings."""

from __future__ import annotations

import logging
import threading
import time
import zlib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rillworks.session import temporary_conf
from rillworks.settings import Settings, SettingsError
from rillworks.storage import Location
from rillworks.streaming.console import ConsoleSink
from rillworks.streaming.feeds import Feeds
from rillworks.streaming.ledger import BatchLedger
from rillworks.streaming.plain import OverwriteTable
from rillworks.streaming.sinks import Sink, Transform, identity
from rillworks.streaming.tuning import build_stream_conf

log = logging.getLogger(__name__)

REPORT_INTERVAL_SECONDS = 5

# A query clones the session on start, so its config is briefly applied to the shared session.
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A streaming job whose output and checkpoint folders are named after it.

    ``plan`` builds the stream from ``Feeds`` and the job's parameters in the settings. ``view``
    transforms the stored rows into the published result. ``console`` is the default console sink.
    ``conf`` holds session defaults, and ``few_groups`` indicates that the job's state stays small.
    """

    name: str
    plan: Callable[..., DataFrame]
    sink: Sink
    view: Transform = identity
    console: ConsoleSink = ConsoleSink()
    conf: Mapping[str, str] = field(default_factory=dict)
    few_groups: bool = False

    def watched(
        self, rows: int | None = None, truncate: bool | None = None
    ) -> StreamJob:
        """Return a copy with a console sink and its own checkpoint, so both jobs can run."""
        console = ConsoleSink(
            rows=self.console.rows if rows is None else rows,
            truncate=self.console.truncate if truncate is None else truncate,
            mode=self.sink.mode,
            finish=self.sink.preview,
        )
        return replace(self, sink=console, view=identity)

    def output(self, spark: SparkSession, settings: Settings) -> Location:
        return Location(spark, settings.folders.output) / self._folder_name

    def checkpoint(self, spark: SparkSession, settings: Settings) -> Location:
        return Location(spark, settings.folders.checkpoints) / self._folder_name

    def stored(self, spark: SparkSession, settings: Settings) -> DataFrame:
        """Read all rows the job has written so far."""
        return self.sink.read(self.output(spark, settings))

    def result(self, spark: SparkSession, settings: Settings) -> DataFrame:
        """Return the job's published result as of its last completed batch."""
        return self.view(self.stored(spark, settings))

    def set_aside(self, spark: SparkSession, settings: Settings) -> DataFrame:
        """Read the job's quarantined or late rows."""
        return self.sink.read_aside(self.output(spark, settings))

    def ledger(self, spark: SparkSession, settings: Settings) -> DataFrame:
        """Return the watermark and exact late record count for each batch, across all runs."""
        return BatchLedger(self.output(spark, settings)).read()

    def last_batch(self, spark: SparkSession, settings: Settings) -> int | None:
        """Return the ID of the job's last batch committed by this or any other process."""
        commits = (self.checkpoint(spark, settings) / "commits").names()
        return max(map(int, filter(str.isdigit, commits)), default=None)

    def leftovers(self, spark: SparkSession, settings: Settings) -> list[Location]:
        """List superseded and partially written output folders. The job must be stopped."""
        last_batch_id = self.last_batch(spark, settings)
        if last_batch_id is None:
            return []
        return self.sink.leftovers(self.output(spark, settings), last_batch_id)

    def output_stream(self, feeds: Feeds) -> DataFrame:
        """Stream this job's appended rows as input to the downstream job that owns ``feeds``."""
        return self.sink.read_stream(self.output(feeds.spark, feeds.settings))

    def state(self, spark: SparkSession, settings: Settings) -> DataFrame:
        """Read the aggregation state from the checkpoint: key, value and ``partition_id``."""
        return spark.read.format("statestore").load(
            self.checkpoint(spark, settings).path
        )

    def start(
        self, spark: SparkSession, settings: Settings, until_drained: bool = False
    ) -> RunningJob:
        """Start or resume the job. With ``until_drained``, it ends after the available input."""
        output = self.output(spark, settings)
        checkpoint = self.checkpoint(spark, settings)
        feeds = Feeds(spark, settings, checkpoint)
        parameters = settings.parameters(self.name, self.plan)
        _prepare_job_folders(output, checkpoint, feeds.is_restart)

        stream_df = self.plan(feeds, **parameters)
        self.sink.prepare(output, feeds)
        writer = self.sink.writer(stream_df, output, settings).outputMode(
            self.sink.mode
        )
        # Spark uses this name in logs and metrics, and it must be unique among active queries.
        writer = writer.queryName(
            f"{self.name}-{zlib.crc32(checkpoint.path.encode()):08x}"
        )
        if until_drained:
            writer = writer.trigger(availableNow=True)
        elif settings.batches.interval:
            writer = writer.trigger(processingTime=settings.batches.interval)
        with _START_LOCK, temporary_conf(
            spark, build_stream_conf(checkpoint, self.conf, self.few_groups)
        ):
            query = writer.start(checkpointLocation=checkpoint.path)
        return RunningJob(self, query, BatchLedger(output))

    @property
    def _folder_name(self) -> str:
        return (
            f"{self.name}.console" if isinstance(self.sink, ConsoleSink) else self.name
        )


def stream_job(
    name: str, sink: Sink, **job_options: Any
) -> Callable[[Callable], StreamJob]:
    """Declare the decorated function as the plan of a ``StreamJob``."""
    return lambda plan: StreamJob(name, plan, sink, **job_options)


def _prepare_job_folders(
    output: Location, checkpoint: Location, is_restart: bool
) -> None:
    """Create the output and checkpoint folders, raising if only one remains from a previous run.

    Sinks detect retried batches by batch ID. A new checkpoint would reset the IDs, so new rows
    would be treated as duplicates. A new output folder would be missing the earlier rows.
    """
    if output.exists() and not checkpoint.exists():
        raise SettingsError(
            f"{output.path} exists, but its checkpoint {checkpoint.path} does not"
        )
    if is_restart and not (output.exists() or OverwriteTable(output).was_interrupted()):
        raise SettingsError(
            f"{checkpoint.path} has progress, but its output {output.path} is gone"
        )
    checkpoint.make_folder()
    output.make_folder()


class RunningJob:
    """A handle to a started job that logs batch progress and stops the query on context exit."""

    def __init__(self, job: StreamJob, query: StreamingQuery, ledger: BatchLedger):
        self.job = job
        self.query = query
        self._ledger = ledger
        self._reported_batch = -1
        self._reported_at = time.monotonic()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.stop()

    def catch_up(self) -> None:
        """Block until all available input has been processed."""
        self.query.processAllAvailable()
        self._report_when_due()

    def has_ended(self, timeout_seconds: float) -> bool:
        """Return whether the job terminates within the timeout, raising its error if it failed."""
        terminated = self.query.awaitTermination(timeout_seconds)
        self._report_when_due()
        return bool(terminated)

    def stop(self) -> None:
        """Stop the job and, if it has a ledger, print the late record count across all runs."""
        self.query.stop()
        self._report()
        if self._ledger.exists():
            print(f"{self.job.name}: late_records = {self._ledger.total()}", flush=True)

    def _report_when_due(self) -> None:
        if time.monotonic() - self._reported_at >= REPORT_INTERVAL_SECONDS:
            self._report()

    def _report(self) -> None:
        self._reported_at = time.monotonic()
        if not log.isEnabledFor(logging.INFO):
            return
        for progress in self.query.recentProgress:
            if (
                progress.batchId > self._reported_batch
                and "addBatch" in progress.durationMs
            ):
                self._reported_batch = progress.batchId
                log.info(
                    "%s batch %d: %d rows in %d ms, %d bytes of state in memory",
                    self.job.name,
                    progress.batchId,
                    progress.numInputRows,
                    progress.batchDuration,
                    sum(
                        operator.memoryUsedBytes for operator in progress.stateOperators
                    ),
                )


def await_jobs(running_jobs: Sequence[RunningJob]) -> None:
    """Block until all jobs terminate, or raise the error of the first job that fails."""
    while running_jobs:
        running_jobs = [
            job
            for job in running_jobs
            if not job.has_ended(REPORT_INTERVAL_SECONDS / len(running_jobs))
        ]
