"""Versioned Parquet tables that micro-batches can replace or append to without overwriting files.

Each write goes to a new folder, named after the batch range it covers, and becomes visible only
once Spark writes the success marker. Readers therefore never see a partial batch, a failed write
leaves the table intact, and a replayed batch produces two identical versions, of which one is read.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rillworks.storage import (
    SUCCESS_MARKER,
    SUCCESS_MARKER_OPTION,
    Location,
    OwnedLocation,
)

BEFORE_FIRST_BATCH = -1
SMALL_VERSION_BYTES = 256 * 2**10
WRITES_BEFORE_REMOVAL = 3

_FOLDER_NAME = re.compile(r"batches_(-?\d+)_to_(-?\d+)-[0-9a-f]+")


class NoOutputError(LookupError):
    """Raised when a job does not produce the requested output or has not written it yet."""


@dataclass(frozen=True)
class Version:
    """A folder containing the combined output of batches ``first`` through ``last``."""

    first: int
    last: int
    folder: Location

    @cached_property
    def size(self) -> int:
        return self.folder.size()


class VersionedTable:
    """A table stored as versions under a root folder. Supports one writer at a time."""

    def __init__(self, root: Location):
        self._root = root
        self._written: list[Version] = []
        self._replaced: deque[Sequence[Version]] = deque()

    def versions(self, before: int | None = None) -> list[Version]:
        """Return the active versions, oldest first, either now or ``before`` a given batch."""
        if self._written and (before is None or self._written[-1].last < before):
            return list(self._written)
        active_versions: list[Version] = []
        for version in sorted(self._stored(), key=lambda v: (-v.last, v.first)):
            in_range = before is None or version.last < before
            if in_range and (version.folder / SUCCESS_MARKER).exists():
                active_versions.append(version)
                before = version.first
        return active_versions[::-1]

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the rows of all active versions."""
        return read_versions(self._root, self.versions(), schema)

    def write(
        self,
        batch_no: int,
        rows: DataFrame,
        replacing: Sequence[Version] = (),
        partition_by: Sequence[str] = (),
    ) -> None:
        """Write a batch as a new version, superseding the latest versions in ``replacing``."""
        first_batch = replacing[0].first if replacing else batch_no
        retained = [v for v in self.versions(before=batch_no) if v.last < first_batch]
        folder = self._root.new_folder(f"batches_{first_batch}_to_{batch_no}")
        writer = rows.write.option(SUCCESS_MARKER_OPTION, "true")
        writer.parquet(folder.path, partitionBy=list(partition_by) or None)
        self._written = [*retained, Version(first_batch, batch_no, folder)]
        self._retire(replacing)

    def replace(
        self, batch_no: int, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Replace the table's entire contents with ``rows``."""
        self.write(batch_no, rows, self.versions(before=batch_no), partition_by)

    def leftovers(self, last_batch: int) -> list[Location]:
        """Return stale folders not needed by readers or by a restart after ``last_batch``."""
        required_paths = {
            v.folder.path for v in (*self.versions(), *self.versions(last_batch + 1))
        }
        return [v.folder for v in self._stored() if v.folder.path not in required_paths]

    def _stored(self) -> list[Version]:
        matches = filter(None, map(_FOLDER_NAME.fullmatch, self._root.names()))
        return [
            Version(int(match[1]), int(match[2]), self._root / match[0])
            for match in matches
        ]

    def _retire(self, superseded: Sequence[Version]) -> None:
        """Delete superseded versions written by this run, after a delay for readers and replays."""
        self._replaced.append(superseded)
        if len(self._replaced) > WRITES_BEFORE_REMOVAL:
            for version in self._replaced.popleft():
                if isinstance(version.folder, OwnedLocation):
                    version.folder.remove()


def read_versions(
    root: Location, versions: Sequence[Version], schema: StructType | None = None
) -> DataFrame:
    """Read ``versions`` under ``root``. Passing ``schema`` avoids a schema inference job."""
    if not versions:
        raise NoOutputError(f"no batch has been written to {root.path}")
    reader = root.spark.read.schema(schema) if schema else root.spark.read
    return reader.parquet(*(version.folder.path for version in versions))


def union_with_versions(rows: DataFrame, versions: Sequence[Version]) -> DataFrame:
    """Union ``rows`` with the stored ``versions``, which must have the same columns."""
    if not versions:
        return rows
    return rows.unionByName(read_versions(versions[0].folder, versions, rows.schema))


def select_versions_to_compact(versions: Sequence[Version]) -> Sequence[Version]:
    """Return the most recent versions that should be compacted with the next batch.

    A version is rewritten if it is small or no larger than all newer versions combined. This keeps
    the number of versions logarithmic and avoids rewriting a large table for a small batch.
    """
    newer_bytes = sum(version.size for version in versions)
    for index, version in enumerate(versions):
        newer_bytes -= version.size
        if version.size <= max(newer_bytes, SMALL_VERSION_BYTES):
            return versions[index:]
    return ()
