"""Plain Parquet tables that contain only current data files, so any Parquet reader can use them."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rillworks.storage import (
    SUCCESS_MARKER,
    SUCCESS_MARKER_OPTION,
    Location,
    OwnedLocation,
)
from rillworks.streaming.versions import NoOutputError, VersionedTable

_SCHEMA_FILE = "_schema.json"
_STAGING_FOLDER = "next"


def save_schema(folder: Location, schema: StructType) -> None:
    """Save the schema so that empty tables stay readable and partition columns keep their types."""
    schema_file = folder / _SCHEMA_FILE
    if not (schema_file.exists() and schema_file.read_text() == schema.json()):
        schema_file.write_text(schema.json())


def load_schema(folder: Location) -> StructType:
    if not (folder / _SCHEMA_FILE).exists():
        raise NoOutputError(f"nothing has been written to {folder.path}")
    return StructType.fromJson(
        json.loads((folder / _SCHEMA_FILE).read_text())
    ).toNullable()


def read_plain_table(folder: Location) -> DataFrame:
    schema = load_schema(folder)
    return folder.spark.read.schema(schema).parquet(folder.path).to(schema)


class OverwriteTable:
    """A table overwritten by staging data in a sibling folder and renaming it into place."""

    def __init__(self, folder: Location):
        self._folder = folder
        self._work = folder.sibling("work")
        self._last_filled: str | None = None

    def replace(self, rows: DataFrame) -> None:
        self.swap_in(self.stage(rows))

    def stage(self, rows: DataFrame) -> OwnedLocation:
        staging_folder = self._work.new_folder(_STAGING_FOLDER)
        rows.write.option(SUCCESS_MARKER_OPTION, "true").parquet(staging_folder.path)
        return staging_folder

    def swap_in(self, staging_folder: Location, partition: str | None = None) -> None:
        """Replace the table, or a single ``partition``, with the staged data.

        Replaced data from a previous run is only moved aside; data from this run is deleted.
        """
        target = self._folder / partition if partition else self._folder
        superseded = self._work.new_folder("superseded")
        if target.exists():
            target.move_to(superseded)
        staging_folder.move_to(target)
        if target.path == self._last_filled:
            superseded.remove()
        self._last_filled = target.path

    def read(self) -> DataFrame:
        if not (self._folder / SUCCESS_MARKER).exists():
            raise NoOutputError(f"no batch has been written to {self._folder.path}")
        return self._folder.spark.read.parquet(self._folder.path)

    def was_interrupted(self) -> bool:
        """Return whether a run ended mid-swap. If so, retrying its batch restores the table."""
        return any(name.startswith(_STAGING_FOLDER) for name in self._work.names())

    def leftovers(self) -> list[Location]:
        folders = (self._work / name for name in self._work.names())
        return [folder for folder in folders if folder.file_count()]


class AppendOnlyTable:
    """A table that appends each batch by staging it in a hidden folder, then moving its files in.

    A retried batch moves only the remaining files, so readers never see duplicate rows.
    """

    def __init__(self, folder: Location):
        self._folder = folder
        self.staging = VersionedTable(folder / "_incoming")

    def add(self, batch_id: int, rows: DataFrame, *partition_by: str) -> None:
        self.admit(self.stage(batch_id, rows, *partition_by), rows.schema)

    def stage(self, batch_id: int, rows: DataFrame, *partition_by: str) -> Location:
        if all(version.last < batch_id for version in self.staging.versions()):
            self.staging.replace(batch_id, rows, partition_by)
        else:
            # Reuse the first attempt's files, but run the batch to update state and observations.
            rows.write.format("noop").mode("overwrite").save()
        (staged_version,) = self.staging.versions()
        return staged_version.folder

    def admit(self, staging_folder: Location, schema: StructType) -> None:
        save_schema(self._folder, schema)
        _move_files(staging_folder, self._folder)


def _move_files(source: Location, target: Location) -> None:
    target.make_folder()
    for name in source.names():
        if "=" in name:
            _move_files(source / name, target / name)
        elif name != SUCCESS_MARKER:
            (source / name).move_to(target / name)
