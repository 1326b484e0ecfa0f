"""Paths and scratch space on shared storage (local disk, HDFS or an object store)."""

from __future__ import annotations

import tempfile
import uuid
from functools import cache, cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession

SCRATCH_SETTING = "spark.checkpoint.dir"

# The marker file Spark creates after a successful write, and the option that controls it.
SUCCESS_MARKER = "_SUCCESS"
SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class Location:
    """A file or folder on any file system the session can access. Does not support deletion."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def __truediv__(self, name: str) -> Self:
        return type(self)(self.spark, f"{self.path}/{name}")

    def sibling(self, suffix: str) -> Location:
        """Return the sibling location ``<path>.<suffix>``."""
        return Location(self.spark, f"{self.path}.{suffix}")

    def __repr__(self) -> str:
        return f"{type(self).__name__}({self.path!r})"

    def _java_class(self, name: str):
        return getattr(self.spark._jvm, name)

    @cached_property
    def _hadoop_path(self):
        return self._java_class("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def scheme(self) -> str:
        """The file system's URI scheme, such as ``file``, ``hdfs`` or ``s3a``."""
        return self._file_system.getUri().getScheme()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def _summary(self):
        return self._file_system.getContentSummary(self._hadoop_path)

    def size(self) -> int:
        """Return the total size in bytes of the files at or below this path."""
        return self._summary().getLength()

    def file_count(self) -> int:
        """Return the number of files at or below this path, or 0 if it does not exist."""
        return self._summary().getFileCount() if self.exists() else 0

    def is_flat(self) -> bool:
        """Return whether this is a file or a non-empty folder with no subfolders."""
        return self.file_count() > 0 and self._summary().getDirectoryCount() <= 1

    def names(self) -> list[str]:
        """Return this folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._hadoop_path)
        return sorted(entry.getPath().getName() for entry in entries)

    def make_folder(self) -> None:
        if not self._file_system.mkdirs(self._hadoop_path):
            raise OSError(f"cannot create the folder {self.path}")

    def move_to(self, target: Location) -> None:
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def read_text(self) -> str:
        """Read a small UTF-8 file, such as settings or a marker."""
        input_stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(input_stream.readAllBytes()).decode()
        finally:
            input_stream.close()

    def write_text(self, text: str) -> None:
        """Write a small UTF-8 file, creating its parent folder if needed."""
        output_stream = self._file_system.create(self._hadoop_path)
        try:
            output_stream.write(text.encode())
        finally:
            output_stream.close()

    def new_folder(self, prefix: str) -> OwnedLocation:
        """Return a unique subfolder path that the caller owns and can safely delete."""
        return OwnedLocation(self.spark, f"{self.path}/{prefix}-{uuid.uuid4().hex}")


class OwnedLocation(Location):
    """A path at or below a ``Location.new_folder`` result. The library deletes no other paths."""

    def remove(self) -> None:
        self._file_system.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._hadoop_path)


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


@cache
def _local_scratch_root() -> str:
    return f"file:{tempfile.mkdtemp(prefix='rillworks-')}"


def get_scratch_root(spark: SparkSession) -> Location:
    """Return the session's configured shared folder for intermediate data.

    Falls back to a temporary folder in local mode. On a cluster the setting is required, because
    executors cannot access a folder that is local to the driver.
    """
    root = (
        spark.conf.get(SCRATCH_SETTING, None) or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local_mode(spark):
            raise ValueError(
                f"set {SCRATCH_SETTING} to a folder that every executor can reach"
            )
        root = _local_scratch_root()
    return Location(spark, root)


def create_scratch_folder(spark: SparkSession, prefix: str) -> OwnedLocation:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    folder = get_scratch_root(spark).new_folder(prefix)
    folder.make_folder()
    folder.remove_at_exit()
    return folder


def write_and_reload(df: DataFrame, folder: Location) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back."""
    df.write.parquet(folder.path)
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``df`` to scratch space, truncating its lineage without caching on executors."""
    return write_and_reload(df, create_scratch_folder(df.sparkSession, prefix) / "rows")
