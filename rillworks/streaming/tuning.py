"""Spark session configuration applied when a streaming query starts."""

from __future__ import annotations

import math
from collections.abc import Mapping

from rillworks.session import get_missing_defaults
from rillworks.storage import Location, is_local_mode

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# For state that grows with the data: store it off-heap in RocksDB, with changelog checkpointing.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would require a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# The local filesystem has atomic renames and its own checksums. Spark's default checkpoint file
# manager spawns several processes per local file, which dominates the runtime of a small batch.
_LOCAL_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_MIN_CLUSTER_PARTITIONS = 200
_FEW_GROUPS_DIVISOR = 8


def build_stream_conf(
    checkpoint: Location, job_defaults: Mapping[str, str], low_cardinality: bool
) -> dict[str, str]:
    """Return defaults for unset session options, plus the stream's shuffle partition count.

    The partition count fixes the number of state stores for the lifetime of a checkpoint, and each
    store writes a file per batch. Adaptive query execution cannot change it, so the default is
    based on cluster size. Jobs with ``low_cardinality`` grouping keys use a fraction of the count.
    """
    spark = checkpoint.spark
    defaults = {
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        **(_LOCAL_CHECKPOINT_CONF if checkpoint.scheme == "file" else {}),
        **job_defaults,
    }
    cores = spark.sparkContext.defaultParallelism
    default_partitions = (
        cores if is_local_mode(spark) else max(2 * cores, _MIN_CLUSTER_PARTITIONS)
    )
    num_partitions = int(
        spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) or default_partitions
    )
    if low_cardinality:
        num_partitions = math.ceil(num_partitions / _FEW_GROUPS_DIVISOR)
    return {
        **get_missing_defaults(spark, defaults),
        _SHUFFLE_PARTITIONS_KEY: str(num_partitions),
    }
