"""Lookup table joins: a broadcast join for small tables and a salted join for large ones."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from rillworks.operators.parallelism import get_shuffle_partitions
from rillworks.storage import materialize

BROADCAST_BYTES_SETTING = "spark.rillworks.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 * 2**20
SALTS_SETTING = "spark.rillworks.joinSalts"

BYTES_PER_HASHED_ROW = 48

# The minimum support that Spark's freqItems accepts.
_MIN_HOT_KEY_FRACTION = 1e-4


def content_bytes(table: DataFrame) -> Column:
    """Return an aggregate expression for the uncompressed size of ``table``.

    File sizes and optimizer estimates can be misleading.
    """
    row_bytes = octet_length(to_json(struct(*table.columns))) + BYTES_PER_HASHED_ROW
    return coalesce(F.sum(row_bytes), lit(0)).alias("bytes")


def get_broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def _default_salt_count(spark: SparkSession) -> int:
    """Choose a salt count that balances table replication against a hot key's load per task."""
    return max(2, math.isqrt(get_shuffle_partitions(spark)))


class LookupTable:
    """A static ``table`` of known ``size`` with few rows per key, for batch or streaming joins."""

    def __init__(self, table: DataFrame, keys: Sequence[str], size: int):
        conf = table.sparkSession.conf
        self.table = table
        self.size = size
        self._keys = list(keys)
        self._salts = int(
            conf.get(SALTS_SETTING, None) or _default_salt_count(table.sparkSession)
        )
        self._limit = get_broadcast_limit(table.sparkSession)

    @classmethod
    def measured(cls, table: DataFrame, keys: Sequence[str]) -> LookupTable:
        """Wrap a cheap-to-read table, scanning it once for its size and again in every join."""
        return cls(table, keys, table.agg(content_bytes(table)).first().bytes)

    @classmethod
    def stored(cls, table: DataFrame, keys: Sequence[str]) -> LookupTable:
        """Materialize an expensive-to-compute table once, measuring its size during the write."""
        observation = Observation()
        materialized_df = materialize(
            table.observe(observation, content_bytes(table)), "lookup"
        )
        return cls(materialized_df, keys, observation.get["bytes"])

    def join(
        self, df: DataFrame, spread_by: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join the lookup table to ``df``; ``how`` is ``inner`` or one of the left join types.

        If the table is too large to broadcast, its hot keys are replicated once per salt, and the
        matching rows of ``df`` are salted by hashing the ``spread_by`` columns. Detecting hot keys
        takes an extra scan of ``df``. Adaptive query execution splits any remaining skewed
        partitions. If the join keys are unique in ``df``, leave ``spread_by`` empty to skip salting
        and replication.
        """
        if self.size <= self._limit:
            return df.join(broadcast(self.table), self._keys, how)
        if not spread_by:
            return df.join(self.table.hint("merge"), self._keys, how)
        salt_count = when(self._may_be_hot(df), self._salts).otherwise(1)
        salted_df = df.withColumn("_salt", pmod(F.hash(*spread_by), salt_count))
        replicated_df = self.table.withColumn(
            "_salt", explode(sequence(lit(0), salt_count - 1))
        )
        return salted_df.join(
            replicated_df.hint("merge"), [*self._keys, "_salt"], how
        ).drop("_salt")

    def _may_be_hot(self, df: DataFrame) -> Column:
        """Return a predicate that matches every key filling at least half a shuffle partition.

        All keys match if ``df`` is streaming. At most two keys per shuffle partition are collected
        to the driver, regardless of the row count.
        """
        if df.isStreaming:
            return lit(True)
        key_schema = self.table.select(*self._keys).schema
        key_hash = xxhash64(
            *(col(field.name).try_cast(field.dataType) for field in key_schema)
        )
        support = max(
            0.5 / get_shuffle_partitions(df.sparkSession), _MIN_HOT_KEY_FRACTION
        )
        (hot_key_hashes,) = (
            df.select(key_hash.alias("key")).freqItems(["key"], support).first()
        )
        return key_hash.isin(hot_key_hashes)
