"""Shared classifier training utilities: bounded sampling, a sparse matrix and an optimiser."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, create_map, lit, pmod, row_number, xxhash64

from rillworks.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    sizes_to_run_ids,
    concat_ranges,
)

SPARSE_COLUMNS = "indexes array<int>, values array<float>"

_SAMPLE_HASH_RANGE = 2**48


def bounded_sample(
    df: DataFrame, max_rows: int, key_col: str, strata_col: str | None = None
) -> DataFrame:
    """Sample at most ``max_rows`` rows by the hash of ``key_col``, with equal quotas per stratum.

    The sample is deterministic regardless of partitioning. A pre-filter keeps slightly more than
    each stratum's quota, so only those rows are shuffled and ranked.
    """
    stratum = col(strata_col) if strata_col else lit("")
    counts = dict(
        df.groupBy(stratum.alias("stratum")).count().limit(max_rows + 1).collect()
    )
    if len(counts) > max_rows:
        raise ValueError(
            f"a sample of {max_rows} rows cannot hold every value of {strata_col}"
        )
    if not counts:
        return df
    quota = max_rows // len(counts)
    thresholds = {
        name: _SAMPLE_HASH_RANGE * (1.2 * quota + 20) / count
        for name, count in counts.items()
    }
    threshold = create_map(
        *(lit(part) for entry in thresholds.items() for part in entry)
    )[stratum]
    key_hash = pmod(xxhash64(key_col), lit(_SAMPLE_HASH_RANGE))
    rank = row_number().over(Window.partitionBy(stratum).orderBy(key_hash, key_col))
    ranked_df = df.filter(key_hash < threshold).withColumn("_rank", rank)
    return ranked_df.filter(col("_rank") <= quota).drop("_rank")


@dataclass(frozen=True)
class SparseRows:
    """A CSR-style sparse matrix stored as row ``sizes``, column ``indexes`` and ``values``."""

    sizes: np.ndarray
    indexes: np.ndarray
    values: np.ndarray

    @classmethod
    def counted(
        cls, row_indexes: np.ndarray, col_indexes: np.ndarray, row_count: int
    ) -> SparseRows:
        """Build a count matrix from (row, column) index pairs."""
        packed_keys, counts = np.unique(
            row_indexes << 32 | col_indexes.astype(np.int64), return_counts=True
        )
        return cls(
            np.bincount(packed_keys >> 32, minlength=row_count),
            packed_keys & 0xFFFFFFFF,
            counts,
        )

    @classmethod
    def from_columns(cls, table: pa.Table) -> SparseRows:
        indexes, values = (
            pc.list_flatten(table[name]).to_numpy() for name in ("indexes", "values")
        )
        return cls(pc.list_value_length(table["indexes"]).to_numpy(), indexes, values)

    def __len__(self) -> int:
        return len(self.sizes)

    def columns(self) -> dict[str, pa.Array]:
        """Return the rows as Arrow arrays matching the ``SPARSE_COLUMNS`` schema."""
        return {
            "indexes": to_list_array(self.indexes.astype(np.int32), self.sizes),
            "values": to_list_array(self.values.astype(np.float32), self.sizes),
        }

    def root_shares(self) -> SparseRows:
        """L1-normalise each row and take square roots, giving rows with unit L2 norm."""
        row_indexes = sizes_to_run_ids(self.sizes)
        proportions = self.values / np.bincount(row_indexes, self.values)[row_indexes]
        return SparseRows(self.sizes, self.indexes, np.sqrt(proportions))

    def take(self, row_indexes: np.ndarray) -> SparseRows:
        positions = concat_ranges(
            sizes_to_offsets(self.sizes)[row_indexes], self.sizes[row_indexes]
        )
        return SparseRows(
            self.sizes[row_indexes], self.indexes[positions], self.values[positions]
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            sizes_to_run_ids(self.sizes), self.values * weights[self.indexes], len(self)
        )

    def transposed_dot(self, vector: np.ndarray, col_count: int) -> np.ndarray:
        return np.bincount(
            self.indexes, self.values * np.repeat(vector, self.sizes), col_count
        )

    def dense(self, col_count: int) -> np.ndarray:
        matrix = np.zeros((len(self), col_count), np.float32)
        matrix[sizes_to_run_ids(self.sizes), self.indexes] = self.values
        return matrix


class Adam:
    """In-place Adam optimiser (Kingma and Ba, 2015) with linear learning rate decay."""

    def __init__(
        self, parameters: Mapping[str, np.ndarray], learning_rate: float, steps: int
    ):
        self._parameters = parameters
        self._rates = np.linspace(learning_rate, learning_rate / 20, steps)
        self._taken = 0
        self._means = {
            name: np.zeros_like(values) for name, values in parameters.items()
        }
        self._squares = {
            name: np.zeros_like(values) for name, values in parameters.items()
        }

    def step(self, gradients: Mapping[str, np.ndarray], **l1_penalties: float) -> None:
        """Apply one gradient update, with optional ``l1_penalties`` keyed by parameter name."""
        learning_rate = float(self._rates[self._taken])
        self._taken += 1
        for name, gradient in gradients.items():
            values = self._parameters[name]
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            step_size = learning_rate / (
                np.sqrt(second_moment / (1 - 0.99**self._taken)) + 1e-8
            )
            values -= step_size * first_moment / (1 - 0.9**self._taken)
            if name in l1_penalties:
                values -= np.clip(
                    values,
                    -step_size * l1_penalties[name],
                    step_size * l1_penalties[name],
                )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
