"""K-means over fixed-width sparse vectors, training multiple runs at once.

Each iteration scans the vectors once, regardless of the number of runs. Tasks pre-aggregate their
points, so the shuffle and the collected centroids are bounded by runs x clusters x width.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, sequence, struct, transform, xxhash64

log = logging.getLogger(__name__)

WIDTH = 2048
NUM_RUNS = 24
MAX_PASSES = 100

# Stop iterating when the best run's inertia improves by less than this fraction.
TOLERANCE = 1e-4

_POINTS_PER_CHUNK = 1024

# Builds the output columns for a chunk of points from its rows, used slots, values and distances.
_SummaryFn = Callable[[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray], dict]


def fit_predict_kmeans(vectors: DataFrame, num_clusters: int) -> DataFrame:
    """Fit on ``slots`` and ``values``; return each ``point`` and its best-run ``cluster``."""
    centroids = np.zeros((NUM_RUNS, 0, WIDTH))
    for _ in range(num_clusters):
        centroids = np.concatenate(
            [centroids, _sample_next_centres(vectors, centroids)], axis=1
        )
    best_inertia = np.inf
    for _ in range(MAX_PASSES):
        centroids, inertias = _update_centres(vectors, centroids)
        if inertias.min() >= best_inertia * (1 - TOLERANCE):
            break
        best_inertia = inertias.min()
    else:
        log.warning(
            "K-means has not settled in %d passes; its last state is used.", MAX_PASSES
        )

    def assign_clusters(chunk, slots, values, distances):
        return {
            "point": chunk["point"],
            "cluster": distances[:, 0].argmin(axis=1).astype(np.int32),
        }

    schema = f"point {dict(vectors.dtypes)['point']}, cluster int"
    return _with_distances(
        vectors, centroids[[inertias.argmin()]], assign_clusters, schema
    )


def _with_distances(
    vectors: DataFrame, centroids: np.ndarray, summary_fn: _SummaryFn, schema: str
) -> DataFrame:
    """Apply ``summary_fn`` to chunks of points and their squared distances per run and centroid."""
    shape = centroids.shape[:2]
    squared_norms = (centroids**2).sum(axis=2)
    nonzero_slots = np.flatnonzero(centroids.any(axis=(0, 1)))
    packed_centroids = centroids.reshape(-1, WIDTH).T[nonzero_slots]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        centroids_by_slot = np.zeros((WIDTH, packed_centroids.shape[1]))
        centroids_by_slot[nonzero_slots] = packed_centroids
        for batch in batches:
            for start in range(0, len(batch), _POINTS_PER_CHUNK):
                chunk = batch.slice(start, _POINTS_PER_CHUNK)
                slots, col_indices = np.unique(
                    chunk["slots"].flatten().to_numpy(), return_inverse=True
                )
                values = np.zeros((len(chunk), len(slots)))
                row_indices = np.repeat(
                    np.arange(len(chunk)), chunk["slots"].value_lengths()
                )
                values[row_indices, col_indices] = chunk["values"].flatten().to_numpy()
                dot_products = (values @ centroids_by_slot[slots]).reshape(
                    len(chunk), *shape
                )
                distances = (
                    (values**2).sum(axis=1)[:, None, None]
                    - 2 * dot_products
                    + squared_norms
                )
                yield pa.record_batch(
                    summary_fn(chunk, slots, values, np.maximum(distances, 0))
                )

    return vectors.mapInArrow(process_partition, schema)


def _sample_next_centres(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Sample one k-means++ seed per run, weighted by squared distance to the nearest centroid."""

    def sample_candidates(chunk, slots, values, distances):
        exponential_draws = -np.log(
            chunk["draws"].flatten().to_numpy().reshape(-1, NUM_RUNS)
        )
        priorities = distances.min(axis=2, initial=1e30) / exponential_draws
        best = chunk.take(priorities.argmax(axis=0))
        return {
            "run": range(NUM_RUNS),
            "claim": priorities.max(axis=0),
            "slots": best["slots"],
            "values": best["values"],
        }

    def draw_uniform(run):
        return (
            pmod(xxhash64("point", run, lit(centroids.shape[1])), 2**50) + 0.5
        ) / 2**50

    draws = transform(sequence(lit(1), lit(NUM_RUNS)), draw_uniform)
    schema = "run long, claim double, slots array<int>, values array<double>"
    candidates_df = _with_distances(
        vectors.withColumn("draws", draws), centroids, sample_candidates, schema
    )
    seeds = np.zeros((NUM_RUNS, 1, WIDTH))
    selected_df = candidates_df.groupBy("run").agg(
        F.max(struct("claim", "slots", "values"))
    )
    for run, best in selected_df.collect():
        seeds[run, 0, best["slots"]] = best["values"]
    return seeds


def _update_centres(
    vectors: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the updated centroids and each run's inertia with respect to the input centroids."""
    num_clusters = centroids.shape[1]

    # Each cluster's size and inertia are aggregated as two extra coordinates.
    def compute_partial_sums(chunk, slots, values, distances):
        is_member = distances.argmin(axis=2)[..., None] == np.arange(num_clusters)
        membership = is_member.reshape(len(chunk), -1).astype(float)
        inertias = (distances * is_member).sum(axis=0).ravel()
        sums = np.column_stack(
            [membership.T @ values, membership.sum(axis=0), inertias]
        )
        row_indices, col_indices = np.nonzero(sums)
        flat_indices = (
            row_indices * (WIDTH + 2)
            + np.append(slots, [WIDTH, WIDTH + 1])[col_indices]
        )
        return {"cell": flat_indices, "total": sums[row_indices, col_indices]}

    partial_sums_df = _with_distances(
        vectors, centroids, compute_partial_sums, "cell long, total double"
    )
    flat_indices, totals = partial_sums_df.groupBy("cell").sum("total").toArrow()
    sums = np.zeros((NUM_RUNS, num_clusters, WIDTH + 2))
    sums.flat[flat_indices.to_numpy()] = totals.to_numpy()
    cluster_sizes = sums[..., WIDTH, None]
    new_centroids = np.where(
        cluster_sizes > 0, sums[..., :WIDTH] / np.maximum(cluster_sizes, 1), centroids
    )
    return new_centroids, sums[..., WIDTH + 1].sum(axis=1)
