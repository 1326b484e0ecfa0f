"""K-means over sparse points of any dimension, given as one row per point and non-zero coordinate.

Signed feature hashing projects the points to a fixed width, approximately preserving distances. The
best of many runs on the hashed vectors gives the initial assignments. These are then refined in the
original space using joins and aggregations, so no point or centroid has to fit in a single row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    collect_list,
    collect_set,
    get,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from rillworks.operators import kmeans
from rillworks.operators.lookup import LookupTable
from rillworks.storage import materialize

MAX_REFINEMENT_ITERATIONS = 100

# Refinement stops when at most this fraction of points is closer to another cluster's centroid.
MAX_MISASSIGNED_FRACTION = 0.005

# Differences in squared distance below this come from floating-point error.
_EPSILON = 1e-14


def cluster_points(coordinates: DataFrame, num_clusters: int) -> DataFrame:
    """Return each ``point`` with its ``cluster`` and squared ``distance`` to the cluster centroid.

    ``coordinates`` has the columns ``point``, ``axis`` and ``value``, and is read several times.
    Fewer than ``num_clusters`` clusters are returned only if there are too few distinct points.
    """
    if coordinates.isEmpty():
        return coordinates.select(
            "point", lit(0).alias("cluster"), lit(0.0).alias("distance")
        )

    assignments_df = kmeans.fit_predict_kmeans(
        materialize(_hash_features(coordinates), "points"), num_clusters
    )
    assignments_df = materialize(assignments_df, "division")
    for _ in range(MAX_REFINEMENT_ITERATIONS):
        distances_df = materialize(
            _with_distances(assignments_df, coordinates, num_clusters), "clusters"
        )
        if (assignments_df := _refine_assignments(distances_df, num_clusters)) is None:
            return distances_df.select("point", "cluster", "distance")
    raise RuntimeError(
        f"the clusters have not settled after {MAX_REFINEMENT_ITERATIONS} corrections"
    )


def _hash_features(coordinates: DataFrame) -> DataFrame:
    """Hash the features of each ``point`` into a sparse vector of ``slots`` and ``values``."""
    axis_hash = xxhash64("axis")
    value = col("value")
    slot = pmod(axis_hash, lit(kmeans.WIDTH)).cast("int").alias("slot")
    return (
        coordinates.groupBy("point", slot)
        .agg(F.sum(when(axis_hash < 0, -value).otherwise(value)).alias("value"))
        .groupBy("point")
        .agg(collect_list(struct("slot", "value")).alias("entries"))
        .selectExpr("point", "entries.slot AS slots", "entries.value AS values")
    )


def _with_distances(
    assignments_df: DataFrame, coordinates: DataFrame, num_clusters: int
) -> DataFrame:
    """Add squared ``distances`` to all centroids and the ``distance`` to the assigned centroid.

    The distance to an empty cluster is null. Only a point's non-zero coordinates are needed,
    because |x - m|^2 = |m|^2 + sum of x(x - 2m).
    """
    cluster_sizes = dict(assignments_df.groupBy("cluster").count().collect())
    members_df = coordinates.join(assignments_df, "point")
    value = col("value")
    mean_cols = [f"mean_{cluster_id}" for cluster_id in range(num_clusters)]

    def compute_mean(cluster_id: int) -> Column:
        total = F.sum(when(col("cluster") == cluster_id, value).otherwise(0.0))
        return (total / lit(cluster_sizes.get(cluster_id)).cast("long")).alias(
            mean_cols[cluster_id]
        )

    centroids = LookupTable.stored(
        members_df.groupBy("axis").agg(*map(compute_mean, range(num_clusters))),
        ["axis"],
    )
    squared_norms = centroids.table.agg(
        *(F.sum(col(name) ** 2) for name in mean_cols)
    ).first()
    distances = (
        F.abs(F.sum(value * (value - 2 * col(name))) + lit(squared_norm))
        for name, squared_norm in zip(mean_cols, squared_norms, strict=True)
    )
    return (
        centroids.join(members_df, spread_by=["point"])
        .groupBy("point", "cluster")
        .agg(array(*distances).alias("distances"))
        .withColumn("distance", get("distances", "cluster"))
    )


def _refine_assignments(distances_df: DataFrame, num_clusters: int) -> DataFrame | None:
    """Return improved cluster assignments, or None if they have converged.

    Empty clusters are reseeded with the farthest point before any other points are reassigned.
    """
    min_distance = array_min("distances")
    is_misassigned = min_distance < col("distance") - _EPSILON
    used_clusters, farthest, misassigned_fraction = distances_df.agg(
        collect_set("cluster"),
        F.max(struct("distance", "point")),
        avg(is_misassigned.cast("int")),
    ).first()
    empty_clusters = set(range(num_clusters)) - set(used_clusters)
    if empty_clusters and farthest.distance > _EPSILON:
        new_cluster = when(col("point") == farthest.point, min(empty_clusters))
    elif misassigned_fraction > MAX_MISASSIGNED_FRACTION:
        new_cluster = when(
            is_misassigned, array_position("distances", min_distance).cast("int") - 1
        )
    else:
        return None
    return distances_df.select(
        "point", new_cluster.otherwise(col("cluster")).alias("cluster")
    )
