"""Exact top-k inner product search using cover trees over both the queries and the data.

Queries and data are hash-partitioned into blocks of bounded size, and Spark cogroups each pair of
blocks into a task. The task indexes both blocks and runs a dual-tree traversal, pruning a node pair
when its covering radii prove that no score can reach the query node's lowest kth-best score. Spark
then merges the per-block top-k results.

See Beygelzimer et al., "Cover Trees for Nearest Neighbor" (2006), and Curtin and Ram, "Dual-tree
Fast Exact Max-kernel Search" (2014). Pruning is effective when the vectors are clustered or have
low intrinsic dimension; on uniform data the search degrades to a blocked matrix multiplication.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from rillworks.functions.evaluation import evaluate_once
from rillworks.llm.arrays import sizes_to_offsets, concat_ranges, flag_run_starts

SCALE = 1024
BLOCK_VECTORS = 8192
LEAF_POINTS = 32

# Factor by which the covering radius shrinks at each level of the tree.
BASE = 1.3

# Abort a split if, after _TRIAL_BALLS balls, they average fewer than _POINTS_PER_BALL points.
_TRIAL_BALLS, _POINTS_PER_BALL = 32, 3

_POINTS_PER_STEP = 1024
_MAX_PRODUCTS_PER_BATCH = 2**20
_NO_SCORE = np.iinfo(np.int64).min


def quantize_embeddings(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` of floor(scale * x) for each x in ``embedding``.

    Drops null vectors and vectors with a component that is null, non-finite or overflows 64 bits.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    is_valid = forall("scaled", lambda x: F.abs(x) < 2.0**63)
    return (
        embeddings.select(
            col("vec_id").cast("long"), evaluate_once(scaled).alias("scaled")
        )
        .filter(col("vec_id").isNotNull() & is_valid)
        .select("vec_id", transform("scaled", lambda x: floor(x)).alias("vector"))
    )


def find_top_inner_products(
    queries: DataFrame, data: DataFrame, k: int, block_vectors: int = BLOCK_VECTORS
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs must come from ``quantize_embeddings``. A query never matches its own id, ties go to
    the smaller id, and a query with fewer than ``k`` candidates returns fewer rows. Duplicate rows
    count once. Shorter vectors are zero-padded, and scores are clamped to the 64-bit range.
    """
    num_query_blocks, num_data_blocks = (
        max(1, math.ceil(df.count() / block_vectors)) for df in (queries, data)
    )

    def assign_block(num_blocks: int) -> Column:
        return pmod(xxhash64("vec_id"), lit(num_blocks)).cast("int")

    def replicate_to_blocks(num_blocks: int) -> Column:
        return explode(sequence(lit(0), lit(num_blocks - 1)))

    tiled_queries = queries.select(
        col("vec_id").alias("query_id"),
        col("vector").alias("query"),
        assign_block(num_query_blocks).alias("row"),
        replicate_to_blocks(num_data_blocks).alias("column"),
    )
    tiled_data = data.select(
        "vec_id",
        "vector",
        replicate_to_blocks(num_query_blocks).alias("row"),
        assign_block(num_data_blocks).alias("column"),
    )
    tiles = tiled_queries.groupBy("row", "column").cogroup(
        tiled_data.groupBy("row", "column")
    )
    matches = tiles.applyInArrow(
        lambda left, right: _search_tile(left, right, k),
        "query_id long, vec_id long, score long",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _search_tile(queries: pa.Table, data: pa.Table, k: int) -> pa.Table:
    column_names = ["query_id", "vec_id", "score"]
    if not (len(queries) and len(data)):
        return pa.table([np.zeros(0, np.int64)] * 3, column_names)
    inputs = [(queries["query_id"], queries["query"]), (data["vec_id"], data["vector"])]
    dim = max(pc.max(pc.list_value_length(vectors)).as_py() for _, vectors in inputs)
    search = DualTreeSearch(
        *(_build_tree(ids, vectors, dim) for ids, vectors in inputs), k
    )
    return pa.table(list(search.run()), column_names)


def _build_tree(ids: pa.ChunkedArray, vectors: pa.ChunkedArray, dim: int) -> CoverTree:
    points = np.zeros((len(ids), dim), np.int64)
    has_value = np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]
    points[has_value] = pc.list_flatten(vectors).to_numpy()
    unique_ids, first_rows = np.unique(ids.to_numpy(), return_index=True)
    return CoverTree(unique_ids, points[first_rows])


class CoverTree:
    """An array-backed cover tree rooted at node 0. Small or poorly clustered nodes remain leaves.

    Node n holds ``sizes[n]`` rows of ``points`` starting at ``starts[n]``. The first is its centre,
    and all lie within ``radii[n]`` of it. Its children start at node ``first_children[n]``. Their
    centres include the parent's centre, are more than ``radii[n] / BASE`` apart, and cover the
    parent's points within that distance.
    """

    def __init__(
        self, ids: np.ndarray, points: np.ndarray, leaf_points: int = LEAF_POINTS
    ):
        floats = points.astype(float)
        order = np.arange(len(ids))
        starts = [0]
        sizes = [len(ids)]
        radii = [np.linalg.norm(floats - floats[0], axis=1).max()]
        child_counts = []
        for start, size, radius in zip(starts, sizes, radii):
            rows = order[start : start + size]
            split = (
                size > leaf_points
                and radius > 0
                and _assign_centres(floats[rows], radius / BASE)
            )
            if not split:
                child_counts.append(0)
                continue
            labels, distances = split
            child_order = np.lexsort((distances, labels))
            order[start : start + size] = rows[child_order]
            offsets = sizes_to_offsets(np.bincount(labels))
            starts.extend((start + offsets[:-1]).tolist())
            sizes.extend(np.diff(offsets).tolist())
            radii.extend(distances[child_order][offsets[1:] - 1].tolist())
            child_counts.append(len(offsets) - 1)
        self.ids = ids[order]
        self.points = points[order]
        self.floats = floats[order]
        self.norms = np.linalg.norm(self.floats, axis=1)
        self.starts = np.array(starts)
        self.sizes = np.array(sizes)
        self.radii = np.array(radii)
        self.child_counts = np.array(child_counts)
        self.first_children = 1 + sizes_to_offsets(self.child_counts)

    def children(self, nodes: np.ndarray) -> np.ndarray:
        return concat_ranges(self.first_children[nodes], self.child_counts[nodes])


def _assign_centres(
    points: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray] | None:
    """Return each point's centre label and distance, or None if the points cluster poorly.

    Centres are chosen greedily: the first point not within ``radius`` of a centre becomes the next.
    """
    labels = np.empty(len(points), np.int64)
    distances = np.empty(len(points))
    unassigned, label = np.arange(len(points)), 0
    while len(unassigned):
        if (
            label >= _TRIAL_BALLS
            and len(points) - len(unassigned) < _POINTS_PER_BALL * label
        ):
            return None
        deltas = points[unassigned] - points[unassigned[0]]
        distances[unassigned] = centre_distances = np.sqrt(
            np.einsum("ij,ij->i", deltas, deltas)
        )
        labels[unassigned] = label
        unassigned = unassigned[centre_distances > radius]
        label = label + 1
    return labels, distances


class DualTreeSearch:
    """Top-``k`` search for every query point. ``scored`` counts the query-data pairs scored."""

    def __init__(self, queries: CoverTree, data: CoverTree, k: int):
        self.queries = queries
        self.data = data
        self.k = k
        self.scored = 0
        self._scores = np.full((len(queries.ids), k), _NO_SCORE)
        self._found = np.zeros((len(queries.ids), k), np.int64)
        self._slack = 1e-9 * queries.norms.max() * data.norms.max()

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the search and return the query ids, data ids and scores of all matches."""
        queries, data = self.queries, self.data
        stack = [(0, np.array([0]))]
        while stack:
            query_node, nodes = stack.pop()
            nodes = self._promising(query_node, nodes)
            if not len(nodes):
                continue
            is_leaf = queries.child_counts[query_node] == 0
            descend_data = is_leaf | (data.radii[nodes] >= queries.radii[query_node])
            expand = descend_data & (data.child_counts[nodes] > 0)
            if expand.any():
                stack.append(
                    (
                        query_node,
                        np.append(nodes[~expand], data.children(nodes[expand])),
                    )
                )
            elif not is_leaf:
                stack.extend(
                    (child, nodes) for child in queries.children(np.array([query_node]))
                )
            else:
                cutoff = 1 + np.searchsorted(
                    np.cumsum(data.sizes[nodes]), _POINTS_PER_STEP
                )
                data_rows = concat_ranges(
                    data.starts[nodes[:cutoff]], data.sizes[nodes[:cutoff]]
                )
                batch_size = max(
                    1, _MAX_PRODUCTS_PER_BATCH // queries.sizes[query_node]
                )
                for start in range(0, len(data_rows), batch_size):
                    self._score(query_node, data_rows[start : start + batch_size])
                stack.append((query_node, nodes[cutoff:]))
        rows, ranks = np.nonzero(self._scores != _NO_SCORE)
        return queries.ids[rows], self._found[rows, ranks], self._scores[rows, ranks]

    def _rows(self, query_node: int) -> slice:
        start = self.queries.starts[query_node]
        return slice(start, start + self.queries.sizes[query_node])

    def _promising(self, query_node: int, nodes: np.ndarray) -> np.ndarray:
        """Return the data ``nodes`` that may hold a top-k match, highest upper bound first."""
        query_rows = self._rows(query_node)
        centres = self.data.starts[nodes]
        radius = self.queries.radii[query_node]
        centre_scores = (
            self.data.floats[centres] @ self.queries.floats[query_rows.start]
        )
        query_margin = radius * self.data.norms[centres]
        data_margin = self.data.radii[nodes] * (
            self.queries.norms[query_rows.start] + radius
        )
        upper_bounds = centre_scores + query_margin + data_margin

        # The centres are candidates too, and at most one of them is the query itself.
        threshold = float(self._scores[query_rows, -1].min())
        if len(nodes) > self.k:
            threshold = max(
                threshold,
                np.partition(centre_scores - query_margin, -self.k - 1)[-self.k - 1],
            )
        is_candidate = upper_bounds >= threshold - self._slack
        return nodes[is_candidate][np.argsort(-upper_bounds[is_candidate])]

    def _products(self, query_rows: slice, data_rows: np.ndarray) -> np.ndarray:
        """Compute inner products using the fastest dtype that is exact for these vector norms."""
        queries, data = self.queries, self.data
        upper_bound = queries.norms[query_rows].max() * data.norms[data_rows].max()
        if upper_bound < 2.0**52:
            return (queries.floats[query_rows] @ data.floats[data_rows].T).astype(
                np.int64
            )
        if upper_bound < 2.0**62:
            return queries.points[query_rows] @ data.points[data_rows].T
        scores = queries.points[query_rows].astype(object) @ data.points[
            data_rows
        ].T.astype(object)
        return np.clip(scores, _NO_SCORE + 1, -_NO_SCORE - 1).astype(np.int64)

    def _score(self, query_node: int, data_rows: np.ndarray) -> None:
        """Score a query node exactly against ``data_rows`` and update its top-k results."""
        query_rows = self._rows(query_node)
        data_ids = self.data.ids[data_rows]
        k = self.k
        scores = self._products(query_rows, data_rows)
        self.scored += scores.size
        scores[self.queries.ids[query_rows, None] == data_ids] = _NO_SCORE
        match_ids = np.hstack(
            [self._found[query_rows], np.broadcast_to(data_ids, scores.shape)]
        )
        scores = np.hstack([self._scores[query_rows], scores])
        rows, cols = np.nonzero(scores >= np.partition(scores, -k, axis=1)[:, -k, None])
        scores = scores[rows, cols]
        match_ids = match_ids[rows, cols]
        order = np.lexsort((match_ids, ~scores, rows))
        top_k = order[np.flatnonzero(flag_run_starts(rows))[:, None] + np.arange(k)]
        self._scores[query_rows], self._found[query_rows] = (
            scores[top_k],
            match_ids[top_k],
        )
