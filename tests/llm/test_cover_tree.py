"""Tests comparing dual-tree search with brute-force scoring of all pairs."""

import math
from itertools import combinations

import numpy as np
import pytest

from rillworks.llm.cover_tree import (
    BASE,
    CoverTree,
    DualTreeSearch,
    quantize_embeddings,
    find_top_inner_products,
)
from tests.llm.corpus import frame, collect_sorted_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(query_ids, vectors, k):
    for query_id in sorted(query_ids):
        scores = [
            (-sum(a * b for a, b in zip(vectors[query_id], vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -score


def make_clustered_points(count, cluster_std):
    rng = np.random.default_rng(7)
    centres = rng.normal(0, 1000, (40, 6))
    return (
        centres[rng.integers(40, size=count)] + rng.normal(0, cluster_std, (count, 6))
    ).astype(np.int64)


def run_search(points, k=5):
    ids = np.arange(len(points))
    search = DualTreeSearch(
        CoverTree(ids[::10], points[::10], 4), CoverTree(ids, points, 4), k
    )
    actual = sorted(zip(*(column.tolist() for column in search.run())))
    expected = brute_force_top_k(
        range(0, len(points), 10), dict(enumerate(points.tolist())), k
    )
    assert actual == sorted(
        (query_id, vec_id, score) for query_id, _, vec_id, score in expected
    )
    return search


def test_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = CoverTree(np.arange(800), make_clustered_points(800, 200), leaf_points=4)
    for node, (start, size, radius) in enumerate(
        zip(tree.starts, tree.sizes, tree.radii)
    ):
        distances = np.linalg.norm(
            tree.floats[start : start + size] - tree.floats[start], axis=1
        )
        assert distances.max() == pytest.approx(radius)
        if len(children := tree.children(np.array([node]))):
            assert (
                tree.starts[children[0]] == start and tree.sizes[children].sum() == size
            )
            assert tree.radii[children].max() <= radius / BASE
            centres = tree.floats[tree.starts[children]]
            assert all(
                math.dist(a, b) > radius / BASE for a, b in combinations(centres, 2)
            )


def test_prunes_most_pairs_of_clustered_vectors():
    assert run_search(make_clustered_points(1500, 20)).scored < 0.2 * 150 * 1500


def test_handles_ties_duplicates_and_scores_beyond_double_precision():
    rng = np.random.default_rng(8)
    run_search(rng.integers(-1, 2, (600, 3)))
    run_search(np.zeros((50, 2), np.int64))
    run_search(2**30 + rng.integers(0, 3, (200, 4)))


def test_multi_block_search_matches_brute_force_and_skips_invalid_rows(spark):
    rng = np.random.default_rng(9)
    valid_rows = [
        (n, rng.normal(0, 0.3, 8).tolist() if n % 3 else [0.25] * 8)
        for n in range(-20, 150)
    ]
    valid_rows += [(200, [0.5, -0.0001]), (210, []), (220, [1e10, 3.0]), valid_rows[0]]
    invalid_rows = [
        (300, None),
        (310, [1.0, None]),
        (320, [math.nan]),
        (330, [-math.inf]),
        (340, [1e30]),
        (None, [1.0]),
    ]
    vectors = quantize_embeddings(
        frame(spark, valid_rows + invalid_rows, EMBEDDINGS_SCHEMA)
    )
    result_df = find_top_inner_products(
        vectors.filter("vec_id % 2 = 0"), vectors, 10, block_vectors=40
    )
    quantized = {
        vec_id: [math.floor(1024 * x) for x in vector] for vec_id, vector in valid_rows
    }
    assert collect_sorted_rows(result_df) == list(
        brute_force_top_k([n for n in quantized if n % 2 == 0], quantized, 10)
    )


def test_overflowing_score_is_clamped_to_int64_max(spark):
    vectors = quantize_embeddings(
        frame(spark, [(1, [1e12]), (2, [1e12])], EMBEDDINGS_SCHEMA)
    )
    assert {
        row.score for row in find_top_inner_products(vectors, vectors, 1).collect()
    } == {2**63 - 1}


def test_handles_fewer_than_k_candidates_and_empty_inputs(spark):
    vectors = quantize_embeddings(
        frame(spark, [(1, [1.0]), (2, [-1.0])], EMBEDDINGS_SCHEMA)
    )
    assert collect_sorted_rows(find_top_inner_products(vectors, vectors, 10)) == [
        (1, 1, 2, -(2**20)),
        (2, 1, 1, -(2**20)),
    ]
    assert find_top_inner_products(vectors, vectors.limit(0), 10).collect() == []
    assert find_top_inner_products(vectors.limit(0), vectors, 10).collect() == []
