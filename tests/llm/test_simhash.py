"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import lit

from rillworks.llm import simhash
from tests.llm.corpus import (
    ascii_lower,
    frame,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
    split_on_whitespace,
    drop_null_ids,
)


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def reference_simhash(text):
    words = split_on_whitespace(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return to_signed_int64(
        sum(
            1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
        )
    )


def find_near_duplicate_pairs(fingerprints, radius):
    return [
        (a, b)
        for (a, x), (b, y) in combinations(fingerprints.items(), 2)
        if ((x ^ y) % 2**64).bit_count() <= radius
    ]


def find_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def test_fingerprints_and_groups_match_reference(spark):
    base_text = generate_text("base", 400)
    rows = [(n, f"{base_text} {generate_text(n, n)}") for n in range(40)] + [
        (100 + n, generate_text(n, n)) for n in range(9)
    ]
    rows += [
        (1000 + n, "One THIRD are copies") for n in range(1200)
    ] + make_edge_case_rows()
    fingerprints = {
        doc_id: reference_simhash(text) for doc_id, text in drop_null_ids(rows)
    }
    min_id_by_fingerprint = {
        value: doc_id for doc_id, value in sorted(fingerprints.items(), reverse=True)
    }
    distinct = {doc_id: value for value, doc_id in min_id_by_fingerprint.items()}
    roots = find_connected_components(distinct, find_near_duplicate_pairs(distinct, 4))
    assert len(set(roots.values())) < len(roots)
    expected = [
        (n, fingerprints[n], roots[min_id_by_fingerprint[fingerprints[n]]])
        for n, _ in drop_null_ids(rows)
    ]
    assert collect_sorted_rows(
        simhash.find_near_duplicate_groups(frame(spark, rows))
    ) == sorted(expected)


@pytest.mark.parametrize(
    ("radius", "segment_bits", "cell_points"), [(4, 2, 1024), (3, 8, 10)]
)
def test_grid_join_preserves_connectivity_even_in_dense_cells(
    spark, radius, segment_bits, cell_points
):
    rng, fingerprints = random.Random(3), {}
    for node in range(500):
        base_fingerprint = (
            fingerprints[rng.randrange(node)] % 2**64
            if node > 5
            else rng.getrandbits(64)
        )
        flip_mask = sum(
            1 << bit
            for bit in rng.sample(range(64), rng.randint(radius - 1, radius + 1))
        )
        fingerprints[node] = to_signed_int64(base_fingerprint ^ flip_mask)
    points_df = spark.createDataFrame(
        list(fingerprints.items()), "node long, fingerprint long"
    )
    edges = collect_sorted_rows(
        simhash.find_spanning_edges(
            points_df, len(fingerprints), radius, segment_bits, cell_points
        )
    )
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, radius)
    )


def test_embedding_counts_set_bits_per_segment(spark):
    embedding = simhash.embed_fingerprint(
        lit(to_signed_int64(0xF0A5_0008_0000_7001)), segment_bits=4
    )
    assert spark.range(1).select(embedding).first()[0] == to_signed_int64(
        0xF033_0001_0000_7001
    )


@pytest.mark.parametrize("point_count", [10, 10**8, 10**11])
def test_any_four_axes_are_excluded_by_some_grid_mask(point_count):
    masks = simhash.build_grid_masks(point_count, 4)
    rng = random.Random(4)
    for _ in range(500):
        differing_bits = sum(3 << 2 * axis for axis in rng.sample(range(32), 4))
        assert any(mask & differing_bits == 0 for mask in masks)


def test_deduplication_keeps_one_row_per_group(spark):
    documents_df = frame(
        spark, [(3, "a b"), (2, "A  B"), (2, "A  B"), (7, "c"), (8, None), (9, "")]
    )
    deduplicated_df = simhash.remove_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert [row[:2] for row in collect_sorted_rows(deduplicated_df)] == [
        (2, "A  B"),
        (7, "c"),
        (8, None),
    ]


def test_handles_empty_input(spark):
    assert simhash.find_near_duplicate_groups(frame(spark, [])).collect() == []
