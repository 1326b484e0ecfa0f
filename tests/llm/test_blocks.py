"""Tests for the shuffle between blocks and shards with a heavily skewed key."""

from collections import Counter

import numpy as np

from rillworks.llm.arrays import decode_varints, encode_varints
from rillworks.llm.blocks import (
    BLOCK_BYTES,
    Blocks,
    DistinctKeys,
    ShardQuery,
    compute_block_size,
    build_sum_query,
)
from tests.llm.corpus import collect_sorted_rows

KEYS = [i if i % 3 == 0 else 7 for i in range(3000)]


def collect_answers(spark, query):
    def get_distinct_keys(block):
        return DistinctKeys(block["key"].to_numpy(), 10)

    def build_entries(block):
        keys = get_distinct_keys(block)
        return keys.shards, keys.keys, keys.sums()

    def map_results_to_rows(block, results):
        return {
            "doc_id": block["doc_id"],
            "n": results[get_distinct_keys(block).places].astype(np.int64),
        }

    df = spark.createDataFrame(list(enumerate(KEYS)), "doc_id long, key long")
    blocks = Blocks.by_id(df, 10, order=["doc_id"])
    result_df = blocks.map(
        map_results_to_rows, "doc_id long, n long", blocks.ask(query, build_entries)
    )
    return [result for _, result in collect_sorted_rows(result_df)]


def test_sum_query_returns_key_total_for_each_row(spark):
    counts = Counter(KEYS)
    assert collect_answers(spark, build_sum_query("n")) == [counts[key] for key in KEYS]


def test_hot_key_does_not_skew_shard_size(spark):
    shard_size_query = ShardQuery(
        build_sum_query("n").asked, {"n": "i8"}, lambda keys, n: [0 * n + len(keys)]
    )
    assert max(collect_answers(spark, shard_size_query)) < 150


def test_block_size_increases_only_for_very_large_corpus():
    assert compute_block_size(10**12, BLOCK_BYTES) == BLOCK_BYTES
    assert BLOCK_BYTES < compute_block_size(10**14, BLOCK_BYTES) < 8 * BLOCK_BYTES


def test_varints_round_trip_boundary_values():
    boundary_values = [
        2**bits - offset for bits in range(63) for offset in (1, 0)
    ] + [2**63 - 1]
    for counts in (boundary_values, []):
        assert decode_varints(encode_varints(np.array(counts))[0]).tolist() == counts
