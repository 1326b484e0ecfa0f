"""Tests that packing round-trips exactly and that retrieval scores match the BM25 formula."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rillworks.llm import packing
from rillworks.llm.tokens import load_tokenizer_definition
from tests.llm.corpus import (
    frame,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
    drop_null_ids,
)


def test_pieces_reconstruct_documents_and_fill_sequences(spark):
    rows = [
        (n, generate_text(n if n % 3 else "copy", 5 * n if n % 3 else 300))
        for n in range(90)
    ] + make_edge_case_rows()
    tokenizer = Tokenizer.from_str(load_tokenizer_definition())
    tokenizer.encode_special_tokens = True
    token_ids = {
        n: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for n, text in rows
    }
    pieces = packing.pack_documents(frame(spark, rows), shard_bytes=200_000).collect()

    coverage = {n: np.zeros(len(token_ids[n])) for n in token_ids}
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        span = slice(piece.start, piece.start + piece.length)
        assert np.frombuffer(piece.ids, "<u4").tolist() == token_ids[piece.doc_id][span]
        assert (piece.doc_tokens, piece.offset) == (
            len(token_ids[piece.doc_id]),
            sequence_lengths[piece.sequence_id],
        )
        coverage[piece.doc_id][span] += 1
        sequence_lengths[piece.sequence_id] += piece.length
    doc_id_counts = Counter(n for n, _ in drop_null_ids(rows))
    assert all((coverage[n] == doc_id_counts[n]).all() for n in token_ids)
    assert max(sequence_lengths.values()) == 2048
    assert sum(length < 2048 for length in sequence_lengths.values()) <= len(
        {sequence_id >> 32 for sequence_id in sequence_lengths}
    )


def test_groups_documents_by_topic_regardless_of_partitioning(spark):
    rng = random.Random(10)
    topics = [generate_text(topic, 30).split() for topic in range(6)]
    documents_df = frame(
        spark, [(n, " ".join(rng.choices(topics[n % 6], k=25))) for n in range(120)]
    )
    pieces_df = packing.pack_documents(documents_df, sequence_tokens=256)
    topic_order = [
        row.doc_id % 6 for row in pieces_df.orderBy("sequence_id", "offset").collect()
    ]
    assert sum(a != b for a, b in zip(topic_order, topic_order[1:])) < 20
    assert collect_sorted_rows(pieces_df) == collect_sorted_rows(
        packing.pack_documents(documents_df.repartition(2), sequence_tokens=256)
    )


def test_splits_duplicate_documents_across_shards(spark):
    pieces_df = packing.pack_documents(
        frame(spark, [(n, "same text") for n in range(1000)]), shard_bytes=27_000
    )
    shard_sizes = Counter(row.sequence_id >> 32 for row in pieces_df.collect())
    assert len(shard_sizes) == 10 and max(shard_sizes.values()) < 150


def test_scores_match_bm25_formula_with_corpus_wide_frequencies():
    texts = [text.split() for text in ("a b b c", "b c c c d", "a a e", "f", "")]
    postings = packing.Postings(pa.array(map(" ".join, texts)), shard_count=3)
    index = packing.Bm25Index(
        postings, 10 * postings.sizes, packing.CorpusSize(100, 400)
    )
    for words, score in zip(texts[1:], index.scores(0)[1:]):
        expected = 0
        for term in set(texts[0]):
            doc_freq = 10 * sum(term in text for text in texts)
            term_freq = words.count(term)
            idf = math.log(1 + (100 - doc_freq + 0.5) / (doc_freq + 0.5))
            expected += (
                idf
                * term_freq
                * 2.2
                / (term_freq + 1.2 * (0.25 + 0.75 * len(words) / 4))
            )
        assert score == pytest.approx(expected)


def test_pruning_used_documents_from_index_preserves_remaining_scores():
    texts = pa.array(
        [f"the {generate_text(n % 150, 20 + n % 50)}" for n in range(200)]
        + ["", "alone"]
    )
    postings = packing.Postings(texts, shard_count=3)
    corpus_size = packing.CorpusSize(len(texts), postings.lengths.sum())
    full_index = packing.Bm25Index(postings, postings.sizes, corpus_size)
    recorded_scores = []

    class SpyIndex(packing.Bm25Index):
        def scores(self, seed):
            recorded_scores.append(super().scores(seed))
            return recorded_scores[-1]

    order = packing.greedy_order(
        SpyIndex(postings, postings.sizes, corpus_size), np.full(len(texts), 8), 8
    )
    for position, (seed, scores) in enumerate(zip(order, recorded_scores, strict=True)):
        remaining = order[position + 1 :]
        assert (scores[remaining] == full_index.scores(seed)[remaining]).all()
    assert np.count_nonzero(recorded_scores) < 0.6 * len(texts) ** 2


@pytest.mark.parametrize(
    ("count", "last"), [(11, [1, 1, 1, 9, 9, 9, 9, 9]), (12, [1, 1, 1, 1])]
)
def test_pads_sequences_unless_length_is_power_of_two(spark, count, last):
    pieces_df = packing.pack_documents(
        frame(spark, [(n, None) for n in range(count)]), sequence_tokens=8
    )
    sequences = collect_sorted_rows(packing.assemble_sequences(pieces_df, 8, pad_id=9))
    assert [np.frombuffer(row[2], "<u4").tolist() for row in sequences] == [
        [1] * 8,
        last,
    ]


def test_handles_empty_input(spark):
    assert packing.pack_documents(frame(spark, [])).collect() == []
