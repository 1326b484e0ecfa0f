"""Tests comparing cross-entropy difference scores with in-memory reference n-gram models."""

import math
import random
from collections import Counter

import pytest

from rillworks.llm.cross_entropy import score_cross_entropy_difference
from tests.llm.corpus import (
    ascii_lower,
    frame,
    make_edge_case_rows,
    split_on_whitespace,
    drop_null_ids,
)


def iter_ngram_events(tokens, order):
    padded = [" start"] * (order - 1) + tokens
    for position, token in enumerate(tokens, order - 1):
        yield [
            (tuple(padded[position - size : position]), token) for size in range(order)
        ]


def reference_cross_entropy(tokens, train_docs, order, vocab_size, prior_weight):
    ngram_counts = Counter(
        ngram
        for doc in train_docs
        for event in iter_ngram_events(doc, order)
        for ngram in event
    )
    context_counts = Counter(context for context, _ in ngram_counts.elements())
    bits = 0
    for event in iter_ngram_events(tokens, order):
        prob, prior = 1 / vocab_size, vocab_size
        for context, token in event:
            prob = (ngram_counts[context, token] + prior * prob) / (
                context_counts[context] + prior
            )
            prior = prior_weight
        bits -= math.log2(prob)
    return bits / len(tokens)


def ids(spark, doc_ids):
    return frame(spark, [(doc_id,) for doc_id in doc_ids], "doc_id long")


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_losses_match_leave_one_out_reference(strained_spark, order):
    rng = random.Random(5)
    domain_vocabs = ("a b c d E e", "d e f g h i")
    texts = {
        n: " ".join(rng.choices(domain_vocabs[n % 2].split(), k=20 + n)) + f" rare{n}"
        for n in range(24)
    }
    target_ids = [0, 2, 4, 6, 8, 8, None, 777]
    words = {n: split_on_whitespace(ascii_lower(text)) for n, text in texts.items()}
    counts = Counter(word for n in words if n in target_ids for word in words[n])
    vocabulary = {word for word in counts if counts[word] > 1}
    tokens = {
        n: [w if w in vocabulary else " unknown" for w in words[n]] + [" end"]
        for n in words
    }

    documents = frame(strained_spark, list(texts.items()))
    target_df = ids(strained_spark, target_ids)
    actual = score_cross_entropy_difference(
        documents, target_df, order, 3.0, block_bytes=2000
    ).collect()
    assert len(actual) == len(texts)
    for row in actual:
        doc_tokens, other_ids = tokens[row.doc_id], [
            n for n in tokens if n != row.doc_id
        ]
        target_loss, general_loss = (
            reference_cross_entropy(
                doc_tokens,
                [tokens[n] for n in other_ids if n in train_ids],
                order,
                len(vocabulary) + 2,
                3.0,
            )
            for train_ids in (target_ids, other_ids)
        )
        assert row[1:3] == (row.doc_id in target_ids, len(doc_tokens))
        assert row[3:] == pytest.approx(
            (target_loss, general_loss, target_loss - general_loss)
        )
    assert [row.doc_id % 2 for row in sorted(actual, key=lambda row: row.score)] == [
        0
    ] * 12 + [1] * 12


@pytest.mark.parametrize("target", [[9006, 9001], []])
def test_handles_edge_case_rows_and_empty_target(spark, target):
    result_df = score_cross_entropy_difference(
        frame(spark, make_edge_case_rows()), ids(spark, target), block_bytes=50_000
    )
    actual = sorted(
        (row.doc_id, row.score is not None and math.isfinite(row.score))
        for row in result_df.collect()
    )
    assert actual == sorted(
        (n, bool(split_on_whitespace(text)))
        for n, text in drop_null_ids(make_edge_case_rows())
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        score_cross_entropy_difference(frame(spark, []), ids(spark, [1])).collect()
        == []
    )


def test_word_seen_twice_is_in_vocabulary_for_large_target(spark):
    rows = [(n, "a " * 100_000) for n in range(41)]
    rows += [(41, "seldom"), (42, "seldom once"), (43, "seldom"), (44, "once")]
    result_df = score_cross_entropy_difference(
        frame(spark, rows), ids(spark, range(43)), order=1
    )
    losses = {row.doc_id: row.target_loss for row in result_df.collect()}
    num_words = 4_100_003
    num_end_tokens = 43
    vocab_size = len(["a", "seldom", " unknown", " end"])
    for doc_id, token_count in ((43, 2), (44, 1)):
        probs = [
            (count + 1) / (num_words + num_end_tokens + vocab_size)
            for count in (token_count, num_end_tokens)
        ]
        assert losses[doc_id] == pytest.approx(-sum(map(math.log2, probs)) / 2)


def test_handles_blocks_without_documents_or_words(spark):
    documents = frame(spark, [(1, ""), (2, None), (3, " "), (4, "a a b")])
    multi_block, single_block = (
        sorted(
            score_cross_entropy_difference(
                documents, ids(spark, range(40)), block_bytes=n
            ).collect()
        )
        for n in (1, 10_000)
    )
    assert multi_block == single_block and [row.n_tokens for row in single_block] == [
        0,
        0,
        0,
        4,
    ]
