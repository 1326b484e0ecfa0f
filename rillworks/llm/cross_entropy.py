"""Score documents by the cross-entropy difference between target and background language models.

See Moore and Lewis, "Intelligent Selection of Language Model Training Data" (2010). The two n-gram
models share the same vocabulary, order and smoothing, and differ only in their counts. Every n-gram
of every document is counted, without pruning. The vocabulary and counts stay sharded across the
cluster, keyed by 64-bit hashes, and each block of documents looks up the keys it needs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rillworks.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    mix64,
    sizes_to_offsets,
    sizes_to_run_ids,
)
from rillworks.llm.blocks import (
    BLOCK_BYTES,
    Blocks,
    Columns,
    DistinctKeys,
    compute_block_count,
    build_exact_sum_query,
)
from rillworks.llm.documents import map_slices, select_texts
from rillworks.llm.words import Words
from rillworks.operators.lookup import LookupTable

ORDER = 2

# Dirichlet smoothing weight, in pseudo-counts, given to the next lower-order model.
PRIOR_WEIGHT = 500.0

# Minimum count in the target corpus for a word to be in the vocabulary.
MIN_OCCURRENCES = 2

# Reserved keys that share the key space with word hashes.
_ALL_TOKENS, _START, _END, _UNKNOWN = np.arange(4, dtype=np.uint64)

_RESULT_SCHEMA = "doc_id long, in_target boolean, n_tokens long, target_loss double, background_loss double"


def score_cross_entropy_difference(
    documents: DataFrame,
    target: DataFrame,
    order: int = ORDER,
    prior_weight: float = PRIOR_WEIGHT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score all ``documents``, using those whose ``doc_id`` is in ``target`` as the in-domain set.

    The background model is trained on all documents. Text is split on ASCII whitespace, A to Z are
    lower-cased, and an end token is appended. The vocabulary is every word that occurs at least
    twice in the target, and both models map all other words to the same unknown token. Scoring is
    leave-one-out: a document's own counts are excluded, so target documents have no advantage.

    Returns one row per input row: ``doc_id``, ``in_target``, ``n_tokens``, ``target_loss`` and
    ``background_loss`` in bits per token, and their difference as ``score``. Lower is closer to the
    target. Null texts and texts without words have zero tokens and null scores. Duplicate rows are
    counted each time they occur. If the target is empty, every word is out of vocabulary.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    target_ids = target.select(col("doc_id").cast("long").alias("doc_id")).distinct()
    target_lookup = LookupTable.stored(target_ids.dropna(), ["doc_id"])
    texts = select_texts(documents)
    vocab_size = _compute_vocabulary_size(
        target_lookup.join(texts, spread_by=(), how="left_semi")
    )
    outcomes = vocab_size + len((_END, _UNKNOWN))
    # Union in the target ids as rows with no text to co-locate them with their documents.
    compressed = map_slices(texts, _compress, "doc_id long, size int, packed binary")
    rows = compressed.unionByName(target_lookup.table, allowMissingColumns=True)
    blocks = Blocks.by_id(
        rows, compute_block_count(texts, block_bytes), ("doc_id", "packed")
    )
    word_counts = blocks.ask(
        build_exact_sum_query("target_words", "background_words"),
        partial(_count_words, blocks.count),
    )
    ngram_counts = blocks.ask(
        build_exact_sum_query("target_grams", "background_grams"),
        partial(_count_ngrams, order, blocks.count),
        word_counts.only("target_words"),
    )
    score_block = partial(_score, order, prior_weight, outcomes, blocks.count)
    losses = blocks.map(
        score_block, _RESULT_SCHEMA, word_counts.followed_by(ngram_counts)
    )
    return losses.withColumn("score", col("target_loss") - col("background_loss"))


def _compute_vocabulary_size(texts: DataFrame) -> int:
    def count_batch_words(batch: pa.RecordBatch) -> dict:
        hashes, counts = np.unique(
            Words(batch["text"], fold_case=True).hashes(), return_counts=True
        )
        return {"word": hashes.view(np.int64), "n": counts}

    word_counts = (
        map_slices(texts, count_batch_words, "word long, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    return word_counts.filter(col("n") >= MIN_OCCURRENCES).count()


def _compress(batch: pa.RecordBatch) -> dict:
    """Compress each text with zstd.

    Texts stay in shuffle files until the last pass, and the shuffle codec compresses them poorly.
    """
    codec = pa.Codec("zstd")
    texts = batch["text"].cast(pa.binary())
    compressed = [codec.compress(text, asbytes=True) for text in texts.to_pylist()]
    return {
        "doc_id": batch["doc_id"],
        "size": pc.binary_length(texts),
        "packed": compressed,
    }


def _decompress(documents: pa.Table) -> pa.Array:
    offsets = sizes_to_offsets(documents["size"].to_numpy())
    frames, _ = flatten_bytes(documents["packed"])
    return to_binary_array(
        pa.decompress(frames, offsets[-1], "zstd", asbytes=True), offsets
    )


class _BlockDocuments:
    """A block's tokenized documents: ``ids``, a target membership mask (``members``) and words."""

    def __init__(self, block: pa.Table, shards: int):
        documents = block.filter(pc.field("packed").is_valid())
        target_ids = block.filter(pc.field("packed").is_null())["doc_id"]
        self.ids = documents["doc_id"].to_numpy()
        self.members = np.isin(self.ids, target_ids.to_numpy())
        words = Words(_decompress(documents), fold_case=True)
        self.lengths = words.counts
        self.words = DistinctKeys(words.hashes(), shards)


class _BlockNgrams(_BlockDocuments):
    """The n-grams of every order that end at each token of a block.

    ``target_words`` holds the target corpus count for each of the block's ``words``. Since words
    are already counted, ``distinct`` holds only reserved keys and higher-order n-gram hashes.
    ``places`` indexes into the concatenation of ``distinct`` and ``words``.
    """

    def __init__(
        self, block: pa.Table, target_words: np.ndarray, order: int, shards: int
    ):
        super().__init__(block, shards)
        has_words = self.lengths > 0
        self.sizes = self.lengths + has_words
        self.owners = sizes_to_run_ids(self.sizes)
        self.firsts = sizes_to_offsets(self.sizes)[:-1][has_words]
        self.in_target = self.members[self.owners]
        in_vocab = target_words >= MIN_OCCURRENCES
        ends = np.cumsum(self.lengths)[has_words]

        def map_to_tokens(
            word_values: np.ndarray, unknown: int, end: int
        ) -> np.ndarray:
            return np.insert(
                np.where(in_vocab, word_values, unknown)[self.words.places], ends, end
            )

        tokens = map_to_tokens(self.words.keys, _UNKNOWN, _END)
        keys = [tokens]
        for _ in range(1, order):
            tokens = self.previous(tokens, _START)
            keys.append(mix64(mix64(keys[-1]) + tokens))
        reserved_keys = np.array([_ALL_TOKENS, _UNKNOWN, _END])
        self.distinct = DistinctKeys(np.concatenate([reserved_keys, *keys[1:]]), shards)
        reserved_indexes, ngram_indexes = np.split(
            self.distinct.places, [len(reserved_keys)]
        )
        self.total_place, unknown_index, self.end_place = reserved_indexes
        word_indexes = len(self.distinct.keys) + np.arange(len(in_vocab))
        unigram_indexes = map_to_tokens(word_indexes, unknown_index, self.end_place)
        self.places = np.concatenate([unigram_indexes, ngram_indexes]).reshape(
            order, len(tokens)
        )

    def previous(self, values: np.ndarray, fill_value: np.ndarray | int) -> np.ndarray:
        """Lag ``values`` by one token, using ``fill_value`` for each document's first token."""
        shifted = np.roll(values, 1)
        shifted[self.firsts] = fill_value
        return shifted

    def counts(self, token_selector: np.ndarray | slice) -> np.ndarray:
        """Count the occurrences of each distinct key among the selected tokens."""
        key_indexes = self.places[:, token_selector]
        counts = np.bincount(key_indexes.ravel(), minlength=len(self.distinct.keys))
        counts[self.total_place] = key_indexes.shape[1]
        return counts[: len(self.distinct.keys)]

    def own_counts(self) -> Iterator[np.ndarray]:
        """Yield the within-document count of each token's n-gram, one array per order."""
        for key_indexes in self.places:
            pairs = self.owners << 32 | key_indexes
            _, inverse, counts = np.unique(
                pairs, return_inverse=True, return_counts=True
            )
            yield counts[inverse]


def _count_words(shards: int, block: pa.Table) -> Columns:
    documents = _BlockDocuments(block, shards)
    words = documents.words
    in_target = np.repeat(documents.members, documents.lengths)
    return words.shards, words.keys, words.sums(in_target), words.sums()


def _count_ngrams(
    order: int, shards: int, block: pa.Table, target_words: np.ndarray
) -> Columns:
    ngrams = _BlockNgrams(block, target_words, order, shards)
    keys = ngrams.distinct
    return (
        keys.shards,
        keys.keys,
        ngrams.counts(ngrams.in_target),
        ngrams.counts(slice(None)),
    )


def _score(
    order: int,
    prior_weight: float,
    outcomes: int,
    shards: int,
    block: pa.Table,
    target_words: np.ndarray,
    background_words: np.ndarray,
    target_grams: np.ndarray,
    background_grams: np.ndarray,
) -> dict:
    ngrams = _BlockNgrams(block, target_words, order, shards)
    target_counts = np.concatenate([target_grams, target_words])
    background_counts = np.concatenate([background_grams, background_words])
    in_doc_counts_by_order = list(ngrams.own_counts())

    def compute_loss(counts: np.ndarray, in_training: np.ndarray) -> pa.Array:
        """Compute each document's leave-one-out cross-entropy in bits per token.

        Unigrams use add-one smoothing; each higher order is interpolated with the order below.
        """
        counts = counts.astype(float)
        num_docs = counts[ngrams.end_place] - in_training[ngrams.firsts]
        context_counts = (
            counts[ngrams.total_place] - in_training * ngrams.sizes[ngrams.owners]
        )
        probs, pseudo_count = 1 / outcomes, outcomes
        for key_indexes, in_doc_counts in zip(ngrams.places, in_doc_counts_by_order):
            ngram_counts = counts[key_indexes] - in_training * in_doc_counts
            probs = (ngram_counts + pseudo_count * probs) / (
                context_counts + pseudo_count
            )
            context_counts = ngrams.previous(ngram_counts, num_docs)
            pseudo_count = prior_weight
        bits = np.bincount(ngrams.owners, -np.log2(probs), len(ngrams.ids))
        return pa.array(bits / np.maximum(ngrams.sizes, 1), mask=ngrams.sizes == 0)

    return {
        "doc_id": ngrams.ids,
        "in_target": ngrams.members,
        "n_tokens": ngrams.sizes,
        "target_loss": compute_loss(target_counts, ngrams.in_target),
        "background_loss": compute_loss(
            background_counts, np.ones_like(ngrams.in_target)
        ),
    }
