"""Pack documents into training sequences, grouping lexically similar documents together.

Documents are partitioned into shards of a few megabytes by a MinHash of their words, so similar
texts tend to be co-located. Each shard builds a BM25 inverted index over all its documents' words,
weighted by corpus-wide document frequencies. The first document in a sequence is the seed: it is
used as the query to rank the unused documents, and the top matches fill the sequence. The document
that overflows is split and becomes the next seed, so only a shard's last sequence needs padding.

See Zhao et al., "Analysing the Impact of Sequence Composition on Language Model Pre-Training"
(2024).
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, count, expr, lit, rpad, when

from rillworks.llm.arrays import (
    to_binary_array,
    mix64,
    sizes_to_offsets,
    sizes_to_run_ids,
)
from rillworks.llm.blocks import (
    BLOCK_BYTES,
    Blocks,
    Columns,
    DistinctKeys,
    compute_block_size,
    build_sum_query,
    estimate_document_bytes,
)
from rillworks.llm.documents import map_slices, select_texts
from rillworks.llm.tokens import Encoder, broadcast_encoder
from rillworks.llm.words import NOT_ALPHANUMERIC, Words

SEQUENCE_TOKENS = 2048
END_ID = 1

# Standard BM25 parameters: term frequency saturation (k1) and length normalization (b).
SATURATION = 1.2
LENGTH_WEIGHT = 0.75

# Prune used documents once the unused fraction of the index falls below this threshold.
_MAX_UNUSED_FRACTION = 0.75

_NUM_BUCKETS = 2**20
_PIECES_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long"
)


@dataclass(frozen=True)
class CorpusSize:
    documents: int
    words: int


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    shard_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split it into pieces that fill sequences.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` in the document, its token
    ``ids`` as little-endian 32-bit integers, ``doc_tokens``, ``sequence_id`` and its ``offset`` in
    that sequence. A null or empty text yields only ``end_id``. Duplicate rows are each packed.
    Ties are broken by the smaller ``doc_id``, so the result is independent of input partitioning.
    """
    encoder = broadcast_encoder(documents.sparkSession, tokenizer_path)
    shards, size = _assign_shards(select_texts(documents), shard_bytes)
    frequencies = shards.ask(
        build_sum_query("documents"), partial(_count_document_frequencies, shards.count)
    )
    pack = partial(_pack_shard, encoder, size, shards.count, sequence_tokens, end_id)
    return shards.map(pack, _PIECES_SCHEMA, frequencies)


def assemble_sequences(
    pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with ``sequence_id``, unpadded ``n_tokens`` and token ``ids``.

    The ids are padded to ``sequence_tokens`` unless the token count is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
    )
    padded_ids = rpad("ids", 4 * sequence_tokens, lit(pad_id.to_bytes(4, "little")))
    is_power_of_two = bit_count("n_tokens") == 1
    return sequences.withColumn(
        "ids", when(is_power_of_two, F.col("ids")).otherwise(padded_ids)
    )


def _extract_terms(texts: pa.Array) -> Words:
    return Words(texts, NOT_ALPHANUMERIC, fold_case=True)


def _compute_minhash_buckets(words: Words) -> np.ndarray:
    """Bucket each text. The collision probability is the Jaccard similarity of the word sets."""
    has_words = words.counts > 0
    min_hashes = np.zeros(len(has_words), np.uint64)
    min_hashes[has_words] = np.minimum.reduceat(
        words.hashes(), words.first[:-1][has_words]
    )
    return (mix64(min_hashes) % np.uint64(_NUM_BUCKETS)).astype(np.int64)


def _assign_shards(texts: DataFrame, shard_bytes: int) -> tuple[Blocks, CorpusSize]:
    """Range-partition buckets into shards by cumulative size; large buckets span several shards."""

    def compute_stats(batch: pa.RecordBatch) -> dict:
        words = _extract_terms(batch["text"])
        return {
            "bucket": _compute_minhash_buckets(words),
            "weight": batch["weight"],
            "words": words.counts,
        }

    sized_texts = texts.withColumn("weight", estimate_document_bytes())
    bucket_stats = (
        map_slices(sized_texts, compute_stats, "bucket long, weight long, words long")
        .groupBy("bucket")
        .agg(F.sum("weight"), count("*"), F.sum("words"))
    )
    buckets, bucket_bytes, doc_counts, word_counts = (
        col.to_numpy() for col in bucket_stats.toArrow().sort_by("bucket")
    )
    bucket_ranges = texts.sparkSession.sparkContext.broadcast(
        (buckets, sizes_to_offsets(bucket_bytes))
    )
    shard_bytes = compute_block_size(int(bucket_bytes.sum()), shard_bytes)

    def assign_shard_ids(batch: pa.RecordBatch) -> dict:
        buckets, offsets = bucket_ranges.value
        indexes = np.searchsorted(
            buckets, _compute_minhash_buckets(_extract_terms(batch["text"]))
        )
        salts = (mix64(batch["doc_id"].to_numpy()) >> np.uint64(1)).astype(np.int64)
        positions = offsets[indexes] + salts % (offsets[indexes + 1] - offsets[indexes])
        shard_ids = (positions // shard_bytes).astype(np.int32)
        return {"doc_id": batch["doc_id"], "text": batch["text"], "block": shard_ids}

    sharded_texts = map_slices(
        texts, assign_shard_ids, "doc_id long, text string, block int"
    )
    shard_count = max(1, math.ceil(bucket_bytes.sum() / shard_bytes))
    return Blocks(sharded_texts, shard_count), CorpusSize(
        int(doc_counts.sum()), int(word_counts.sum())
    )


class Postings:
    """A shard's (term, document, count) triples, sorted by term, and its ``vocabulary``."""

    def __init__(self, texts: pa.Array, shard_count: int):
        words = _extract_terms(texts)
        self.lengths = words.counts
        # Most words are duplicates, and hash-based deduplication is faster than sorting.
        hashes = pa.array(words.hashes()).dictionary_encode()
        self.vocabulary = DistinctKeys(hashes.dictionary.to_numpy(), shard_count)
        terms = self.vocabulary.places[hashes.indices.to_numpy()]
        pairs, self.counts = np.unique(terms << 32 | words.owners(), return_counts=True)
        self.terms = pairs >> 32
        self.documents = pairs & 0xFFFFFFFF
        self.sizes = np.bincount(self.terms)


def _count_document_frequencies(shard_count: int, shard: pa.Table) -> Columns:
    postings = Postings(shard["text"], shard_count)
    return postings.vocabulary.shards, postings.vocabulary.keys, postings.sizes


class Bm25Index:
    """A BM25 index over one shard; ``frequencies`` holds the corpus-wide document frequencies."""

    def __init__(self, postings: Postings, frequencies: np.ndarray, size: CorpusSize):
        frequencies = np.minimum(frequencies.astype(float), size.documents)
        idf = np.log1p((size.documents - frequencies + 0.5) / (frequencies + 0.5))
        relative_lengths = postings.lengths * (size.documents / max(size.words, 1))
        length_norms = SATURATION * (
            1 - LENGTH_WEIGHT + LENGTH_WEIGHT * relative_lengths
        )
        saturated_tf = postings.counts / (
            postings.counts + length_norms[postings.documents]
        )
        weights = idf[postings.terms] * (SATURATION + 1) * saturated_tf
        self._count = len(postings.lengths)

        # Skip terms that occur in only one document of the shard, as they cannot match another.
        is_shared = postings.sizes > 1
        posting_mask = is_shared[postings.terms]
        sizes = postings.sizes[is_shared]
        doc_indexes = postings.documents[posting_mask]
        self._queries = (
            np.sort(doc_indexes << 32 | sizes_to_run_ids(sizes)) & 0xFFFFFFFF
        )
        self._query_starts = sizes_to_offsets(
            np.bincount(doc_indexes, minlength=self._count)
        )
        self._store(
            doc_indexes.astype(np.int32), weights[posting_mask], sizes_to_offsets(sizes)
        )

    def scores(self, seed: int) -> np.ndarray:
        """Score the other documents using the distinct terms of document ``seed`` as the query."""
        terms = pa.array(
            self._queries[self._query_starts[seed] : self._query_starts[seed + 1]]
        )
        doc_indexes = _unpack_numbers(self._documents.take(terms), np.int32)
        return np.bincount(
            doc_indexes, _unpack_numbers(self._weights.take(terms), float), self._count
        )

    def drop(self, drop_mask: np.ndarray) -> None:
        """Remove the masked documents' postings. They score 0 but can still be used as seeds."""
        doc_indexes = _unpack_numbers(self._documents, np.int32)
        weights = _unpack_numbers(self._weights, float)
        retained = np.flatnonzero(~drop_mask[doc_indexes])
        self._store(
            doc_indexes[retained],
            weights[retained],
            np.searchsorted(retained, self._starts),
        )

    def _store(
        self, doc_indexes: np.ndarray, weights: np.ndarray, starts: np.ndarray
    ) -> None:
        """Store each term's postings as blobs, so a lookup takes one copy, not one per entry."""
        self._documents = to_binary_array(doc_indexes, doc_indexes.itemsize * starts)
        self._weights = to_binary_array(weights, weights.itemsize * starts)
        self._starts = starts


def _unpack_numbers(packed: pa.Array, dtype: type) -> np.ndarray:
    """Return a zero-copy NumPy view of the values in an unsliced binary array."""
    return np.frombuffer(packed.buffers()[2][: packed.total_values_length], dtype)


def greedy_order(
    index: Bm25Index, lengths: np.ndarray, sequence_tokens: int
) -> np.ndarray:
    """Return the greedy packing order for documents with the given token ``lengths``."""
    is_used = np.zeros(len(lengths), bool)
    order = np.empty(len(lengths), np.int64)
    doc_index = 0
    filled_tokens = 0
    indexed_count = len(lengths)
    for position in range(len(lengths)):
        order[position], is_used[doc_index] = doc_index, True
        if filled_tokens == 0 or filled_tokens + lengths[doc_index] > sequence_tokens:
            unused_count = len(lengths) - position - 1
            if unused_count < _MAX_UNUSED_FRACTION * indexed_count:
                index.drop(is_used)
                indexed_count = unused_count
            scores = np.where(is_used, -1, index.scores(doc_index))
        scores[doc_index] = -1
        filled_tokens = (filled_tokens + lengths[doc_index]) % sequence_tokens
        doc_index = scores.argmax()
    return order


def _pack_shard(
    encoder: Callable[[], Encoder],
    size: CorpusSize,
    shard_count: int,
    sequence_tokens: int,
    end_id: int,
    shard: pa.Table,
    frequencies: np.ndarray,
) -> dict:
    ids, offsets = encoder().encode(shard["text"])
    ids = np.insert(ids, offsets[1:], end_id)
    lengths = np.diff(offsets) + 1
    index = Bm25Index(Postings(shard["text"], shard_count), frequencies, size)
    order = greedy_order(index, lengths, sequence_tokens)

    ids_by_doc = np.split(ids.astype("<u4", copy=False), np.cumsum(lengths)[:-1])
    token_stream = b"".join(ids_by_doc[i] for i in order)
    doc_offsets = sizes_to_offsets(lengths[order])
    piece_offsets = np.union1d(
        doc_offsets, np.arange(0, doc_offsets[-1], sequence_tokens)
    )
    doc_ranks = np.searchsorted(doc_offsets, piece_offsets[:-1], "right") - 1
    sequence_indexes, offsets_in_sequence = np.divmod(
        piece_offsets[:-1], sequence_tokens
    )
    return {
        "doc_id": shard["doc_id"].take(order[doc_ranks]),
        "start": piece_offsets[:-1] - doc_offsets[doc_ranks],
        "length": np.diff(piece_offsets),
        "ids": to_binary_array(token_stream, 4 * piece_offsets),
        "doc_tokens": lengths[order[doc_ranks]],
        "sequence_id": shard["block"][0].as_py() << 32 | sequence_indexes,
        "offset": offsets_in_sequence,
    }
