"""Exact substring deduplication across a corpus, with a count-min sketch as a prefilter.

The first pass builds a sketch of the word windows in each block of documents. The sketch is sharded
by window hash, so it scales with the corpus and is never held on a single node: each shard merges
its slice of every block's sketch and returns the candidate duplicates. A count-min sketch (Cormode
and Muthukrishnan, 2005) can only overestimate, so there are no false negatives. The second pass
groups only the candidates, by a 128-bit digest of their words, and the third removes the confirmed
duplicates.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when
from pyspark.sql.types import StructType

from rillworks.llm.arrays import (
    to_binary_array,
    to_list_array,
    mix64,
    sizes_to_offsets,
    flag_run_starts,
)
from rillworks.llm.blocks import (
    BLOCK_BYTES,
    Blocks,
    Columns,
    DistinctKeys,
    ShardQuery,
    compute_block_count,
)
from rillworks.llm.documents import column, select_texts
from rillworks.llm.words import Words

WINDOW_WORDS = 35

# Three rows with four counters per window give a false positive rate of about 1%.
SKETCH_DEPTH = 3
COUNTERS_PER_WINDOW = 4

_RESULT_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long, "
    "removed array<struct<start: long, length: long>>"
)


def remove_repeated_spans(
    documents: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every word covered by a word window that occurs more than once in ``documents``.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are
    removed, including those within a single document. Returns one row per input row: ``doc_id``,
    the remaining ``text`` with its original whitespace, ``n_words``, ``n_removed`` and the
    ``removed`` spans as zero-based word offsets and lengths.

    Null text becomes an empty string. Text shorter than a window is unchanged. Duplicate rows count
    as repeats of each other. ``block_bytes`` bounds task memory and does not affect the result.
    """
    return _remove_repeated_spans(select_texts(documents), window_words, block_bytes)


def deduplicate_substrings(
    documents: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Apply ``remove_repeated_spans``, keeping all columns and dropping fully removed documents.

    ``n_chars``, if present, is updated to match the new text. Rows with no repeats are unchanged.
    """
    passthrough_cols = [name for name in documents.columns if name != "text"]
    passthrough = struct(
        col("text").isNull().alias("textless"),
        *(column(name).alias(f"column_{i}") for i, name in enumerate(passthrough_cols)),
    )
    deduped_df = _remove_repeated_spans(
        select_texts(documents, passthrough.alias("carried")), window_words, BLOCK_BYTES
    )
    is_modified = col("n_removed") > 0
    output_cols = {
        name: col(f"carried.column_{i}") for i, name in enumerate(passthrough_cols)
    }
    output_cols["text"] = when(~col("carried.textless"), col("text"))
    if "n_chars" in output_cols:
        length = F.length("text").cast(documents.schema["n_chars"].dataType)
        output_cols["n_chars"] = when(is_modified, length).otherwise(
            output_cols["n_chars"]
        )
    return deduped_df.filter(~is_modified | (col("n_removed") < col("n_words"))).select(
        *(output_cols[name].alias(name) for name in documents.columns)
    )


def _remove_repeated_spans(texts: DataFrame, width: int, block_bytes: int) -> DataFrame:
    if width < 1:
        raise ValueError("a window needs at least one word")
    blocks = Blocks.by_id(texts, compute_block_count(texts, block_bytes))
    estimate_query = ShardQuery(
        {"code": "u4", "count": "u1"}, {"suspect": "?"}, estimate_repeats
    )
    confirm_query = ShardQuery(
        {"high": "u8", "low": "u8", "count": "u1", "first": "i4"},
        {"first": "i4"},
        _find_exact_repeats,
    )
    candidates = blocks.ask(
        estimate_query, partial(_build_count_min_sketch, width, blocks.count)
    )
    repeats = blocks.ask(
        confirm_query,
        partial(_digest_candidate_windows, width, blocks.count),
        candidates,
    )
    schema = StructType(
        StructType.fromDDL(_RESULT_SCHEMA).fields + texts.schema.fields[2:]
    )
    return blocks.map(partial(_remove_block_repeats, width), schema, repeats)


def _hash_windows(
    words: Words, width: int, shards: int
) -> tuple[np.ndarray, DistinctKeys]:
    window_starts = words.windows(width)
    return window_starts, DistinctKeys(
        words.window_hashes(window_starts, width), shards
    )


def _build_count_min_sketch(width: int, shards: int, block: pa.Table) -> Columns:
    """Build a block's sparse sketch: hash codes (one counter per sketch row) and increments."""
    _, window_keys = _hash_windows(Words(block["text"]), width, shards)
    return window_keys.shards, window_keys.keys, np.minimum(window_keys.sums(), 2)


def estimate_repeats(codes: np.ndarray, counts: np.ndarray) -> Columns:
    """Merge the block sketches for one shard and flag codes with an estimated count above one."""
    sketch_width = COUNTERS_PER_WINDOW * len(codes)
    increments = counts.astype(np.uint32)
    estimates = np.full(len(codes), np.iinfo(np.uint32).max, np.uint32)
    for row in range(SKETCH_DEPTH):
        buckets = (
            mix64(codes + np.uint64(row << 32)) % np.uint64(sketch_width)
        ).astype(np.int64)
        counters = np.zeros(sketch_width, np.uint32)
        np.add.at(counters, buckets, increments)
        np.minimum(estimates, counters[buckets], out=estimates)
    return [estimates > 1]


def _group_digests(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the digests and the group id of each sorted digest."""
    order = np.lexsort((low, high))
    return order, np.cumsum(flag_run_starts(high[order], low[order])) - 1


def _digest_candidate_windows(
    width: int, shards: int, block: pa.Table, suspect: np.ndarray
) -> Columns:
    """Return each candidate window's target shard, digest, in-block count and start index."""
    words = Words(block["text"])
    window_starts, window_keys = _hash_windows(words, width, shards)
    window_starts = window_starts[suspect[window_keys.places]]
    digests = b"".join(map(xxhash.xxh3_128_digest, words.phrases(window_starts, width)))
    high, low = np.frombuffer(digests, np.uint64).reshape(-1, 2).T
    order, group_ids = _group_digests(high, low)
    counts, window_starts = (
        np.minimum(np.bincount(group_ids), 2)[group_ids],
        window_starts[order],
    )

    # Only one window per digest is routed by hash, so frequent passages cannot skew a shard. Its
    # copies in the block are known duplicates and go to the block's own shard with a zero digest.
    is_representative = flag_run_starts(group_ids)
    high, low = high[order] * is_representative, low[order] * is_representative
    hash_shards = (high % np.uint64(shards)).astype(np.int64)
    target_shards = np.where(is_representative, hash_shards, block["block"][0].as_py())
    shard_order = np.argsort(target_shards << 32 | window_starts)
    return [
        values[shard_order]
        for values in (target_shards, high, low, counts, window_starts)
    ]


def _find_exact_repeats(
    high: np.ndarray, low: np.ndarray, counts: np.ndarray, firsts: np.ndarray
) -> Columns:
    """Return each window's start index if its digest occurs more than once, otherwise -1."""
    order, group_ids = _group_digests(high, low)
    is_repeated = np.empty(len(order), bool)
    is_repeated[order] = np.bincount(group_ids, counts[order])[group_ids] > 1
    return [np.where(is_repeated, firsts, -1)]


def _remove_block_repeats(width: int, block: pa.Table, firsts: np.ndarray) -> dict:
    words = Words(block["text"])
    firsts = firsts[firsts >= 0]
    coverage_deltas = np.zeros(len(words) + 1, np.int32)
    coverage_deltas[firsts] += 1
    coverage_deltas[firsts + width] -= 1
    is_covered = np.cumsum(coverage_deltas[:-1]) > 0
    word_to_text = words.owners()

    run_starts = np.flatnonzero(flag_run_starts(is_covered, word_to_text))
    lengths = np.diff(run_starts, append=len(words))
    starts = run_starts[is_covered[run_starts]]
    lengths = lengths[is_covered[run_starts]]
    text_indices = word_to_text[starts]
    spans = pa.StructArray.from_arrays(
        [starts - words.first[text_indices], lengths], ["start", "length"]
    )
    return {
        "doc_id": block["doc_id"],
        "text": _remove_word_spans(words, text_indices, starts, starts + lengths),
        "n_words": words.counts,
        "n_removed": np.bincount(word_to_text[is_covered], minlength=len(block)),
        "removed": to_list_array(
            spans, np.bincount(text_indices, minlength=len(block))
        ),
        **{name: block[name] for name in block.column_names if name == "carried"},
    }


def _remove_word_spans(
    words: Words, text_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Return the texts with the given word spans and their trailing whitespace removed."""
    text_ends = words.bounds[1:] - 1
    byte_starts = words.starts[starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.raw))[ends], text_ends[text_indices]
    )
    keep_mask = np.ones(len(words.raw), bool)
    keep_mask[text_ends] = False
    for start, end in zip(byte_starts, byte_ends):
        keep_mask[start:end] = False
    removed_bytes = np.bincount(
        text_indices, byte_ends - byte_starts, len(text_ends)
    ).astype(np.int64)
    offsets = sizes_to_offsets(np.diff(words.bounds) - 1 - removed_bytes)
    return to_binary_array(np.frombuffer(words.raw, np.uint8)[keep_mask], offsets).view(
        pa.string()
    )
