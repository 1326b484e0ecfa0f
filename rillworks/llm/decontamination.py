"""Detect benchmark contamination in documents with a prefix-filtered set similarity join.

Each window of a benchmark item is a set of word shingles. A passage that meets the containment
threshold must contain one of the set's rarest shingles (its prefix), so only those are joined with
the corpus (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). Length
and position filters narrow the candidates to a few window-sized passages, whose containment is
then verified against the actual words.

The corpus is scanned once and full texts are never shuffled: a size-capped Bloom filter limits the
join input to shingles that may be in the benchmark, each with its surrounding words.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_position,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    transform,
    translate,
)
from pyspark.sql.pandas.types import from_arrow_schema

from rillworks.llm.documents import map_slices, slice_batches, select_texts, valid_text
from rillworks.llm.words import NOT_ALPHANUMERIC, Words
from rillworks.operators.lookup import LookupTable
from rillworks.storage import materialize

WINDOW_WORDS = 10
SHINGLE_WORDS = 5

# Matches a word in lower-cased text: a run of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Maximum Bloom filter size in 64-bit cells. Saturation adds false positives, never false negatives.
_MAX_FILTER_CELLS = 2**22
_BITS_PER_SHINGLE = 6

_SCAN_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "position": pa.int64(),
        "shingle": pa.string(),
        "context_start": pa.int64(),
        "context": pa.string(),
    }
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = 1.0,
) -> DataFrame:
    """Match ``documents`` against ``benchmark`` items, given as ``item_id`` and ``text``.

    A window is ``window_words`` consecutive words of an item, or the entire item if it is shorter.
    It matches a passage of the same size that contains at least the fraction ``min_containment`` of
    its shingles; at 1, the passage must also have the same words in the same order.

    Returns one row per input row: ``doc_id``, ``n_words``, ``hit_words`` (sorted positions of the
    words in matching passages) and the matched ``item_ids``, sorted as strings. Null texts have no
    words and match nothing. Duplicate items count once, and duplicate documents get the same
    result.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("the containment must be above 0 and at most 1")
    item_shingles = materialize(
        _build_window_shingles(benchmark, window_words, shingle_words), "item-shingles"
    )
    scanned = materialize(
        _scan_shingles(select_texts(documents), item_shingles, window_words),
        "shared-shingles",
    )
    occurrences = scanned.where(col("shingle").isNotNull())
    prefixes = LookupTable.stored(
        select_prefix_tokens(item_shingles, occurrences, min_containment), ["shingle"]
    )
    candidates = prefixes.join(occurrences, ["doc_id", "position"])
    word_position = explode(sequence("start", col("start") + size("passage") - 1))
    matches = (
        _verify_candidates(candidates, verbatim=min_containment == 1)
        .select("doc_id", "item_id", word_position.alias("word"))
        .groupBy("doc_id")
        .agg(
            collect_set("word").alias("hit_words"),
            collect_set("item_id").alias("item_ids"),
        )
    )
    doc_lengths = scanned.where(col("shingle").isNull()).select("doc_id", "n_words")
    return doc_lengths.join(matches, "doc_id", "left").withColumns(
        {
            name: sort_array(coalesce(name, array()))
            for name in ("hit_words", "item_ids")
        }
    )


def remove_contaminated_documents(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop ``documents`` that contain any ``benchmark`` window, leaving the rest unchanged."""
    matches = find_contamination(documents, benchmark, window_words)
    contaminated_ids = materialize(
        matches.where(size("hit_words") > 0).select("doc_id"), "tainted"
    )
    return documents.where(col("doc_id").isNotNull()).join(
        contaminated_ids, "doc_id", "left_anti"
    )


def _build_shingles(words: Column, width: Column) -> Column:
    starts = sequence(lit(1), size(words) - width + 1)
    return transform(
        starts, lambda start: array_join(F.slice(words, start, width), " ")
    )


def _build_window_shingles(
    benchmark: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Return a row per distinct ``shingle`` in each item ``window``, with its first ``offset``."""
    lowered = translate(
        valid_text("text"), string.ascii_uppercase, string.ascii_lowercase
    )
    items = benchmark.where(col("item_id").isNotNull()).select(
        col("item_id").cast("string"),
        regexp_extract_all(lowered, lit(WORD_PATTERN), 0).alias("words"),
    )
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    window = explode(
        transform(starts, lambda start: F.slice("words", start, window_words))
    )
    return (
        items.where(size("words") > 0)
        .select("item_id", window.alias("window"))
        .distinct()
        .withColumn("width", least(size("window"), lit(shingle_words)))
        .withColumn("shingles", _build_shingles(col("window"), col("width")))
        .withColumn("shingle", explode(array_distinct("shingles")))
        .withColumn("offset", array_position("shingles", col("shingle")) - 1)
        .withColumn("set_size", size(array_distinct("shingles")))
        .drop("shingles")
    )


def select_prefix_tokens(
    item_shingles: DataFrame, occurrences: DataFrame, min_containment: float
) -> DataFrame:
    """Select each window's prefix: its shingles with the lowest corpus frequency.

    The prefix length is one more than the number of shingles a match is allowed to miss.
    """
    frequencies = occurrences.groupBy("shingle").agg(count("*").alias("frequency"))
    by_frequency = Window.partitionBy("item_id", "window").orderBy(
        col("frequency").asc_nulls_first(), "shingle"
    )
    return (
        item_shingles.join(frequencies, "shingle", "left")
        .withColumn("needed", ceil(col("set_size") * (min_containment - 1e-12)))
        .withColumn("rank", row_number().over(by_frequency))
        .where("rank <= set_size - needed + 1 AND frequency IS NOT NULL")
        .select("shingle", "item_id", "window", "width", "offset", "needed")
    )


def _verify_candidates(candidates: DataFrame, verbatim: bool) -> DataFrame:
    """Return candidate passages that pass the length, position and containment filters."""
    position = col("position")
    n_words = col("n_words")
    width = col("width")
    window_size = size("window")
    passage_size = least(window_size, n_words).cast("int")
    if verbatim:
        is_long_enough = n_words >= window_size
        min_start = max_start = position - col("offset")
    else:
        is_long_enough = n_words - width + 1 >= col("needed")
        min_start = position + width - passage_size
        max_start = position
    min_start = greatest(min_start, lit(0))
    max_start = least(max_start, n_words - passage_size)
    slice_start = (col("start") - col("context_start") + 1).cast("int")
    passages = (
        candidates.where(is_long_enough & (min_start <= max_start))
        .withColumn("start", explode(sequence(min_start, max_start)))
        .withColumn(
            "passage", F.slice(split("context", " "), slice_start, passage_size)
        )
    )
    overlap = array_intersect(
        _build_shingles(col("passage"), width), _build_shingles(col("window"), width)
    )
    matches = passages.where(size(overlap) >= col("needed"))
    return matches.where(col("passage") == col("window")) if verbatim else matches


def _bloom_bit_masks(hashes: np.ndarray) -> np.ndarray:
    """Return each shingle's bit mask within its cell, derived from the high bits of its hash."""
    masks = np.zeros_like(hashes)
    for i in range(_BITS_PER_SHINGLE):
        masks |= np.uint64(1) << (hashes >> np.uint64(58 - 6 * i) & np.uint64(63))
    return masks.view(np.int64)


def _bloom_cell_indexes(hashes: np.ndarray, num_cells: int) -> np.ndarray:
    return hashes.view(np.int64) & num_cells - 1


def _scan_shingles(
    texts: DataFrame, item_shingles: DataFrame, window_words: int
) -> DataFrame:
    """Return one row per shingle occurrence that passes a Bloom filter of ``item_shingles``.

    Each document also gets one row with a null shingle, which carries its word count.
    """
    num_shingles, widths = item_shingles.agg(count("*"), collect_set("width")).first()
    num_cells = min(2 ** (num_shingles.bit_length() + 2), _MAX_FILTER_CELLS)

    def build_entries(batch: pa.RecordBatch) -> dict:
        words = Words(batch["text"])
        hashes = words.window_hashes(words.first[:-1], words.counts)
        return {
            "cell": _bloom_cell_indexes(hashes, num_cells),
            "bits": _bloom_bit_masks(hashes),
        }

    bloom_entries = map_slices(
        item_shingles.selectExpr("shingle AS text"),
        build_entries,
        "cell long, bits long",
    )
    cell_indexes, masks = bloom_entries.groupBy("cell").agg(bit_or("bits")).toArrow()
    bloom = np.zeros(num_cells, np.int64)
    bloom[cell_indexes.to_numpy()] = masks.to_numpy()
    broadcast_bloom = texts.sparkSession.sparkContext.broadcast(bloom)
    return texts.mapInArrow(
        lambda batches: _find_shingle_occurrences(
            batches, broadcast_bloom.value, widths, window_words
        ),
        from_arrow_schema(_SCAN_SCHEMA),
    )


def _find_shingle_occurrences(
    batches: Iterable[pa.RecordBatch],
    bloom: np.ndarray,
    widths: Sequence[int],
    window_words: int,
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = Words(batch["text"], NOT_ALPHANUMERIC, fold_case=True)
        null_columns = [
            pa.nulls(len(batch), field.type) for field in list(_SCAN_SCHEMA)[2:]
        ]
        yield pa.record_batch(
            [batch["doc_id"], words.counts, *null_columns], schema=_SCAN_SCHEMA
        )
        for width in widths:
            starts = words.windows(width)
            hashes = words.window_hashes(starts, width)
            cells = bloom[_bloom_cell_indexes(hashes, len(bloom))]
            nonzero = np.flatnonzero(cells)
            starts = starts[
                nonzero[_bloom_bit_masks(hashes[nonzero]) & ~cells[nonzero] == 0]
            ]
            doc_indexes = np.searchsorted(words.first, starts, "right") - 1
            context_starts = np.maximum(
                starts + width - window_words, words.first[doc_indexes]
            )
            context_ends = np.minimum(
                starts + window_words, words.first[doc_indexes + 1]
            )
            columns = [
                batch["doc_id"].take(doc_indexes),
                words.counts[doc_indexes],
                starts - words.first[doc_indexes],
                pa.array(words.phrases(starts, width), pa.string()),
                context_starts - words.first[doc_indexes],
                pa.array(
                    words.phrases(context_starts, context_ends - context_starts),
                    pa.string(),
                ),
            ]
            yield pa.record_batch(columns, schema=_SCAN_SCHEMA)
