"""Corpus-wide lookups for the keys in each document, without a row per key or a broadcast.

Documents are partitioned into blocks of a few megabytes, and the key space into the same number of
shards. Each block deduplicates its keys and sends each shard its keys as one packed request row.
The shard processes the requests from all blocks and computes a response for each entry. Responses
return to their block in request order.

Blocks and shards stay small as the corpus grows because their number scales with it. A hot key,
even one in a third of all documents, adds only one entry per block to its shard. All passes over
the blocks reuse one shuffle of the texts and are independent of row order, so Spark can safely
retry any lost task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64
from pyspark.sql.types import StructType

from rillworks.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    decode_varints,
    mix64,
    flag_run_starts,
    encode_varints,
)

BLOCK_BYTES = 4 * 2**20

# Per-row overhead added to the text size, so that a block of empty texts is also bounded.
ROW_BYTES = 256

# An extra, non-NumPy type for counts: small values take one byte. Cannot be a request's first column.
VARINT = "varint"

_BYTES_PER_KEY = 8

Columns = Sequence[np.ndarray]


@dataclass(frozen=True)
class ShardQuery:
    """The request and response column dtypes, and the function that computes a shard's responses."""

    asked: Mapping[str, str]
    answered: Mapping[str, str]
    answer: Callable[..., Columns]


@dataclass(frozen=True)
class ShardResponses:
    """Packed responses addressed to the requesting blocks, and the dtypes of their columns."""

    messages: DataFrame
    types: Mapping[str, str]

    def only(self, name: str) -> ShardResponses:
        return ShardResponses(
            self.messages.select("sender", "shard", name), {name: self.types[name]}
        )

    def followed_by(self, other: ShardResponses) -> ShardResponses:
        """Union the responses to two queries; their column names must not overlap."""
        left_df = self.messages.withColumns(dict.fromkeys(other.types, lit(b"")))
        right_df = other.messages.withColumns(dict.fromkeys(self.types, lit(b"")))
        return ShardResponses(
            left_df.unionByName(right_df), {**self.types, **other.types}
        )


class DistinctKeys:
    """The distinct ``keys`` of a block, ordered by their ``shards``.

    ``places`` is the inverse index: it maps each input key to its position in the distinct keys.
    """

    def __init__(self, keys: np.ndarray, shard_count: int):
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        shards = (mix64(unique_keys) % np.uint64(shard_count)).astype(np.int64)
        sort_keys = np.sort(shards << 32 | np.arange(len(unique_keys)))
        order = sort_keys & 0xFFFFFFFF
        ranks = np.empty_like(order)
        ranks[order] = np.arange(len(order))
        self.keys = unique_keys[order]
        self.shards = sort_keys >> 32
        self.places = ranks[inverse]

    def sums(self, weights: np.ndarray | None = None) -> np.ndarray:
        """Count the occurrences of each distinct key, or sum its ``weights`` if provided."""
        return np.bincount(self.places, weights, len(self.keys))


def build_sum_query(*count_columns: str) -> ShardQuery:
    """Build a query for corpus-wide sums of ``count_columns`` per key, to 7 significant digits."""

    def sum_by_key(keys: np.ndarray, *columns: np.ndarray) -> Columns:
        _, group_ids = np.unique(keys, return_inverse=True)
        return [np.bincount(group_ids, values)[group_ids] for values in columns]

    return ShardQuery(
        {"key": "u8", **dict.fromkeys(count_columns, "i4")},
        dict.fromkeys(count_columns, "f4"),
        sum_by_key,
    )


def build_exact_sum_query(*count_columns: str) -> ShardQuery:
    """Like ``build_sum_query``, but with exact varints, which are smaller but slower to pack."""
    dtypes = dict.fromkeys(count_columns, VARINT)
    return ShardQuery(
        {"key": "u8", **dtypes}, dtypes, build_sum_query(*count_columns).answer
    )


def estimate_document_bytes() -> Column:
    """Estimate how many bytes a document adds to its block."""
    return octet_length("text").cast("long") + ROW_BYTES


def compute_block_size(total_bytes: int, block_bytes: int) -> int:
    """Return ``block_bytes``, raised past a few terabytes so block count <= keys per block.

    A key that occurs in every block then at most doubles the size of its shard.
    """
    return max(block_bytes, math.isqrt(_BYTES_PER_KEY * total_bytes))


def compute_block_count(texts_df: DataFrame, block_bytes: int) -> int:
    total_bytes = texts_df.agg(F.sum(estimate_document_bytes())).first()[0] or 1
    return math.ceil(total_bytes / compute_block_size(total_bytes, block_bytes))


@dataclass(frozen=True)
class Blocks:
    """``rows`` with a ``block`` id in ``[0, count)``; tasks receive them sorted by ``order``."""

    rows: DataFrame
    count: int
    order: Sequence[str] = ("doc_id", "text")

    @classmethod
    def by_id(
        cls, df: DataFrame, block_count: int, order: Sequence[str] = order
    ) -> Blocks:
        block_id = pmod(xxhash64("doc_id"), lit(block_count)).cast("int")
        return cls(df.withColumn("block", block_id), block_count, order)

    def map(
        self,
        func: Callable[..., dict],
        schema: str | StructType,
        responses: ShardResponses | None = None,
    ) -> DataFrame:
        """Apply ``func(block, *response_columns)`` to each block's Arrow table to produce columns."""
        sort_keys = [(name, "ascending") for name in self.order]
        blocks = self.rows.groupBy("block")
        if responses is None:
            return blocks.applyInArrow(
                lambda block: pa.table(func(block.sort_by(sort_keys))), schema
            )
        dtypes = responses.types

        def process_block(block, messages):
            return pa.table(
                func(
                    block.sort_by(sort_keys),
                    *_unpack(messages.sort_by("shard"), dtypes),
                )
            )

        return blocks.cogroup(responses.messages.groupBy("sender")).applyInArrow(
            process_block, schema
        )

    def ask(
        self,
        query: ShardQuery,
        build_entries: Callable[..., Columns],
        prior_responses: ShardResponses | None = None,
    ) -> ShardResponses:
        """Run ``query`` on the shards and return their responses.

        ``build_entries(block, *response_columns)`` returns ascending shard ids, then request columns.
        """

        def build_requests(block: pa.Table, *response_columns: np.ndarray) -> dict:
            shards, *columns = build_entries(block, *response_columns)
            shard_starts = np.flatnonzero(flag_run_starts(shards))
            return {
                "sender": np.full(
                    len(shard_starts), block["block"][0].as_py(), np.int32
                ),
                "shard": shards[shard_starts].astype(np.int32),
                **_pack(columns, query.asked, np.append(shard_starts, len(shards))),
            }

        def handle_requests(messages):
            name, dtype = next(iter(query.asked.items()))
            offsets = flatten_bytes(messages[name])[1] // np.dtype(dtype).itemsize
            response_columns = query.answer(*_unpack(messages, query.asked))
            packed = _pack(response_columns, query.answered, offsets)
            return pa.table(
                {"sender": messages["sender"], "shard": messages["shard"], **packed}
            )

        requests_df = self.map(
            build_requests, _build_message_schema(query.asked), prior_responses
        )
        responses_df = requests_df.groupBy("shard").applyInArrow(
            handle_requests, _build_message_schema(query.answered)
        )
        return ShardResponses(responses_df, query.answered)


def _build_message_schema(dtypes: Mapping[str, str]) -> str:
    return ", ".join(
        ["sender int", "shard int", *(f"{name} binary" for name in dtypes)]
    )


def _pack(
    columns: Columns, dtypes: Mapping[str, str], offsets: np.ndarray
) -> dict[str, pa.Array]:
    def pack_column(values: np.ndarray, dtype: str) -> pa.Array:
        if dtype == VARINT:
            data, byte_offsets = encode_varints(values)
            return to_binary_array(data, byte_offsets[offsets])
        return to_binary_array(
            values.astype(dtype).tobytes(), offsets * np.dtype(dtype).itemsize
        )

    return {
        name: pack_column(values, dtype)
        for (name, dtype), values in zip(dtypes.items(), columns, strict=True)
    }


def _unpack(messages: pa.Table, dtypes: Mapping[str, str]) -> Columns:
    def unpack_column(data: bytes, dtype: str) -> np.ndarray:
        return decode_varints(data) if dtype == VARINT else np.frombuffer(data, dtype)

    return [
        unpack_column(flatten_bytes(messages[name])[0], dtype)
        for name, dtype in dtypes.items()
    ]
