"""Batch tokenization that runs the tokenizer only once per distinct word."""

from __future__ import annotations

import codecs
import json
import os
from array import array
from collections.abc import Callable, Iterable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.models import BPE

from rillworks.llm.arrays import to_binary_array, flatten_bytes, sizes_to_offsets

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_REMEMBERED_CHUNKS = 600_000
_MAX_CACHED_LENGTH = 64
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏА-я]+$"

# Words are sent to the model in batches, each word terminated by a byte that never occurs in UTF-8.
_WORDS_PER_CALL = 32
_SEPARATOR = b"\xff"

# Byte-level alphabet: printable bytes map to Latin-1, the rest to code points starting at U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = "".join(
    chr(256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)


def load_tokenizer_definition(path: str | None = None) -> str:
    """Read the tokenizer JSON at ``path``, or ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError("name a tokenizer file, or set TOKENIZER_DIR")
        path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return Path(path).read_text(encoding="utf-8")


def splits_at_words(definition: str) -> bool:
    """Return whether this is a plain byte-level tokenizer, whose tokens never span two words."""
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and all(token["special"] for token in config.get("added_tokens", []))
    )


def broadcast_encoder(
    spark: SparkSession, path: str | None = None
) -> Callable[[], Encoder]:
    """Broadcast the tokenizer and return a function that tasks call to get an ``Encoder``.

    Executors do not need a copy of the file at ``path``. Workers cache broadcast values between
    tasks, so tasks on the same worker share one encoder and its cache.
    """
    definition = load_tokenizer_definition(path)
    shared = spark.sparkContext.broadcast(
        {"settings": (definition, splits_at_words(definition))}
    )

    def get_encoder() -> Encoder:
        if "encoder" not in shared.value:
            shared.value["encoder"] = Encoder(*shared.value["settings"])
        return shared.value["encoder"]

    return get_encoder


class Encoder:
    """Batch encoder that produces the same IDs as tokenizing whole texts, without special tokens.

    Special token strings in the input are treated as ordinary text. If ``by_words`` is set, texts
    are split into chunks at boundaries the tokenizer would also use, and IDs are cached per chunk.
    """

    def __init__(self, definition: str, by_words: bool):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._by_words = by_words
        self._divider_id = _divider_id(self._tokenizer)
        self._known_chunks = pa.array([], pa.binary())
        self._known_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all non-null ``texts`` and the per-text offsets."""
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_words:
            is_boundary[1:-1] = _find_token_boundaries(np.frombuffer(data, np.uint8))
        is_boundary[text_offsets] = True
        splits = np.flatnonzero(is_boundary)
        chunks = to_binary_array(data, splits).dictionary_encode()
        ids, id_offsets = flatten_bytes(
            self._ids(chunks.dictionary).take(chunks.indices)
        )
        return (
            np.frombuffer(ids, np.uint32),
            id_offsets[np.searchsorted(splits, text_offsets)] // 4,
        )

    def _ids(self, chunks: pa.Array) -> pa.Array:
        """Return packed IDs for each of the distinct ``chunks``, tokenizing only cache misses."""
        indices = pc.index_in(self._known_chunks, chunks)
        hits = indices.drop_null().to_numpy()
        hit_ids = self._known_ids.filter(indices.is_valid())
        misses = np.delete(np.arange(len(chunks)), hits)
        new_chunks = chunks.take(misses)
        new_ids = self._tokenize(new_chunks)
        self._remember(new_chunks, new_ids)
        return _merge_by_position(hit_ids, hits, new_ids, misses)

    def _remember(self, chunks: pa.Array, ids: pa.Array) -> None:
        cacheable = np.flatnonzero(
            pc.binary_length(chunks).to_numpy() <= _MAX_CACHED_LENGTH
        )
        to_cache = cacheable[: _REMEMBERED_CHUNKS - len(self._known_chunks)]
        if len(to_cache):
            self._known_chunks = pa.concat_arrays(
                [self._known_chunks, chunks.take(to_cache)]
            )
            self._known_ids = pa.concat_arrays([self._known_ids, ids.take(to_cache)])

    def _tokenize(self, chunks: pa.Array) -> pa.Array:
        texts = chunks.cast(pa.string())
        is_plain = (
            np.asarray(pc.match_substring_regex(texts, _PLAIN_WORD_PATTERN))
            & self._by_words
        )
        word_idx = np.flatnonzero(is_plain)
        other_idx = np.flatnonzero(~is_plain)
        ids = _pack_token_ids(
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.take(other_idx).to_pylist()
        )
        return _merge_by_position(
            self._word_ids(chunks.take(word_idx)), word_idx, ids, other_idx
        )

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """Call the model directly, which is 4x faster, as plain words need no pre-tokenization."""
        if self._divider_id is None:
            return _pack_token_ids(map(self._model_ids, words.to_pylist()))
        data, word_offsets = flatten_bytes(
            pc.binary_join_element_wise(words, b"", _SEPARATOR)
        )
        id_buffer = array("I")
        for start, end in pairwise([*word_offsets[:-1:_WORDS_PER_CALL], len(data)]):
            id_buffer.fromlist(self._model_ids(data[start:end]))
        ids = np.frombuffer(id_buffer, np.uint32)
        word_ends = np.flatnonzero(ids == self._divider_id)
        id_offsets = sizes_to_offsets(np.diff(word_ends, prepend=-1) - 1)
        return to_binary_array(np.delete(ids, word_ends), 4 * id_offsets).cast(
            pa.large_binary()
        )

    def _model_ids(self, data: bytes) -> list[int]:
        return [token.id for token in self._model.tokenize(_bytes_to_unicode(data))]


def _bytes_to_unicode(data: bytes) -> str:
    return codecs.charmap_decode(data, "strict", _BYTE_TO_UNICODE)[0]


def _divider_id(tokenizer: Tokenizer) -> int | None:
    """Return the separator's token ID, or None if batching words with it could change their IDs."""
    model = tokenizer.model
    separator = _bytes_to_unicode(_SEPARATOR)
    if not isinstance(model, BPE):
        return None
    if (
        model.ignore_merges
        or model.continuing_subword_prefix
        or model.end_of_word_suffix
    ):
        return None
    matching_tokens = [
        token for token in tokenizer.get_vocab(False) if separator in token
    ]
    return model.token_to_id(separator) if matching_tokens == [separator] else None


def _pack_token_ids(ids: Iterable[list[int]]) -> pa.Array:
    return pa.array(
        [array("I", chunk_ids).tobytes() for chunk_ids in ids], pa.large_binary()
    )


def _merge_by_position(
    first: pa.Array,
    first_positions: np.ndarray,
    second: pa.Array,
    second_positions: np.ndarray,
) -> pa.Array:
    """Merge two arrays by output position. Together, the positions must cover 0 to n - 1."""
    order = np.empty(len(first) + len(second), np.int64)
    order[np.concatenate([first_positions, second_positions])] = np.arange(len(order))
    return pa.concat_arrays([first, second]).take(order)


def _find_token_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the boundaries between adjacent bytes that no byte-level token can span.

    Boundaries occur between a visible character and whitespace, before a space that precedes a
    visible character, after a single newline, and at transitions between letters, digits and
    symbols, except after an apostrophe. Only ASCII and two-byte characters from U+00C0 onward (none
    of which is whitespace) can count as visible, and only ASCII as digits or symbols.
    """
    is_space = data == ord(" ")
    is_newline = data == ord("\n")
    is_lead_byte = (data >= 0xC3) & (data <= 0xDF)
    is_visible = (data > 0x20) & (data < 0x7F) | is_lead_byte
    is_visible[1:] |= is_lead_byte[:-1]
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_digit = data - np.uint8(ord("0")) < 10
    is_symbol = is_visible & (data < 0x7F) & ~(is_letter | is_digit)
    # U+00C0 to U+00FF are all letters, except for the multiplication and division signs.
    is_letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)

    is_boundary = is_visible[:-1] & (is_space | is_newline)[1:]
    is_boundary |= is_letter[:-1] & (is_digit | is_symbol)[1:]
    is_boundary |= is_digit[:-1] & (is_letter | is_symbol)[1:]
    is_boundary |= (is_symbol & (data != ord("'")))[:-1] & (is_letter | is_digit)[1:]
    is_boundary[:-1] |= is_space[1:-1] & is_visible[2:]
    is_boundary[1:] |= is_visible[:-2] & is_newline[1:-1] & is_visible[2:]
    return is_boundary
