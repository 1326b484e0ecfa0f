"""Vectorized word splitting that represents words as byte offsets instead of Python strings."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from rillworks.llm.arrays import (
    flatten_bytes,
    mix64,
    sizes_to_offsets,
    sizes_to_run_ids,
    concat_ranges,
)

# Word separator sets: ASCII whitespace, and all non-alphanumeric ASCII bytes.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_SPACE = ord(" ")
_HASH_BASE = 0x9E3779B97F4A7C15
_LANE_MASKS = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


class Words:
    """The words in a batch of non-null ``texts``, indexed consecutively across the batch.

    ``counts`` holds each text's word count and ``first`` the index of its first word. ``raw`` holds
    the UTF-8 texts, each followed by one space, and ``bounds`` their byte offsets. ``starts`` and
    ``lengths`` locate the words in ``raw``. ``fold_case`` lowercases A to Z only.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITE_SPACE, fold_case: bool = False
    ):
        self.raw, self.bounds = flatten_bytes(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        )
        uppercase = string.ascii_uppercase.encode() if fold_case else b""
        translation = bytes.maketrans(
            separators + uppercase, b" " * len(separators) + uppercase.lower()
        )
        self._plain = self.raw.translate(translation)
        self._in_word = np.frombuffer(self._plain, np.uint8) != _SPACE
        boundaries = np.flatnonzero(np.diff(self._in_word, prepend=False))
        self.starts = boundaries[::2].copy()
        self.lengths = boundaries[1::2] - self.starts
        self.first = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.starts)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return sizes_to_run_ids(self.counts)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, vectorized across words in eight-byte steps."""
        lanes = self._lanes()
        hashes = self.lengths.astype(np.uint64) * np.uint64(_HASH_BASE)
        hashes = mix64(
            hashes ^ lanes[self.starts] & _LANE_MASKS[np.minimum(self.lengths, 8)]
        )
        pending = np.flatnonzero(self.lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = self.lengths[pending] - offset
            lane = (
                lanes[self.starts[pending] + offset]
                & _LANE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ lane)
            pending = pending[remaining_bytes > 8]
        for word_index, start, length in zip(
            pending, self.starts[pending], self.lengths[pending]
        ):
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self._plain[start : start + length]
            )
        return hashes

    def stem_hashes(self, size: int) -> np.ndarray:
        """Hash the first ``size`` bytes (at most eight) of each word, skipping shorter words."""
        return mix64(
            self._lanes()[self.starts[self.lengths >= size]] & _LANE_MASKS[size]
        )

    def windows(self, width: int) -> np.ndarray:
        """Return the start index of every sliding window of ``width`` words within one text."""
        return concat_ranges(self.first[:-1], np.maximum(self.counts - width + 1, 0))

    def window_hashes(self, window_starts: np.ndarray, width: int) -> np.ndarray:
        """Compute a rolling hash of each ``width``-word window, strong enough for prefiltering."""
        powers = np.cumprod(np.full(len(self), _HASH_BASE, np.uint64))
        inverse_powers = np.cumprod(
            np.full(len(self), pow(_HASH_BASE, -1, 2**64), np.uint64)
        )
        prefix_sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(self.hashes() * powers, out=prefix_sums[1:])
        return mix64(
            (prefix_sums[window_starts + width] - prefix_sums[window_starts])
            * inverse_powers[window_starts]
        )

    def phrases(
        self, window_starts: np.ndarray, widths: np.ndarray | int
    ) -> Iterator[bytes]:
        """Yield the ``widths`` words at each of ``window_starts``, joined by single spaces."""
        keep_mask = self._in_word.copy()
        keep_mask[1:] |= self._in_word[:-1]
        joined = np.frombuffer(self._plain, np.uint8)[keep_mask].tobytes()
        offsets = sizes_to_offsets(self.lengths + 1)
        starts = offsets[window_starts]
        ends = offsets[window_starts + widths] - 1
        return (
            joined[start:end]
            for start, end in zip(memoryview(starts), memoryview(ends))
        )

    def _lanes(self) -> np.ndarray:
        """Return the eight bytes starting at each byte offset as a little-endian uint64."""
        return np.ndarray(len(self._plain), "<u8", self._plain + bytes(8), strides=(1,))
