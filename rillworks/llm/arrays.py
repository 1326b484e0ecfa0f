"""Small NumPy and Arrow idioms for ragged data, used inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The shifts and multipliers of the SplitMix64 finaliser.
_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))
_FINAL_SHIFT = 31

# The numbers from which a varint needs one more byte.
_VARINT_THRESHOLDS = 1 << 7 * np.arange(1, 9, dtype=np.int64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that every bit depends on all of the input."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in _MIX_STEPS:
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(_FINAL_SHIFT)
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs of these ``sizes`` starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_run_ids(sizes: np.ndarray) -> np.ndarray:
    """The number of its run for every element of consecutive runs of these ``sizes``."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indexes of all ranges ``[start, start + size)``, one range after the other."""
    indexes = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
    indexes += np.arange(len(indexes))
    return indexes


def flag_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Flag the rows that differ from the row before them in any column."""
    flags = np.ones(len(columns[0]), bool)
    flags[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return flags


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[bytes, np.ndarray]:
    """Non-null strings or blobs as one run of bytes, with the offsets that divide it."""
    array = values.cast(pa.large_binary())
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    if not len(array):
        return b"", np.zeros(1, np.int64)
    _, offsets, data = array.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
    return data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0]


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The pieces of ``data`` between consecutive byte ``offsets``, without copying them."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whole numbers from 0 up at seven bits a byte, with the offsets that divide those bytes."""
    values = values.astype(np.int64)
    sizes = 1 + np.searchsorted(_VARINT_THRESHOLDS, values, "right")
    shifts = 7 * concat_ranges(np.zeros_like(sizes), sizes)
    offsets = sizes_to_offsets(sizes)
    data = (np.repeat(values, sizes) >> shifts).astype(np.uint8) | 0x80
    data[offsets[1:] - 1] &= 0x7F
    return data, offsets


def decode_varints(data: bytes | np.ndarray) -> np.ndarray:
    digits = np.frombuffer(data, np.uint8)
    sizes = np.diff(np.flatnonzero(digits < 0x80), prepend=-1)
    shifts = 7 * concat_ranges(np.zeros_like(sizes), sizes)
    return np.add.reduceat(
        (digits & 0x7F).astype(np.int64) << shifts, sizes_to_offsets(sizes)[:-1]
    )


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Consecutive runs of ``values`` as an Arrow list column."""
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)
