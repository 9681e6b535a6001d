"""NumPy and Arrow utilities for ragged arrays, shared by the executor-side code of several operators."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa

_HASH_BASE = 0x9E3779B97F4A7C15


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]
    )


def slice_by_weight(weights: np.ndarray, target: int) -> Iterator[slice]:
    """Yield consecutive slices whose total weight, excluding the last element, is less than ``target``."""
    starts = find_run_starts(lengths_to_offsets(weights)[:-1] // target).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(weights)]))


def to_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. The array must not contain nulls."""
    _, offset_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int32, len(strings) + 1, 4 * strings.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``to_bytes_and_offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = values.astype(np.uint64)
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


class SubstringHasher:
    """Compute the 64-bit polynomial hash of any substring of a byte or 64-bit symbol array in constant time."""

    def __init__(self, data: np.ndarray):
        powers, self._inverse_powers = _compute_hash_powers(len(data).bit_length())
        self._sums = np.zeros(len(data) + 1, np.uint64)
        terms = (
            mix64(np.arange(1, 257)).take(data) if data.itemsize == 1 else mix64(data)
        )
        terms *= powers[: len(data)]
        np.cumsum(terms, out=self._sums[1:])

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]


@lru_cache(maxsize=2)
def _compute_hash_powers(bits: int) -> tuple[np.ndarray, ...]:
    return tuple(
        np.cumprod(np.full(1 << bits, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    )
