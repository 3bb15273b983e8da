"""NumPy helpers for processing data within a single task.

Ragged arrays are stored as flat values plus `offsets`: row i is `values[offsets[i]:offsets[i + 1]]`.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
HASH_SEED = 42
PAIR_BATCH_SIZE = 1 << 19


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` across all rows."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in every column."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def batches(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive rows whose total size, excluding the slice's last row, is below `limit`."""
    for start, end in pairwise(
        find_run_offsets(lengths_to_offsets(sizes)[:-1] // limit).tolist()
    ):
        yield slice(start, end)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]


def count_set_bits(
    byte_values: np.ndarray, row_indices: np.ndarray, n_rows: int
) -> np.ndarray:
    """Count how many bytes in each row have each of the eight bits set, least significant bit first."""
    bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    )
    return np.bincount(row_indices * 256 + byte_values, minlength=n_rows * 256).reshape(
        n_rows, 256
    ) @ bits.astype(float)


def to_byte_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as a flat byte buffer and its offsets. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and its offsets. Inverse of `to_byte_buffer`."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def pack_byte_windows(data: np.ndarray, width: int = 8) -> np.ndarray:
    """Pack each sliding window of `width` bytes (at most 8) into an order-preserving integer, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    ngrams = np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)
    ngrams >>= np.uint64(64 - 8 * width)
    return ngrams


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function in which every output bit depends on every input bit."""
    for _ in range(2):
        values = (values ^ (values >> np.uint64(32))) * GOLDEN_RATIO_64
    return values ^ (values >> np.uint64(32))


def xxh64(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each `data[start:end]` with XXH64, using the same seed as Spark's `xxhash64`."""
    buffer = data.tobytes()
    digest = xxhash.xxh64_intdigest
    slices = zip(starts.tolist(), ends.tolist())
    return np.array(
        [digest(buffer[start:end], HASH_SEED) for start, end in slices], np.uint64
    )


class KeyIndex:
    """Index of non-unique integer keys, optimized for lookups that mostly miss."""

    _SLOTS = 1 << 20

    def __init__(self, keys: np.ndarray):
        self._rows = np.argsort(keys)
        self._keys = keys[self._rows]
        self._used = np.zeros(self._SLOTS, bool)
        self._used[self._slot(keys)] = True

    def matches(
        self, query_keys: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all (position in `query_keys`, indexed row) pairs with equal keys, in bounded batches."""
        candidates = np.flatnonzero(self._used[self._slot(query_keys)])
        starts = np.searchsorted(self._keys, query_keys[candidates])
        counts = np.searchsorted(self._keys, query_keys[candidates], "right") - starts
        for batch in batches(counts, PAIR_BATCH_SIZE):
            yield np.repeat(candidates[batch], counts[batch]), self._rows[
                concat_ranges(starts[batch], counts[batch])
            ]

    def contains(self, query_keys: np.ndarray) -> np.ndarray:
        found = self._used[self._slot(query_keys)]
        candidate_keys = query_keys[found]
        found[found] = (
            self._keys.take(np.searchsorted(self._keys, candidate_keys), mode="clip")
            == candidate_keys
        )
        return found

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys & (self._SLOTS - 1)).astype(np.intp)
