"""NumPy utilities for variable-length lists (ragged arrays)."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Keep text slices small enough for their working arrays to fit in the CPU cache.
SLICE_BYTES = 2**18
_ROW_BYTES = 256


class Lists(NamedTuple):
    """A ragged array, stored as flat `values` and the `sizes` of the individual lists."""

    values: np.ndarray
    sizes: np.ndarray

    @staticmethod
    def from_arrow(lists: pa.Array) -> "Lists":
        return Lists(lists.flatten().to_numpy(), pc.list_value_length(lists).to_numpy())

    def to_arrow(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.bounds().astype(np.int32), self.values)

    def bounds(self) -> np.ndarray:
        """Return the start offset of each list, followed by the end offset of the last."""
        return np.concatenate(([0], np.cumsum(self.sizes)))

    def owners(self) -> np.ndarray:
        """Return the index of the parent list for each value."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit integers."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return every pair (i, n) with 0 <= n < `counts[i]`, as two arrays."""
    parent_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        parent_idx,
        np.arange(len(parent_idx)) - (np.cumsum(counts) - counts)[parent_idx],
    )


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the end offset of the last."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = False
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total weight, excluding the last element, is below `limit`."""
    bounds = run_bounds((np.cumsum(weights) - weights) // limit)
    return (slice(start, stop) for start, stop in pairwise(bounds.tolist()))


def slice_by_text_bytes(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of about `SLICE_BYTES` of text each, without splitting any text."""
    return slice_by_weight(pc.binary_length(texts).to_numpy() + _ROW_BYTES, SLICE_BYTES)


def rebatch_by_text_bytes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about `SLICE_BYTES` in its `text` column."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in slice_by_text_bytes(batch["text"])
    )


def to_byte_lists(strings: pa.Array) -> Lists:
    """Convert a string or binary array to lists of bytes. The array must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return Lists(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], np.diff(bounds)
    )


def to_binary(records: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Serialize each range of `records` delimited by `bounds` into one binary value."""
    offsets = (bounds * (records.nbytes // max(len(records), 1))).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(records.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run vectorized union-find. On input and output, `roots` maps each index to the minimum of its set."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots
