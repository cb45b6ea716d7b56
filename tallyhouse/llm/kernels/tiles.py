"""Exact pairwise Jaccard similarity between the two blocks of a tile."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from tallyhouse.llm.kernels.arrays import (
    Lists,
    mix64,
    slice_by_weight,
    run_bounds,
    expand_counts,
    rebatch_by_text_bytes,
)

TILE_KEYS = ("host", "low", "high")

_COLUMNS_PER_BATCH = 1024
# Most tiles contain only two or three texts, so small tiles are batched into one matrix product.
_ROWS_PER_PRODUCT = 48


def rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by `TILE_KEYS` into small batches, without splitting any tile."""
    pending = []
    for batch in rebatch_by_text_bytes(batches):
        last_tile_start = int(_tile_bounds(batch)[-2])
        if last_tile_start or (
            pending and any(pending[-1][key][-1] != batch[key][0] for key in TILE_KEYS)
        ):
            yield pa.concat_batches([*pending, batch[:last_tile_start]])
            pending = []
        pending.append(batch[last_tile_start:])
    if pending:
        yield pa.concat_batches(pending)


def find_similar_pairs(
    tiles: pa.RecordBatch, sets: Lists, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (earlier, later) row indices of the pairs in each tile whose `sets` meet the threshold.

    Pairs that also share an earlier `host` are skipped here, since they are compared there.
    """
    earlier_hosts = Lists.from_arrow(tiles["earlier_hosts"])
    set_bounds = sets.bounds()
    host_bounds = earlier_hosts.bounds()
    in_low, in_high = (
        tiles["block"].to_numpy() == tiles[side].to_numpy() for side in ("low", "high")
    )
    bounds = _tile_bounds(tiles)
    tile_idx, _ = expand_counts(np.diff(bounds))
    pairs = []
    for chunk in slice_by_weight(np.diff(bounds), _ROWS_PER_PRODUCT):
        start = bounds[chunk.start]
        stop = bounds[chunk.stop]
        low = np.flatnonzero(in_low[start:stop])
        high = np.flatnonzero(in_high[start:stop])
        sizes = sets.sizes[start:stop]
        overlap = intersection_sizes(
            Lists(sets.values[set_bounds[start] : set_bounds[stop]], sizes), low, high
        )
        is_similar = (
            overlap * threshold.denominator
            >= (sizes[low, None] + sizes[high] - overlap) * threshold.numerator
        )
        hosts = earlier_hosts.values[host_bounds[start] : host_bounds[stop]]
        if len(hosts) > 1:
            is_similar &= (
                intersection_sizes(
                    Lists(hosts, earlier_hosts.sizes[start:stop]), low, high
                )
                == 0
            )
        left, right = np.nonzero(is_similar)
        pairs.append((start + low[left], start + high[right]))
    left, right = map(np.concatenate, zip(*pairs, strict=True))
    is_valid = (tile_idx[left] == tile_idx[right]) & ((left < right) | ~in_high[left])
    return np.minimum(left, right)[is_valid], np.maximum(left, right)[is_valid]


def intersection_sizes(
    sets: Lists, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute the intersection size of each set in `rows` with each other set in `columns` by matrix product.

    Elements that occur in exactly the same sets are merged into one weighted column, so a shared passage
    costs no more than a single word. Elements that occur in only one set are ignored.
    """
    order = np.argsort(sets.values)
    set_idx = sets.owners()[order]
    bounds = run_bounds(sets.values[order])
    starts = bounds[:-1]
    counts = bounds[1:] - bounds[:-1]
    membership_hashes = np.add.reduceat(
        mix64(np.arange(1, len(sets.sizes) + 1))[set_idx], starts
    )
    _, unique_idx, weights = np.unique(
        membership_hashes[counts > 1], return_index=True, return_counts=True
    )
    starts = starts[counts > 1][unique_idx]
    counts = counts[counts > 1][unique_idx]
    overlap = np.zeros((len(rows), len(columns)))
    for chunk_start in range(0, len(unique_idx), _COLUMNS_PER_BATCH):
        chunk = slice(chunk_start, chunk_start + _COLUMNS_PER_BATCH)
        element, offset = expand_counts(counts[chunk])
        incidence = np.zeros((len(sets.sizes), len(counts[chunk])))
        incidence[set_idx[starts[chunk][element] + offset], element] = 1
        overlap += (incidence[rows] * weights[chunk]) @ incidence[columns].T
    return overlap


def _tile_bounds(tiles: pa.RecordBatch) -> np.ndarray:
    return run_bounds(*(tiles[key].to_numpy() for key in TILE_KEYS))
