"""Candidate filters for an exact set-similarity join. None of them produces false negatives.

The prefix, length and positional filters come from PPJoin (Xiao et al., 2008). Pairs that pass are also
checked with a parity bitmap filter (Sandes, Teodoro and Melo, 2020): the Hamming distance of two bitmaps is
at most the size of their sets' symmetric difference. Larger sets need wider bitmaps, so sizes are grouped into bands.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyhouse.llm.kernels.arrays import (
    Lists,
    to_byte_lists,
    mix64,
    slice_by_weight,
    run_bounds,
    expand_counts,
    to_binary,
    union_pairs,
)

# Bitmaps in band b consist of 2 ** b 64-bit words.
_NUM_BANDS = 6
_PAIRS_PER_BATCH = 2**17
_POSTINGS_PER_BATCH = 2**18


class PrefixFilter(NamedTuple):
    threshold: Fraction

    def summarize(self, sets: Lists) -> tuple[Lists, Lists]:
        """Return each set's prefix, in which any match must overlap, and bitmap. Sets must be sorted rarest first."""
        min_overlap = -(
            -sets.sizes * self.threshold.numerator // self.threshold.denominator
        )
        prefix_lengths = sets.sizes - min_overlap + 1
        set_idx, positions = expand_counts(prefix_lengths)
        prefixes = Lists(
            sets.values[sets.bounds()[set_idx] + positions].astype(np.int32),
            prefix_lengths,
        )
        num_words = 1 << self._band(self._largest_partner(sets.sizes, 0))
        bitmaps = Lists(np.zeros(num_words.sum(), np.int64), num_words)
        bits = (sets.values >> 32).view(np.int64) & np.repeat(
            64 * num_words - 1, sets.sizes
        )
        np.bitwise_xor.at(
            bitmaps.values,
            np.repeat(bitmaps.bounds()[:-1], sets.sizes) + (bits >> 6),
            1 << (bits & 63),
        )
        return prefixes, bitmaps

    def postings(
        self, summaries: pa.RecordBatch, block_counts: np.ndarray, num_buckets: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield a posting for each prefix token in `summaries`, packed by hash bucket (`parcel`) and `band`.

        `block_counts` gives, by token hash, the number of blocks its posting list is split into. Each pair of
        blocks forms its own list, which spreads a very common token over many buckets to mitigate skew.
        """
        prefixes = Lists.from_arrow(summaries["prefix"])
        bitmaps = Lists.from_arrow(summaries["bitmap"])
        items = summaries["item"].to_numpy()
        sizes = summaries["size"].to_numpy()
        set_idx, positions = expand_counts(prefixes.sizes)
        num_blocks = block_counts[prefixes.values & (len(block_counts) - 1)].astype(
            np.int64
        )
        min_band = self._band(sizes)[set_idx]
        max_band = np.maximum(
            min_band, self._band(self._largest_partner(sizes[set_idx], positions))
        )
        for band in range(max_band.max(initial=-1) + 1):
            folded = _fold_bitmaps(bitmaps, 2**band)
            band_entries = np.flatnonzero((min_band <= band) & (band <= max_band))
            for chunk in slice_by_weight(num_blocks[band_entries], _POSTINGS_PER_BATCH):
                chunk_idx, other_block = expand_counts(num_blocks[band_entries[chunk]])
                entry = band_entries[chunk][chunk_idx]
                block = (mix64(items[set_idx[entry]]) >> 1).view(np.int64) % num_blocks[
                    entry
                ]
                tile_hash = mix64(
                    np.minimum(block, other_block) * num_blocks[entry]
                    + np.maximum(block, other_block)
                )
                list_ids = prefixes.values[entry].view(np.uint32) ^ tile_hash.astype(
                    np.uint32
                )
                order = np.argsort(list_ids % num_buckets)
                entry, list_ids, row_idx = (
                    entry[order],
                    list_ids[order],
                    set_idx[entry[order]],
                )
                fields = [
                    list_ids,
                    sizes[row_idx],
                    positions[entry],
                    items[row_idx],
                    folded[row_idx],
                ]
                bounds = run_bounds(list_ids % num_buckets)
                yield pa.record_batch(
                    {
                        "parcel": (list_ids[bounds[:-1]] % num_buckets).astype(
                            np.int64
                        ),
                        "band": np.full(len(bounds) - 1, band),
                        "postings": to_binary(
                            np.rec.fromarrays(fields, _posting_dtype(band)), bounds
                        ),
                    }
                )

    def candidates(self, bucket: pa.Table) -> pa.Table:
        """Return (`first`, `item`) edges for the candidate components within each posting list of a bucket and band."""
        postings = to_byte_lists(bucket["postings"].combine_chunks()).values.view(
            _posting_dtype(bucket["band"][0].as_py())
        )
        keys = postings["list"].astype(np.uint64) << 32 | postings["size"]
        order = np.argsort(keys)
        keys = keys[order]
        items = postings["item"][order]
        bitmaps = postings["bitmap"][order]
        sizes = postings["size"][order].astype(np.int64)
        max_sizes = self._largest_partner(sizes, postings["position"][order])
        # Lists are sorted by size, so the length and positional filters admit a contiguous range of following postings.
        ends = np.searchsorted(
            keys,
            keys >> 32 << 32 | max_sizes.clip(0, 2**32 - 1).view(np.uint64),
            "right",
        )
        max_diff_ratio = (1 - self.threshold) / (1 + self.threshold)

        def union_candidates(
            roots: np.ndarray, left: np.ndarray, right: np.ndarray
        ) -> np.ndarray:
            needs_check = (sizes[left] <= max_sizes[right]) & (
                roots[left] != roots[right]
            )
            left = left[needs_check]
            right = right[needs_check]
            hamming = np.bitwise_count(bitmaps[left] ^ bitmaps[right]).sum(
                axis=1, dtype=np.int64
            )
            is_candidate = (
                hamming * max_diff_ratio.denominator
                <= (sizes[left] + sizes[right]) * max_diff_ratio.numerator
            )
            return union_pairs(roots, left[is_candidate], right[is_candidate])

        # Check adjacent postings first. Near-duplicates merge into one connected run, whose other pairs can be skipped.
        indices = np.arange(len(keys))
        with_next = np.flatnonzero(ends > indices + 1)
        roots = union_candidates(indices.copy(), with_next, with_next + 1)
        runs = run_bounds(roots)
        starts = np.maximum(np.repeat(runs[1:], np.diff(runs)), indices + 2)
        pair_counts = np.maximum(ends - starts, 0)
        for chunk in slice_by_weight(pair_counts, _PAIRS_PER_BATCH):
            left, offset = expand_counts(pair_counts[chunk])
            left += chunk.start
            roots = union_candidates(roots, left, starts[left] + offset)
        min_items = items.copy()
        np.minimum.at(min_items, roots, items)
        return pa.table({"first": min_items[roots], "item": items}).filter(
            min_items[roots] < items
        )

    def _largest_partner(
        self, sizes: np.ndarray, position: np.ndarray | int
    ) -> np.ndarray:
        """Return the maximum size of a match if the first shared token is at `position`; 0 gives the length filter."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (sizes - position) * (numerator + denominator) // numerator - sizes

    def _band(self, sizes: np.ndarray) -> np.ndarray:
        """Return the narrowest band where unrelated sets exceed the allowed distance by four standard deviations."""
        bits = 64 * 2 ** np.arange(_NUM_BANDS - 1)
        max_distance = 2 * sizes * float((1 - self.threshold) / (1 + self.threshold))
        return np.searchsorted(bits / 2 - 2 * np.sqrt(bits), max_distance)


def _posting_dtype(band: int) -> np.dtype:
    return np.dtype(
        [
            ("list", "<u4"),
            ("size", "<u4"),
            ("position", "<u4"),
            ("item", "<i8"),
            ("bitmap", "<u8", (2**band,)),
        ]
    )


def _fold_bitmaps(bitmaps: Lists, num_words: int) -> np.ndarray:
    """XOR-fold bitmaps of at least `num_words` words, as if they had been built at exactly that width."""
    bitmap_idx, word_idx = expand_counts(bitmaps.sizes)
    folded = np.zeros(len(bitmaps.sizes) * num_words, np.int64)
    np.bitwise_xor.at(
        folded, bitmap_idx * num_words + word_idx % num_words, bitmaps.values
    )
    return folded.view(np.uint64).reshape(-1, num_words)
