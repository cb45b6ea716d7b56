"""Approximate passage search by counting q-grams in diagonal bands (Rasmussen, Stoye and Myers, 2006).

If a passage of m characters occurs with at most k edits, at least m + 1 - q(k + 1) of its q-grams remain
intact, on at most k + 1 adjacent diagonals. Bands overlap by half, so one of them always covers all those
diagonals, and bands with fewer hits can be pruned without false negatives.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.kernels.arrays import (
    Lists,
    mix64,
    slice_by_weight,
    run_bounds,
    expand_counts,
)

_HITS_PER_BATCH = 2**18
_PASSAGES_PER_BATCH = 2**13
_HASH_FACTOR = 0x9E3779B1
_SPACE = ord(" ")
# Half-open code point ranges of scripts written without spaces between words.
_UNSPACED_SCRIPT_RANGES = (
    (0x0E00, 0x10A0),  # Thai, Lao, Tibetan, Myanmar
    (0x1780, 0x1800),  # Khmer
    (0x2E80, 0xA4D0),  # Han, kana, Yi
    (0xF900, 0xFB00),  # Han compatibility forms
    (0xFF66, 0xFFA0),  # half-width kana
    (0x20000, 0x40000),  # Han extensions
)


class MatchConfig(NamedTuple):
    """Matching settings. A passage is any sliding window of `passage` characters in a benchmark item.

    A passage matches with up to `error_rate` edits per character. A shorter item is a single passage, and
    an item under `shortest` characters must match exactly, on word boundaries. `q` affects only speed.
    """

    passage: int = 80
    error_rate: float = 0.1
    shortest: int = 24
    q: int = 8

    def budget(self, lengths: np.ndarray | int) -> np.ndarray | int:
        rate = Fraction(self.error_rate).limit_denominator(10_000)
        return lengths * rate.numerator // rate.denominator

    def intact(self, lengths: np.ndarray) -> np.ndarray:
        """Return the minimum number of intact q-grams in a match, by the q-gram lemma."""
        return lengths + 1 - self.q * (self.budget(lengths) + 1)


class NormalizedTexts(NamedTuple):
    """Lowercased and trimmed texts, with each run of non-alphanumeric characters collapsed to one space."""

    texts: Lists
    # Original offsets, within the concatenated input, of each character and of the start of each text.
    origins: np.ndarray
    text_origins: np.ndarray


def normalize_texts(texts: pa.Array) -> NormalizedTexts:
    lowered = pc.utf8_lower(texts).to_pylist()
    codes = np.frombuffer(" ".join([*lowered, ""]).encode("utf-32-le"), np.uint32)
    alphabet = np.arange(codes.max(initial=0) + 1, dtype=np.uint32)
    codes = np.where(np.char.isalnum(alphabet.view("U1")), alphabet, _SPACE).take(codes)
    keep_mask = codes != _SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    starts = np.cumsum([0, *(len(text) + 1 for text in lowered)])
    origins = np.flatnonzero(keep_mask)
    ends = np.searchsorted(origins, starts)
    origins = np.delete(origins, np.unique(ends[ends > 0]) - 1)
    return NormalizedTexts(
        Lists(codes[origins], np.diff(np.searchsorted(origins, starts))),
        origins,
        starts[:-1],
    )


class WholeItemIndex:
    """Exact-match hash index of the items under `shortest` characters, grouped by length."""

    def __init__(self, items: Lists, shortest: int):
        self.by_length = {}
        for length in np.unique(
            items.sizes[(0 < items.sizes) & (items.sizes < shortest)]
        ).tolist():
            item = np.flatnonzero(items.sizes == length)
            codes = items.values[items.bounds()[item, None] + np.arange(length)]
            hashes = reduce(_extend_hashes, codes.T, np.uint64(0))
            order = np.argsort(hashes)
            self.by_length[length] = hashes[order], item[order], codes[order]

    def search(self, texts: Lists) -> Iterator[np.ndarray]:
        """Yield rows of (text, item, start, end, 0) for exact matches that start and end on word boundaries."""
        if not self.by_length:
            return
        bounds = texts.bounds()
        is_boundary = _word_boundaries(texts)
        starts = np.flatnonzero(is_boundary[:-1] & (texts.values != _SPACE))
        text = np.searchsorted(bounds, starts, "right") - 1
        remaining = bounds[text + 1] - starts
        hashes = np.uint64(0)
        for length in range(1, max(self.by_length) + 1):
            hashes = _extend_hashes(
                hashes, texts.values.take(starts + length - 1, mode="clip")
            )
            if length not in self.by_length:
                continue
            item_hashes, items, codes = self.by_length[length]
            candidates = np.flatnonzero(
                (length <= remaining) & is_boundary.take(starts + length, mode="clip")
            )
            first = np.searchsorted(item_hashes, hashes[candidates])
            counts = np.searchsorted(item_hashes, hashes[candidates], "right") - first
            for chunk in slice_by_weight(counts, _HITS_PER_BATCH):
                hit, offset = expand_counts(counts[chunk])
                word = candidates[chunk][hit]
                entry = first[chunk][hit] + offset
                start = starts[word]
                is_match = (
                    texts.values[start[:, None] + np.arange(length)] == codes[entry]
                ).all(axis=1)
                yield np.column_stack(
                    (
                        text[word],
                        items[entry],
                        start,
                        start + length,
                        np.zeros_like(start),
                    )
                )[is_match]


class PassageIndex:
    """Inverted q-gram index over the passages of a set of benchmark items."""

    def __init__(self, texts: pa.Array, config: MatchConfig):
        items = normalize_texts(texts).texts
        self.short_items = WholeItemIndex(items, config.shortest)
        self.lengths = lengths = np.minimum(items.sizes, config.passage)
        is_indexed = items.sizes >= max(config.shortest, 1)
        # Cap q so that the lemma guarantees at least one intact q-gram for every passage.
        effective_q = (lengths // (config.budget(lengths) + 1))[is_indexed].min(
            initial=config.q
        )
        self.matching = config = config._replace(q=int(effective_q))
        self.codes = items.values
        self.item_at = items.owners().astype(np.int32)
        self.item_bounds = items.bounds()
        self.needed = config.intact(lengths)
        self.half_band = config.budget(config.passage) + 1
        item, offset = expand_counts(
            np.where(is_indexed, items.sizes - config.q + 1, 0)
        )
        positions = self.item_bounds[item] + offset
        self.bits = min(len(positions).bit_length() + 5, 24)
        slots = self._slots(self.codes)[positions]
        self.places = positions[np.argsort(slots)].astype(np.int32)
        self.bounds = np.concatenate(
            ([0], np.cumsum(np.bincount(slots, minlength=2**self.bits)))
        ).astype(np.int32)
        self.used = np.diff(self.bounds) > 0

    def search(self, texts: Lists) -> Iterator[np.ndarray]:
        """Yield rows of (text, item, start, end, edits) for matching passages, with offsets into `texts.values`."""
        yield from self.short_items.search(texts)
        slots = self._slots(texts.values)
        hit_positions = np.flatnonzero(self.used.take(slots))
        first = self.bounds[slots[hit_positions]]
        counts = self.bounds[slots[hit_positions] + 1] - first
        for chunk in slice_by_weight(counts, _HITS_PER_BATCH):
            # Overlap chunks by the maximum match length, so that all hits of a match fall within one chunk.
            chunk = slice(
                chunk.start, chunk.stop + self.matching.passage + self.half_band
            )
            hit, offset = expand_counts(counts[chunk])
            text_pos = hit_positions[chunk][hit]
            item_pos = self.places[first[chunk][hit] + offset]
            for passages in self._passages(*self._banded(texts, text_pos, item_pos)):
                if (is_candidate := self._screen(texts, *passages)).any():
                    yield self._verify(
                        texts, *(field[is_candidate] for field in passages)
                    )

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        """Hash the q-gram at each position. Collisions only add hits, so they cannot cause false negatives."""
        hashes = np.zeros(max(len(codes) - self.matching.q + 1, 0), np.uint32)
        for shift in range(self.matching.q):
            hashes += codes[shift : shift + len(hashes)]
            hashes *= _HASH_FACTOR
        return hashes >> (32 - self.bits)

    def _banded(
        self, texts: Lists, text_pos: np.ndarray, item_pos: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return sorted (text, band's first diagonal, item position) for hits in bands that meet their item's minimum."""
        strips = (text_pos - item_pos + len(self.codes)) // self.half_band
        width = strips.max() + 2
        keys = self.item_at[item_pos] * width + strips
        # Each hit belongs to two bands: the one starting at its strip (half-band) and the previous one.
        band_offset, hit = np.nonzero(
            np.isin(
                np.stack((keys, keys - 1)), _candidate_bands(keys, width, self.needed)
            )
        )
        text = np.searchsorted(texts.bounds(), text_pos[hit], "right") - 1
        diagonal = (strips[hit] - band_offset) * self.half_band - len(self.codes)
        order = np.lexsort((item_pos[hit], diagonal, text))
        return text[order], diagonal[order], item_pos[hit][order]

    def _passages(
        self, text: np.ndarray, diagonal: np.ndarray, item_pos: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of (text, passage start, first diagonal) for passages with enough hits in a band.

        Each hit generates the passages in which it is the first hit. These start after the previous hit,
        and have enough hits if they extend to the last required one.
        """
        item = self.item_at[item_pos]
        hit = np.arange(len(item_pos))
        bounds = run_bounds(text, diagonal, item)
        band, rank = expand_counts(np.diff(bounds))
        last_hit = hit + self.needed[item] - 1
        min_start = np.where(rank > 0, item_pos[hit - 1] + 1, self.item_bounds[item])
        min_start = np.maximum(
            min_start,
            item_pos.take(last_hit, mode="clip") + self.matching.q - self.lengths[item],
        )
        max_start = np.minimum(
            item_pos, self.item_bounds[item + 1] - self.lengths[item]
        )
        leading_hits = np.flatnonzero(
            (last_hit < bounds[band + 1]) & (min_start <= max_start)
        )
        counts = (max_start - min_start + 1)[leading_hits]
        for chunk in slice_by_weight(counts, _PASSAGES_PER_BATCH):
            chunk_idx, offset = expand_counts(counts[chunk])
            first_hit = leading_hits[chunk][chunk_idx]
            yield text[first_hit], min_start[first_hit] + offset, diagonal[first_hit]

    def _screen(
        self, texts: Lists, text: np.ndarray, passage: np.ndarray, diagonal: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the passages that also satisfy the lemma for half-length q-grams, as every match does.

        A single shared phrase can pass the full-length filter but not this one. Consecutive passages share the work.
        """
        half_q_config = self.matching._replace(q=(self.matching.q + 1) // 2)
        max_edits = self.half_band - 1
        item = self.item_at[passage]
        lengths = self.lengths[item]
        bounds = run_bounds(text, diagonal, item, passage - np.arange(len(passage)))
        run_starts, counts = bounds[:-1], np.diff(bounds)
        run, offset = expand_counts(counts + lengths[run_starts] - 1)
        item_pos = passage[run_starts][run] + offset
        text_pos = item_pos + diagonal[run_starts][run]
        item_codes = self.codes[item_pos]
        gram_matches = np.zeros(len(item_pos) - half_q_config.q + 1, bool)
        for shift in range(-max_edits, 2 * self.half_band + max_edits):
            char_matches = (
                texts.values.take(text_pos + shift, mode="clip") == item_codes
            )
            gram_matches |= np.logical_and.reduce(
                [
                    char_matches[i : i + len(gram_matches)]
                    for i in range(half_q_config.q)
                ]
            )
        prefix_sums = np.concatenate(([0], np.cumsum(gram_matches)))
        starts = np.flatnonzero(offset < counts[run])
        return prefix_sums[starts + lengths - half_q_config.q + 1] - prefix_sums[
            starts
        ] >= half_q_config.intact(lengths)

    def _verify(
        self, texts: Lists, text: np.ndarray, passage: np.ndarray, diagonal: np.ndarray
    ) -> np.ndarray:
        """Verify passages by banded edit distance, widening each band to allow edits outside its first and last hit.

        Each DP cell encodes edits * width plus the alignment's starting diagonal, so taking minima propagates the start.
        Each passage occupies one column, so that every step operates on long contiguous rows.
        """
        max_edits = self.half_band - 1
        width = 2 * self.half_band + 2 * max_edits
        item = self.item_at[passage]
        lengths = self.lengths[item]
        window_start = diagonal + passage - max_edits
        text_start = texts.bounds()[text]
        text_end = texts.bounds()[text + 1]
        positions = window_start + np.arange(lengths.max() + width)[:, None]
        windows = np.where(
            (text_start <= positions) & (positions < text_end),
            texts.values.take(positions, mode="clip"),
            0,
        )
        budgets = self.matching.budget(lengths)
        final_cells = np.full((width, len(text)), self.half_band * width, np.int32)
        active = np.arange(len(text))
        cells = np.tile(np.arange(width, dtype=np.int32)[:, None], len(text))
        for row in range(lengths.max()):
            mismatches = windows[row : row + width] != self.codes.take(
                passage[active] + row, mode="clip"
            )
            deletion_costs = cells[1:] + width
            cells += mismatches * np.int32(width)
            np.minimum(cells[:-1], deletion_costs, out=cells[:-1])
            # Power-of-two steps cover every run of insertions that the edit budget allows.
            for step in (2**bit for bit in range(max_edits.bit_length())):
                np.minimum(cells[step:], cells[:-step] + step * width, out=cells[step:])
            is_finished = lengths[active] == row + 1
            final_cells[:, active[is_finished]] = cells[:, is_finished]
            # Edit counts never decrease, so prune bands that are over budget once there are enough to justify a copy.
            is_viable = (lengths[active] > row + 1) & (
                cells.min(axis=0) // width <= budgets[active]
            )
            if not is_viable.any():
                break
            if 2 * is_viable.sum() < len(active):
                active = active[is_viable]
                cells = cells.compress(is_viable, 1)
                windows = windows.compress(is_viable, 1)
        edits, start_offset = np.divmod(final_cells.min(axis=0), width)
        start = np.maximum(window_start + start_offset, text_start)
        end = np.minimum(window_start + lengths + final_cells.argmin(axis=0), text_end)
        return np.column_stack((text, item, start, end, edits))[edits <= budgets]


def _extend_hashes(hashes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Update each string hash with one more character."""
    return mix64(hashes + codes)


def _word_boundaries(texts: Lists) -> np.ndarray:
    """Return a mask of word boundaries, with one entry before each character and one after the last."""
    is_break = (texts.values == _SPACE) | (
        np.searchsorted(np.ravel(_UNSPACED_SCRIPT_RANGES), texts.values, "right") % 2
        == 1
    )
    is_boundary = np.append(is_break, True) | np.append(True, is_break)
    is_boundary[texts.bounds()] = True
    return is_boundary


def _candidate_bands(keys: np.ndarray, width: int, min_hits: np.ndarray) -> np.ndarray:
    """Return the keys (item * width + strip) of strips that, together with the next, reach their item's `min_hits`."""
    strips, counts = np.unique(keys, return_counts=True)
    counts[:-1] += np.where(np.diff(strips) == 1, counts[1:], 0)
    return strips[counts >= min_hits[strips // width]]
