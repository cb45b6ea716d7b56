"""Tokenize texts into sets of words or word shingles, represented as 64-bit hashes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.kernels.arrays import (
    Lists,
    to_byte_lists,
    mix64,
    run_bounds,
    expand_counts,
    to_binary,
)

_GOLDEN_RATIO = 0x9E3779B97F4A7C15


def word_hashes(texts: pa.Array, ignore_case: bool) -> Lists:
    """Split each text on ASCII whitespace and return the hashes of its words, in order."""
    # Pad each text with spaces so that every word starts and ends at a whitespace transition.
    space = pa.scalar(" ", texts.type)
    separator = pa.scalar("", texts.type)
    data = to_byte_lists(
        pc.binary_join_element_wise(
            space, pc.utf8_lower(texts) if ignore_case else texts, space, separator
        )
    )
    is_space = (data.values == 0x20) | ((data.values >= 0x09) & (data.values <= 0x0D))
    starts, ends = (
        (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).reshape(-1, 2).T.copy()
    )
    return Lists(
        _hash_words(data.values, starts, ends - starts),
        np.diff(np.searchsorted(starts, data.bounds())),
    )


def shingle_sets(texts: pa.Array, width: int, ignore_case: bool) -> Lists:
    """Return each text's distinct `width`-word shingles. A shorter text yields one shingle of all its words, if any."""
    words = word_hashes(texts, ignore_case)
    pad_offsets = (width - 1) * np.arange(len(texts))
    padded = np.zeros(len(words.values) + (width - 1) * len(texts), np.uint64)
    padded[np.arange(len(words.values)) + np.repeat(pad_offsets, words.sizes)] = (
        words.values
    )
    window_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for shift in range(width):
        window_hashes *= _GOLDEN_RATIO
        window_hashes += padded[shift : shift + len(window_hashes)]
    counts = np.maximum(words.sizes - width + 1, np.minimum(words.sizes, 1))
    text_idx, offset = expand_counts(counts)
    return distinct(
        Lists(
            window_hashes[(words.bounds()[:-1] + pad_offsets)[text_idx] + offset],
            counts,
        )
    )


def distinct(lists: Lists, order: np.ndarray | None = None) -> Lists:
    """Deduplicate each list and sort it by value or by `order`, a 64-bit sort key derived from the value."""
    list_idx = lists.owners()
    index_bits = len(lists.sizes).bit_length()
    sort_key = (
        list_idx.astype(np.uint64) << (64 - index_bits)
        | (lists.values if order is None else order) >> index_bits
    )
    values = lists.values[np.argsort(sort_key)]
    unique_idx = run_bounds(values, list_idx)[:-1]
    return Lists(
        values[unique_idx],
        np.bincount(list_idx[unique_idx], minlength=len(lists.sizes)),
    )


def set_digests(sets: Lists) -> pa.Array:
    """Return a 16-byte digest of each set. All sets must be non-empty."""
    sums = [
        np.add.reduceat(values, sets.bounds()[:-1])
        for values in (mix64(sets.values), mix64(~sets.values))
    ]
    return to_binary(np.column_stack(sums), np.arange(len(sets.sizes) + 1))


def _hash_words(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each word by summing the hashes of its 8-byte chunks, each mixed with the number of bytes remaining."""
    uint64_view = np.ndarray(
        len(data), "<u8", np.concatenate((data, np.zeros(8, np.uint8))), strides=(1,)
    )

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        remaining = remaining.view(np.uint64)
        return mix64(
            (uint64_view[positions] << 64 - 8 * np.minimum(remaining, 8))
            + remaining * _GOLDEN_RATIO
        )

    hashes = hash_chunks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    word_idx, chunk_idx = expand_counts((lengths[long_words] - 1) >> 3)
    word_idx = long_words[word_idx]
    byte_offset = 8 * (chunk_idx + 1)
    np.add.at(
        hashes,
        word_idx,
        hash_chunks(starts[word_idx] + byte_offset, lengths[word_idx] - byte_offset),
    )
    return hashes
