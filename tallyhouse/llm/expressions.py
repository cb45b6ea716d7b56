"""Text and array column expressions shared by several operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    coalesce,
    element_at,
    flatten,
    greatest,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    sha2,
    shiftrightunsigned,
    size,
    substring,
    transform,
    unhex,
    xxhash64,
)

from tallyhouse.functions.binding import let
from tallyhouse.llm.frames import column

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_TOTALS_PER_BLOCK = 256


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with replacement characters."""
    return make_valid_utf8(
        coalesce(column(text) if isinstance(text, str) else text, lit(""))
    )


def words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    return size(words(text)).cast("bigint")


def digest(text: Column) -> Column:
    """Return the first 16 bytes of the text's SHA-256 hash, for use as a compact shuffle key."""
    return unhex(substring(sha2(text, 256), 1, 32))


def hash_uniform(*keys: Column) -> Column:
    """Hash the keys to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(2**53)


def running_totals(numbers: Column) -> Column:
    """Return the prefix sums of an array, starting with zero.

    Each append copies the array, so long arrays are summed in blocks to keep the copies small.
    """
    zero = lit(0).cast("bigint")

    def scan(values: Column, initial: Column) -> Column:
        return aggregate(
            values,
            array(initial),
            lambda acc, x: array_append(acc, element_at(acc, -1) + x),
        )

    def split_into_blocks(values: Column) -> Column:
        starts = sequence(
            lit(1), greatest(size(values), lit(1)), lit(_TOTALS_PER_BLOCK)
        )
        return transform(
            starts, lambda start: F.slice(values, start, _TOTALS_PER_BLOCK)
        )

    def scan_blocks(blocks: Column, offsets: Column) -> Column:
        return flatten(
            transform(
                blocks,
                lambda block, i: F.slice(scan(block, offsets[i]), 2, size(block)),
            )
        )

    def compute_prefix_sums(blocks: Column) -> Column:
        block_sums = transform(
            blocks, lambda block: aggregate(block, zero, lambda acc, x: acc + x)
        )
        return let(
            scan(block_sums, zero),
            lambda offsets: array_prepend(scan_blocks(blocks, offsets), zero),
        )

    return let(let(numbers, split_into_blocks), compute_prefix_sums)
