"""Bloom filter prefiltering, to reduce the shuffle when few rows can match the other side of a join.

The build side's keys are hashed into a split-block Bloom filter (Putze, Sanders and Singler, 2007),
stored as a DataFrame with one row per block. Its size depends only on the number of blocks, so it can
be broadcast even when the keys are too large. False positives must be resolved by the subsequent join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    getbit,
    least,
    lit,
    shiftright,
    xxhash64,
)

from tallyhouse.session import BROADCAST_BYTES, get_setting

MIGHT_MATCH_COL = "possible"

# Each key sets one bit in each 64-bit word of its block. At this load, the false positive rate is about 0.1%.
_WORD_COLUMNS = [f"_word{i}" for i in range(8)]
_KEYS_PER_BLOCK = 32
_BLOCK_BYTES = 8 * len(_WORD_COLUMNS)


def flag_bloom_matches(probe_df: DataFrame, build_df: DataFrame, key: str) -> DataFrame:
    """Add `MIGHT_MATCH_COL`, which is true for every row whose `key` is in `build_df` and for a few false positives.

    The key must have the same type on both sides. The filter is capped at the session's broadcast size
    limit, so the false positive rate rises once there is more than one key per two bytes of that limit.
    """
    required_blocks = 2 ** (build_df.count() // _KEYS_PER_BLOCK).bit_length()
    max_blocks = (
        2
        ** (
            get_setting(probe_df.sparkSession, BROADCAST_BYTES) // (2 * _BLOCK_BYTES)
        ).bit_length()
    )
    key_hash = xxhash64(key)
    hash_columns = {
        "_block": key_hash.bitwiseAND(min(required_blocks, max_blocks) - 1),
        "_bits": xxhash64(key_hash),
    }
    one = lit(1).cast("bigint")
    word_aggs = (
        bit_or(call_function("shiftleft", one, _bit_position(i))).alias(word)
        for i, word in enumerate(_WORD_COLUMNS)
    )
    blocks = build_df.withColumns(hash_columns).groupBy("_block").agg(*word_aggs)
    all_bits_set = least(
        *(getbit(word, _bit_position(i)) for i, word in enumerate(_WORD_COLUMNS))
    ).eqNullSafe(1)
    probed = probe_df.withColumns(hash_columns).join(
        broadcast(blocks), "_block", "left"
    )
    return probed.select(*probe_df.columns, all_bits_set.alias(MIGHT_MATCH_COL))


def bloom_prefilter(probe_df: DataFrame, build_df: DataFrame, key: str) -> DataFrame:
    """Return the rows that `flag_bloom_matches` flags as possible matches."""
    return (
        flag_bloom_matches(probe_df, build_df, key)
        .filter(MIGHT_MATCH_COL)
        .drop(MIGHT_MATCH_COL)
    )


def _bit_position(word_index: int) -> Column:
    return shiftright("_bits", 6 * word_index).bitwiseAND(63).cast("int")
