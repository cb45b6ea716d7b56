"""Detect benchmark contamination with fuzzy matching that tolerates edits and changes in case or punctuation.

The benchmark is indexed in size-bounded blocks, and each block's index is shipped to the tasks that
scan the corpus, so documents are never shuffled.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    floor,
    length,
    monotonically_increasing_id,
    size,
    sort_array,
)

from tallyhouse.llm.expressions import sanitize_text
from tallyhouse.llm.frames import ROW_COL, column, pack_columns, unpack_columns
from tallyhouse.llm.kernels.arrays import run_bounds, slice_by_text_bytes
from tallyhouse.llm.kernels.qgrams import MatchConfig, PassageIndex, normalize_texts
from tallyhouse.operators.ordered import earlier, running_sum
from tallyhouse.sources.scratch import materialize


class LeakSearchConfig(NamedTuple):
    """Match criteria and column names. The corpus is scanned once per `block_chars` characters of benchmark text."""

    matching: MatchConfig = MatchConfig()
    block_chars: int = 4_000_000
    text: str = "text"
    item_id: str = "item_id"
    item_text: str = "text"


def find_leaks(
    docs: DataFrame,
    benchmark_df: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Add a `leaks` array with one (`item_id`, `start`, `end`, `edits`) struct per matching benchmark item.

    A document matches an item if it contains one of the item's passages within the edit budget
    (inclusive). `start` and `end` are code point offsets into the original text that span all matches,
    and `edits` is the lowest edit distance. Null and empty texts on either side never match, and long
    texts are searched in full. Duplicate documents get the same result, duplicate items count once,
    and null is a valid item id. An existing `leaks` column is replaced. An empty corpus yields no
    rows, and an empty benchmark yields no leaks.

    An item too short to allow edits must match exactly, starting and ending on word boundaries.
    In scripts without spaces, such as Chinese, a word may end at any character.
    """
    return unpack_columns(_with_leaks(docs, benchmark_df, config), "leaks")


def drop_contaminated(
    docs: DataFrame,
    benchmark_df: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Drop the rows in which `find_leaks` finds a match, leaving the columns unchanged."""
    return unpack_columns(
        _with_leaks(docs, benchmark_df, config).filter(size("leaks") == 0)
    )


def _with_leaks(
    docs: DataFrame, benchmark_df: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    if not 0 <= config.matching.error_rate < 1:
        raise ValueError("the error rate must be in [0, 1)")
    text = sanitize_text(col(ROW_COL)[config.text])
    first_block_df, *remaining_blocks = _split_benchmark(benchmark_df, config)
    df = docs.select(pack_columns(docs.columns)).withColumn(
        "leaks", _find_block_leaks(text, first_block_df, config.matching)
    )
    for block_df in remaining_blocks:
        # Materialize between blocks so that a task holds only one block's index at a time.
        df = materialize(df).withColumn(
            "leaks", concat("leaks", _find_block_leaks(text, block_df, config.matching))
        )
    return df.withColumn("leaks", sort_array("leaks"))


def _split_benchmark(
    benchmark_df: DataFrame, config: LeakSearchConfig
) -> list[DataFrame]:
    """Split the distinct items into one or more blocks. Only a block's last item can take it over the size limit."""
    selected_df = benchmark_df.select(
        column(config.item_id).alias("id"),
        sanitize_text(config.item_text).alias("text"),
    )
    items_df = materialize(
        selected_df.distinct().withColumn("number", monotonically_increasing_id())
    )
    offsets_df = earlier(
        items_df, [], ["number"], before=running_sum(length("text") + 1)
    )
    items_df = materialize(
        offsets_df.withColumn("block", floor(col("before") / config.block_chars))
    )
    block_ids = sorted(
        block_id for (block_id,) in items_df.select("block").distinct().collect()
    ) or [0]
    return [
        items_df.filter(col("block") == block_id).select("id", "text")
        for block_id in block_ids
    ]


def _find_block_leaks(
    text: Column, block_df: DataFrame, match_config: MatchConfig
) -> Column:
    item_ids, item_texts = (
        chunked.combine_chunks() for chunked in block_df.toArrow().columns
    )
    index = PassageIndex(item_texts, match_config)
    id_type = block_df.schema["id"].dataType.simpleString()

    @arrow_udf(
        f"array<struct<item_id: {id_type}, start: bigint, end: bigint, edits: bigint>>"
    )
    def find_leaks_udf(texts: pa.Array) -> pa.Array:
        matches = [
            _find_matches(index, texts[chunk]) + [chunk.start, 0, 0, 0, 0]
            for chunk in slice_by_text_bytes(texts)
        ]
        row_idx, item_idx, *match_fields = np.concatenate(
            [np.empty((0, 5), np.int64), *matches]
        ).T
        leaks = pa.StructArray.from_arrays(
            [item_ids.take(item_idx), *match_fields],
            ["item_id", "start", "end", "edits"],
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(row_idx, np.arange(len(texts) + 1)).astype(np.int32), leaks
        )

    return find_leaks_udf(text)


def _find_matches(index: PassageIndex, texts: pa.Array) -> np.ndarray:
    """Return one (text, item, start, end, edits) row per matching pair, sorted by text and item index."""
    normalized = normalize_texts(texts)
    matches = np.concatenate(
        [
            np.empty((0, 5), np.int64),
            *map(_merge_matches_per_item, index.search(normalized.texts)),
        ]
    )
    text_idx, item_idx, start, end, edits = _merge_matches_per_item(matches).T
    text_start = normalized.text_origins[text_idx]
    return np.column_stack(
        (
            text_idx,
            item_idx,
            normalized.origins[start] - text_start,
            normalized.origins[end - 1] + 1 - text_start,
            edits,
        )
    )


def _merge_matches_per_item(matches: np.ndarray) -> np.ndarray:
    matches = matches[np.lexsort((matches[:, 1], matches[:, 0]))]
    group_starts = run_bounds(matches[:, 0], matches[:, 1])[:-1]
    merged = np.minimum.reduceat(matches, group_starts)
    merged[:, 3] = np.maximum.reduceat(matches[:, 3], group_starts)
    return merged
