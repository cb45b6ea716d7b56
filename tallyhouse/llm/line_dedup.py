"""Remove near-duplicate lines across a corpus using an exact set-similarity join.

Each line's words are sorted rarest first, so two similar lines must share a word in their prefixes.
Only those prefixes are shuffled, along with a compact summary of the line. Candidate lines that pass
the filters in `kernels.prefixes` are then read again and verified on their full word sets.
"""

from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyhouse.llm.counters import count_hashes
from tallyhouse.llm.expressions import WORD_PATTERN, sanitize_text
from tallyhouse.llm.frames import (
    ROW_COL,
    column,
    pack_columns,
    quote_identifier,
    unpack_columns,
)
from tallyhouse.llm.kernels.arrays import (
    Lists,
    expand_counts,
    slice_by_text_bytes,
    rebatch_by_text_bytes,
)
from tallyhouse.llm.kernels.prefixes import PrefixFilter
from tallyhouse.llm.kernels.words import distinct, set_digests, word_hashes
from tallyhouse.llm.similarity import SimilarityConfig
from tallyhouse.llm.verification import plan_verification
from tallyhouse.operators.joins import per_key, materialize_lookup
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.scratch import materialize

# Approximate number of postings that a task filters at a time.
POSTINGS_PER_PARTITION = 2**18


class LineDedupConfig(NamedTuple):
    """Line deduplication settings. Two lines match if their word sets' Jaccard similarity is at least `threshold`.

    The other numeric settings affect only speed and memory. Word frequencies use 2 ** `counter_bits` counters,
    which are sent to every task; increase it for a larger corpus. A word's posting list is split into blocks of
    `block_postings`, and an oversized candidate group into blocks of `block_lines`.
    """

    threshold: float = 0.8
    ignore_case: bool = True
    counter_bits: int = 22
    block_postings: int = 8192
    block_lines: int = 1024
    id: str = "doc_id"
    text: str = "text"

    def similarity(self) -> SimilarityConfig:
        return SimilarityConfig(1, self.threshold, self.ignore_case)


def remove_similar_lines(
    docs: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Remove lines that match an earlier line, keeping every row; `removed_lines` lists their zero-based indices.

    Lines are split on line feeds and ordered by id (nulls last), then by position in the text. An earlier
    line counts as a match even if it is itself removed, and the threshold is inclusive. Words are compared
    by 64-bit hash. Lines with no words are always kept, so null and empty texts are unchanged; long texts
    and lines are not truncated. Ties on id are broken by a hash of the text, and rows with the same id and
    text are treated as one document and get the same result. Any existing `removed_lines` column is
    replaced, and empty input produces empty output.
    """
    doc_id = column(config.id)
    text_hash = xxhash64(column(config.text))
    doc_key = struct(
        doc_id.isNull().alias("unnamed"), doc_id.alias("id"), text_hash.alias("hash")
    )
    texts = docs.select(
        doc_key.alias("document"), sanitize_text(config.text).alias("text")
    )
    frequencies = _word_counts(texts.select("text"), config)
    items = _first_occurrences(texts, frequencies, config)
    verification = plan_verification(
        _find_candidates(items, frequencies, config),
        items.select("item", "size", col("place").alias("detail")),
        _explode_lines(texts),
        config.similarity(),
        config.block_lines,
    )
    duplicates = verification.compare(
        _tile_duplicate_lines, items.select("place").schema
    ).union(_clique_duplicate_lines(verification.circles))
    retained_lines = materialize_lookup(
        _lines_to_keep(items.select("place"), duplicates)
    )
    joined = docs.select(pack_columns(docs.columns), doc_key.alias("document")).join(
        retained_lines, "document", "left"
    )
    return unpack_columns(_remove_duplicate_lines(joined, config.text), "removed_lines")


def _word_counts(texts: DataFrame, config: LineDedupConfig) -> np.ndarray:
    def hash_batch(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        return (
            word_hashes(batch["text"][chunk], config.ignore_case).values
            for chunk in slice_by_text_bytes(batch["text"])
        )

    return count_hashes(texts, hash_batch, config.counter_bits)


def _first_occurrences(
    texts: DataFrame, frequencies: np.ndarray, config: LineDedupConfig
) -> DataFrame:
    """Return one `item` per distinct word set, with its first line's location (`place`) and its filter summary."""
    prefix_filter = PrefixFilter(config.similarity().exact_threshold())
    # Quantize word frequencies to one byte on a log scale; ties are broken by word hash.
    log_frequencies = (5 * np.log2(1 + frequencies)).astype(np.uint8)

    def summarize_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches):
            lines = pc.split_pattern(batch["text"], "\n")
            row_idx, line_number = expand_counts(pc.list_value_length(lines).to_numpy())
            words, counts = word_hashes(lines.flatten(), config.ignore_case)
            ranks = log_frequencies.take(
                (words & (len(log_frequencies) - 1)).view(np.int64)
            )
            sets = distinct(
                Lists(words, counts[counts > 0]),
                order=ranks.astype(np.uint64) << 56 | words >> 8,
            )
            prefixes, bitmaps = prefix_filter.summarize(sets)
            yield pa.record_batch(
                {
                    "document": batch["document"].take(row_idx[counts > 0]),
                    "number": line_number[counts > 0].astype(np.int32),
                    "digest": set_digests(sets),
                    "size": sets.sizes,
                    "prefix": prefixes.to_arrow(),
                    "bitmap": bitmaps.to_arrow(),
                }
            )

    summary_schema = StructType.fromDDL(
        "number int, digest binary, size bigint, prefix array<int>, bitmap array<bigint>"
    )
    lines = texts.mapInArrow(
        summarize_lines, StructType([texts.schema["document"], *summary_schema])
    )
    first_line = F.min(
        struct(struct("document", "number").alias("place"), "size", "prefix", "bitmap")
    )
    first_lines = lines.groupBy("digest").agg(first_line.alias("first"))
    return materialize(
        first_lines.select(monotonically_increasing_id().alias("item"), "first.*")
    )


def _find_candidates(
    items: DataFrame, frequencies: np.ndarray, config: LineDedupConfig
) -> DataFrame:
    prefix_filter = PrefixFilter(config.similarity().exact_threshold())
    is_frequent = frequencies > config.block_postings

    def select_frequent_tokens(batch: pa.RecordBatch) -> list[np.ndarray]:
        tokens = batch["prefix"].flatten().to_numpy()
        return [tokens[is_frequent[tokens & (len(is_frequent) - 1)]]]

    # Only frequent words can have posting lists long enough to need splitting into blocks.
    list_lengths = count_hashes(
        items.select("prefix"), select_frequent_tokens, config.counter_bits
    )
    block_counts = np.maximum(np.ceil(list_lengths / config.block_postings), 1)
    block_counts = block_counts.astype(np.min_scalar_type(int(block_counts.max())))
    num_tokens = (
        items.agg(F.sum(col("size") * (1 - config.threshold) + 1)).first()[0] or 0
    )
    num_buckets = max(
        ceil((num_tokens + list_lengths @ (block_counts - 1)) / POSTINGS_PER_PARTITION),
        4 * get_shuffle_partitions(items.sparkSession),
    )

    def build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from prefix_filter.postings(batch, block_counts, num_buckets)

    def find_bucket_candidates(bucket: pa.Table) -> pa.Table:
        return prefix_filter.candidates(bucket)

    summaries = items.select("item", "size", "prefix", "bitmap")
    postings = summaries.mapInArrow(
        build_postings, "parcel bigint, band bigint, postings binary"
    )
    return postings.groupBy("parcel", "band").applyInArrow(
        find_bucket_candidates, "first bigint, item bigint"
    )


def _explode_lines(texts: DataFrame) -> DataFrame:
    """Return one row per line, with its `text` and its location as `detail`."""
    lines = texts.select(
        "document", posexplode_outer(split("text", "\n")).alias("number", "text")
    )
    return lines.select(struct("document", "number").alias("detail"), "text")


def _tile_duplicate_lines(
    tiles: pa.RecordBatch, _: np.ndarray, later: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch({"place": tiles["detail"]}).filter(
        np.bincount(later, minlength=len(tiles)) > 0
    )


def _clique_duplicate_lines(cliques: DataFrame) -> DataFrame:
    """Return the location (`place`) of every line except the first in each clique."""
    first_lines = per_key(cliques, ["circle"], F.min("detail").alias("first"))
    return (
        cliques.join(first_lines, "circle")
        .filter("detail != first")
        .select(col("detail").alias("place"))
    )


def _lines_to_keep(first_lines: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Collect the `kept` line numbers for each `document`: first occurrences that match no earlier line."""
    flagged_lines = first_lines.withColumn("matched", lit(False)).unionByName(
        duplicates.withColumn("matched", lit(True))
    )
    line_number = col("place.number")
    is_match = col("matched")
    retained_numbers = array_except(
        collect_list(when(~is_match, line_number)),
        collect_set(when(is_match, line_number)),
    )
    return flagged_lines.groupBy("place.document").agg(retained_numbers.alias("kept"))


def _remove_duplicate_lines(docs: DataFrame, text_col: str) -> DataFrame:
    """Keep the lines that are blank or listed in `kept`, and record the rest in `removed_lines`."""

    def get_line(line_number: Column) -> Column:
        return col("lines")[line_number]

    original_text = col(ROW_COL)[text_col]
    line_numbers = sequence(lit(0), size("lines") - 1)
    removed_numbers = F.filter(
        array_except(line_numbers, coalesce("kept", array())),
        lambda i: get_line(i).rlike(WORD_PATTERN),
    )
    deduplicated_text = array_join(
        transform(array_except(line_numbers, "removed_lines"), get_line), "\n"
    )
    return (
        docs.withColumn("lines", split(sanitize_text(original_text), "\n"))
        .withColumn("removed_lines", removed_numbers)
        .withColumn(
            ROW_COL,
            col(ROW_COL).withField(
                quote_identifier(text_col),
                when(original_text.isNotNull(), deduplicated_text),
            ),
        )
    )
