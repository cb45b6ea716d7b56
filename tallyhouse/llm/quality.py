"""Quality filters with adaptive thresholds per language and source.

Text statistics are computed once per document. Quantile sketches of the quality signals provide
outlier bounds for each language and source, which are joined back to filter the documents.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    create_map,
    explode,
    flatten,
    get,
    greatest,
    length,
    lit,
    map_from_entries,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tallyhouse.functions.binding import let
from tallyhouse.functions.conditions import all_matching_labels
from tallyhouse.llm import sketches
from tallyhouse.llm.expressions import WORD_PATTERN, sanitize_text, words
from tallyhouse.llm.frames import ROW_COL, column, pack_columns, unpack_columns
from tallyhouse.operators.joins import materialize_lookup
from tallyhouse.sources.scratch import materialize

# Base rules: the minimum word count and the maximum percentage of repeated words.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOL_PATTERN = r"[#*$%&|<>]"

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_capitals",
)


class QualitySignal(NamedTuple):
    """A ratio of two `COUNT_COLUMNS`, with minimum margins for its bounds below and above the quartiles.

    The margins matter when nearly all of a group has the same value. None leaves that side unbounded.
    """

    part: str
    whole: str
    below: float | None = None
    above: float | None = None

    def value(self) -> Column:
        return try_divide(self.part, self.whole)


SIGNALS = {
    "word_length": QualitySignal("word_chars", "n_words", below=1.5, above=1.5),
    "symbols": QualitySignal("n_symbols", "n_words", above=0.1),
    "duplicate_lines": QualitySignal("n_dup_lines", "n_lines", above=0.4),
    "repeated_words": QualitySignal("n_repeat_words", "n_words", above=0.4),
    "letters": QualitySignal("n_letters", "word_chars", below=0.25),
    "capitals": QualitySignal("n_capitals", "word_chars", above=0.25),
}


class QualityRules(NamedTuple):
    """Outlier settings. Bounds lie `reach` interquartile ranges beyond the quartiles, like Tukey's outer fences.

    A (language, source) group with fewer than `min_documents` falls back to the bounds of its language,
    and a language with fewer falls back to the corpus-wide bounds.
    """

    signals: Mapping[str, QualitySignal] = SIGNALS
    reach: float = 3.0
    min_documents: int = 30
    text: str = "text"
    language: str = "lang"
    source: str = "source"


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Return the `carry` columns (all by default) plus `COUNT_COLUMNS`, `base_failed`, `kept` and `outliers`.

    `outliers` lists the signals outside their bounds, which are inclusive and computed from all
    documents that pass the base rules. Null and empty texts have no words and fail those rules; long
    texts are not truncated. A null language or source forms its own group. Ids are ignored, so
    duplicate rows are all counted and get the same result. Output columns overwrite existing columns
    of the same name. Empty input returns an empty result.
    """
    return unpack_columns(
        _with_quality_flags(docs, rules, carry or docs.columns),
        *COUNT_COLUMNS,
        "base_failed",
        "kept",
        "outliers"
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that `evaluate_quality` marks as `kept`, with their columns unchanged."""
    return unpack_columns(_with_quality_flags(docs, rules, docs.columns).filter("kept"))


def _with_quality_flags(
    docs: DataFrame, rules: QualityRules, carry: Sequence[str]
) -> DataFrame:
    group_key = struct(
        column(rules.language).alias("language"), column(rules.source).alias("source")
    )
    stats = materialize(
        _compute_text_stats(
            docs.select(
                pack_columns(carry),
                group_key.alias("group"),
                sanitize_text(rules.text).alias("text"),
            )
        )
    )
    bounds = materialize_lookup(
        _compute_outlier_bounds(stats.filter(~col("base_failed")), rules)
    )
    outlier_conditions = {
        name: (signal.value() < col("bands")[name]["low"])
        | (signal.value() > col("bands")[name]["high"])
        for name, signal in rules.signals.items()
    }
    flagged = stats.join(bounds, "group", "left").withColumn(
        "outliers", all_matching_labels(outlier_conditions)
    )
    return flagged.withColumn("kept", ~col("base_failed") & (size("outliers") == 0))


def _compute_text_stats(docs: DataFrame) -> DataFrame:
    text = col("text")

    def count_matching_chars(pattern: str) -> Column:
        return length(text) - length(regexp_replace(text, pattern, ""))

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": count_matching_chars(SYMBOL_PATTERN),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": let(col("words"), _count_repeated_words),
        "n_lines": size("lines"),
        "n_letters": count_matching_chars(r"[\p{L}\p{M}]+"),
        "n_capitals": count_matching_chars(r"\p{Lu}+"),
    }
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return (
        docs.withColumns({"words": words(text), "lines": lines})
        .select(
            ROW_COL,
            "group",
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )
        .withColumn("base_failed", (col("n_words") < MIN_WORDS) | too_repetitive)
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once. Trigrams are compared by 64-bit hash."""

    def find_duplicate_starts(sorted_trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, i: Column) -> Column:
            return trigram["hash"].isin(
                get(sorted_trigrams, i - 1)["hash"], get(sorted_trigrams, i + 1)["hash"]
            )

        return F.filter(sorted_trigrams, is_duplicate)["start"]

    def count_covered_words(hashes: Column) -> Column:
        trigrams = transform(
            hashes,
            lambda value, start: struct(value.alias("hash"), start.alias("start")),
        )
        starts = let(sort_array(trigrams), find_duplicate_starts)
        positions = flatten(
            transform(starts, lambda start: array(start, start + 1, start + 2))
        )
        return when(
            size(array_distinct(hashes)) < size(hashes), size(array_distinct(positions))
        ).otherwise(0)

    starts = sequence(lit(0), size(words) - 3)
    hashes = transform(
        starts, lambda start: xxhash64(words[start], words[start + 1], words[start + 2])
    )
    return when(size(words) > 3, let(hashes, count_covered_words)).otherwise(0)


def _compute_outlier_bounds(stats: DataFrame, rules: QualityRules) -> DataFrame:
    """Return each `group` with its `bands`, a map from signal name to `low` and `high` bounds."""
    signal_map = create_map(
        *(
            expr
            for name, signal in rules.signals.items()
            for expr in (lit(name), signal.value())
        )
    )
    signal_values = stats.select(
        "group.*", explode(signal_map).alias("signal", "value")
    )
    group_sketches = materialize(
        sketches.build_sketches(
            signal_values, ["language", "source", "signal"], "value"
        )
    )

    def compute_bounds(name: str, *keys: str, min_count: int) -> DataFrame:
        merged = sketches.merge_sketches(group_sketches, [*keys, "signal"])
        quartiles = sketches.estimate_quantiles(
            merged, [*keys, "signal"], lower=0.25, upper=0.75
        )
        bounds = map_from_entries(collect_list(struct("signal", _band(rules))))
        return quartiles.groupBy(*keys).agg(
            when(F.max("count") >= min_count, bounds).alias(name)
        )

    group_bounds = compute_bounds(
        "own", "language", "source", min_count=rules.min_documents
    )
    language_bounds = compute_bounds(
        "wider", "language", min_count=rules.min_documents
    ).withColumnRenamed("language", "of")
    corpus_bounds = compute_bounds("corpus", min_count=0).scalar()
    return group_bounds.join(
        language_bounds, col("language").eqNullSafe(col("of"))
    ).select(
        struct("language", "source").alias("group"),
        coalesce("own", "wider", corpus_bounds).alias("bands"),
    )


def _band(rules: QualityRules) -> Column:
    def margin(min_margin: float | None) -> Column:
        scaled_iqr = rules.reach * (col("upper") - col("lower"))
        return greatest(
            scaled_iqr, lit(float("inf") if min_margin is None else min_margin)
        )

    def signal_bounds(signal: QualitySignal) -> Column:
        low = col("lower") - margin(signal.below)
        high = col("upper") + margin(signal.above)
        return struct(low.alias("low"), high.alias("high"))

    return coalesce(
        *(
            when(col("signal") == name, signal_bounds(signal))
            for name, signal in rules.signals.items()
        )
    )
