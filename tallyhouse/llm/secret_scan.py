"""Detect credentials in text, using regexes for known formats and a randomness score for all others."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    concat,
    greatest,
    lit,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from tallyhouse.functions.binding import let
from tallyhouse.llm.expressions import running_totals, sanitize_text
from tallyhouse.llm.frames import pack_columns, unpack_columns
from tallyhouse.llm.markov import RandomnessModel

RANDOM_KIND = "random"


class SecretPattern(NamedTuple):
    """A regex whose capture `group` is a secret if it has at least `shortest` characters.

    The group must extend to the end of the match.
    """

    pattern: str
    group: int = 0
    shortest: int = 1


KNOWN_SECRET_PATTERNS = {
    "assign": SecretPattern(
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        shortest=12,
    ),
    "access": SecretPattern(r"AKIA[A-Z0-9]{14,}"),
    "hex": SecretPattern(r"[0-9a-f]{16,}"),
}


class SecretScanConfig(NamedTuple):
    """Settings for secret detection.

    Besides the known patterns in `shapes`, a `candidate` match is a secret if it scores at least
    `min_score` bits per character. It also needs `min_bits` in total, since a few rare transitions can
    inflate the mean of a short identifier. Candidates have a minimum length of 12 characters, like the
    shortest known pattern. A span covers its pattern's capture `group`, or the full match if
    `whole_matches` is set, such as an assignment including its keyword.
    """

    shapes: Mapping[str, SecretPattern] = KNOWN_SECRET_PATTERNS
    candidate: SecretPattern = SecretPattern(r"(?<![\w+/-])[\w+/-]{12,}={0,2}")
    min_score: float = 0.5
    text: str = "text"
    min_bits: float = 10.0
    whole_matches: bool = False


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    config: SecretScanConfig = SecretScanConfig(),
) -> DataFrame:
    """Add `secrets`, an array of (`kind`, `start`, `end`) spans in code points, with `end` exclusive.

    Matches of one kind are leftmost and non-overlapping, but different kinds may overlap. Spans are
    sorted by start, then by kind in configured order with `RANDOM_KIND` last. Null and empty texts have
    no secrets, and long texts are not truncated. Rows are scanned independently without a shuffle, so
    duplicates get the same result. An existing `secrets` column is overwritten. Empty input returns an
    empty result.
    """

    def looks_random(value: Column) -> Column:
        threshold = greatest(
            lit(config.min_score), try_divide(lit(config.min_bits), F.length(value))
        )
        return model.score(value) >= threshold

    text = col("text")
    span_arrays = [
        _match_spans(text, spec, rank, config.whole_matches)
        for rank, spec in enumerate(config.shapes.values())
    ]
    span_arrays.append(
        _match_spans(
            text, config.candidate, len(span_arrays), config.whole_matches, looks_random
        )
    )
    kinds = lit([*config.shapes, RANDOM_KIND])

    def label_span(span: Column) -> Column:
        return struct(
            kinds[span["rank"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        )

    rows = docs.select(
        pack_columns(docs.columns), sanitize_text(config.text).alias("text")
    )
    return unpack_columns(
        rows.withColumn(
            "secrets", transform(sort_array(concat(*span_arrays)), label_span)
        ),
        "secrets",
    )


def _match_spans(
    text: Column,
    spec: SecretPattern,
    rank: int,
    whole_matches: bool,
    predicate: Callable[[Column], Column] | None = None,
) -> Column:
    """Return (`start`, `rank`, `end`) for each match that meets the minimum length and the optional `predicate`.

    Offsets are cumulative sums of the lengths of the matches and the gaps between them.
    """

    def span_length(match: Column) -> Column:
        value = regexp_extract(match, spec.pattern, spec.group) if spec.group else match
        is_secret = (F.length(value) >= spec.shortest) & (
            predicate(value) if predicate else True
        )
        return when(is_secret, F.length(match if whole_matches else value))

    def locate_spans(matches: Column, lengths: Column) -> Column:
        def offset_deltas(gaps: Column) -> Column:
            return transform(
                matches, lambda match, i: F.length(gaps[i]) + F.length(match)
            )

        def build_spans(end_offsets: Column) -> Column:
            def build_span(length: Column, i: Column) -> Column:
                end = end_offsets[i + 1]
                return struct(
                    (end - length).alias("start"),
                    lit(rank).alias("rank"),
                    end.alias("end"),
                )

            return F.filter(
                transform(lengths, build_span), lambda span: span["start"].isNotNull()
            )

        end_offsets = running_totals(let(split(text, spec.pattern), offset_deltas))
        return when(
            array_max(lengths).isNotNull(), let(end_offsets, build_spans)
        ).otherwise(array())

    def extract_spans(matches: Column) -> Column:
        return let(
            transform(matches, span_length),
            lambda lengths: locate_spans(matches, lengths),
        )

    return let(regexp_extract_all(text, lit(spec.pattern), 0), extract_spans)
