"""Distinguish random strings from ordinary identifiers using two first-order character Markov models."""

import json
from collections import Counter
from itertools import product
from math import log2
from string import ascii_letters, digits
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    date_from_unix_date,
    explode,
    from_json,
    get,
    initcap,
    inline,
    length,
    lit,
    lower,
    pmod,
    posexplode,
    position,
    regexp_extract_all,
    replace,
    sequence,
    sha2,
    size,
    struct,
    substring,
    to_json,
    transform,
    translate,
    try_divide,
    unhex,
    upper,
    when,
    xxhash64,
)

from tallyhouse.functions.binding import let
from tallyhouse.llm.expressions import sanitize_text, hash_uniform
from tallyhouse.llm.frames import column

# State n is the nth character of the alphabet. State 0 is the start of a string or any other character.
ALPHABET = ascii_letters + digits + "+/_-"
_NUM_STATES = len(ALPHABET) + 1

_IDENTIFIERS_PER_TEXT = 4
_IDENTIFIER_PART_PATTERN = "[A-Za-z]{1,40}"


class RandomnessModel(NamedTuple):
    """Log-likelihood ratio, in bits, of each state transition in random strings versus identifiers."""

    log_ratios: tuple[float, ...]

    @staticmethod
    def train(
        samples: DataFrame,
        *,
        text: str = "sample",
        is_random: str = "is_random",
        smoothing: float = 0.5,
    ) -> "RandomnessModel":
        """Fit the model from the transition counts of labelled samples.

        Rows with a null text or label are skipped. With no usable samples, every score is 0.
        Only the counts are collected to the driver, and their number is bounded by the alphabet size.
        """
        transitions = samples.select(
            column(is_random).alias("label"),
            explode(_transition_indices(sanitize_text(text))).alias("step"),
        )
        counts = Counter(
            {
                (label, transition): n
                for label, transition, n in transitions.groupBy("label", "step")
                .count()
                .collect()
            }
        )
        outgoing_counts = Counter()
        for (label, transition), count in counts.items():
            outgoing_counts[label, transition // _NUM_STATES] += count

        def transition_prob(label: bool, from_state: int, to_state: int) -> float:
            observed_count = counts[label, from_state * _NUM_STATES + to_state]
            return (observed_count + smoothing) / (
                outgoing_counts[label, from_state] + smoothing * _NUM_STATES
            )

        state_pairs = product(range(_NUM_STATES), repeat=2)
        return RandomnessModel(
            tuple(
                log2(transition_prob(True, *pair) / transition_prob(False, *pair))
                for pair in state_pairs
            )
        )

    def score(self, string: Column) -> Column:
        """Return the log-likelihood ratio in bits per character: positive if a string looks random, null if empty."""
        log_ratios = from_json(lit(json.dumps(self.log_ratios)), "array<double>")
        total_bits = aggregate(
            _transition_indices(string),
            lit(0.0),
            lambda acc, transition: acc + log_ratios[transition],
        )
        return try_divide(total_bits, length(string))


def bootstrap_samples(
    docs: DataFrame, *, text: str = "text", max_texts: int = 2000, seed: int = 0
) -> DataFrame:
    """Generate synthetic training samples for `RandomnessModel.train` when no hand-labelled data exists.

    Up to `max_texts` texts are sampled by hash. Identifier samples join their words using common code
    and URL naming conventions. Random samples are hashes of those words in common key encodings.
    """

    def sample_trigrams(words: Column) -> Column:
        def sample_trigram(index: Column) -> Column:
            return F.slice(
                words, (pmod(xxhash64("draw", index), size(words)) + 1).cast("int"), 3
            )

        return when(
            size(words) > 0,
            transform(sequence(lit(1), lit(_IDENTIFIERS_PER_TEXT)), sample_trigram),
        )

    hashed_texts = docs.select(sanitize_text(text).alias("text")).withColumn(
        "draw", hash_uniform(lit(seed), col("text"))
    )
    words = regexp_extract_all("text", lit(_IDENTIFIER_PART_PATTERN), 0)
    candidates = hashed_texts.filter(col("draw") * docs.count() < 2 * max_texts)
    sampled = (
        candidates.select("draw", let(words, sample_trigrams).alias("names"))
        .distinct()
        .orderBy("draw")
        .limit(max_texts)
    )
    trigrams = sampled.select("draw", posexplode("names").alias("nth", "parts"))
    trigrams = trigrams.withColumn(
        "hash", sha2(to_json(struct("draw", "nth", "parts")), 256)
    )
    variants = [
        (sample, False) for sample in _identifier_styles(col("parts"), crc32("hash"))
    ]
    variants += [(sample, True) for sample in _key_styles(col("hash"))]
    labelled_samples = (
        struct(sample.alias("sample"), lit(label).alias("is_random"))
        for sample, label in variants
    )
    return trigrams.select(inline(array(*labelled_samples)))


def _identifier_styles(parts: Column, seed: Column) -> list[Column]:
    phrase = lower(array_join(parts, " "))
    snake, kebab, path, flat = (
        replace(phrase, lit(" "), lit(separator)) for separator in ("_", "-", "/", "")
    )
    pascal = replace(initcap(phrase), lit(" "), lit(""))
    date_prefix = date_from_unix_date((seed % 25_000).cast("int")).cast("string")
    versioned = concat(snake, lit("_v"), (seed % 20).cast("string"))
    return [
        snake,
        upper(snake),
        kebab,
        path,
        flat,
        pascal,
        versioned,
        concat_ws("-", date_prefix, kebab),
    ]


def _key_styles(hex_digest: Column) -> list[Column]:
    base64 = substring(F.base64(unhex(hex_digest)), 1, 42)
    alphanumeric = translate(base64, "+/", "")
    short_hex = substring(hex_digest, 1, 32)
    return [
        short_hex,
        upper(short_hex),
        base64,
        translate(base64, "+/", "-_"),
        upper(alphanumeric),
        lower(alphanumeric),
    ]


def _transition_indices(string: Column) -> Column:
    """Return, for each character, the index of the transition from the previous state to its state."""
    characters = regexp_extract_all(string, lit("(?s)."), 0)
    states = transform(characters, lambda character: position(character, lit(ALPHABET)))

    def encode_transitions(states: Column) -> Column:
        return transform(
            states,
            lambda state, i: coalesce(get(states, i - 1), lit(0)) * _NUM_STATES + state,
        )

    return let(states, encode_transitions)
