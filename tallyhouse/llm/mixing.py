"""Mix sources to target weights by upsampling and downsampling their documents.

A source's sampling rate is its target size divided by its actual size. Each document is emitted
floor(rate) times, plus once more with probability equal to the fractional part. The random draw is a
hash of the document id, so reruns and task retries are deterministic and documents are never grouped.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from tallyhouse.llm.expressions import sanitize_text, hash_uniform, word_count
from tallyhouse.llm.frames import column, pack_columns, unpack_columns
from tallyhouse.operators.joins import materialize_lookup
from tallyhouse.operators.ordered import earlier, nulls_last, number_rows, running_sum
from tallyhouse.sources.scratch import materialize

# Adds a `weight` column to a DataFrame with one row per `source` and its `source_size`.
Weights = Callable[[DataFrame], DataFrame]


def fixed_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Weights:
    """Assign weights by source name. The key None matches the null source."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = (
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", coalesce(*cases, lit(default)))

    return add_weights


def cyclic_weights(cycle: Sequence[float]) -> Weights:
    """Assign the weights in `cycle` round-robin to the sources, sorted by code point with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = number_rows(sources, nulls_last("source"), "number", after=-1)
        weight = lit([float(weight) for weight in cycle])[col("number") % len(cycle)]
        return numbered.withColumn("weight", weight).drop("number")

    return add_weights


class MixConfig(NamedTuple):
    """Settings for mixing sources.

    A budget of `volume` times the corpus size is split among the sources by weight. Each source is
    capped at `max_repeats` times its own size, and any excess is redistributed among the others.
    `size` is a document's token count and defaults to the word count of `text`.
    """

    weights: Weights
    volume: float = 1.0
    max_repeats: float = 3.0
    seed: int = 0
    size: Column | None = None
    id: str = "doc_id"
    source: str = "source"
    text: str = "text"


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Add each row's `size` and number of `copies`, and its source's `source_size`, `target` and `rate`.

    Null and empty texts have size 0 and are sampled at their source's rate; long texts are not truncated.
    A source with zero size or no positive weight has rate 0. Null is treated as a separate source.
    Duplicate rows are all counted and share one random draw; rows with a null id are hashed by size.
    Output columns overwrite existing columns of the same name. Empty input returns an empty result.
    """
    return unpack_columns(
        _with_copy_counts(docs, config),
        "size",
        "source_size",
        "target",
        "rate",
        "copies",
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Emit each row the number of times computed by `plan_mix`, with its columns unchanged."""
    return unpack_columns(
        _with_copy_counts(docs, config).withColumn(
            "copy", explode(array_repeat(lit(0), col("copies")))
        )
    )


def _with_copy_counts(docs: DataFrame, config: MixConfig) -> DataFrame:
    size = (
        word_count(sanitize_text(config.text))
        if config.size is None
        else coalesce(config.size.cast("bigint"), lit(0))
    )
    random_draw = hash_uniform(
        lit(config.seed), column(config.id), when(column(config.id).isNull(), size)
    )
    join_key = struct(column(config.source).alias("source"))
    rows = docs.select(
        pack_columns(docs.columns),
        join_key.alias("key"),
        size.alias("size"),
        random_draw.alias("draw"),
    )
    sources = materialize(
        rows.groupBy("key.source").agg(F.sum("size").alias("source_size"))
    )
    rates = _compute_sampling_rates(config.weights(sources), config).select(
        struct("source").alias("key"), "source_size", "target", "rate"
    )
    copies = floor("rate") + (col("draw") < col("rate") - floor("rate")).cast("int")
    return rows.join(materialize_lookup(rates), "key").withColumn(
        "copies", copies.cast("int")
    )


def _compute_sampling_rates(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's `target` and `rate` by non-iterative water-filling.

    Sources saturate in order of capacity per unit of weight. For each source, assume that exactly the
    preceding ones are saturated and divide the remaining budget by the remaining weight. The maximum
    of these candidates is the true water level.
    """
    capacity = col("source_size") * float(config.max_repeats)
    sources = materialize(
        sources.withColumn("weight", greatest(col("weight").cast("double"), lit(0.0)))
    )
    total_size, total_weight = (
        total or 0
        for total in sources.agg(F.sum("source_size"), F.sum("weight")).first()
    )
    saturation_order = [try_divide(capacity, "weight"), *nulls_last("source")]
    prefix_sums = earlier(
        sources.filter("weight > 0"),
        [],
        saturation_order,
        given=running_sum(capacity),
        gone=running_sum("weight"),
    )
    water_level = prefix_sums.agg(
        F.max(
            try_divide(
                total_size * config.volume - col("given"), total_weight - col("gone")
            )
        )
    ).first()[0]
    target = least(capacity, (water_level or 0.0) * col("weight"))
    return sources.withColumns(
        {
            "target": target,
            "rate": coalesce(try_divide(target, "source_size"), lit(0.0)),
        }
    )
