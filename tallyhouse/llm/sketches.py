"""Mergeable quantile sketches with bounded relative error, stored as DataFrame rows.

A sketch counts values in geometrically growing buckets (DDSketch; Masson, Rim and Lee, 2019). Merging
sums the counts, so unlike Spark's built-in sketches the result does not depend on partitioning or task
completion order. A skewed key is also spread across its buckets.
"""

from collections.abc import Sequence
from math import log

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lit, when


def build_sketches(
    df: DataFrame, keys: Sequence[str], value_col: str, relative_error: float = 0.005
) -> DataFrame:
    """Sketch a non-negative column per key, as rows of `keys`, `bucket` and `count`. Null values are ignored."""
    growth_factor = (1 + relative_error) / (1 - relative_error)
    upper_bound = F.pow(lit(growth_factor), ceil(F.log(value_col) / log(growth_factor)))
    bucket = when(col(value_col) > 0, upper_bound * (1 - relative_error)).otherwise(0.0)
    return (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, bucket.alias("bucket"))
        .count()
    )


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same `keys`, for example to roll up finer groups or combine batches."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], **quantiles: float
) -> DataFrame:
    """Return the `count` of values and each named quantile per key.

    Quantile q is the smallest bucket value with a cumulative fraction of at least q.
    """
    # Each window partition holds the buckets of one sketch: about 230 per order of magnitude its values span.
    sketch_window = Window.partitionBy(*keys)
    cumulative_fraction = F.sum("count").over(sketch_window.orderBy("bucket")) / F.sum(
        "count"
    ).over(sketch_window)
    quantile_aggs = (
        F.min(when(col("reached") >= q, col("bucket"))).alias(name)
        for name, q in quantiles.items()
    )
    return (
        sketches.withColumn("reached", cumulative_fraction)
        .groupBy(*keys)
        .agg(F.sum("count").alias("count"), *quantile_aggs)
    )
