"""Unique constraints, enforced as if the rows were inserted one at a time."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    isnotnull,
    lit,
    struct,
    when,
    xxhash64,
)

from tallyhouse.functions import documents
from tallyhouse.operators.admission import AdmissionResult
from tallyhouse.operators.joins import per_key
from tallyhouse.sources.scratch import materialize

Key = Sequence[str]


def is_key_non_null(key: Key) -> Column:
    """Return whether all key columns are non-null. A key containing a null never conflicts."""
    return reduce(and_, map(isnotnull, key))


def key_text(key: Key) -> Column:
    """Serialize a key's column names and values so that different keys can share one string column.

    Returns null if any key column is null.
    """
    return when(is_key_non_null(key), documents.write(struct(*key)))


def first_wins(df: DataFrame, order_col: str, keys: Sequence[Key]) -> DataFrame:
    """Return the rows that the unique `keys` would reject, as (`order_col`, `blocked_by`).

    `order_col` is a unique integer column. A row is rejected if an earlier *accepted* row has one of
    its key values, and `blocked_by` is the first such row. A rejected row does not block later rows.
    """
    if len(keys) == 1:
        return _find_single_key_conflicts(df, order_col, keys[0])
    key_values_df = materialize(_find_shared_key_values(df, order_col, keys))
    rejected_df = key_values_df.select("seq")
    if not key_values_df.isEmpty():
        # Model each key value as a resource with a capacity of one.
        legs_df = key_values_df.withColumns({"delta": lit(-1), "slack": lit(0)})
        rejected_df = AdmissionResult(legs_df, ["value"]).refused
    accepted_df = key_values_df.join(rejected_df, "seq", "left_anti").select(
        "value", col("seq").alias("holder")
    )
    return (
        key_values_df.join(accepted_df, "value")
        .filter(col("holder") < col("seq"))
        .groupBy(col("seq").alias(order_col))
        .agg(F.min("holder").alias("blocked_by"))
    )


def _find_single_key_conflicts(df: DataFrame, order_col: str, key: Key) -> DataFrame:
    non_null_df = df.filter(is_key_non_null(key))
    key_counts_df = per_key(
        non_null_df,
        key,
        F.min(order_col).alias("blocked_by"),
        count("*").alias("_rows"),
    )
    return (
        non_null_df.join(key_counts_df.filter(col("_rows") > 1), list(key))
        .filter(col(order_col) > col("blocked_by"))
        .select(order_col, "blocked_by")
    )


def _find_shared_key_values(
    df: DataFrame, order_col: str, keys: Sequence[Key]
) -> DataFrame:
    """Return a (`seq`, `value`) row for each occurrence of a key value that appears in multiple rows."""
    serialized_keys = array_compact(array(*map(key_text, keys)))
    key_values_df = df.select(
        col(order_col).alias("seq"), explode(serialized_keys).alias("value")
    )
    key_values_df = key_values_df.withColumn("digest", xxhash64("value"))
    # Count hashes to shuffle less data. A hash collision only lets a non-conflicting value through, which is harmless.
    duplicate_hashes_df = per_key(
        key_values_df, ["digest"], count("*").alias("rows")
    ).filter(col("rows") > 1)
    return key_values_df.join(duplicate_hashes_df, "digest", "left_semi").drop("digest")
