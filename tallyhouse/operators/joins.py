"""Join helpers that handle data skew, where one key accounts for a large share of the rows."""

from collections.abc import Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    isnull,
    lit,
    struct,
    when,
)

from tallyhouse.session import BROADCAST_BYTES, BROADCAST_ROWS, get_setting
from tallyhouse.sources.files import Location
from tallyhouse.sources.scratch import new_scratch_path


def per_key(df: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """Aggregate to one row per key, in a form that can be joined efficiently to a skewed table.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly
    from a shuffle, and a plain `groupBy(keys)` would run in the same stage as the join. Grouping on
    a struct of the keys makes Spark reshuffle the aggregated side, which keeps the join splittable.
    """
    key_struct = struct(*keys).alias("_key")
    aggregated_df = (
        df.groupBy(key_struct).agg(*aggregates)
        if aggregates
        else df.select(key_struct).distinct()
    )
    return aggregated_df.select("_key.*", *aggregated_df.columns[1:])


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Count a narrow, materialized table and add a broadcast hint if it is within the row limit."""
    is_small = lookup_df.count() <= get_setting(lookup_df.sparkSession, BROADCAST_ROWS)
    return broadcast(lookup_df) if is_small else lookup_df


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join and add a broadcast hint if it is within the byte and row limits."""
    spark = df.sparkSession
    path = new_scratch_path(spark)
    df.write.parquet(path)
    lookup_df = spark.read.schema(df.schema).parquet(path)
    return (
        broadcast_if_small(lookup_df)
        if Location(spark, path).size() <= get_setting(spark, BROADCAST_BYTES)
        else lookup_df
    )


def flag_matches(
    df: DataFrame, columns: Sequence[str], keys_df: DataFrame, flag_col: str
) -> DataFrame:
    """Flag rows whose `columns` equal a row of `keys_df`, matching columns by position. Nulls never match."""
    distinct_keys_df = per_key(keys_df.toDF(*columns).dropna(), columns).withColumn(
        flag_col, lit(True)
    )
    joined_df = df.join(distinct_keys_df, list(columns), "left")
    return joined_df.select(*df.columns, col(flag_col).isNotNull().alias(flag_col))


def flag_not_in(
    df: DataFrame, column: str, values_df: DataFrame, flag_col: str
) -> DataFrame:
    """Add the result of `column NOT IN values_df` as `flag_col`, using SQL's three-valued logic.

    Spark's null-aware anti join always broadcasts the subquery. This shuffles its distinct values
    instead, and uses a scalar subquery to check whether it is empty or contains a null.
    """
    has_null = values_df.toDF("_value").agg(bool_or(isnull("_value"))).scalar()
    is_not_in = (
        when(has_null.isNull(), True)
        .when(col(flag_col), False)
        .when(col(column).isNotNull() & ~has_null, True)
    )
    return flag_matches(df, [column], values_df, flag_col).withColumn(
        flag_col, is_not_in
    )


def with_children(
    parent_df: DataFrame, child_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join `parent_df` to a skewed `child_df`, without duplicating the join key columns."""
    return _append_unmatched_parents(
        child_df.join(parent_df, list(keys)), parent_df, child_df, keys
    )


def full_join(
    child_df: DataFrame, parent_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join a skewed `child_df` to `parent_df`, without duplicating the join key columns."""
    return _append_unmatched_parents(
        child_df.join(parent_df, list(keys), "left"), parent_df, child_df, keys
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def filter_new_keys(df: DataFrame, existing_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of `df` whose key is not in `existing_df`, a growing table with unique keys.

    Only the part of `existing_df` within the key range of `df` is read, and it is not shuffled if
    `df` is small enough to broadcast. If that part is empty, `df` itself is returned.
    """
    min_key, max_key, row_count = df.agg(F.min(key), F.max(key), count("*")).first()
    existing_keys_df = existing_df.select(key).filter(
        col(key).between(min_key, max_key)
    )
    if existing_keys_df.isEmpty():
        return df
    if row_count <= get_setting(df.sparkSession, BROADCAST_ROWS):
        existing_keys_df = broadcast(
            existing_keys_df.join(broadcast(df.select(key)), key, "left_semi")
        )
    return df.join(existing_keys_df, key, "left_anti")


def _append_unmatched_parents(
    joined_df: DataFrame, parent_df: DataFrame, child_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Append unmatched parents separately, since Spark cannot split a skewed key in a join that preserves them."""
    unmatched_df = parent_df.join(
        child_df.select(*keys).distinct(), list(keys), "left_anti"
    )
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)
