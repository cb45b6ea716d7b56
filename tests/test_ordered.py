"""Test that sliced windows match native window functions and spread skewed groups across tasks."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    desc,
    lag,
    lit,
    rank,
    row_number,
    spark_partition_id,
    when,
)

from tallyhouse.operators import ordered
from tallyhouse.session import SLICE_ROWS
from tests.support import assert_rows_equal, create_df


@pytest.fixture
def rows(spark):
    rng = Random(3)
    groups = ["hot"] * 6 + [None, None, "", "é", "a", "b"]
    values = [0, 0, 0, 0, None, *range(-9, 9)]
    data = [
        (rng.choice(groups), row_id, rng.choice(values))
        for row_id in rng.sample(range(-2000, 2000), 900)
    ]
    return create_df(spark, "team string, id bigint, value int", data)


@pytest.fixture(
    params=[3, 100, 10_000], ids=["many slices", "few slices", "uncut"], autouse=True
)
def slice_size(request, configure):
    configure({SLICE_ROWS: request.param})


@pytest.mark.parametrize("keys", [["team"], []])
def test_running_aggregates_over_preceding_rows(rows, keys):
    window = (
        Window.partitionBy(*keys)
        .orderBy(desc("id"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    aggs = dict(
        a=ordered.running_sum("value"),
        b=ordered.running_max("value"),
        c=ordered.running_min("value"),
    )
    sum_col, max_col, min_col = (
        agg_func("value").over(window) for agg_func in (F.sum, F.max, F.min)
    )
    expected = coalesce(sum_col, lit(0)), max_col, min_col
    assert_rows_equal(
        ordered.earlier(rows, keys, [ordered.descending("id")], **aggs),
        rows.select("*", *expected),
    )


def test_previous_row_matches_lag_with_null_values(rows):
    result = ordered.with_previous_row(
        rows, ["team"], ["id"], ["value"], "before"
    ).select("id", "before.id", "before.value")
    window = Window.partitionBy("team").orderBy("id")
    assert_rows_equal(
        result, rows.select("id", lag("id").over(window), lag("value").over(window))
    )


@pytest.mark.parametrize("keys", [["team"], []])
def test_rank_with_many_ties(rows, keys):
    expected = rows.select("*", rank().over(Window.partitionBy(*keys).orderBy("value")))
    assert_rows_equal(ordered.rank_rows(rows, keys, ["value"], "rank", "id"), expected)


def test_row_number_with_nulls_last(rows):
    window = Window.orderBy(*map(asc_nulls_last, ("team", "value", "id")))
    result = ordered.number_rows(
        rows, ordered.nulls_last("team", "value", "id"), "number", after=2**40
    )
    assert_rows_equal(result, rows.select("*", row_number().over(window) + 2**40))


@pytest.mark.parametrize("slice_size", [100], indirect=True)
def test_skewed_group_is_spread_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    skewed_df = spark.range(40_000).withColumn(
        "team", when(col("id") % 10 > 0, 0).otherwise(col("id"))
    )
    for result in (
        ordered.earlier(skewed_df, ["team"], ["id"], number=ordered.running_sum("id")),
        ordered.rank_rows(skewed_df, [], ["team"], "number", "id"),
    ):
        partition_sizes = (
            result.groupBy(spark_partition_id())
            .agg(count_if(col("number") >= 0))
            .collect()
        )
        assert max(size for _, size in partition_sizes) < 12_000
