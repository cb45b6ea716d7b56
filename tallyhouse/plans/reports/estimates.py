"""Approximate aggregations using mergeable sketches, which keep shuffles small regardless of ledger size."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    to_date,
)

from tallyhouse.plans.ledger import completed_transactions
from tallyhouse.sources.snapshot import read_table

QUANTILES_PER_MILLE = (500, 900, 990, 999)
# A quantile's rank error is at most 1 / QUANTILE_ACCURACY of the group size.
QUANTILE_ACCURACY = 20_000
# 2 ** 15 HyperLogLog registers give distinct counts a standard error of about 0.6%.
SKETCH_BITS = 15


def approx_daily_active_accounts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the number of distinct sending and receiving accounts per day."""

    def estimate_distinct_count(column: str) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(column, SKETCH_BITS))

    return (
        completed_transactions(read_table(spark, input_dir, "bank_transactions"))
        .filter(isnotnull("created_at"))
        .groupBy(to_date("created_at").alias("transaction_date"))
        .agg(
            count("*").alias("transaction_count"),
            estimate_distinct_count("from_account_id").alias("senders"),
            estimate_distinct_count("to_account_id").alias("receivers"),
        )
    )


def approx_amount_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of transaction amounts per currency, for tuning limits."""
    probabilities = [per_mille / 1000 for per_mille in QUANTILES_PER_MILLE]
    return (
        completed_transactions(read_table(spark, input_dir, "bank_transactions"))
        .groupBy("currency")
        .agg(
            count("*").alias("transaction_count"),
            percentile_approx("amount_kzt", probabilities, QUANTILE_ACCURACY).alias(
                "amounts"
            ),
        )
        .select(
            "*",
            explode(map_from_arrays(lit(list(QUANTILES_PER_MILLE)), "amounts")).alias(
                "per_mille", "amount_kzt"
            ),
        )
        .select("currency", "per_mille", "transaction_count", "amount_kzt")
    )
