"""Customer balance reports in the base currency."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    lit,
    sort_array,
    struct,
    when,
)

from tallyhouse.functions import documents
from tallyhouse.functions.money import TOTAL_TYPE, zero_if_null, safe_divide
from tallyhouse.functions.text import format_template
from tallyhouse.operators.joins import per_key
from tallyhouse.operators.ordered import SLICE_COL, SlicedWindow, rank_rows
from tallyhouse.operators.views import define_view
from tallyhouse.plans.currency.rates import base_rates_at
from tallyhouse.plans.reports.limits import aggregate_customer_outflows
from tallyhouse.policy import BASE_CURRENCY, FOREIGN_CURRENCIES, REPORT_TIME
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.snapshot import read_tables
from tallyhouse.sources.tables import RATE_TYPE

_VALUE_TYPE = "decimal(38,8)"
_EMPTY_ACCOUNT_JSON = '{"currency":null,"balance":null,"balance_kzt":0}'


def customer_balance_summary(
    spark: SparkSession, input_dir: str, *, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return each customer's active accounts, total balance, daily limit utilization and balance rank.

    Also registers the report as the SQL view `customer_balance_summary`.
    """
    tables = read_tables(
        spark,
        input_dir,
        "bank_customers",
        "bank_accounts",
        "exchange_rates",
        "bank_transactions",
    )
    return define_view(
        "customer_balance_summary", build_balance_summary(*tables, as_of)
    )


def customer_account_balances(
    spark: SparkSession, input_dir: str, *, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return one row per active, customer-owned account with its base currency balance and the customer's total.

    Use this instead of `customer_balance_summary` when a customer's account list is too large for a single row.
    """
    balances = _convert_account_balances(
        *read_tables(spark, input_dir, "bank_accounts", "exchange_rates"), as_of
    )
    totals = per_key(
        balances,
        ["customer_id"],
        F.sum("balance_kzt").cast(_VALUE_TYPE).alias("total_balance_kzt"),
    )
    return balances.join(totals, "customer_id").select(
        "account_id",
        "customer_id",
        "currency",
        "balance",
        col("balance_kzt").cast(_VALUE_TYPE),
        "total_balance_kzt",
    )


def top_customers_by_balance(
    spark: SparkSession,
    input_dir: str,
    *,
    count: int = 3,
    as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return the top `count` customers by total balance. Ties share a rank.

    Ranking after the limit is safe because every customer with a higher balance is also in the result.
    """
    customers, accounts, exchange_rates = read_tables(
        spark, input_dir, "bank_customers", "bank_accounts", "exchange_rates"
    )
    balance_desc = desc("total_balance_kzt")
    top_customers = (
        _with_totals(
            customers, _convert_account_balances(accounts, exchange_rates, as_of)
        )
        .orderBy(balance_desc, "customer_id")
        .limit(count)
    )
    rank = F.rank().over(Window.orderBy(balance_desc)).cast("bigint")
    return top_customers.select(
        "customer_id", "full_name", "total_balance_kzt", rank.alias("balance_rank")
    )


def build_balance_summary(
    customers: DataFrame,
    accounts: DataFrame,
    exchange_rates: DataFrame,
    ledger: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Build the `customer_balance_summary` report. Transfers from inactive accounts also count toward the limit.

    Only the narrow totals DataFrame is ranked. Other columns are joined on `customer_id`, so Catalyst can
    prune the ledger scan or the account list aggregation from queries that do not select them.
    """
    balances = _convert_account_balances(accounts, exchange_rates, as_of)
    totals = materialize(_with_totals(customers.select("customer_id"), balances))
    ranked_totals = rank_rows(
        totals, [], [-col("total_balance_kzt")], "balance_rank", "customer_id"
    )
    limit_used_percent = zero_if_null(
        safe_divide(col("outflow_kzt") * 100, col("daily_limit_kzt"), 2)
    ).cast(TOTAL_TYPE)
    return (
        customers.join(ranked_totals, "customer_id")
        .join(_aggregate_account_json(balances), "customer_id", "left")
        .join(
            aggregate_customer_outflows(accounts, ledger, as_of.date()),
            "customer_id",
            "left",
        )
        .select(
            "customer_id",
            "full_name",
            "status",
            "daily_limit_kzt",
            "account_count",
            format_template("[%s]", coalesce("listed", lit(_EMPTY_ACCOUNT_JSON))).alias(
                "accounts"
            ),
            "total_balance_kzt",
            limit_used_percent.alias("limit_used_percent"),
            "balance_rank",
        )
    )


def _convert_account_balances(
    accounts: DataFrame, exchange_rates: DataFrame, as_of: datetime
) -> DataFrame:
    """Return active, customer-owned accounts with `balance_kzt`, which is 0 if the balance cannot be converted."""
    # At most one row per foreign currency, so it is safe to broadcast.
    base_rates = base_rates_at(
        exchange_rates.filter(col("from_currency").isin(*FOREIGN_CURRENCIES)), as_of
    )
    rate = when(col("currency") == BASE_CURRENCY, lit(1).cast(RATE_TYPE)).otherwise(
        col("rate")
    )
    return (
        accounts.filter("is_active AND customer_id IS NOT NULL")
        .join(broadcast(base_rates), "currency", "left")
        .withColumn("balance_kzt", zero_if_null(col("balance") * rate))
    )


def _with_totals(customers: DataFrame, balances: DataFrame) -> DataFrame:
    totals = balances.groupBy("customer_id").agg(
        F.count("*").alias("held"), F.sum("balance_kzt").alias("worth")
    )
    return customers.join(totals, "customer_id", "left").select(
        *customers.columns,
        zero_if_null("held").alias("account_count"),
        zero_if_null("worth").cast(_VALUE_TYPE).alias("total_balance_kzt"),
    )


def _aggregate_account_json(balances: DataFrame) -> DataFrame:
    """Aggregate each customer's accounts into `listed`, a string of comma-separated JSON objects ordered by ID.

    Aggregates in two stages to handle skew: the accounts of a very large customer are split into slices
    that are processed in parallel, and the final task only concatenates the partial results.
    """

    def concat_sorted(order_col: str) -> Column:
        sorted_fragments = sort_array(collect_list(struct(order_col, "listed")))
        return array_join(sorted_fragments["listed"], ",").alias("listed")

    sliced_df = SlicedWindow(balances, ["customer_id"], ["account_id"]).sliced(balances)
    json_df = sliced_df.withColumn(
        "listed", documents.write(struct("currency", "balance", "balance_kzt"))
    )
    return (
        json_df.groupBy("customer_id", SLICE_COL)
        .agg(concat_sorted("account_id"))
        .groupBy("customer_id")
        .agg(concat_sorted(SLICE_COL))
    )
