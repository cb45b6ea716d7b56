"""Reports on daily outflows and daily limit breaches."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, to_date, when

from tallyhouse.functions.money import TOTAL_TYPE, zero_if_null, total
from tallyhouse.operators.ordered import earlier, running_sum
from tallyhouse.operators.views import define_view
from tallyhouse.plans.ledger import (
    ACCOUNT_DAY_KEYS,
    between,
    aggregate_daily_outflows,
    filter_limited_transfers,
    join_account_owners,
    outgoing_transactions,
)
from tallyhouse.policy import REPORT_DATE
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.snapshot import Snapshot, read_table, read_tables


def customer_daily_outflow(
    spark: SparkSession, input_dir: str, *, day: date = REPORT_DATE
) -> DataFrame:
    """Return the count and base currency total of each customer's completed transfers on `day`.

    Also registers the SQL function `daily_outflow(customer_id)`, which returns that day's total.
    """
    snapshot = Snapshot(spark, input_dir)
    customers = snapshot.read("bank_customers")
    accounts = snapshot.read("bank_accounts")
    ledger = snapshot.read("bank_transactions", days=(day, day))
    report = customers.join(
        aggregate_customer_outflows(accounts, ledger, day), "customer_id", "left"
    ).select(
        "customer_id",
        zero_if_null("transfer_count").alias("transfer_count"),
        zero_if_null("outflow_kzt").alias("outflow_kzt"),
    )
    view = define_view("customer_daily_outflow", report)
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION daily_outflow(customer BIGINT) RETURNS {TOTAL_TYPE}
        RETURN coalesce(
            (SELECT max(outflow_kzt) FROM customer_daily_outflow WHERE customer_id = customer), 0
        )
        """)
    return view


def account_daily_outflow(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each account's daily outflow in the base currency, with a subtotal of the transfers subject to its limit.

    Also registers the SQL function `account_outflow(account_id, day)`, which returns null for a day with no outflow.
    """
    outgoing_df = outgoing_transactions(
        read_table(spark, input_dir, "bank_transactions")
    ).filter(isnotnull("created_at"))
    report = outgoing_df.groupBy(
        "account_id", to_date("created_at").alias("outflow_date")
    ).agg(
        count("*").alias("sent_count"),
        total("amount_kzt").alias("sent_kzt"),
        zero_if_null(total(when(col("type") == "transfer", col("amount_kzt")))).alias(
            "transfer_kzt"
        ),
    )
    view = define_view("account_daily_outflow", report)
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION account_outflow(account BIGINT, on_day DATE) RETURNS {TOTAL_TYPE}
        RETURN (SELECT max(sent_kzt) FROM account_daily_outflow WHERE account_id = account AND outflow_date = on_day)
        """)
    return view


def daily_limit_breaches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the days on which an account exceeded its owner's daily limit, with the first transfer over the limit.

    Breaches are detected from daily totals first, so only the transfers on those days need to be sorted.
    """
    customers, accounts, ledger = read_tables(
        spark, input_dir, "bank_customers", "bank_accounts", "bank_transactions"
    )
    daily_limit = col("daily_limit_kzt")
    breaches = materialize(
        aggregate_daily_outflows(filter_limited_transfers(ledger))
        .join(join_account_owners(accounts, customers), "account_id")
        .filter(col("outflow_kzt") > daily_limit)
        .select(
            *ACCOUNT_DAY_KEYS,
            "customer_id",
            daily_limit,
            "transfer_count",
            "outflow_kzt",
        )
    )
    transfers = materialize(
        filter_limited_transfers(ledger)
        .join(breaches, ACCOUNT_DAY_KEYS)
        .select(*ACCOUNT_DAY_KEYS, "transaction_id", "amount_kzt", daily_limit)
    )
    first_breaching_transfers = (
        earlier(
            transfers,
            ACCOUNT_DAY_KEYS,
            ["transaction_id"],
            sent_before=running_sum("amount_kzt"),
        )
        .filter(col("sent_before") + col("amount_kzt") > daily_limit)
        .groupBy(*ACCOUNT_DAY_KEYS)
        .agg(F.min("transaction_id").alias("first_over_id"))
    )
    return breaches.join(first_breaching_transfers, ACCOUNT_DAY_KEYS)


def aggregate_customer_outflows(
    accounts: DataFrame, ledger: DataFrame, day: date
) -> DataFrame:
    """Return `transfer_count` and `outflow_kzt` for each customer with outgoing transfers on `day`."""
    return (
        aggregate_daily_outflows(filter_limited_transfers(between(ledger, day, day)))
        .join(accounts.select("account_id", "customer_id"), "account_id")
        .groupBy("customer_id")
        .agg(
            F.sum("transfer_count").alias("transfer_count"),
            total("outflow_kzt").alias("outflow_kzt"),
        )
    )
