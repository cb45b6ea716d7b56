"""Bulk posting of pending ledger transfers that were approved upstream."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, lit

from tallyhouse.functions.dates import timestamp_literal
from tallyhouse.functions.money import multiply_amount
from tallyhouse.operators.mutations import update
from tallyhouse.plans.currency.rates import RateHistory
from tallyhouse.plans.ledger import build_balance_merge, postings
from tallyhouse.policy import REPORT_TIME
from tallyhouse.sources.merge import Merge
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse


def post_pending_transfers(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Post every pending transfer that can be converted at `as_of` and mark it completed.

    Balances and limits are not checked, so order does not matter. Returns the affected accounts with
    their debit and credit totals and new balances. The job is idempotent: a rerun posts nothing.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    accounts = warehouse.read("bank_accounts")
    is_pending = expr("type = 'transfer' AND status = 'pending'")
    pending = warehouse.read("bank_transactions").filter(is_pending)
    converted = materialize(
        _convert_pending_transfers(
            pending, accounts, RateHistory(warehouse.read("exchange_rates")), as_of
        )
    )
    account_totals = postings(converted)
    if not converted.isEmpty():
        completed = update(
            converted.drop("credited"),
            {"status": lit("completed"), "completed_at": timestamp_literal(as_of)},
        )
        warehouse.publish(
            merge={
                "bank_accounts": build_balance_merge(accounts, account_totals),
                "bank_transactions": Merge(
                    completed.table, ["transaction_id"], among=is_pending
                ),
            }
        )
    return account_totals.join(accounts, "account_id").selectExpr(
        "account_id",
        "debited",
        "credited",
        "balance - debited + credited AS new_balance",
    )


def _convert_pending_transfers(
    pending: DataFrame, accounts: DataFrame, rates: RateHistory, as_of: datetime
) -> DataFrame:
    account_currencies = accounts.select("account_id", "currency")
    transfers = (
        pending.join(
            account_currencies.toDF("from_account_id", "currency"),
            ["from_account_id", "currency"],
        )
        .join(account_currencies.toDF("to_account_id", "to_currency"), "to_account_id")
        .withColumn("posted_at", timestamp_literal(as_of))
    )
    with_rates = rates.with_conversion(
        transfers, col("currency"), col("to_currency"), "posted_at"
    )
    credited = multiply_amount(col("amount"), col("pair_rate"), 24).alias("credited")
    return with_rates.filter(isnotnull("pair_rate")).select(*pending.columns, credited)
