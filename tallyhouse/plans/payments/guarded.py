"""Same-currency transfers guarded only by a check on the sender's balance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tallyhouse.functions.conditions import is_true
from tallyhouse.functions.money import TOTAL_TYPE, zero_if_null
from tallyhouse.operators.joins import filter_new_keys
from tallyhouse.plans import ledger
from tallyhouse.plans.payments.funds import (
    build_balance_leg,
    explode_legs,
    compute_prior_totals,
)
from tallyhouse.sources.scratch import materialize, scoped
from tallyhouse.sources.warehouse import Warehouse

MOVES_TABLE = "guarded_moves"


@scoped
def guarded_transfers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply transfers in order, posting debit and credit atomically if the sender has sufficient funds.

    Publishes the outcomes and updated balances. Requests that were already processed are skipped.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    accounts = warehouse.read("bank_accounts")
    requests = warehouse.read("payment_requests")
    if warehouse.has(MOVES_TABLE):
        requests = filter_new_keys(requests, warehouse.read(MOVES_TABLE), "request_id")
    outcomes = materialize(evaluate_transfers(requests, accounts))
    account_totals = ledger.postings(
        outcomes.filter("moved").withColumn("credited", col("amount"))
    )
    warehouse.publish(
        append={MOVES_TABLE: outcomes},
        merge={"bank_accounts": ledger.build_balance_merge(accounts, account_totals)},
    )
    return warehouse.read(MOVES_TABLE).select("request_id", "moved", "sender_balance")


def evaluate_transfers(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Accept or reject each same-currency transfer with a positive amount. A null balance is insufficient."""
    account_lookup = ledger.by_number(accounts, "currency", "balance")
    transfers = ledger.deduplicate_requests(
        requests, "transfer", "from_account_number", "to_account_number", "amount"
    )
    transfers = ledger.look_up_account(
        transfers, account_lookup, "from_account_number", "sender"
    )
    transfers = ledger.look_up_account(
        transfers, account_lookup, "to_account_number", "receiver"
    )
    eligible = materialize(
        transfers.filter(
            "amount > 0 AND sender.currency = receiver.currency"
        ).selectExpr(
            "request_id",
            "sender.account_id AS from_account_id",
            "receiver.account_id AS to_account_id",
            "amount",
            "sender.balance AS opening",
        )
    )
    sender_id, receiver_id, amount = map(
        col, ("from_account_id", "to_account_id", "amount")
    )
    debit = build_balance_leg(sender_id, -amount, col("opening") - amount)
    legs = explode_legs(
        eligible.dropna(subset="opening"), debit, build_balance_leg(receiver_id, amount)
    )
    balance_before = col("opening") + zero_if_null("balance_moved")
    is_accepted = is_true(balance_before >= amount)
    balance_after = when(
        is_accepted & (sender_id != receiver_id), balance_before - amount
    ).otherwise(balance_before)
    return eligible.join(compute_prior_totals(legs), "request_id", "left").select(
        "request_id",
        sender_id,
        receiver_id,
        amount,
        is_accepted.alias("moved"),
        balance_after.cast(TOTAL_TYPE).alias("sender_balance"),
    )
