"""Shared transformations for the ledger, accounts and payment requests."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, stack, struct, to_date

from tallyhouse.functions.dates import in_date_range
from tallyhouse.functions.money import BALANCE_TYPE, zero_if_null, total
from tallyhouse.operators.joins import per_key
from tallyhouse.sources.merge import Merge

ACCOUNT_DAY_KEYS = ["account_id", "transfer_date"]


def completed_transactions(ledger_df: DataFrame) -> DataFrame:
    """Return the ledger rows with status `completed`."""
    return ledger_df.filter(col("status") == "completed")


def completed_transfers(ledger_df: DataFrame) -> DataFrame:
    """Return completed transactions of type `transfer`, which count toward daily limits."""
    return completed_transactions(ledger_df).filter(col("type") == "transfer")


def outgoing_transactions(ledger_df: DataFrame) -> DataFrame:
    """Return completed transactions that have a sender, with `from_account_id` renamed to `account_id`."""
    return (
        completed_transactions(ledger_df)
        .withColumnRenamed("from_account_id", "account_id")
        .filter(isnotnull("account_id"))
    )


def between(ledger_df: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return the rows created from `start_date` to `end_date`, inclusive."""
    return ledger_df.filter(in_date_range(col("created_at"), start_date, end_date))


def filter_limited_transfers(ledger_df: DataFrame) -> DataFrame:
    """Return the transfers that count toward a daily limit, with the sender's `account_id` and the `transfer_date`."""
    return outgoing_transactions(completed_transfers(ledger_df)).withColumn(
        "transfer_date", to_date("created_at")
    )


def aggregate_daily_outflows(transfers_df: DataFrame) -> DataFrame:
    """Compute `transfer_count` and `outflow_kzt` per account and date from the output of `filter_limited_transfers`."""
    metrics = count("*").alias("transfer_count"), total("amount_kzt").alias(
        "outflow_kzt"
    )
    return per_key(
        transfers_df.filter(isnotnull("transfer_date")), ACCOUNT_DAY_KEYS, *metrics
    )


def join_account_owners(accounts: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Inner join accounts to their customers, adding each customer's name, TIN and daily limit."""
    owners_df = customers_df.select(
        "customer_id", "full_name", "tin", "daily_limit_kzt"
    )
    return accounts.select("account_id", "account_number", "customer_id").join(
        owners_df, "customer_id"
    )


def by_number(accounts: DataFrame, *columns: str) -> DataFrame:
    """Build a lookup from `account_number` to an `account` struct of `account_id` and `columns`.

    Duplicate account numbers resolve to the lowest id, so a join cannot fan out and post a request twice.
    """
    return per_key(
        accounts,
        ["account_number"],
        F.min(struct("account_id", *columns)).alias("account"),
    )


def look_up_account(
    df: DataFrame, lookup_df: DataFrame, account_number_col: str, output_col: str
) -> DataFrame:
    """Left join a `by_number` lookup on `account_number_col`, adding the account struct as `output_col`."""
    return df.join(
        lookup_df.toDF(account_number_col, output_col), account_number_col, "left"
    )


def deduplicate_requests(requests_df: DataFrame, kind: str, *columns: str) -> DataFrame:
    """Select `request_id` and `columns` for requests of the given kind, dropping duplicate deliveries."""
    return (
        requests_df.filter(col("kind") == kind)
        .select("request_id", *columns)
        .distinct()
    )


def filter_to_request_date_range(
    transfers_df: DataFrame, requests_df: DataFrame
) -> DataFrame:
    """Return the rows whose `transfer_date` is between the earliest and latest request dates, inclusive."""
    request_date = to_date("requested_at")
    return transfers_df.filter(
        col("transfer_date").between(
            *requests_df.agg(F.min(request_date), F.max(request_date)).first()
        )
    )


def postings(payments_df: DataFrame) -> DataFrame:
    """Aggregate payments into `debited` and `credited` totals per `account_id`.

    Each payment debits `amount` from `from_account_id` and credits `credited` to `to_account_id`.
    """
    legs = stack(
        lit(2),
        *(col("from_account_id"), col("amount"), lit(None)),
        *(col("to_account_id"), lit(None), col("credited")),
    )
    return (
        payments_df.select(legs.alias("account_id", "debit", "credit"))
        .groupBy("account_id")
        .agg(
            zero_if_null(total("debit")).alias("debited"),
            zero_if_null(total("credit")).alias("credited"),
        )
    )


def build_balance_merge(accounts: DataFrame, postings_df: DataFrame) -> Merge:
    """Build a merge that applies the totals from `postings` to the affected accounts. A null balance stays null."""
    new_balance = col("balance") - col("debited") + col("credited")
    updated_df = accounts.join(postings_df, "account_id").withColumn(
        "balance", new_balance.cast(BALANCE_TYPE)
    )
    return Merge(updated_df.select(*accounts.columns), ["account_id"])
