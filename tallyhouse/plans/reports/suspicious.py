"""Compliance rules that flag large, high-frequency and rapid transactions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc_nulls_last, explode, isnotnull, lit

from tallyhouse.functions.conditions import all_matching_labels
from tallyhouse.functions.dates import hour_start, micros_between
from tallyhouse.functions.money import total
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.ordered import earlier, running_max
from tallyhouse.operators.views import define_view
from tallyhouse.plans.ledger import join_account_owners, outgoing_transactions
from tallyhouse.policy import (
    BASE_CURRENCY,
    LARGE_AMOUNT_THRESHOLD,
    MAX_TRANSACTIONS_PER_HOUR,
    RAPID_INTERVAL_SECONDS,
)
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.snapshot import read_tables


def suspicious_activity(
    spark: SparkSession,
    input_dir: str,
    *,
    large_amount: int = LARGE_AMOUNT_THRESHOLD,
    max_per_hour: int = MAX_TRANSACTIONS_PER_HOUR,
    rapid_seconds: int = RAPID_INTERVAL_SECONDS,
) -> DataFrame:
    """Return alerts for large, high-frequency and rapid transactions with sender details, newest first.

    Also registers the report as the SQL view `suspicious_activity`.
    """
    tables = read_tables(
        spark, input_dir, "bank_transactions", "bank_accounts", "bank_customers"
    )
    return define_view(
        "suspicious_activity",
        detect_suspicious_activity(*tables, large_amount, max_per_hour, rapid_seconds),
    )


def detect_suspicious_activity(
    ledger: DataFrame,
    accounts: DataFrame,
    customers: DataFrame,
    large_amount: int = LARGE_AMOUNT_THRESHOLD,
    max_per_hour: int = MAX_TRANSACTIONS_PER_HOUR,
    rapid_seconds: int = RAPID_INTERVAL_SECONDS,
) -> DataFrame:
    """Build the `suspicious_activity` report.

    The high-frequency rule reports each sender once, at the first hour in which it exceeds `max_per_hour`.
    The ledger is scanned once, and only the four columns that the rules need are materialized.
    """
    transactions = materialize(_select_outgoing(ledger))
    conditions_by_reason = {
        f"Large transaction (> {large_amount:,} {BASE_CURRENCY})": _is_large(
            large_amount
        ),
        f"Rapid sequential transfer (<{rapid_seconds} seconds between)": _is_rapid(
            rapid_seconds
        ),
    }
    transaction_alerts = with_latest_prior_timestamp(transactions).withColumn(
        "reason", explode(all_matching_labels(conditions_by_reason))
    )
    frequency_alerts = (
        busy_hours(transactions.dropna(subset="created_at"), max_per_hour)
        .groupBy("account_id")
        .agg(
            F.min("hour_start").alias("created_at"),
            lit(f"High frequency (>{max_per_hour} transactions/hour)").alias("reason"),
        )
    )
    alerts = union_all([transaction_alerts, frequency_alerts])
    return (
        alerts.join(join_account_owners(accounts, customers), "account_id")
        .select(
            "reason",
            "account_number",
            "transaction_id",
            "created_at",
            "amount_kzt",
            "full_name",
            "tin",
        )
        .orderBy(desc_nulls_last("created_at"))
    )


def filter_large_transactions(ledger: DataFrame, threshold: int) -> DataFrame:
    """Return completed outgoing transactions above `threshold` in the base currency. Supports streaming input."""
    return _select_outgoing(ledger).filter(_is_large(threshold))


def filter_timestamped_transactions(ledger: DataFrame) -> DataFrame:
    """Return completed outgoing transactions with a non-null `created_at`, the input to the frequency rules."""
    return _select_outgoing(ledger).filter(isnotnull("created_at"))


def busy_hours(transactions: DataFrame, max_per_hour: int) -> DataFrame:
    """Return the clock hours in which an account has more than `max_per_hour` transactions.

    Expects the output of `filter_timestamped_transactions`. Supports streaming input.
    """
    return (
        transactions.groupBy(
            "account_id", hour_start(col("created_at")).alias("hour_start")
        )
        .agg(
            count("*").alias("transaction_count"),
            total("amount_kzt").alias("volume_kzt"),
        )
        .filter(col("transaction_count") > max_per_hour)
    )


def with_latest_prior_timestamp(transactions: DataFrame) -> DataFrame:
    """Add `latest_earlier_at`, the maximum `created_at` among the account's transactions with a lower ID.

    A transaction follows some prior transaction too closely if and only if it follows that timestamp
    too closely, so a running maximum avoids a self-join per account.
    """
    return earlier(
        transactions,
        ["account_id"],
        ["transaction_id"],
        latest_earlier_at=running_max("created_at"),
    )


def filter_rapid_transactions(
    transactions: DataFrame, interval_seconds: int
) -> DataFrame:
    """Return transactions less than `interval_seconds` after `latest_earlier_at`, adding `gap_micros`.

    Backdated transactions have a negative gap and are included.
    """
    return transactions.withColumn("gap_micros", _gap_micros()).filter(
        _is_rapid(interval_seconds)
    )


def _is_large(threshold: int) -> Column:
    return col("amount_kzt") > threshold


def _is_rapid(interval_seconds: int) -> Column:
    return _gap_micros() < interval_seconds * 1_000_000


def _gap_micros() -> Column:
    return micros_between(col("latest_earlier_at"), col("created_at"))


def _select_outgoing(ledger: DataFrame) -> DataFrame:
    return outgoing_transactions(ledger).select(
        "transaction_id", "account_id", "created_at", "amount_kzt"
    )
