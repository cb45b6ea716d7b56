"""Counterparty reports. These follow set operation semantics, so a null account ID is treated as a value."""

from calendar import monthrange
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, lit, stack

from tallyhouse.functions.dates import timestamp_literal
from tallyhouse.plans.ledger import between, completed_transactions
from tallyhouse.policy import REPORT_DATE
from tallyhouse.sources.snapshot import read_table

_PAIR_COLUMNS = ("from_account_id", "to_account_id")


def account_counterparties(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each account's distinct counterparties in either direction, using a single ledger scan."""
    ledger = completed_transactions(read_table(spark, input_dir, "bank_transactions"))
    bidirectional_pairs = stack(lit(2), *_PAIR_COLUMNS, *reversed(_PAIR_COLUMNS))
    return ledger.select(
        bidirectional_pairs.alias("account_id", "counterparty_id")
    ).distinct()


def recurring_payment_pairs(
    spark: SparkSession, input_dir: str, *, day: date = REPORT_DATE
) -> DataFrame:
    """Return the sender-receiver pairs active in both the month of `day` and the previous month."""
    return (
        _flag_pairs_by_month(spark, input_dir, day)
        .filter("this_month AND last_month")
        .select(*_PAIR_COLUMNS)
    )


def new_payment_pairs(
    spark: SparkSession, input_dir: str, *, day: date = REPORT_DATE
) -> DataFrame:
    """Return the sender-receiver pairs active in the month of `day` but not in the previous month."""
    return (
        _flag_pairs_by_month(spark, input_dir, day)
        .filter("this_month AND NOT last_month")
        .select(*_PAIR_COLUMNS)
    )


def _flag_pairs_by_month(spark: SparkSession, input_dir: str, day: date) -> DataFrame:
    """Flag whether each pair was active in the month of `day` and in the previous month.

    A single aggregation avoids the two scans and the join that INTERSECT would need.
    """
    month_start = day.replace(day=1)
    previous_month_start = (month_start - timedelta(days=1)).replace(day=1)
    month_end = day.replace(day=monthrange(day.year, day.month)[1])
    ledger = between(
        completed_transactions(read_table(spark, input_dir, "bank_transactions")),
        previous_month_start,
        month_end,
    )
    is_current_month = col("created_at") >= timestamp_literal(month_start)
    return ledger.groupBy(*_PAIR_COLUMNS).agg(
        bool_or(is_current_month).alias("this_month"),
        bool_or(~is_current_month).alias("last_month"),
    )
