"""Copies of the ledger partitioned by date or bucketed by account."""

from datetime import date, timedelta
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    isnull,
    struct,
    to_date,
    when,
)

from tallyhouse.functions.dates import epoch_micros
from tallyhouse.functions.money import zero_if_null, total
from tallyhouse.operators.joins import per_key
from tallyhouse.operators.ordered import descending, number_rows
from tallyhouse.plans.ledger import completed_transfers, outgoing_transactions
from tallyhouse.policy import REPORT_DATE
from tallyhouse.sources.layout import TableLayout
from tallyhouse.sources.warehouse import Warehouse

ROWS_PER_BUCKET = 5_000_000
# Bucketing has little benefit below the minimum. The maximum is Spark's default limit.
MIN_BUCKETS = 8
MAX_BUCKETS = 100_000


def recent_transfers_clustered(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    day: date = REPORT_DATE,
    days: int = 7,
) -> DataFrame:
    """Publish the ledger partitioned by date as `ledger_by_date`, then return recent transfers from that copy."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    ledger_df = warehouse.read("bank_transactions").withColumn(
        "created_on", to_date("created_at")
    )
    layout = TableLayout(
        partition_by=["created_on"],
        sort_by=["status", "type", "created_at", "transaction_id"],
    )
    warehouse.publish({"ledger_by_date": ledger_df}, layouts={"ledger_by_date": layout})
    return transfers_since(warehouse, day - timedelta(days=days))


def transfers_since(warehouse: Warehouse, start_date: date) -> DataFrame:
    """Return completed transfers on or after `start_date`, numbered newest first. Older partitions are pruned."""
    recent_df = completed_transfers(warehouse.read("ledger_by_date")).filter(
        col("created_on") >= start_date
    )
    projected_df = recent_df.select(
        "transaction_id", "from_account_id", "to_account_id", "amount_kzt", "created_at"
    )
    newest_first = [
        descending(epoch_micros(col("created_at"))),
        descending("transaction_id"),
    ]
    return number_rows(projected_df, newest_first, "sort_no")


def account_activity_bucketed(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the ledger and accounts with matching bucketing, then aggregate outgoing transactions per account."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    bucket_by_account(warehouse)
    return account_activity(warehouse)


def bucket_by_account(warehouse: Warehouse) -> None:
    """Publish `ledger_by_account` and `accounts_by_id`, both bucketed by account id.

    A single task reads each bucket, so skewed senders (those with more rows than the average bucket)
    go to the `sender_class` partition 'busy', which can be read file by file. There are always fewer
    skewed senders than buckets.
    """
    ledger_df = warehouse.read("bank_transactions")
    row_count = ledger_df.count()
    num_buckets = min(max(ceil(row_count / ROWS_PER_BUCKET), MIN_BUCKETS), MAX_BUCKETS)
    skewed_senders_df = (
        ledger_df.groupBy(col("from_account_id").alias("busy_id"))
        .count()
        .filter(col("count") > row_count / num_buckets)
    )
    classified_df = ledger_df.join(
        broadcast(skewed_senders_df), expr("from_account_id <=> busy_id"), "left"
    ).select(
        *ledger_df.columns,
        when(isnull("count"), "regular").otherwise("busy").alias("sender_class"),
    )
    ledger_layout = TableLayout(
        partition_by=["sender_class"],
        sort_by=["from_account_id", "transaction_id"],
        bucket_by="from_account_id",
        buckets=num_buckets,
    )
    accounts_layout = TableLayout(
        sort_by=["account_id"], bucket_by="account_id", buckets=num_buckets
    )
    warehouse.publish(
        {
            "ledger_by_account": classified_df,
            "accounts_by_id": warehouse.read("bank_accounts"),
        },
        layouts={"ledger_by_account": ledger_layout, "accounts_by_id": accounts_layout},
    )


def account_activity(warehouse: Warehouse) -> DataFrame:
    """Summarize outgoing transactions per account. Non-skewed senders are aggregated and joined without a shuffle."""
    outgoing_df = outgoing_transactions(warehouse.read("ledger_by_account"))
    metrics = struct(
        count("*").alias("count"),
        total("amount_kzt").alias("kzt"),
        F.max("created_at").alias("last_at"),
    )
    regular_totals_df = (
        outgoing_df.filter("sender_class = 'regular'")
        .groupBy("account_id")
        .agg(metrics.alias("regular"))
    )
    skewed_totals_df = per_key(
        outgoing_df.filter("sender_class = 'busy'"),
        ["account_id"],
        metrics.alias("busy"),
    )
    activity = coalesce("regular", "busy")
    return (
        warehouse.read("accounts_by_id")
        .join(regular_totals_df, "account_id", "left")
        .join(broadcast(skewed_totals_df), "account_id", "left")
        .select(
            "account_id",
            "account_number",
            zero_if_null(activity["count"]).alias("sent_count"),
            zero_if_null(activity["kzt"]).alias("sent_kzt"),
            activity["last_at"].alias("last_sent_at"),
        )
    )
