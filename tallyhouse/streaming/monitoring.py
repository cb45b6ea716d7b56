"""Transaction monitoring streams over the ledger.

These streams use no watermark, so rows and state are never dropped: a backdated row must update its
hourly or daily aggregate no matter how late it arrives.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.plans.ledger import join_account_owners
from tallyhouse.plans.reports import suspicious
from tallyhouse.plans.reports.volumes import (
    DAY_AND_TYPE_COLUMNS,
    aggregate_daily_volumes,
)
from tallyhouse.policy import (
    LARGE_AMOUNT_THRESHOLD,
    MAX_TRANSACTIONS_PER_HOUR,
    RAPID_INTERVAL_SECONDS,
)
from tallyhouse.sources.merge import Merge
from tallyhouse.sources.scratch import materialize, scoped
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.replay import DEFAULT_NUM_BATCHES, replay, replay_in_order
from tallyhouse.streaming.sinks import (
    append_sink,
    publish_sink,
    read_appended,
    upsert_sink,
)


def daily_volume(ledger: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert daily aggregates into `daily_volume`. The streaming state holds one row per day and type."""
    return upsert_sink(
        aggregate_daily_volumes(ledger), warehouse, "daily_volume", DAY_AND_TYPE_COLUMNS
    )


def hourly_velocity(
    ledger: DataFrame,
    warehouse: Warehouse,
    max_per_hour: int = MAX_TRANSACTIONS_PER_HOUR,
) -> DataStreamWriter:
    """Upsert high per-account hourly counts into `busy_hours`. Counts only increase, so alerts are never retracted."""
    high_frequency_df = suspicious.busy_hours(
        suspicious.filter_timestamped_transactions(ledger), max_per_hour
    )
    return upsert_sink(
        high_frequency_df, warehouse, "busy_hours", ["account_id", "hour_start"]
    )


def large_alerts(
    ledger: DataFrame, warehouse: Warehouse, large_amount: int = LARGE_AMOUNT_THRESHOLD
) -> DataStreamWriter:
    """Append large transactions to `large_alerts`, enriched with sender details as of the start of the stream."""
    senders_df = materialize(
        join_account_owners(
            warehouse.read("bank_accounts"), warehouse.read("bank_customers")
        )
    )
    alerts_df = (
        suspicious.filter_large_transactions(ledger, large_amount)
        .join(senders_df, "account_id")
        .select(
            "transaction_id",
            "created_at",
            "amount_kzt",
            "account_number",
            "full_name",
            "tin",
        )
    )
    return append_sink(alerts_df, warehouse, "large_alerts")


def rapid_alerts(
    ledger: DataFrame, warehouse: Warehouse, rapid_seconds: int = RAPID_INTERVAL_SECONDS
) -> DataStreamWriter:
    """Append transactions within `rapid_seconds` of the same account's previous one to `rapid_alerts`.

    Micro-batches must arrive in ID order. Each account's latest timestamp is stored in the
    `latest_activity` table, because keyed streaming state would send all rows of a hot account to one task.
    """

    def flag_batch(batch_df: DataFrame) -> None:
        batch_activity_df = batch_df.selectExpr("account_id", "created_at AS latest_at")
        prior_activity_df = batch_activity_df.limit(0)
        if warehouse.has("latest_activity"):
            senders_df = batch_df.select("account_id").distinct()
            prior_activity_df = materialize(
                warehouse.read("latest_activity").join(
                    senders_df, "account_id", "left_semi"
                )
            )
        enriched_df = suspicious.with_latest_prior_timestamp(batch_df).join(
            prior_activity_df, "account_id", "left"
        )
        enriched_df = enriched_df.withColumn(
            "latest_earlier_at", greatest("latest_earlier_at", "latest_at")
        )
        alerts_df = suspicious.filter_rapid_transactions(
            enriched_df, rapid_seconds
        ).select(
            "transaction_id",
            "account_id",
            "created_at",
            "latest_earlier_at",
            "gap_micros",
        )
        latest_df = (
            batch_activity_df.union(prior_activity_df)
            .groupBy("account_id")
            .agg(F.max("latest_at").alias("latest_at"))
        )
        warehouse.publish(
            append={"rapid_alerts": alerts_df},
            merge={"latest_activity": Merge(latest_df, ["account_id"])},
        )

    return publish_sink(
        suspicious.filter_timestamped_transactions(ledger),
        warehouse,
        "rapid_alerts",
        flag_batch,
    )


@scoped
def stream_daily_volume(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Stream the ledger and maintain the transaction count, volume and mean per day and type."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    replay(warehouse, "bank_transactions", daily_volume, batches)
    return warehouse.read("daily_volume")


@scoped
def stream_hourly_velocity(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    max_per_hour: int = MAX_TRANSACTIONS_PER_HOUR,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Stream the ledger and return every clock hour in which an account exceeded the hourly transaction limit."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    build_stream = partial(hourly_velocity, max_per_hour=max_per_hour)
    replay(warehouse, "bank_transactions", build_stream, batches)
    return warehouse.read("busy_hours")


@scoped
def stream_large_alerts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    large_amount: int = LARGE_AMOUNT_THRESHOLD,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Stream the ledger and emit one alert with sender details for each large transaction."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    replay(
        warehouse,
        "bank_transactions",
        partial(large_alerts, large_amount=large_amount),
        batches,
    )
    return read_appended(warehouse, "large_alerts")


@scoped
def stream_rapid_transactions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    rapid_seconds: int = RAPID_INTERVAL_SECONDS,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Stream the ledger and flag transactions made in rapid succession from the same account."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    replay_in_order(
        warehouse,
        "bank_transactions",
        partial(rapid_alerts, rapid_seconds=rapid_seconds),
        batches,
    )
    return warehouse.read("rapid_alerts")
