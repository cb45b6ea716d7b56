"""Transaction counts and volumes per day and type."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc_nulls_last,
    lag,
    to_date,
)

from tallyhouse.functions.money import TOTAL_TYPE, zero_if_null, safe_divide, total
from tallyhouse.operators.views import define_view
from tallyhouse.plans.ledger import completed_transactions
from tallyhouse.sources.snapshot import read_table

DAY_AND_TYPE_COLUMNS = ("transaction_date", "type")


def daily_transaction_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the count, volume, average, running totals and growth per day and type, newest date first.

    Also registers the report as the SQL view `daily_transaction_report`.
    """
    return define_view(
        "daily_transaction_report",
        build_daily_report(read_table(spark, input_dir, "bank_transactions")),
    )


def aggregate_daily_volumes(ledger: DataFrame) -> DataFrame:
    """Compute the count, sum and mean of completed transactions per day and type. Supports streaming input."""
    return (
        completed_transactions(ledger)
        .groupBy(to_date("created_at").alias("transaction_date"), "type")
        .agg(
            count("*").alias("transaction_count"),
            total("amount_kzt").alias("volume_kzt"),
        )
        .withColumn(
            "average_kzt", col("volume_kzt").cast("double") / col("transaction_count")
        )
    )


def build_daily_report(ledger: DataFrame) -> DataFrame:
    """Build the `daily_transaction_report` DataFrame. A null date or type forms its own group and sorts last.

    The window functions run on one row per calendar day and type, so their input does not grow with
    the number of transactions.
    """
    date_order, type_order = map(asc_nulls_last, DAY_AND_TYPE_COLUMNS)
    type_window = Window.partitionBy("type").orderBy(date_order)
    volume = col("volume_kzt")
    previous_volume = lag(volume).over(type_window)
    report = aggregate_daily_volumes(ledger).withColumns(
        {
            "running_count": F.sum("transaction_count").over(type_window),
            "running_volume_kzt": F.sum(volume).over(type_window),
            "overall_volume_kzt": F.sum(volume).over(
                Window.orderBy(date_order, type_order)
            ),
            "growth_percent": zero_if_null(
                safe_divide((volume - previous_volume) * 100, previous_volume, 2)
            ).cast(TOTAL_TYPE),
        }
    )
    return report.orderBy(desc_nulls_last("transaction_date"), type_order)
