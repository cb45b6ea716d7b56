"""Compaction and date-range reads for the append-only audit log."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, to_date

from tallyhouse.functions.dates import in_date_range
from tallyhouse.functions.money import zero_if_null
from tallyhouse.plans.layouts import compact_table
from tallyhouse.policy import REPORT_DATE
from tallyhouse.sources.snapshot import Snapshot


def compact_audit_trail(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the audit log's appended files into daily partitions, sorted by timestamp.

    Returns the control totals of the compacted log. Readers see the old files until compaction completes.
    """
    return control_totals(
        compact_table(spark, input_dir, output_dir, table="audit_log")
    )


def audit_records_between(
    spark: SparkSession,
    input_dir: str,
    *,
    first: date = REPORT_DATE,
    last: date = REPORT_DATE
) -> DataFrame:
    """Return the audit records in a date range. If the log is compacted, other daily partitions are pruned."""
    audit_log_df = Snapshot(spark, input_dir).read("audit_log", days=(first, last))
    return audit_log_df.filter(in_date_range(col("changed_at"), first, last))


def control_totals(audit_log_df: DataFrame) -> DataFrame:
    """Compute the record count, id range and total JSON image length per date, table and action."""
    image_length = zero_if_null(length("old_values")).cast("bigint") + zero_if_null(
        length("new_values")
    )
    return audit_log_df.groupBy(
        to_date("changed_at").alias("audit_date"), "table_name", "action"
    ).agg(
        count("*").alias("record_count"),
        F.min("log_id").alias("first_log_id"),
        F.max("log_id").alias("last_log_id"),
        F.sum(image_length).alias("image_length"),
    )
