"""Compaction of tables fragmented by appends and merges."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.layout import TableLayout
from tallyhouse.sources.tables import DAY_PARTITION_COLUMNS
from tallyhouse.sources.warehouse import Warehouse


def compact_table(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    table: str = "bank_transactions"
) -> DataFrame:
    """Rewrite a table into a single directory and return its rows.

    The ledger, the audit log and the feed are partitioned by day, so a daily report reads only one
    partition and a merge into recent rows does not rewrite the other partitions.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    time_col = DAY_PARTITION_COLUMNS.get(table)
    key_col = warehouse.read(table).columns[0]
    warehouse.compact(
        table,
        (
            TableLayout(by_day_of=time_col, sort_by=[time_col, key_col])
            if time_col
            else None
        ),
    )
    return warehouse.read(table)
