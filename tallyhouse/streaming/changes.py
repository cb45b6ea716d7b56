"""Change data capture (CDC) streams over the account change log."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, struct, upper, when
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions import documents
from tallyhouse.operators.changelog import is_row_change
from tallyhouse.plans.changes.merging import ACCOUNT_COLUMNS, merge_log
from tallyhouse.sources.scratch import scoped
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.replay import DEFAULT_NUM_BATCHES, replay, replay_in_order
from tallyhouse.streaming.sinks import append_sink, publish_sink, read_appended


def audit_trail(log: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append a record to `change_trail` for each row change, whether or not its transaction commits.

    Rows can be redelivered at any time, so the deduplication state retains every `seq` indefinitely.
    """
    has_after_image = (col("op") != "delete") & isnotnull("new_row")
    audit_df = (
        log.filter(is_row_change("account_id"))
        .dropDuplicates(["seq"])
        .select(
            "seq",
            "txn_id",
            col("account_id").alias("record_id"),
            upper("op").alias("action"),
            when(has_after_image, col("new_row.balance")).alias("new_balance"),
            when(
                has_after_image, documents.write(struct("account_id", "new_row.*"))
            ).alias("new_values"),
            "changed_by",
            "changed_at",
        )
    )
    return append_sink(audit_df, warehouse, "change_trail")


def account_copy(log: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Merge the change log into the accounts table. Micro-batches must arrive in `seq` order."""
    return publish_sink(log, warehouse, "account_copy", partial(merge_log, warehouse))


@scoped
def stream_audit_trail(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Stream the change log and append one audit record for every row change."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    replay(warehouse, "account_changes", audit_trail, batches)
    return read_appended(warehouse, "change_trail")


@scoped
def stream_apply_changes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Stream the change log into a replica of the accounts table, buffering each transaction until it commits."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    replay_in_order(warehouse, "account_changes", account_copy, batches)
    return warehouse.read("bank_accounts").select(*ACCOUNT_COLUMNS, "commit_seq")
