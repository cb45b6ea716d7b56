"""Jobs that process the account change log."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import changelog
from tallyhouse.plans.audit.records import to_audit_log_rows, with_audit_columns
from tallyhouse.plans.changes.merging import ACCOUNT_COLUMNS, merge_log
from tallyhouse.sources.scratch import materialize, scoped
from tallyhouse.sources.snapshot import read_table
from tallyhouse.sources.warehouse import Warehouse

AUDITED_CHANGES_TABLE = "audited_changes"


def classify_logged_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify each logged change as committed, undone to a savepoint, rolled back, still open or stray."""
    return changelog.classify_changes(
        _read_change_log(spark, input_dir), "account_id"
    ).select("seq", "txn_id", "end_seq", "fate")


@scoped
def apply_committed_changes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge committed changes into the accounts and publish them, skipping changes rolled back to a savepoint."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    merge_log(warehouse, warehouse.read("account_changes"))
    return warehouse.read("bank_accounts").select(*ACCOUNT_COLUMNS, "last_seq")


def audit_row_changes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one audit record per applied change, with the account's before and after images and who changed it.

    The change log is replayed against the accounts in `input_dir`. Only records not written by an
    earlier run are appended to the audit log.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    changes_df = changelog.committed_changes(
        _read_change_log(spark, input_dir), "account_id"
    )
    history_df = changelog.with_row_history(
        read_table(spark, input_dir, "bank_accounts"), changes_df, "account_id"
    )
    records_df = materialize(
        with_audit_columns(history_df, "account_id").selectExpr(
            "commit_seq",
            "seq",
            "record_id",
            "action",
            "old.balance AS old_balance",
            "new.balance AS new_balance",
            "old_values",
            "new_values",
            "changed_by",
            "changed_at",
        )
    )
    new_records_df = records_df
    if warehouse.has(AUDITED_CHANGES_TABLE):
        new_records_df = materialize(
            records_df.join(warehouse.read(AUDITED_CHANGES_TABLE), "seq", "left_anti")
        )
    audit_rows_df = to_audit_log_rows(
        new_records_df,
        "accounts",
        ["commit_seq", "seq"],
        warehouse.last_id("audit_log"),
    )
    warehouse.publish(
        append={
            "audit_log": audit_rows_df,
            AUDITED_CHANGES_TABLE: new_records_df.select("seq"),
        }
    )
    return records_df.drop("commit_seq")


def _read_change_log(spark: SparkSession, input_dir: str) -> DataFrame:
    return materialize(read_table(spark, input_dir, "account_changes").distinct())
