"""Bulk updates to bank customers, with audit logging."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count_if, isnull, lit

from tallyhouse.functions.dates import timestamp_literal
from tallyhouse.operators.joins import flag_matches, union_all
from tallyhouse.operators.mutations import MutationResult, default_value, update
from tallyhouse.plans.audit.records import to_audit_log_rows, with_audit_columns
from tallyhouse.plans.reports.suspicious import filter_large_transactions
from tallyhouse.policy import LARGE_AMOUNT_THRESHOLD, REPORT_TIME
from tallyhouse.sources.scratch import materialize, scoped
from tallyhouse.sources.tables import BANK_CUSTOMERS
from tallyhouse.sources.warehouse import Warehouse

_REVIEW_FLAG_COLUMNS = ("sent_large", "all_inactive")


@scoped
def update_customers_audited(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    large_amount: int = LARGE_AMOUNT_THRESHOLD,
    changed_by: str = "compliance",
    as_of: datetime = REPORT_TIME,
    run: str = "",
) -> DataFrame:
    """Backfill missing limits, freeze senders of large amounts and block customers with only inactive accounts.

    Each statement operates on the result of the previous one. Every matched row is written to the audit
    log with its before and after images, in the same commit as the update. Applied once per `run` name;
    returns the audited changes.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    step = f"customer review above {large_amount} {run}"
    if not warehouse.done(step):
        customers_df, changes_df = _build_review_mutation(
            materialize(_read_customers_with_flags(warehouse, large_amount))
        )
        audit_metadata = {
            "changed_by": lit(changed_by),
            "changed_at": timestamp_literal(as_of),
        }
        audit_df = with_audit_columns(changes_df, "customer_id").withColumns(
            audit_metadata
        )
        log_df = to_audit_log_rows(
            audit_df,
            "customers",
            ["statement_no", "record_id"],
            warehouse.last_id("audit_log"),
        )
        result_df = audit_df.selectExpr(
            "statement_no",
            "new.customer_id",
            "old.status AS old_status",
            "new.status AS new_status",
            "old.daily_limit_kzt AS old_limit_kzt",
            "new.daily_limit_kzt AS new_limit_kzt",
            "old_values",
            "new_values",
        )
        warehouse.publish(
            {"bank_customers": customers_df},
            {"audit_log": log_df},
            step=step,
            returning=result_df,
        )
    return warehouse.returned(step)


def _read_customers_with_flags(warehouse: Warehouse, large_amount: int) -> DataFrame:
    senders_df = filter_large_transactions(
        warehouse.read("bank_transactions"), large_amount
    ).select("account_id")
    accounts_df = flag_matches(
        warehouse.read("bank_accounts"), ["account_id"], senders_df, "sent_large"
    )
    flags_df = accounts_df.groupBy("customer_id").agg(
        bool_or("sent_large"), count_if("is_active") == 0
    )
    return warehouse.read("bank_customers").join(
        flags_df.toDF("customer_id", *_REVIEW_FLAG_COLUMNS), "customer_id", "left"
    )


def _build_review_mutation(customers_df: DataFrame) -> MutationResult:
    statements = [
        (
            {"daily_limit_kzt": default_value(BANK_CUSTOMERS["daily_limit_kzt"])},
            isnull("daily_limit_kzt"),
        ),
        ({"status": lit("frozen")}, (col("status") == "active") & col("sent_large")),
        ({"status": lit("blocked")}, col("all_inactive")),
    ]
    change_dfs = []
    for statement_no, (assignments, condition) in enumerate(statements, 1):
        customers_df, changes_df = update(customers_df, assignments, condition)
        row_images = (
            col(side).dropFields(*_REVIEW_FLAG_COLUMNS).alias(side)
            for side in ("old", "new")
        )
        change_dfs.append(
            changes_df.select(lit(statement_no).alias("statement_no"), *row_images)
        )
    return MutationResult(
        customers_df.drop(*_REVIEW_FLAG_COLUMNS), union_all(change_dfs)
    )
