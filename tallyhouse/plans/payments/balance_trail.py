"""Before and after images of the account row for each debit and credit in a journal with transaction ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    isnotnull,
    lit,
    rtrim,
    struct,
    substr,
)

from tallyhouse.functions import documents
from tallyhouse.functions.money import TOTAL_TYPE
from tallyhouse.operators.mutations import with_defaults
from tallyhouse.operators.ordered import earlier, running_sum
from tallyhouse.plans.audit.records import with_audit_columns
from tallyhouse.sources.tables import AUDIT_LOG


def build_balance_updates(
    journal_df: DataFrame,
    accounts_df: DataFrame,
    last_transaction_id: int,
    last_log_id: int,
) -> DataFrame:
    """Return a debit and a credit `leg` per payment, with the `account` JSON, old and new balance and a new `log_id`.

    Transaction ids are sequential and gapless, so log ids can be derived directly from them.
    """
    legs_df = journal_df.filter(isnotnull("transaction_id")).selectExpr(
        "request_id",
        "item_no",
        "requested_at",
        f"2 * (transaction_id - ({last_transaction_id})) + ({last_log_id}) AS credit_id",
        "stack(2, 'debit', from_account_id, CAST(-amount AS decimal(24,2)), 'credit', to_account_id, credited)"
        " AS (leg, account_id, delta)",
    )
    numbered_legs_df = legs_df.withColumn(
        "log_id", expr("credit_id - int(leg = 'debit')")
    )
    opening_balances_df = accounts_df.select(
        "account_id",
        "balance",
        _split_json_at_balance(accounts_df.columns).alias("account"),
    )
    return (
        earlier(
            numbered_legs_df, ["account_id"], ["log_id"], moved=running_sum("delta")
        )
        .join(opening_balances_df, "account_id")
        .selectExpr(
            "request_id",
            "item_no",
            "leg",
            "account_id",
            f"CAST(balance + moved AS {TOTAL_TYPE}) AS old_balance",
            f"CAST(balance + moved + delta AS {TOTAL_TYPE}) AS new_balance",
            "log_id",
            "requested_at",
            "account",
        )
    )


def build_audit_records(updates_df: DataFrame, changed_by: str) -> DataFrame:
    """Convert each balance update to an UPDATE record for `accounts` in the audit log schema."""

    def serialize_account(row_image: Column) -> Column:
        return concat(
            "account.head",
            coalesce(row_image["balance"].cast("string"), lit("null")),
            "account.tail",
        )

    row_images = {
        side: struct("account_id", col(f"{side}_balance").alias("balance"))
        for side in ("old", "new")
    }
    audit_metadata = {
        "table_name": lit("accounts"),
        "changed_by": lit(changed_by),
        "changed_at": col("requested_at"),
    }
    audit_df = with_audit_columns(
        updates_df.withColumns(row_images | audit_metadata),
        "account_id",
        serialize_account,
    )
    return with_defaults(audit_df, AUDIT_LOG).select(*AUDIT_LOG.columns)


def _split_json_at_balance(columns: list[str]) -> Column:
    """Split an account's JSON into the `head` and `tail` around the balance value, for reuse across its updates."""
    balance_index = columns.index("balance")
    placeholder = lit(0).alias("balance")
    head = documents.write(struct(*columns[:balance_index], placeholder))
    tail = documents.write(struct(placeholder, *columns[balance_index + 1 :]))
    return struct(
        rtrim(head, lit("0}")).alias("head"),
        substr(tail, lit(len('{"balance":0') + 1)).alias("tail"),
    )
