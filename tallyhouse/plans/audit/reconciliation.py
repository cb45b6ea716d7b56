"""Reconciliation of ledger transfers against their audit records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, isnull, lit, struct

from tallyhouse.functions import documents
from tallyhouse.functions.conditions import any_of, first_matching_label
from tallyhouse.functions.money import zero_if_null
from tallyhouse.sources.snapshot import read_tables
from tallyhouse.sources.tables import MONEY_TYPE

_AUDITED_FIELDS = {
    "amount": MONEY_TYPE,
    **dict.fromkeys(("currency", "from_account", "to_account", "status"), "string"),
}
# Salary payments are excluded because they are audited under their batch, not as transfers.
_REQUIRES_AUDIT_FILTER = "type = 'transfer' AND status = 'completed' AND startswith(description, 'SALARY: ') IS NOT TRUE"


def reconcile_ledger_with_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find completed transfers without an audit record, records without a ledger row, and mismatched pairs.

    Each transaction gets the first matching `finding`, or `agrees` if there is no discrepancy.
    Comparisons are null-safe, and missing or unparseable values are treated as null.
    """
    ledger_df, audit_log_df, accounts_df = read_tables(
        spark, input_dir, "bank_transactions", "audit_log", "bank_accounts"
    )
    flagged_df = ledger_df.withColumns(
        {"booked": lit(True), "needs_record": expr(_REQUIRES_AUDIT_FILTER)}
    )
    joined_df = flagged_df.join(
        _summarize_audit_records(audit_log_df), "transaction_id", "full"
    ).filter("needs_record OR record_count > 0")
    for account_col in ("from_account", "to_account"):
        account_numbers_df = accounts_df.select("account_id", "account_number").toDF(
            f"{account_col}_id", account_col
        )
        joined_df = joined_df.join(account_numbers_df, f"{account_col}_id", "left")

    def has_mismatch(*field_names: str) -> Column:
        return any_of(~col("last")[name].eqNullSafe(col(name)) for name in field_names)

    finding_conditions = {
        "unaudited": isnull("record_count"),
        "unbooked": isnull("booked"),
        "repeated": col("record_count") > 1,
        "unreadable": ~col("last.readable"),
        "amount_differs": has_mismatch("amount", "currency"),
        "party_differs": has_mismatch("from_account", "to_account"),
        "status_differs": has_mismatch("status"),
        "agrees": lit(True),
    }
    record_count = zero_if_null("record_count").alias("record_count")
    return joined_df.select(
        "transaction_id",
        record_count,
        "last.log_id",
        first_matching_label(finding_conditions).alias("finding"),
    )


def _summarize_audit_records(audit_log_df: DataFrame) -> DataFrame:
    """Return each transaction's `record_count` and a struct `last` with the fields of its latest record."""
    records_df = audit_log_df.filter(
        "table_name = 'transactions' AND action = 'INSERT' AND record_id != 0"
    )
    parsed_df = documents.parse_once(
        records_df,
        "image",
        documents.parse_literals(col("new_values"), _AUDITED_FIELDS),
    )
    fields = (
        documents.cast_literal(col("image")[name], dtype).alias(name)
        for name, dtype in _AUDITED_FIELDS.items()
    )
    latest_record = F.max(
        struct("log_id", isnotnull("image").alias("readable"), *fields)
    ).alias("last")
    return parsed_df.groupBy(col("record_id").alias("transaction_id")).agg(
        count("*").alias("record_count"), latest_record
    )
