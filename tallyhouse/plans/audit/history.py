"""Row history derived from the before and after images in the audit log."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, map_filter, map_zip_with, struct

from tallyhouse.functions import documents
from tallyhouse.functions.conditions import first_matching_label
from tallyhouse.functions.dates import timestamp_literal
from tallyhouse.operators.ordered import with_previous_row
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.snapshot import read_table
from tallyhouse.sources.tables import MONEY_TYPE

_ACCOUNT_FIELDS = {"currency": "string", "balance": MONEY_TYPE, "is_active": "boolean"}


def accounts_as_of(
    spark: SparkSession, input_dir: str, *, as_of: datetime = datetime(2024, 5, 15)
) -> DataFrame:
    """Reconstruct each audited account at `as_of` from its latest after image up to that time.

    Only the latest image of each account is parsed.
    """
    latest_df = (
        _read_account_records(spark, input_dir)
        .filter(
            col("action").isin("INSERT", "UPDATE", "DELETE")
            & (col("changed_at") <= timestamp_literal(as_of))
        )
        .groupBy("account_id")
        .agg(F.max(struct("log_id", "action", "new_values")).alias("last"))
        .filter(col("last.action") != "DELETE")
    )
    parsed_df = documents.parse_once(
        latest_df,
        "image",
        documents.parse_literals(col("last.new_values"), _ACCOUNT_FIELDS),
    )
    fields = (
        documents.cast_literal(col("image")[name], dtype).alias(name)
        for name, dtype in _ACCOUNT_FIELDS.items()
    )
    return parsed_df.select("account_id", "last.log_id", *fields)


def audit_trail_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find records whose old balance differs from the new balance in the account's previous record.

    A mismatch indicates a missing audit record.
    """

    def extract_balance(image_col: str) -> Column:
        return documents.cast_literal(col(image_col)["balance"], MONEY_TYPE)

    records_df = _read_account_records(spark, input_dir)
    for image_col in ("old", "new"):
        records_df = documents.parse_once(
            records_df,
            image_col,
            documents.parse_literals(col(f"{image_col}_values"), ["balance"]),
        )
    balances_df = materialize(
        records_df.select(
            "log_id",
            "account_id",
            extract_balance("old").alias("found_balance"),
            extract_balance("new").alias("balance"),
        )
    )
    return (
        with_previous_row(
            balances_df, ["account_id"], ["log_id"], ["balance"], "before"
        )
        .filter(col("before.balance") != col("found_balance"))
        .selectExpr(
            "log_id",
            "account_id",
            "before.log_id AS previous_log_id",
            "before.balance AS expected_balance",
            "found_balance",
        )
    )


def audit_field_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the fields added, removed or changed by each audited update, across all tables."""

    def classify_change(_: Column, old: Column, new: Column) -> Column:
        return first_matching_label(
            {
                "added": old.isNull(),
                "removed": new.isNull(),
                "changed": ~documents.json_equal(old, new),
            }
        )

    images = (
        documents.parse_value_map(col(name)) for name in ("old_values", "new_values")
    )
    changes = map_filter(
        map_zip_with(*images, classify_change),
        lambda _, change_kind: change_kind.isNotNull(),
    )
    return (
        read_table(spark, input_dir, "audit_log")
        .filter("action = 'UPDATE' AND old_values != new_values")
        .select("*", explode(changes).alias("field_name", "change_kind"))
        .select("log_id", "field_name", "table_name", "record_id", "change_kind")
    )


def _read_account_records(spark: SparkSession, input_dir: str) -> DataFrame:
    records_df = read_table(spark, input_dir, "audit_log").filter(
        col("table_name") == "accounts"
    )
    return records_df.withColumnRenamed("record_id", "account_id")
