"""Salary batch summaries derived from the audit log."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, to_date

from tallyhouse.functions import documents
from tallyhouse.functions.money import total
from tallyhouse.operators.views import MaterializedView
from tallyhouse.sources.tables import MONEY_TYPE
from tallyhouse.sources.warehouse import Warehouse

_FIELD_TYPES = {
    "type": "string",
    "company_account": "string",
    "company_currency": "string",
    "successful": "int",
    "failed": "int",
    "total_amount": MONEY_TYPE,
}


def batch_processing_summary(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh and return the materialized view of salary batches per day, company and currency."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    view = MaterializedView(
        warehouse,
        "batch_processing_summary",
        lambda: batch_summary(warehouse.read("audit_log")),
    )
    return view.refresh()


def batch_summary(audit_log: DataFrame) -> DataFrame:
    """Build the `batch_processing_summary` report, skipping values that cannot be parsed."""
    payload = col("new_values")
    batch_records = audit_log.filter(
        "table_name = 'batch_processing' AND action = 'INSERT'"
    ).filter(documents.may_contain(payload, {"type": "batch_summary"}))

    def get_field(name: str) -> Column:
        return documents.cast_literal(col("fields")[name], _FIELD_TYPES[name])

    return (
        documents.parse_once(
            batch_records, "fields", documents.parse_literals(payload, _FIELD_TYPES)
        )
        .filter(get_field("type") == "batch_summary")
        .groupBy(
            to_date("changed_at").alias("processing_date"),
            get_field("company_account").alias("company_account"),
            get_field("company_currency").alias("currency"),
        )
        .agg(
            count("*").alias("batch_count"),
            F.sum(get_field("successful")).alias("total_successful"),
            F.sum(get_field("failed")).alias("total_failed"),
            total(get_field("total_amount")).alias("total_amount"),
            F.max("changed_at").alias("last_processed"),
        )
    )
