"""Narrow lookup tables, sorted by their search key so that a point lookup skips most row groups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, inline, isnotnull, lower

from tallyhouse.functions import documents
from tallyhouse.plans.ledger import by_number, deduplicate_requests, look_up_account
from tallyhouse.sources.layout import TableLayout
from tallyhouse.sources.warehouse import Warehouse


def email_lookup_table(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish `customers_by_email`, keyed by lowercased email, and match employees against it."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    email_key = lower("email").alias("email_key")
    customers_df = warehouse.read("bank_customers").filter(isnotnull("email"))
    lookup_df = _publish_sorted(
        warehouse,
        "customers_by_email",
        customers_df.select(email_key, "customer_id", "full_name"),
    )
    employees_df = warehouse.read("employees").select("emp_id", email_key)
    return employees_df.join(lookup_df, "email_key").select(
        "emp_id", "customer_id", "email_key", "full_name"
    )


def active_account_lookup(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish `active_accounts`, keyed by account number, and use it to resolve each transfer request's receiver."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    active_accounts_df = warehouse.read("bank_accounts").filter("is_active")
    lookup_df = _publish_sorted(
        warehouse,
        "active_accounts",
        active_accounts_df.select("account_number", "account_id", "customer_id"),
    )
    requests_df = deduplicate_requests(
        warehouse.read("payment_requests"), "transfer", "to_account_number"
    )
    resolved_df = look_up_account(
        requests_df,
        by_number(lookup_df, "customer_id"),
        "to_account_number",
        "receiver",
    )
    return resolved_df.select("request_id", "receiver.*")


def payee_tin_lookup(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish `customers_by_tin` and look up every taxpayer identification number (TIN) in the salary batches."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    customers_df = warehouse.read("bank_customers").select(
        "tin", "customer_id", "full_name", "status"
    )
    lookup_df = _publish_sorted(warehouse, "customers_by_tin", customers_df)
    batches_df = deduplicate_requests(
        warehouse.read("payment_requests"), "payroll", "payments_json"
    )
    payments_df = batches_df.select(
        inline(documents.parse_literal_array(col("payments_json"), ["iin"]))
    )
    tin_counts_df = payments_df.groupBy(
        documents.cast_literal(col("iin"), "string").alias("tin")
    ).agg(count("*").alias("mentions"))
    return tin_counts_df.dropna().join(lookup_df, "tin", "left")


def _publish_sorted(warehouse: Warehouse, table_name: str, df: DataFrame) -> DataFrame:
    """Publish `df` sorted by its first two columns (the search key and an id) and return the published table."""
    warehouse.publish(
        {table_name: df}, layouts={table_name: TableLayout(sort_by=df.columns[:2])}
    )
    return warehouse.read(table_name)
