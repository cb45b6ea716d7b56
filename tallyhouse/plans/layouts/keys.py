"""Lookups of account numbers, taxpayer identification numbers (TINs) and emails in a prebuilt index table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, lower, struct, when

from tallyhouse.functions import documents
from tallyhouse.functions.money import zero_if_null
from tallyhouse.sources.layout import TableLayout
from tallyhouse.sources.snapshot import Snapshot
from tallyhouse.sources.warehouse import Warehouse

STORED_KEYS_TABLE = "stored_keys"

# JSON fields in audit records that contain a lookup key, grouped by key kind.
_FIELDS_BY_KEY_KIND = {
    "account_number": (
        "account_number",
        "from_account",
        "to_account",
        "company_account",
    ),
    "tin": ("tin", "employee_iin"),
    "email": ("email",),
}


def build_stored_keys(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish `stored_keys`, an index of active account numbers, customer TINs and lowercased emails.

    Each key has one row with its match count and lowest matching id. The table is partitioned by
    key kind and sorted by key, so a point lookup reads one row group.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    accounts_df = warehouse.read("bank_accounts").filter("is_active")
    account_keys_df = accounts_df.selectExpr(
        "'account_number' AS key_kind",
        "account_number AS key",
        "account_id",
        "customer_id",
    )
    customer_keys_df = warehouse.read("bank_customers").selectExpr(
        "stack(2, 'tin', tin, 'email', lower(email))", "bigint(NULL)", "customer_id"
    )
    index_df = (
        account_keys_df.union(customer_keys_df)
        .dropna(subset="key")
        .groupBy("key_kind", "key")
        .agg(
            count("*").alias("match_count"),
            F.min(struct("account_id", "customer_id")).alias("first"),
        )
        .select("key_kind", "key", "match_count", "first.*")
    )
    warehouse.publish(
        {STORED_KEYS_TABLE: index_df},
        layouts={
            STORED_KEYS_TABLE: TableLayout(partition_by=["key_kind"], sort_by=["key"])
        },
    )
    return warehouse.read(STORED_KEYS_TABLE)


def lookup_key(
    spark: SparkSession,
    input_dir: str,
    *,
    kind: str = "account_number",
    value: str = ""
) -> DataFrame:
    """Look up one `account_number`, `tin` or `email`. `input_dir` must be the output directory of `build_stored_keys`."""
    search_keys_df = spark.range(1, numPartitions=1).select(
        lit(kind).alias("key_kind"), lit(value).alias("key_value")
    )
    key_filter = (col("key_kind") == kind) & (
        col("key") == _normalize_key(lit(kind), lit(value))
    )
    return look_up_keys(
        Snapshot(spark, input_dir).read(STORED_KEYS_TABLE).filter(key_filter),
        search_keys_df,
    )


def lookup_stored_keys(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Look up every key referenced in the audit log's `new_values`. `stored_keys` is built only if it is missing."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    if warehouse.has(STORED_KEYS_TABLE):
        index_df = warehouse.read(STORED_KEYS_TABLE)
    else:
        index_df = build_stored_keys(spark, input_dir, warehouse.output_dir)
    return look_up_keys(index_df, _extract_referenced_keys(warehouse.read("audit_log")))


def look_up_keys(index_df: DataFrame, search_keys_df: DataFrame) -> DataFrame:
    """Add `match_count`, `account_id` and `customer_id` from the index to each (`key_kind`, `key_value`) row."""
    normalized_df = search_keys_df.withColumn(
        "key", _normalize_key(col("key_kind"), col("key_value"))
    )
    return normalized_df.join(index_df, ["key_kind", "key"], "left").select(
        *search_keys_df.columns,
        zero_if_null("match_count").alias("match_count"),
        "account_id",
        "customer_id"
    )


def _normalize_key(kind: Column, value: Column) -> Column:
    return when(kind == "email", lower(value)).otherwise(value)


def _extract_referenced_keys(audit_log_df: DataFrame) -> DataFrame:
    kind_by_field = {
        field: kind for kind, fields in _FIELDS_BY_KEY_KIND.items() for field in fields
    }
    parsed_df = documents.parse_once(
        audit_log_df, "image", documents.values(col("new_values"), kind_by_field)
    )
    key_structs = (
        struct(
            lit(kind).alias("key_kind"),
            documents.string_value(col("image")[field]).alias("key_value"),
        )
        for field, kind in kind_by_field.items()
    )
    return parsed_df.select(inline(array(*key_structs))).dropna().distinct()
