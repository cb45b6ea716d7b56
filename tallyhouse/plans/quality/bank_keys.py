"""Check the bank tables' unique key and string length constraints, which are not enforced at load time."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, length, lit, when

from tallyhouse.functions.money import zero_if_null
from tallyhouse.operators.joins import per_key, union_all
from tallyhouse.operators.uniqueness import Key, is_key_non_null, key_text
from tallyhouse.sources.warehouse import Warehouse

VIOLATIONS_TABLE = "bank_key_breaches"

UNIQUE_KEYS = {
    "tin_unique": ("bank_customers", ["tin"]),
    "account_number_unique": ("bank_accounts", ["account_number"]),
    "rate_start_unique": (
        "exchange_rates",
        ["from_currency", "to_currency", "valid_from"],
    ),
}
# Values are (table, column, min length, max length), with lengths in code points.
LENGTH_CONSTRAINTS = {
    "tin_length": ("bank_customers", "tin", 12, 12),
    "full_name_width": ("bank_customers", "full_name", 0, 100),
    "phone_width": ("bank_customers", "phone", 0, 20),
    "email_width": ("bank_customers", "email", 0, 100),
    "account_number_width": ("bank_accounts", "account_number", 0, 34),
}


def check_bank_keys(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report duplicate taxpayer numbers, account numbers and exchange rate keys, and invalid string lengths.

    Among rows that share a key, all but the one with the lowest ID are violations; nulls are ignored.
    Publishes all violations as `bank_key_breaches` and returns one summary row per rule, including the
    maximum count per key or string length found.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    results_by_rule = {
        rule: _flag_duplicates(warehouse.read(table), key)
        for rule, (table, key) in UNIQUE_KEYS.items()
    }
    results_by_rule |= {
        rule: _flag_length_violations(warehouse.read(table), *constraint)
        for rule, (table, *constraint) in LENGTH_CONSTRAINTS.items()
    }
    violations = (
        df.filter("broken").select(_rule_name_column(rule), "row_id", "value")
        for rule, df in results_by_rule.items()
    )
    warehouse.publish({VIOLATIONS_TABLE: union_all(violations)})
    metrics = [
        count("*").alias("values_checked"),
        count_if("broken").alias("violations"),
        F.min(when(col("broken"), col("row_id"))).alias("first_row_id"),
        zero_if_null(F.max("found")).cast("bigint").alias("max_found"),
    ]
    return union_all(
        df.agg(_rule_name_column(rule), *metrics)
        for rule, df in results_by_rule.items()
    )


def _rule_name_column(rule: str) -> Column:
    return lit(rule).alias("rule_name")


def _flag_duplicates(df: DataFrame, key: Key) -> DataFrame:
    key_value = key_text(key) if len(key) > 1 else col(key[0])
    values = df.filter(is_key_non_null(key)).select(
        col(df.columns[0]).alias("row_id"), key_value.alias("value")
    )
    key_stats = per_key(
        values, ["value"], F.min("row_id").alias("first"), count("*").alias("found")
    )
    return values.join(key_stats, "value").withColumn(
        "broken", col("row_id") > col("first")
    )


def _flag_length_violations(
    df: DataFrame, column: str, min_length: int, max_length: int
) -> DataFrame:
    values = df.dropna(subset=column).select(
        col(df.columns[0]).alias("row_id"), col(column).alias("value")
    )
    return values.withColumn("found", length("value")).withColumn(
        "broken", ~col("found").between(min_length, max_length)
    )
