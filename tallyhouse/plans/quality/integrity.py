"""Referential integrity checks and deletes for the bank and staff tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from tallyhouse.functions.money import zero_if_null
from tallyhouse.operators.foreign_keys import (
    delete_cascading,
    find_orphans,
    count_references,
)
from tallyhouse.operators.joins import union_all
from tallyhouse.sources.scratch import materialize, scoped
from tallyhouse.sources.snapshot import read_table
from tallyhouse.sources.tables import BANK_TABLES, TABLE_SPECS, STAFF_TABLES
from tallyhouse.sources.warehouse import Warehouse


def foreign_key_orphans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the foreign key values in the bank and staff tables that have no matching parent row."""
    specs = [spec for spec in (*BANK_TABLES, *STAFF_TABLES) if spec.foreign_keys]
    orphan_dfs = []
    for spec in specs:
        child_df = read_table(spark, input_dir, spec.name)
        for foreign_key in spec.foreign_keys:
            parent_keys = read_table(spark, input_dir, foreign_key.parent).select(
                *TABLE_SPECS[foreign_key.parent].key
            )
            (column,) = foreign_key.columns
            orphan_dfs.append(
                find_orphans(child_df, foreign_key.columns, parent_keys).select(
                    lit(f"{spec.name}.{column}").alias("reference_name"),
                    col(spec.key[0]).alias("row_id"),
                    col(column).alias("missing_id"),
                )
            )
    return union_all(orphan_dfs)


@scoped
def delete_restrict(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, *, run: str = ""
) -> DataFrame:
    """Delete inactive accounts that no transaction references, and report the references blocking the rest.

    Idempotent for a given `run` name.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    step = f"delete inactive accounts {run}"
    if not warehouse.done(step):
        accounts = warehouse.read("bank_accounts")
        ledger = warehouse.read("bank_transactions")
        reference_counts = count_references(
            ledger, "transaction_id", ["from_account_id", "to_account_id"], "account_id"
        )
        delete_results = materialize(
            accounts.filter(~col("is_active"))
            .join(reference_counts, "account_id", "left")
            .select(
                "account_id",
                zero_if_null("referring_rows").alias("referring_rows"),
                "first_blocker_id",
                isnull("referring_rows").alias("deleted"),
            )
        )
        remaining_accounts = accounts.join(
            delete_results.filter("deleted"), "account_id", "left_anti"
        )
        warehouse.publish(
            {"bank_accounts": remaining_accounts}, step=step, returning=delete_results
        )
    return warehouse.returned(step)


@scoped
def delete_cascade(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    location: str = "Building D",
    run: str = "",
) -> DataFrame:
    """Delete the departments at a location, cascading to their employees, projects and assignments.

    All four tables are published in one release. Idempotent for a given `run` name. Returns the deleted rows.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    step = f"close {location!r} {run}"
    if not warehouse.done(step):
        tables = {spec.name: warehouse.read(spec.name) for spec in STAFF_TABLES}
        results = delete_cascading(
            STAFF_TABLES, tables, "departments", col("location") == location
        )
        deleted_rows = union_all(
            results[spec.name].rows.select(
                lit(spec.name).alias("table_name"), col(spec.key[0]).alias("row_id")
            )
            for spec in STAFF_TABLES
        )
        warehouse.publish(
            {name: result.table for name, result in results.items()},
            step=step,
            returning=deleted_rows,
        )
    return warehouse.returned(step)
