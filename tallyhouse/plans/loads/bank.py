"""Import and export the four bank tables as delimited text files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    isnotnull,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    when,
)

from tallyhouse.functions.money import zero_if_null
from tallyhouse.operators.constraints import (
    accepted,
    validate_load,
    rejected,
    require_no_violations,
)
from tallyhouse.operators.joins import union_all
from tallyhouse.session import run_concurrently
from tallyhouse.sources.delimited import read_delimited, write_delimited
from tallyhouse.sources.specs import TableSpec
from tallyhouse.sources.tables import BANK_TABLES
from tallyhouse.sources.warehouse import Warehouse

# The (amount, text) columns used for each table's control totals, which let sender and receiver reconcile a delivery.
CONTROL_COLUMNS = {
    "bank_customers": ("daily_limit_kzt", "full_name"),
    "bank_accounts": ("balance", "account_number"),
    "exchange_rates": ("rate", "from_currency"),
    "bank_transactions": ("amount_kzt", "description"),
}


def export_bank_files(warehouse: Warehouse, directory: str) -> None:
    """Write each bank table to `<directory>/<table>.csv` in the format that `load_bank_files` expects."""
    export_tasks = (
        partial(
            write_delimited, warehouse.read(spec.name), spec, _path(directory, spec)
        )
        for spec in BANK_TABLES
    )
    run_concurrently(warehouse.spark, export_tasks)


def load_bank_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Load the bank tables from delimited files, validate their constraints and return control totals.

    Publishes the four tables, each with a `<table>_quarantine`. Totals are computed from the published data.
    With `strict`, any rejected row fails the job and nothing is published.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    raw_tables = {
        spec.name: read_delimited(spark, spec, _path(input_dir, spec)).withColumns(
            {
                "position": monotonically_increasing_id(),
                "fault": when(isnotnull("raw_line"), "malformed"),
            }
        )
        for spec in BANK_TABLES
    }
    validated_tables = validate_load(BANK_TABLES, raw_tables, "position")
    if strict:
        require_no_violations(validated_tables)
    warehouse.publish(
        {spec.name: accepted(validated_tables[spec.name], spec) for spec in BANK_TABLES}
        | {
            f"{name}_quarantine": rejected(df).drop("position")
            for name, df in validated_tables.items()
        }
    )
    return union_all(
        _compute_control_totals(warehouse, spec.name) for spec in BANK_TABLES
    )


def _compute_control_totals(warehouse: Warehouse, table_name: str) -> DataFrame:
    amount_col, text_col = CONTROL_COLUMNS[table_name]
    rejected_df = warehouse.read(f"{table_name}_quarantine").select("fault")
    return (
        warehouse.read(table_name)
        .unionByName(rejected_df, allowMissingColumns=True)
        .agg(
            lit(table_name).alias("table_name"),
            count_if(isnull("fault")).alias("accepted"),
            count("fault").alias("rejected"),
            zero_if_null(F.sum(amount_col))
            .cast("decimal(38,6)")
            .alias("control_total"),
            count(text_col).alias("text_count"),
            zero_if_null(F.sum(length(text_col))).alias("text_length"),
        )
    )


def _path(directory: str, spec: TableSpec) -> str:
    return f"{directory}/{spec.name}.csv"
