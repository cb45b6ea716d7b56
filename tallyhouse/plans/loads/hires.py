"""Load new employees from the insert feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, isnull, lit, when

from tallyhouse.operators.joins import per_key
from tallyhouse.operators.mutations import insert
from tallyhouse.operators.ordered import number_rows
from tallyhouse.operators.uniqueness import first_wins
from tallyhouse.plans.loads.feed import (
    HIRES,
    deduplicate_lines,
    parse_lines,
    select_quarantined_lines,
    select_valid_lines,
)
from tallyhouse.sources.scratch import materialize, scoped
from tallyhouse.sources.tables import EMPLOYEES
from tallyhouse.sources.warehouse import Warehouse

QUARANTINE_TABLE = "hire_quarantine"

_NAME_COLUMNS = ["first_name", "last_name"]


def coerce_hire_rows(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cast raw hire lines to typed rows, reporting the first field in each line that fails to cast.

    Column defaults are not applied. Publishes `typed_hires` and `hire_quarantine`.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    lines_df = read_hire_lines(warehouse, defaults=False)
    warehouse.publish(
        {
            "typed_hires": select_valid_lines(lines_df, HIRES),
            QUARANTINE_TABLE: select_quarantined_lines(lines_df),
        }
    )
    typed_columns = (
        when(isnull("fault"), col(name)).alias(name) for name in HIRES.columns
    )
    return lines_df.select(
        "line_id", coalesce("misfit", "fault").alias("fault"), *typed_columns
    )


def hire_employees(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append valid hire lines to `employees` with defaults and generated ids, and return the hires.

    Processed line ids are tracked in `hired_lines`, so a rerun appends only new lines.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    lines_df = read_hire_lines(warehouse)
    hired_df = with_employee_ids(
        warehouse, _get_unprocessed_lines(warehouse, lines_df, "hired_lines")
    )
    _publish(warehouse, lines_df, hired_df, {"hired_lines": hired_df})
    full_name = concat_ws("", "first_name", lit(" "), "last_name").alias("full_name")
    return warehouse.read("hired_lines").select(
        "line_id", "emp_id", full_name, "department", "salary", "hire_date", "status"
    )


@scoped
def hire_if_absent(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert each hire unless its first and last name match an existing employee or an earlier line."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    lines_df = read_hire_lines(warehouse)
    candidates_df = _get_unprocessed_lines(warehouse, lines_df, "hire_decisions")
    existing_names_df = per_key(
        warehouse.read("employees"),
        _NAME_COLUMNS,
        F.min("emp_id").alias("existing_emp_id"),
    )
    flagged_df = materialize(
        candidates_df.join(existing_names_df, _NAME_COLUMNS, "left")
        .join(first_wins(candidates_df, "line_id", [_NAME_COLUMNS]), "line_id", "left")
        .withColumn("inserted", isnull("existing_emp_id") & isnull("blocked_by"))
    )
    decisions_df = flagged_df.select(
        "line_id", *_NAME_COLUMNS, "inserted", "existing_emp_id"
    )
    hired_df = with_employee_ids(warehouse, flagged_df.filter("inserted"))
    _publish(warehouse, lines_df, hired_df, {"hire_decisions": decisions_df})
    return warehouse.read("hire_decisions")


def read_hire_lines(warehouse: Warehouse, defaults: bool = True) -> DataFrame:
    """Read, deduplicate and parse the feed's employee lines, materializing them to avoid reparsing."""
    return materialize(
        parse_lines(
            deduplicate_lines(warehouse.read("insert_feed"), [HIRES]), [HIRES], defaults
        )
    )


def with_employee_ids(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Assign sequential `emp_id` values in `line_id` order, starting after the last existing employee id."""
    return materialize(
        number_rows(df, ["line_id"], "emp_id", warehouse.last_id("employees"))
    )


def _get_unprocessed_lines(
    warehouse: Warehouse, lines_df: DataFrame, tracking_table: str
) -> DataFrame:
    if not warehouse.has(tracking_table):
        return select_valid_lines(lines_df, HIRES)
    return materialize(
        select_valid_lines(lines_df, HIRES).join(
            warehouse.read(tracking_table), "line_id", "left_anti"
        )
    )


def _publish(
    warehouse: Warehouse,
    lines_df: DataFrame,
    hired_df: DataFrame,
    tracking_tables: dict[str, DataFrame],
) -> None:
    inserted_df = insert(warehouse.read("employees"), hired_df, EMPLOYEES).rows
    warehouse.publish(
        {QUARANTINE_TABLE: select_quarantined_lines(lines_df)},
        {"employees": inserted_df, **tracking_tables},
    )
