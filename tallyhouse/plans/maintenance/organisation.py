"""Maintenance jobs for departments and projects."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyhouse.functions.dates import timestamp_literal
from tallyhouse.functions.money import safe_divide
from tallyhouse.operators.joins import per_key
from tallyhouse.operators.mutations import delete, delete_not_in, update_from
from tallyhouse.policy import REPORT_TIME
from tallyhouse.sources.warehouse import Warehouse


def department_budget_from_pay(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    factor: Decimal = Decimal("1.2"),
    run: str = "",
) -> DataFrame:
    """Set each department's budget to `factor` times its mean salary, or null if it has no salaries.

    Employees are joined on department name. Applied once per `run` name.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    target_budget = safe_divide(F.sum("salary") * factor, count("salary"), 0).alias(
        "wanted"
    )
    target_budgets_df = per_key(
        warehouse.read("employees").withColumnRenamed("department", "dept_name"),
        ["dept_name"],
        target_budget,
    )
    mutation = update_from(
        warehouse.read("departments"),
        target_budgets_df,
        ["dept_name"],
        {"budget": col("wanted")},
    )
    budget_changes_df = mutation.rows.selectExpr(
        "new.dept_id", "old.budget AS old_budget", "new.budget AS new_budget"
    )
    step = f"budgets at {factor} times the mean pay {run}"
    warehouse.publish(
        {"departments": mutation.table}, step=step, returning=budget_changes_df
    )
    return warehouse.returned(step)


def delete_ended_projects(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    before: date = date(2023, 1, 4),
) -> DataFrame:
    """Move projects that ended before the cutoff date to `deleted_projects`, and return that table."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    remaining_df, deleted_df = delete(
        warehouse.read("projects"), col("end_date") < before
    )
    warehouse.publish({"projects": remaining_df}, {"deleted_projects": deleted_df})
    return warehouse.read("deleted_projects")


def delete_unstaffed_departments(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Move departments with no employees to `deleted_departments`, and return the deleted departments."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    staffed_dept_ids_df = warehouse.read("employees").select("dept_id").dropna()
    remaining_df, deleted_df = delete_not_in(
        warehouse.read("departments"), "dept_id", staffed_dept_ids_df
    )
    warehouse.publish(
        {"departments": remaining_df}, {"deleted_departments": deleted_df}
    )
    return warehouse.read("deleted_departments").select(
        "dept_id", "dept_name", "location"
    )


def add_column_backfill(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = REPORT_TIME,
) -> DataFrame:
    """Add two columns to `projects`, backfilling `created_date` with `as_of` and `manager_id` from `departments`."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    step = "widen projects"
    if not warehouse.done(step):
        projects_df = warehouse.read("projects")
        managers_df = warehouse.read("departments").select("dept_id", "manager_id")
        backfilled_df = projects_df.join(managers_df, "dept_id", "left").select(
            *projects_df.columns,
            timestamp_literal(as_of).alias("created_date"),
            "manager_id",
        )
        warehouse.publish({"projects": backfilled_df}, step=step)
    return warehouse.read("projects").select(
        "project_id", "project_name", "budget", "created_date", "manager_id"
    )
