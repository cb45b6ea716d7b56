"""Non-materialized views over employee data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.functions.conditions import label_by_threshold
from tallyhouse.functions.text import full_name
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.views import FilteredView, define_view
from tallyhouse.plans.loads.feed import (
    HIRES,
    select_quarantined_lines,
    select_valid_lines,
)
from tallyhouse.plans.loads.hires import (
    QUARANTINE_TABLE,
    read_hire_lines,
    with_employee_ids,
)
from tallyhouse.sources.scratch import scoped
from tallyhouse.sources.snapshot import read_tables
from tallyhouse.sources.tables import EMPLOYEES
from tallyhouse.sources.warehouse import Warehouse

# Grade assigned when a salary exceeds each threshold.
SALARY_GRADES = {"High": 60_000, "Medium": 50_000}
TOP_PERFORMER_SALARY = 55_000


def employee_details_view(spark: SparkSession, input_dir: str) -> DataFrame:
    """Define `employee_details` as employees joined to departments, then replace it to add a salary grade."""
    employees, departments = read_tables(spark, input_dir, "employees", "departments")
    details = employees.join(departments, "dept_id").select(
        "emp_id", full_name().alias("emp_name"), "salary", "dept_name", "location"
    )
    define_view("employee_details", details)
    grade = label_by_threshold(col("salary"), SALARY_GRADES, otherwise="Standard")
    return define_view("employee_details", details.withColumn("salary_grade", grade))


def audience_views(spark: SparkSession, input_dir: str) -> DataFrame:
    """Define `staff_hr`, `staff_finance` and `staff_top_performers`, and return the union of their rows.

    The views select the rows and columns relevant to each audience. They do not enforce access control.
    """
    employees, departments = read_tables(spark, input_dir, "employees", "departments")
    hr_departments = departments.filter(col("dept_name") == "HR")
    high_earners = employees.filter(col("salary") > TOP_PERFORMER_SALARY)
    common_columns = ("emp_id", "last_name", "salary")
    views = {
        "hr": employees.join(hr_departments, "dept_id", "left_semi").select(
            *common_columns, "dept_id", "email"
        ),
        "finance": employees.select(*common_columns),
        "top_performers": high_earners.join(departments, "dept_id", "left_semi").select(
            *common_columns, "dept_id"
        ),
    }
    return union_all(
        define_view(f"staff_{name}", df).select(lit(name).alias("view_name"), "*")
        for name, df in views.items()
    )


@scoped
def write_through_view(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    department: str = "IT",
    minimum_salary: int = 52_000,
    run: str = "",
) -> DataFrame:
    """Raise salaries to `minimum_salary` and insert hires from the feed through a single-department view.

    Hires that fail the view's predicate go to `view_quarantine`. Idempotent per `run` name.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    step = f"write through {department!r} view with a minimum of {minimum_salary} {run}"
    if not warehouse.done(step):
        predicate = col("department") == department
        lines = read_hire_lines(warehouse)
        update_result = FilteredView(warehouse.read("employees"), predicate).update(
            {"salary": lit(minimum_salary)}, col("salary") < minimum_salary
        )
        insert_result = FilteredView(update_result.table, predicate).insert(
            with_employee_ids(warehouse, select_valid_lines(lines, HIRES)), EMPLOYEES
        )
        outcomes = (
            _label_outcome("updated", update_result.written, "emp_id")
            .union(_label_outcome("inserted", insert_result.written, "line_id"))
            .union(_label_outcome("rejected", insert_result.refused, "line_id"))
        )
        tables = {
            "employees": insert_result.table,
            "view_quarantine": insert_result.refused,
            QUARANTINE_TABLE: select_quarantined_lines(lines),
        }
        warehouse.publish(tables, step=step, returning=outcomes)
    return warehouse.returned(step)


def _label_outcome(outcome: str, df: DataFrame, id_column: str) -> DataFrame:
    return df.select(
        lit(outcome).alias("outcome"),
        col(id_column).alias("row_id"),
        "department",
        "salary",
    )
