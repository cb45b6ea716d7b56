"""Salary updates. Each is applied once per `run` name, so retries are idempotent and return the same rows."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tallyhouse.functions.dates import timestamp_literal
from tallyhouse.operators.joins import flag_matches
from tallyhouse.operators.mutations import MutationResult, default_value, delete, update
from tallyhouse.plans.audit.records import to_audit_log_rows, with_audit_columns
from tallyhouse.policy import REPORT_TIME
from tallyhouse.sources.scratch import materialize, scoped
from tallyhouse.sources.tables import EMPLOYEES
from tallyhouse.sources.warehouse import Warehouse

_SALARY_CHANGE_EXPRS = ("old.stored_salary AS old_salary", "new.salary AS new_salary")


def raise_returning(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    department: str = "IT",
    amount: int = 5000,
    run: str = "",
) -> DataFrame:
    """Add a fixed amount to the salaries of one department, and return each old and new salary."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    mutation = update(
        _read_staff(warehouse),
        {"salary": col("salary") + amount},
        col("department") == department,
    )
    raises_df = mutation.rows.selectExpr("new.emp_id", *_SALARY_CHANGE_EXPRS)
    step = f"flat raise of {amount} in {department!r} {run}"
    warehouse.publish(
        {"employees": mutation.table.drop("stored_salary")},
        step=step,
        returning=raises_df,
    )
    return warehouse.returned(step)


def raise_by_department_budget(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    large_budget: int = 100_000,
    run: str = "",
) -> DataFrame:
    """Raise salaries by 10% where the department (matched by name) has a budget above `large_budget`, else by 5%."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    high_budget_depts_df = (
        warehouse.read("departments")
        .filter(col("budget") > large_budget)
        .select("dept_name")
    )
    employees_df = flag_matches(
        _read_staff(warehouse), ["department"], high_budget_depts_df, "well_funded"
    )
    factor = when(col("well_funded"), Decimal("1.10")).otherwise(Decimal("1.05"))
    mutation = update(employees_df, {"salary": col("salary") * factor})
    raises_df = mutation.rows.selectExpr(
        "new.emp_id", "new.well_funded", *_SALARY_CHANGE_EXPRS
    )
    step = f"raise by budget above {large_budget} {run}"
    warehouse.publish(
        {"employees": mutation.table.drop("stored_salary", "well_funded")},
        step=step,
        returning=raises_df,
    )
    return warehouse.returned(step)


@scoped
def promote_sales_audited(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    changed_by: str = "personnel",
    as_of: datetime = REPORT_TIME,
    run: str = "",
) -> DataFrame:
    """Promote all Sales employees with a 15% raise, writing each change to the audit log in the same commit."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    step = f"sales promotion {run}"
    if not warehouse.done(step):
        assignments = {
            "salary": col("salary") * Decimal("1.15"),
            "status": lit("Promoted"),
        }
        mutation = update(
            _read_staff(warehouse).drop("stored_salary"),
            assignments,
            col("department") == "Sales",
        )
        audit_df = with_audit_columns(mutation.rows, "emp_id").withColumns(
            {"changed_by": lit(changed_by), "changed_at": timestamp_literal(as_of)}
        )
        log_df = materialize(
            to_audit_log_rows(
                audit_df, "employees", ["record_id"], warehouse.last_id("audit_log")
            )
        )
        promotions_df = audit_df.join(
            log_df.select("record_id", "log_id"), "record_id"
        ).selectExpr(
            "new.emp_id",
            "log_id",
            "old.salary AS old_salary",
            "new.salary AS new_salary",
            "old.status AS old_status",
        )
        warehouse.publish(
            {"employees": mutation.table},
            {"audit_log": log_df},
            step=step,
            returning=promotions_df,
        )
    return warehouse.returned(step)


def staff_maintenance_script(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, *, run: str = ""
) -> DataFrame:
    """Run the annual script of raises, reclassifications and deletes on `employees`.

    Also publishes `it_employees`, a snapshot of the IT department taken before the script runs, and
    `long_serving_leavers`, the rows deleted by its final statement.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    it_employees_df = warehouse.read("employees").filter(col("department") == "IT")
    remaining_df, deleted_df = maintain_staff(
        _read_staff(warehouse).drop("stored_salary")
    )
    warehouse.publish(
        {
            "it_employees": it_employees_df,
            "employees": remaining_df,
            "long_serving_leavers": deleted_df,
        },
        step=f"staff maintenance {run}",
    )
    return warehouse.read("employees").select(
        "emp_id", "department", "salary", "hire_date", "status"
    )


def maintain_staff(employees_df: DataFrame) -> MutationResult:
    """Apply the maintenance statements in order, each to the previous result. Spark runs them in a single scan."""
    salary, hire_date, status, department = map(
        col, ("salary", "hire_date", "status", "department")
    )
    salary_band = (
        when(salary > 80_000, "Management")
        .when(salary.between(50_000, 80_000), "Senior")
        .otherwise("Junior")
    )
    employees_df = update(employees_df, {"salary": salary * Decimal("1.10")}).table
    employees_df = update(
        employees_df,
        {"status": lit("Senior")},
        (salary > 60_000) & (hire_date < date(2024, 2, 2)),
    ).table
    employees_df = update(employees_df, {"department": salary_band}).table
    employees_df = update(
        employees_df,
        {"department": default_value(EMPLOYEES["department"])},
        status == "Inactive",
    ).table
    employees_df = delete(employees_df, status == "Terminated").table
    employees_df = delete(
        employees_df,
        (salary < 40_000) & (hire_date > date(2024, 6, 4)) & department.isNull(),
    ).table
    employees_df = update(
        employees_df, {"department": lit("Unassigned")}, department.isNull()
    ).table
    employees_df = delete(employees_df, salary.isNull()).table
    return delete(employees_df, hire_date < date(2020, 1, 1))


def _read_staff(warehouse: Warehouse) -> DataFrame:
    """Read `employees`, widening `salary` so raises do not overflow and keeping the original in `stored_salary`."""
    salary = col("salary")
    return warehouse.read("employees").withColumns(
        {"salary": salary.cast("decimal(12,2)"), "stored_salary": salary}
    )
