"""Department-level aggregates.

Employees and projects are each pre-aggregated by department before the join. A large department
then contributes a single row to the join, and there is no fan-out to inflate the sums.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    struct,
    try_divide,
    when,
    year,
)

from tallyhouse.functions.money import TOTAL_TYPE, zero_if_null, safe_divide, total
from tallyhouse.functions.text import full_name
from tallyhouse.sources.snapshot import read_table, read_tables

_SALARY_TYPE = "decimal(10,2)"


def aggregate_staff_totals(employees: DataFrame) -> DataFrame:
    """Aggregate headcount, non-null salary count, and total, max and min salary by `dept_id`."""
    return employees.groupBy("dept_id").agg(
        count("*").alias("heads"),
        count("salary").alias("salaried"),
        total("salary").alias("pay"),
        F.max("salary").alias("highest"),
        F.min("salary").alias("lowest"),
    )


def aggregate_department_totals(
    departments: DataFrame, employees: DataFrame, projects: DataFrame
) -> DataFrame:
    """Join departments to their staff totals, project count (`projects`) and total budget (`funding`)."""
    project_totals = projects.groupBy("dept_id").agg(
        count("*").alias("projects"), total("budget").alias("funding")
    )
    return departments.join(aggregate_staff_totals(employees), "dept_id", "left").join(
        project_totals, "dept_id", "left"
    )


def salary_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row with the headcount, distinct department name count, salary range and total payroll."""
    return read_table(spark, input_dir, "employees").agg(
        count("*").alias("employee_count"),
        count_distinct("department").alias("department_count"),
        F.max("salary").alias("max_salary"),
        F.min("salary").alias("min_salary"),
        total("salary").alias("total_payroll"),
    )


def department_pay_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return salary statistics and the top earner for each free-text department name with multiple employees."""
    salary_sort_key = when(isnotnull("salary"), struct(-col("salary"), "emp_id"))
    return (
        read_table(spark, input_dir, "employees")
        .groupBy("department")
        .agg(
            count("*").alias("total_employees"),
            _average_salary(F.sum("salary"), count("salary")).alias("avg_salary"),
            greatest(F.max("salary"), lit(0))
            .cast(_SALARY_TYPE)
            .alias("highest_salary"),
            least(F.min("salary"), lit(100_000))
            .cast(_SALARY_TYPE)
            .alias("lowest_salary_capped"),
            F.max(full_name()).alias("greatest_name"),
            min_by(full_name(), salary_sort_key).alias("top_earner"),
        )
        .filter(col("total_employees") > 1)
    )


def department_statistics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return headcount and average, max and min salary by department name, with zeros for empty departments."""
    departments, employees = read_tables(spark, input_dir, "departments", "employees")
    return (
        departments.join(aggregate_staff_totals(employees), "dept_id", "left")
        .groupBy("dept_name")
        .agg(
            zero_if_null(F.sum("heads")).alias("employee_count"),
            zero_if_null(
                try_divide(F.sum("pay").cast("double"), F.sum("salaried"))
            ).alias("avg_salary"),
            zero_if_null(F.max("highest")).alias("max_salary"),
            zero_if_null(F.min("lowest")).alias("min_salary"),
        )
    )


def department_dashboard(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return headcount, average salary, project count and budget metrics by department name and location."""
    totals = aggregate_department_totals(
        *read_tables(spark, input_dir, "departments", "employees", "projects")
    )
    employee_count = zero_if_null(F.sum("heads"))
    total_budget = zero_if_null(total("funding"))
    return totals.groupBy("dept_name", "location").agg(
        employee_count.alias("employee_count"),
        _average_salary(F.sum("pay"), F.sum("salaried")).alias("avg_salary"),
        zero_if_null(F.sum("projects")).alias("project_count"),
        total_budget.alias("total_budget"),
        safe_divide(total_budget, employee_count, 2)
        .cast(TOTAL_TYPE)
        .alias("budget_per_employee"),
    )


def department_head_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the headcount of every department in descending order, including empty departments."""
    departments, employees = read_tables(spark, input_dir, "departments", "employees")
    return (
        aggregate_staff_totals(employees)
        .join(departments, "dept_id", "right")
        .select("dept_id", "dept_name", zero_if_null("heads").alias("employee_count"))
        .orderBy(desc("employee_count"), asc_nulls_last("dept_name"), "dept_id")
    )


def well_paid_departments(
    spark: SparkSession, input_dir: str, *, above: int = 50_000
) -> DataFrame:
    """Return departments whose unrounded average salary exceeds a threshold."""
    departments, employees = read_tables(spark, input_dir, "departments", "employees")
    return (
        aggregate_staff_totals(employees)
        .filter(col("pay") > col("salaried") * above)
        .join(departments, "dept_id")
        .select(
            "dept_id",
            "dept_name",
            _average_salary(col("pay"), col("salaried")).alias("avg_salary"),
        )
    )


def department_names_in_use(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the distinct department names on employee records, flagging those found in `departments`."""
    departments, employees = read_tables(spark, input_dir, "departments", "employees")
    known_names = departments.select("dept_name").distinct()
    used_names = employees.select("department").distinct()
    return used_names.join(
        known_names, col("department") == col("dept_name"), "left"
    ).select("department", isnotnull("dept_name").alias("is_known"))


def department_hiring_grid(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count hires by department and year, zero-filled for every year with at least one hire.

    The set of years is small, so it is exploded for each department instead of cross joined.
    """
    departments, employees = read_tables(spark, input_dir, "departments", "employees")
    hire_year = year("hire_date")
    hire_years = employees.agg(collect_set(hire_year)).scalar()
    hire_counts = employees.groupBy("dept_id", hire_year.alias("hire_year")).count()
    return (
        departments.select("dept_id", "dept_name", hire_years.alias("years"))
        .select("dept_id", "dept_name", explode("years").alias("hire_year"))
        .join(hire_counts, ["dept_id", "hire_year"], "left")
        .select(
            "dept_id", "hire_year", "dept_name", zero_if_null("count").alias("hires")
        )
    )


def _average_salary(total_salary: Column, salary_count: Column) -> Column:
    return safe_divide(total_salary, salary_count, 2).cast("decimal(12,2)")
