"""Reports on projects, assignments and hours worked."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    when,
)

from tallyhouse.functions.conditions import label_by_threshold
from tallyhouse.functions.money import safe_divide
from tallyhouse.functions.text import format_template, full_name
from tallyhouse.operators.joins import flag_not_in
from tallyhouse.operators.ordered import rank_rows
from tallyhouse.sources.snapshot import read_table, read_tables

# Approval level required when a budget exceeds each threshold.
APPROVAL_THRESHOLDS = {
    "Critical Review Required": 150_000,
    "Management Approval Needed": 100_000,
}


def project_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each project's budget category and description. Budgets between the ranges default to `small`."""
    budget = col("budget")
    category = (
        when(budget > 15_000_000, "large")
        .when(budget.between(100_000, 1_500_000), "Medium")
        .otherwise("small")
    )
    description = format_template(
        "project: %s - Budget: $%s - Status: %s", "project_name", "budget", "status"
    )
    return read_table(spark, input_dir, "projects").select(
        "project_id",
        category.alias("budget_category"),
        description.alias("project_info"),
    )


def project_approval_status(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each department's projects with the approval level their budget requires."""
    projects, departments = read_tables(spark, input_dir, "projects", "departments")
    approval = label_by_threshold(
        col("budget"), APPROVAL_THRESHOLDS, otherwise="Standard Process"
    ).alias("approval_status")
    return projects.join(departments.select("dept_id", "dept_name"), "dept_id").select(
        "project_id", "project_name", "budget", "dept_name", approval
    )


def project_hours(
    spark: SparkSession, input_dir: str, *, above: int = 150
) -> DataFrame:
    """Return total hours and distinct employee count for project names whose hours exceed a threshold."""
    projects, assignments = read_tables(spark, input_dir, "projects", "assignments")
    return (
        assignments.join(projects, "project_id")
        .groupBy("project_name")
        .agg(
            F.sum("hours_worked").cast("decimal(38,1)").alias("total_hours"),
            count_distinct("employee_id").alias("employee_count"),
        )
        .filter(col("total_hours") > above)
    )


def projects_not_in_assignments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag projects with no assignments, both with SQL NOT IN semantics and with nulls ignored.

    With NOT IN, a single null project ID in the assignments makes every non-match evaluate to null.
    """
    projects, assignments = read_tables(spark, input_dir, "projects", "assignments")
    flagged = flag_not_in(
        projects.select("project_id"),
        "project_id",
        assignments.select("project_id"),
        "not_in_all",
    )
    return flagged.withColumn("not_in_known", coalesce("not_in_all", lit(True)))


def employees_with_assignments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return employees with at least one assignment, flagging those on an active project."""
    employees, assignments, projects = read_tables(
        spark, input_dir, "employees", "assignments", "projects"
    )
    active_projects = projects.filter(col("status") == "Active").select(
        "project_id", "status"
    )
    assigned_employees = (
        assignments.join(active_projects, "project_id", "left")
        .groupBy(col("employee_id").alias("emp_id"))
        .agg(bool_or(isnotnull("status")).alias("on_active_project"))
    )
    return employees.join(assigned_employees, "emp_id").select(
        "emp_id", "last_name", "department", "on_active_project"
    )


def unassigned_employees(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return employees with no assignments."""
    employees, assignments = read_tables(spark, input_dir, "employees", "assignments")
    assigned_ids = assignments.select(col("employee_id").alias("emp_id")).distinct()
    return employees.join(assigned_ids, "emp_id", "left_anti").select(
        "emp_id", "first_name", "last_name"
    )


def workload_ranking(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each employee's average hours and salary rank within their department. Null salaries rank first."""
    employees, assignments = read_tables(spark, input_dir, "employees", "assignments")
    avg_hours = safe_divide(F.sum("hours_worked"), count("hours_worked"), 1).cast(
        "decimal(6,1)"
    )
    employee_hours = assignments.groupBy(col("employee_id").alias("emp_id")).agg(
        avg_hours.alias("avg_hours")
    )
    ranked = rank_rows(
        employees, ["department"], [-col("salary")], "salary_rank", "emp_id"
    )
    return ranked.join(employee_hours, "emp_id", "left").select(
        "emp_id",
        full_name().alias("employee_name"),
        "department",
        "avg_hours",
        "salary_rank",
    )
