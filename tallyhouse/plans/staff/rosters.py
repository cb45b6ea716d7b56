"""Reports that join employees and projects to their departments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, isnotnull, isnull, lit, when

from tallyhouse.functions.conditions import all_matching_labels, first_matching_label
from tallyhouse.functions.text import full_name
from tallyhouse.operators.joins import full_join, with_children
from tallyhouse.operators.ordered import nulls_last, number_rows
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.snapshot import read_tables


def staff_department_roster(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile employees with departments, keeping and labelling unmatched rows from both sides."""
    employees, departments = read_tables(spark, input_dir, "employees", "departments")
    roster = full_join(
        employees.select("emp_id", "dept_id", "last_name"),
        departments.select(
            "dept_id", "dept_name", "location", lit(True).alias("found")
        ),
        ["dept_id"],
    )
    status = (
        when(isnull("emp_id"), "Department without employees")
        .when(isnull("found"), "Employee without department")
        .otherwise("Matched")
    )
    return roster.select(
        "emp_id",
        "dept_id",
        "last_name",
        "dept_name",
        "location",
        status.alias("record_status"),
    )


def project_department_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return projects with no matching department and departments with no projects."""
    projects, departments = read_tables(spark, input_dir, "projects", "departments")
    joined = full_join(
        projects.select("project_id", "dept_id", "project_name"),
        departments.select("dept_id", "dept_name", lit(True).alias("found")),
        ["dept_id"],
    )
    gap = first_matching_label(
        {
            "Department without projects": isnull("project_id"),
            "Project without department": isnull("found"),
        }
    )
    return joined.select(
        "project_id", "dept_id", "project_name", "dept_name", gap.alias("gap")
    ).dropna(subset="gap")


def department_head_reports(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return employees who report directly to the head of their own department.

    This is a natural join on the columns the two tables share: `dept_id` and `manager_id`.
    """
    employees, departments = read_tables(spark, input_dir, "employees", "departments")
    join_keys = [name for name in employees.columns if name in departments.columns]
    return employees.join(departments, join_keys).select(
        "emp_id", full_name().alias("emp_name"), *join_keys, "dept_name"
    )


def building_join_on_vs_where(
    spark: SparkSession, input_dir: str, *, location: str = "Building A"
) -> DataFrame:
    """Compare a left join's location filter in ON (keeps all employees) and in WHERE (keeps only matches).

    The `where` result is the matched subset of the `on` result, so a single join produces both.
    """
    employees, departments = read_tables(spark, input_dir, "employees", "departments")
    building_departments = departments.filter(col("location") == location)
    filter_clause = explode(
        all_matching_labels({"on": lit(True), "where": isnotnull("location")})
    )
    return employees.join(building_departments, "dept_id", "left").select(
        filter_clause.alias("filter_place"), "emp_id", "salary", "dept_name", "location"
    )


def department_staff_projects(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every department with all of its employee-project combinations, numbered in name order."""
    departments, employees, projects = read_tables(
        spark, input_dir, "departments", "employees", "projects"
    )
    joined = departments.select("dept_id", "dept_name")
    for child_df in (
        projects.select("dept_id", "project_id", "project_name", "budget"),
        employees.select("dept_id", "emp_id", "last_name", "salary"),
    ):
        joined = materialize(with_children(joined, child_df, ["dept_id"]))
    sort_keys = nulls_last("dept_name", "last_name", "dept_id", "emp_id", "project_id")
    return number_rows(joined, sort_keys, "sort_no").select(
        "dept_id",
        "emp_id",
        "project_id",
        "dept_name",
        "last_name",
        "salary",
        "project_name",
        "budget",
        "sort_no",
    )
