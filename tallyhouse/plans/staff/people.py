"""Employee-level reports."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    substring,
    upper,
    year,
)

from tallyhouse.functions.conditions import all_matching_labels
from tallyhouse.functions.dates import whole_years
from tallyhouse.functions.text import full_name
from tallyhouse.operators.hierarchy import find_roots
from tallyhouse.operators.joins import union_all
from tallyhouse.policy import REPORT_DATE
from tallyhouse.sources.snapshot import read_table

HIGH_SALARY_THRESHOLD = 65_000
RECENT_HIRE_CUTOFF = date(2020, 1, 1)


def employee_directory(
    spark: SparkSession, input_dir: str, *, day: date = REPORT_DATE
) -> DataFrame:
    """Build an employee directory with derived name, contact, salary and tenure columns."""
    return read_table(spark, input_dir, "employees").select(
        "emp_id",
        full_name().alias("full_name"),
        upper(full_name()).alias("full_name_upper"),
        length("last_name").alias("last_name_length"),
        substring("email", 1, 3).alias("email_prefix"),
        coalesce("email", lit("No email provided")).alias("contact"),
        F.round(col("salary") / 12, 2).cast("decimal(10,2)").alias("monthly_salary"),
        (col("salary") * Decimal("0.10")).cast("decimal(12,4)").alias("raise_amount"),
        year("hire_date").alias("hire_year"),
        whole_years(col("hire_date"), lit(day)).alias("years_of_service"),
    )


def employee_search_lists(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build seven predefined employee lists in a single scan. An employee can appear in several."""
    salary, last_name, department = map(col, ("salary", "last_name", "department"))
    is_recent_hire = col("hire_date") > RECENT_HIRE_CUTOFF
    list_conditions = {
        "recent_hire": is_recent_hire,
        "mid_pay": salary.between(60_000, 70_000),
        "name_s_or_j": last_name.like("S%") | last_name.like("J%"),
        "email_inbox": col("email").like("%inbox%"),
        "managed_it": isnotnull("manager_id") & (department == "IT"),
        "high_pay_or_recent": (salary > HIGH_SALARY_THRESHOLD) | is_recent_hire,
        "other_departments": ~department.isin("IT", "HR", "Sales"),
    }
    list_name = explode(all_matching_labels(list_conditions)).alias("list_name")
    return read_table(spark, input_dir, "employees").select(
        list_name, "emp_id", "last_name", "salary"
    )


def employee_name_sets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the union, intersection and difference of the names of high earners and recent hires.

    Names are deduplicated, with nulls treated as equal.
    """
    employees = read_table(spark, input_dir, "employees")
    high_earners, recent_hires = (
        employees.filter(condition).select("first_name", "last_name").distinct()
        for condition in (
            col("salary") > HIGH_SALARY_THRESHOLD,
            col("hire_date") > RECENT_HIRE_CUTOFF,
        )
    )
    name_sets = {
        "high_or_recent": high_earners.union(recent_hires).distinct(),
        "high_and_recent": high_earners.intersect(recent_hires),
        "high_not_recent": high_earners.subtract(recent_hires),
    }
    return union_all(
        df.select(lit(name).alias("list_name"), "*") for name, df in name_sets.items()
    )


def paid_above_any_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return employees who earn more than the minimum salary in Sales (SQL `> ANY`)."""
    employees = read_table(spark, input_dir, "employees")
    min_salary = (
        employees.filter(col("department") == "Sales").agg(F.min("salary")).scalar()
    )
    return employees.filter(col("salary") > min_salary).select(
        "emp_id", "salary", min_salary.alias("lowest_sales_salary")
    )


def employee_managers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each employee with their direct manager's name."""
    employees = read_table(spark, input_dir, "employees")
    managers = employees.select(
        col("emp_id").alias("manager_id"), full_name().alias("manager_name")
    )
    return employees.join(managers, "manager_id", "left").select(
        "emp_id", full_name().alias("employee_name"), "manager_id", "manager_name"
    )


def management_chains(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each employee's root and depth in the reporting hierarchy, flagging cycles."""
    return find_roots(
        read_table(spark, input_dir, "employees"), "emp_id", "manager_id"
    ).select(
        "emp_id",
        col("root").alias("top_emp_id"),
        col("depth").cast("int"),
        isnull("root").alias("in_loop"),
    )
