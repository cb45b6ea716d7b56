"""Check constraints and unique constraints on the staff tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, isnotnull, isnull, lit, size

from tallyhouse.operators.constraints import failed_checks, count_violations
from tallyhouse.operators.joins import flag_matches, union_all
from tallyhouse.operators.mutations import split
from tallyhouse.operators.uniqueness import first_wins
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.snapshot import read_tables
from tallyhouse.sources.tables import ASSIGNMENTS, EMPLOYEES, PROJECTS
from tallyhouse.sources.warehouse import Warehouse


def check_row_rules(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return all check constraint violations in employees, projects and assignments.

    Publishes valid rows to `<table>_accepted`, and invalid rows with all their failure reasons to `<table>_quarantine`.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    specs = (EMPLOYEES, PROJECTS, ASSIGNMENTS)
    tables = {}
    for spec in specs:
        checked_df = warehouse.read(spec.name).withColumn(
            "reasons", failed_checks(spec)
        )
        invalid_df, valid_df = split(checked_df, size("reasons") > 0)
        tables |= {
            f"{spec.name}_accepted": valid_df.drop("reasons"),
            f"{spec.name}_quarantine": invalid_df,
        }
    warehouse.publish(tables)
    violations = (
        warehouse.read(f"{spec.name}_quarantine").select(
            lit(spec.name).alias("table_name"),
            col(spec.key[0]).alias("row_id"),
            explode("reasons").alias("rule_name"),
        )
        for spec in specs
    )
    return union_all(violations)


def audit_constraints(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the employees that violate each of seven proposed constraints, without enforcing them."""
    employees, departments = read_tables(spark, input_dir, "employees", "departments")
    return count_violations(
        flag_matches(
            employees, ["dept_id"], departments.select("dept_id"), "has_department"
        ),
        checks={
            "last_name_not_null": isnotnull("last_name"),
            "salary_positive": col("salary") > 0,
            "dept_exists": isnull("dept_id") | col("has_department"),
        },
        unique={
            "emp_id_unique": ["emp_id"],
            "email_unique": ["email"],
            "phone_unique": ["phone"],
            "name_unique": ["first_name", "last_name"],
        },
    )


def unique_contacts_first_wins(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate employees by email and by phone, keeping the first row.

    A rejected row does not conflict with later rows. Publishes `unique_contacts` and `clashing_contacts`.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    employees = warehouse.read("employees")
    conflicts = materialize(first_wins(employees, "emp_id", [["email"], ["phone"]]))
    flagged_df = employees.join(conflicts, "emp_id", "left")
    rejected_df, accepted_df = split(flagged_df, isnotnull("blocked_by"))
    warehouse.publish(
        {
            "unique_contacts": accepted_df.drop("blocked_by"),
            "clashing_contacts": rejected_df,
        }
    )
    return flagged_df.select(
        "emp_id", isnull("blocked_by").alias("accepted"), "blocked_by"
    )


def reject_repeated_assignments(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate assignments by employee, project and date, moving later duplicates to `repeated_assignments`."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    assignments = warehouse.read("assignments")
    unique_key = ["employee_id", "project_id", "assignment_date"]
    duplicates = materialize(
        first_wins(assignments, "assignment_id", [unique_key])
    ).withColumnRenamed("blocked_by", "kept_id")
    warehouse.publish(
        replace={
            "assignments": assignments.join(duplicates, "assignment_id", "left_anti")
        },
        append={"repeated_assignments": assignments.join(duplicates, "assignment_id")},
    )
    return warehouse.read("repeated_assignments").select(
        "assignment_id", *unique_key, "kept_id"
    )
