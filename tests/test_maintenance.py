"""Test the output and idempotency of update and delete jobs."""

import pytest
from pyspark.sql.functions import col, when

from tallyhouse.plans import maintenance, quality, views
from tallyhouse.sources.snapshot import read_table
from tallyhouse.sources.tables import STAFF_TABLES
from tallyhouse.sources.warehouse import Warehouse
from tests.support import assert_rows_equal, load_rows, collect_rows


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (maintenance.raise_returning, "employees"),
        (maintenance.raise_by_department_budget, "employees"),
        (maintenance.promote_sales_audited, "audit_log"),
        (maintenance.staff_maintenance_script, "employees"),
        (maintenance.order_maintenance_script, "orders"),
        (maintenance.add_column_backfill, "projects"),
        (maintenance.delete_ended_projects, "projects"),
        (maintenance.delete_unstaffed_departments, "departments"),
        (maintenance.department_budget_from_pay, "departments"),
        (maintenance.update_customers_audited, "bank_customers"),
        (quality.delete_cascade, "departments"),
        (quality.reject_repeated_assignments, "assignments"),
    ],
)
def test_job_is_idempotent(spark, awkward_dir, output_dir, job, table):
    first_result = collect_rows(job(spark, awkward_dir, output_dir))
    stored_rows = collect_rows(Warehouse(spark, awkward_dir, output_dir).read(table))
    assert set(stored_rows) != set(collect_rows(read_table(spark, awkward_dir, table)))
    assert_rows_equal(job(spark, awkward_dir, output_dir), first_result)
    assert_rows_equal(
        Warehouse(spark, awkward_dir, output_dir).read(table), stored_rows
    )


def test_salary_raise_updates_one_department_once_per_run_name(
    spark, awkward_dir, output_dir
):
    for run_name in ("spring", "spring", "autumn"):
        maintenance.raise_returning(spark, awkward_dir, output_dir, run=run_name)
    raised_salary = when(col("department") == "IT", col("salary") + 10_000).otherwise(
        col("salary")
    )
    expected = read_table(spark, awkward_dir, "employees").withColumn(
        "salary", raised_salary
    )
    assert_rows_equal(
        Warehouse(spark, awkward_dir, output_dir).read("employees"), expected
    )


@pytest.mark.parametrize(
    ("job", "table", "parts"),
    [
        (
            maintenance.delete_ended_projects,
            "projects",
            ["projects", "deleted_projects"],
        ),
        (
            maintenance.delete_unstaffed_departments,
            "departments",
            ["departments", "deleted_departments"],
        ),
        (
            quality.reject_repeated_assignments,
            "assignments",
            ["assignments", "repeated_assignments"],
        ),
        (
            quality.unique_contacts_first_wins,
            "employees",
            ["unique_contacts", "clashing_contacts"],
        ),
        (
            quality.check_row_rules,
            "projects",
            ["projects_accepted", "projects_quarantine"],
        ),
    ],
)
def test_union_of_retained_and_removed_rows_equals_input(
    spark, awkward_dir, output_dir, job, table, parts
):
    job(spark, awkward_dir, output_dir)
    input_df = read_table(spark, awkward_dir, table)
    retained_df, removed_df = (
        Warehouse(spark, awkward_dir, output_dir).read(name) for name in parts
    )
    assert (
        retained_df.columns == input_df.columns
        and not retained_df.isEmpty()
        and not removed_df.isEmpty()
    )
    assert_rows_equal(retained_df.union(removed_df.select(*input_df.columns)), input_df)


def test_contact_deduplication_matches_sequential_inserts(spark, input_dir):
    emp_id_by_key, expected = {}, []
    for row in load_rows(input_dir, "employees"):
        unique_keys = [
            key
            for key in (("email", row.email), ("phone", row.phone))
            if key[1] is not None
        ]
        conflicting_ids = [
            emp_id_by_key[key] for key in unique_keys if key in emp_id_by_key
        ]
        if not conflicting_ids:
            emp_id_by_key |= dict.fromkeys(unique_keys, row.emp_id)
        expected.append(
            (row.emp_id, not conflicting_ids, min(conflicting_ids, default=None))
        )
    assert_rows_equal(quality.unique_contacts_first_wins(spark, input_dir), expected)


def test_cascading_delete_is_atomic(
    spark, awkward_dir, output_dir, stop_before_release
):
    def read_stored_keys() -> list[tuple]:
        warehouse = Warehouse(spark, awkward_dir, output_dir)
        return [
            (spec.name, row[spec.key[0]])
            for spec in STAFF_TABLES
            for row in warehouse.read(spec.name).collect()
        ]

    original_keys = read_stored_keys()
    with stop_before_release(1):
        quality.delete_cascade(spark, awkward_dir, output_dir)
    assert_rows_equal(read_stored_keys(), original_keys)
    deleted_keys = collect_rows(quality.delete_cascade(spark, awkward_dir, output_dir))
    assert_rows_equal(read_stored_keys() + deleted_keys, original_keys)


def test_audience_views_exclude_restricted_columns(spark, awkward_dir):
    views.audience_views(spark, awkward_dir)
    assert spark.table("staff_finance").columns == ["emp_id", "last_name", "salary"]
    assert (
        "email" in spark.table("staff_hr").columns
        and "email" not in spark.table("staff_top_performers").columns
    )


def test_retry_returns_original_result_after_another_step(
    spark, awkward_dir, output_dir
):
    it_rows = collect_rows(
        maintenance.raise_returning(spark, awkward_dir, output_dir, department="IT")
    )
    hr_rows = collect_rows(
        maintenance.raise_returning(spark, awkward_dir, output_dir, department="HR")
    )
    assert it_rows and hr_rows and set(it_rows).isdisjoint(hr_rows)
    assert_rows_equal(
        maintenance.raise_returning(spark, awkward_dir, output_dir, department="IT"),
        it_rows,
    )


def test_changed_parameter_runs_as_new_step(spark, awkward_dir, output_dir):
    for large_budget, expect_well_funded in ((0, True), (10**9, False)):
        raises_df = maintenance.raise_by_department_budget(
            spark, awkward_dir, output_dir, large_budget=large_budget
        )
        assert any(row.well_funded for row in raises_df.collect()) == expect_well_funded
