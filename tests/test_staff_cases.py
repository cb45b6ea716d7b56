"""Test staff jobs against hand-calculated results for a synthetic five-employee company."""

from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.catalog import JOBS
from tallyhouse.plans import maintenance, staff
from tallyhouse.plans.maintenance.catalogue import maintain_menu
from tallyhouse.sources.snapshot import read_table
from tallyhouse.sources.warehouse import Warehouse
from tests.support import assert_rows_equal, create_df, collect_rows, write_tables

A = "Building A"
B = "Building B"
ODD_PAY = Decimal("60000.06")
ODD_BUDGET = Decimal("150000.01")
TABLES = {
    "departments": (
        "dept_id dept_name location budget manager_id",
        (1, "IT", A, 200_000, 1),
        (2, "Sales", B, 50_000, 3),
        (3, "Sales", B, None, None),
        (4, None, "building a", 10, None),
    ),
    "employees": (
        "emp_id first_name last_name department dept_id salary hire_date status manager_id email",
        (
            1,
            "Ann",
            "Stone",
            "IT",
            1,
            70_000,
            "2019-05-31",
            "Active",
            None,
            "ann@inbox.test",
        ),
        (2, "Bob", "Jones", "IT", 1, 60_000, "2020-01-01", "Active", 1, None),
        (3, "Cat", "Ünal", "Sales", 2, 50_000, "2020-06-01", "Inactive", 2, "C@X.test"),
        (4, None, "adams", "Sales", 2, None, "2020-06-01", "Active", 4, ""),
        (5, "Ann", "Stone", None, 9, ODD_PAY, "2025-06-01", "Terminated", 77, None),
    ),
    "projects": (
        "project_id project_name dept_id budget status",
        (1, "Atlas", 1, 150_000, "Active"),
        (2, "Atlas", 1, ODD_BUDGET, "active"),
        (3, None, 4, None, None),
        (4, "Lost", 8, 100_000, "Active"),
    ),
    "assignments": (
        "assignment_id employee_id project_id hours_worked",
        (1, 1, 1, 100),
        (2, 1, 2, "50.1"),
        (3, 2, 2, None),
        (4, None, None, 5),
        (5, 3, 3, 150),
        (6, 66, 55, 1),
    ),
    "bank_customers": (
        "customer_id full_name email",
        (1, "C", "c@x.TEST"),
        (2, "D", " c@x.test"),
        (3, "E", ""),
    ),
}
NO_EMAIL = "No email provided"
EXPECTED_IDS_BY_LIST = {
    "recent_hire": (3, 4, 5),
    "mid_pay": (1, 2, 5),
    "name_s_or_j": (1, 2, 5),
    "email_inbox": (1,),
    "managed_it": (2,),
    "high_pay_or_recent": (1, 3, 4, 5),
}
NAME_AND_SALARY_BY_ID = {
    1: ("Stone", 70_000),
    2: ("Jones", 60_000),
    3: ("Ünal", 50_000),
    4: ("adams", None),
    5: ("Stone", ODD_PAY),
}
EXPECTED = {
    "building_join_on_vs_where": [
        *(
            (clause, *row)
            for clause in ("on", "where")
            for row in [(1, 70_000, "IT", A), (2, 60_000, "IT", A)]
        ),
        *(("on", *row, None, None) for row in [(3, 50_000), (4, None), (5, ODD_PAY)]),
    ],
    "department_dashboard": [
        ("IT", A, 2, 65_000, 2, Decimal("300000.01"), ODD_BUDGET),
        ("Sales", B, 2, 50_000, 0, 0, 0),
        (None, "building a", 0, None, 1, 0, None),
    ],
    "department_head_reports": [(2, "Bob Jones", 1, 1, "IT")],
    "department_hiring_grid": [
        (
            dept_id,
            year,
            name,
            {(1, 2019): 1, (1, 2020): 1, (2, 2020): 2}.get((dept_id, year), 0),
        )
        for dept_id, name in enumerate(["IT", "Sales", "Sales", None], 1)
        for year in (2019, 2020, 2025)
    ],
    "department_names_in_use": [("IT", True), ("Sales", True), (None, False)],
    "department_pay_report": [
        ("IT", 2, 65_000, 70_000, 60_000, "Bob Jones", "Ann Stone"),
        ("Sales", 2, 50_000, 50_000, 50_000, "Cat Ünal", "Cat Ünal"),
    ],
    "department_staff_projects": [
        (1, 2, 1, "IT", "Jones", 60_000, "Atlas", 150_000, 1),
        (1, 2, 2, "IT", "Jones", 60_000, "Atlas", ODD_BUDGET, 2),
        (1, 1, 1, "IT", "Stone", 70_000, "Atlas", 150_000, 3),
        (1, 1, 2, "IT", "Stone", 70_000, "Atlas", ODD_BUDGET, 4),
        (2, 4, None, "Sales", "adams", None, None, None, 5),
        (2, 3, None, "Sales", "Ünal", 50_000, None, None, 6),
        (3, None, None, "Sales", None, None, None, None, 7),
        (4, None, 3, None, None, None, None, None, 8),
    ],
    "department_statistics": [
        ("IT", 2, 65_000, 70_000, 60_000),
        ("Sales", 2, *[50_000] * 3),
        (None, 0, 0, 0, 0),
    ],
    "email_lookup_table": [(3, 1, "c@x.test", "C"), (4, 3, "", "E")],
    "employee_details_view": [
        (1, "Ann Stone", 70_000, "IT", A, "High"),
        (2, "Bob Jones", 60_000, "IT", A, "Medium"),
        (3, "Cat Ünal", 50_000, "Sales", B, "Standard"),
        (4, None, None, "Sales", B, "Standard"),
    ],
    "employee_directory": [
        (
            1,
            "Ann Stone",
            "ANN STONE",
            5,
            "ann",
            "ann@inbox.test",
            Decimal("5833.33"),
            7000,
            2019,
            5,
        ),
        (2, "Bob Jones", "BOB JONES", 5, None, NO_EMAIL, 5000, 6000, 2020, 4),
        (
            3,
            "Cat Ünal",
            "CAT ÜNAL",
            4,
            "C@X",
            "C@X.test",
            Decimal("4166.67"),
            5000,
            2020,
            3,
        ),
        (4, None, None, 5, "", "", None, None, 2020, 3),
        (
            5,
            "Ann Stone",
            "ANN STONE",
            5,
            None,
            NO_EMAIL,
            Decimal("5000.01"),
            Decimal("6000.006"),
            2025,
            -1,
        ),
    ],
    "employee_managers": [
        (1, "Ann Stone", None, None),
        (2, "Bob Jones", 1, "Ann Stone"),
        (3, "Cat Ünal", 2, "Bob Jones"),
        (4, None, 4, None),
        (5, "Ann Stone", 77, None),
    ],
    "employee_name_sets": [
        *(
            ("high_or_recent", *name)
            for name in [("Ann", "Stone"), ("Cat", "Ünal"), (None, "adams")]
        ),
        ("high_and_recent", "Ann", "Stone"),
    ],
    "employee_search_lists": [
        (name, emp_id, *NAME_AND_SALARY_BY_ID[emp_id])
        for name, emp_ids in EXPECTED_IDS_BY_LIST.items()
        for emp_id in emp_ids
    ],
    "employees_with_assignments": [
        (1, "Stone", "IT", True),
        (2, "Jones", "IT", False),
        (3, "Ünal", "Sales", False),
    ],
    "foreign_key_orphans": [
        ("employees.dept_id", 5, 9),
        ("employees.manager_id", 5, 77),
        ("projects.dept_id", 4, 8),
        ("assignments.employee_id", 6, 66),
        ("assignments.project_id", 6, 55),
    ],
    "management_chains": [
        (1, 1, 0, False),
        (2, 1, 1, False),
        (3, 1, 2, False),
        (4, None, None, True),
        (5, 5, 0, False),
    ],
    "paid_above_any_sales": [
        (1, 70_000, 50_000),
        (2, 60_000, 50_000),
        (5, ODD_PAY, 50_000),
    ],
    "project_approval_status": [
        (1, "Atlas", 150_000, "IT", "Management Approval Needed"),
        (2, "Atlas", ODD_BUDGET, "IT", "Critical Review Required"),
        (3, None, None, None, "Standard Process"),
    ],
    "project_department_gaps": [
        (None, 2, None, "Sales", "Department without projects"),
        (None, 3, None, "Sales", "Department without projects"),
        (4, 8, "Lost", None, "Project without department"),
    ],
    "project_hours": [("Atlas", Decimal("150.1"), 2)],
    "project_team_size": [
        (1, "Atlas", 150_000, "IT", A, 2),
        (2, "Atlas", ODD_BUDGET, "IT", A, 2),
        (3, None, None, None, "building a", 0),
    ],
    "projects_not_in_assignments": [
        (1, False, False),
        (2, False, False),
        (3, False, False),
        (4, None, True),
    ],
    "staff_department_roster": [
        (1, 1, "Stone", "IT", A, "Matched"),
        (2, 1, "Jones", "IT", A, "Matched"),
        (3, 2, "Ünal", "Sales", B, "Matched"),
        (4, 2, "adams", "Sales", B, "Matched"),
        (5, 9, "Stone", None, None, "Employee without department"),
        (None, 3, None, "Sales", B, "Department without employees"),
        (None, 4, None, None, "building a", "Department without employees"),
    ],
    "unassigned_employees": [(4, None, "adams"), (5, "Ann", "Stone")],
    "well_paid_departments": [(1, "IT", 65_000)],
    "workload_ranking": [
        (1, "Ann Stone", "IT", Decimal("75.1"), 1),
        (2, "Bob Jones", "IT", None, 2),
        (3, "Cat Ünal", "Sales", 150, 2),
        (4, None, "Sales", None, 1),
        (5, "Ann Stone", None, None, 1),
    ],
}


@pytest.fixture(scope="module")
def firm(spark, tmp_path_factory):
    tables = {
        name: [dict(zip(columns.split(), row)) for row in rows]
        for name, (columns, *rows) in TABLES.items()
    }
    return write_tables(tmp_path_factory.mktemp("firm"), **tables)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, firm, name):
    assert_rows_equal(JOBS[name](spark, firm), EXPECTED[name])


def test_head_counts_sort_descending_with_null_names_last(spark, firm):
    expected = [(1, "IT", 2), (2, "Sales", 2), (3, "Sales", 0), (4, None, 0)]
    assert collect_rows(staff.department_head_counts(spark, firm)) == expected


def test_staff_script_writes_it_employees_and_long_serving_leavers(
    spark, firm, output_dir
):
    remaining = [
        (2, "Senior", 66_000, date(2020, 1, 1), "Senior"),
        (3, "Unassigned", 55_000, date(2020, 6, 1), "Inactive"),
    ]
    assert_rows_equal(
        maintenance.staff_maintenance_script(spark, firm, output_dir), remaining
    )
    assert_rows_equal(
        read_table(spark, output_dir, "it_employees").select("emp_id", "salary"),
        [(1, 70_000), (2, 60_000)],
    )
    assert_rows_equal(
        read_table(spark, output_dir, "long_serving_leavers").select(
            "emp_id", "salary"
        ),
        [(1, 77_000)],
    )


def test_menu_script_updates_price_category_and_availability_and_deletes_items(
    spark, firm
):
    items = [
        (1, "Soup", 19, True),
        (2, "Tea", 20, True),
        (3, "Tea", "4.99", True),
        (4, "Soup", "4.99", True),
    ]
    menu_df = create_df(
        spark,
        "item_id int, category string, base_price decimal(10,2), is_available boolean",
        items,
    )
    order_lines_df = create_df(
        spark,
        "item_id int, quantity double",
        [(2, 10), (3, 11), (4, 11), (4, 12), (1, float("nan"))],
    )
    expected = [
        (1, "Premium", Decimal("20.52"), True),
        (2, "Standard", 20, True),
        (4, "Budget", Decimal("5.39"), False),
    ]
    assert_rows_equal(
        maintain_menu(Warehouse(spark, firm), menu_df, order_lines_df, "Soup", 10),
        expected,
    )
