"""Materialized summary views that are refreshed on demand."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tallyhouse.functions.money import zero_if_null, total
from tallyhouse.operators.views import MaterializedView
from tallyhouse.plans.ledger import between, outgoing_transactions
from tallyhouse.plans.staff.departments import (
    aggregate_department_totals,
    aggregate_staff_totals,
)
from tallyhouse.policy import REPORT_DATE
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse


def define_project_overview(warehouse: Warehouse) -> MaterializedView:
    """Define the materialized view of projects with their department and its headcount. It starts empty."""

    def query() -> DataFrame:
        department_totals = warehouse.read("departments").join(
            aggregate_staff_totals(warehouse.read("employees")), "dept_id", "left"
        )
        # Materialize first so Spark can split the next join if projects are skewed toward one department.
        team_sizes = materialize(
            department_totals.select(
                "dept_id",
                "dept_name",
                "location",
                zero_if_null("heads").alias("team_size"),
            )
        )
        projects = warehouse.read("projects").select(
            "dept_id", "project_id", "project_name", "budget"
        )
        return projects.join(team_sizes, "dept_id").drop("dept_id")

    return MaterializedView(warehouse, "project_overview", query)


def project_team_size(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh and return the materialized view of projects with their department's headcount."""
    return define_project_overview(Warehouse(spark, input_dir, output_dir)).refresh()


def define_department_summary(warehouse: Warehouse) -> MaterializedView:
    """Define the materialized view of headcount, payroll, project count and budget by department."""

    def query() -> DataFrame:
        return aggregate_department_totals(
            *map(warehouse.read, ("departments", "employees", "projects"))
        ).select(
            "dept_id",
            "dept_name",
            zero_if_null("heads").alias("total_employees"),
            zero_if_null("pay").alias("total_salaries"),
            zero_if_null("projects").alias("total_projects"),
            zero_if_null("funding").alias("total_budget"),
        )

    return MaterializedView(warehouse, "department_summary", query)


def refresh_department_summary(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the department summary and return it with the pre-refresh headcounts."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    view = define_department_summary(warehouse)
    previous = view.read() if warehouse.has(view.name) else view.query().limit(0)
    refreshed = view.refresh()
    return refreshed.join(
        previous.selectExpr("dept_id", "total_employees AS stale_employees"),
        "dept_id",
        "left",
    ).select("dept_id", "dept_name", "stale_employees", *refreshed.columns[2:])


def refresh_summary_by_key(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    day: date = REPORT_DATE,
    days: int = 30
) -> DataFrame:
    """Refresh the per-account outgoing transaction summary for the window of `days` ending on `day`.

    Only accounts whose aggregates changed are merged and returned. If the view is not materialized
    yet, it is first initialized with the previous day's summary.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    view = _define_sender_summary(warehouse, day, days)
    if not warehouse.has(view.name):
        _define_sender_summary(warehouse, day - timedelta(days=1), days).refresh()
    return view.refresh_by_key(["account_id"]).selectExpr(
        "account_id",
        "change_kind",
        "old.sent_count AS old_count",
        "old.volume_kzt AS old_volume_kzt",
        "new.sent_count AS new_count",
        "new.volume_kzt AS new_volume_kzt",
    )


def _define_sender_summary(
    warehouse: Warehouse, end_date: date, window_days: int
) -> MaterializedView:
    def query() -> DataFrame:
        transactions = between(
            warehouse.read("bank_transactions"),
            end_date - timedelta(days=window_days - 1),
            end_date,
        )
        aggregates = count("*").alias("sent_count"), total("amount_kzt").alias(
            "volume_kzt"
        )
        return (
            outgoing_transactions(transactions).groupBy("account_id").agg(*aggregates)
        )

    return MaterializedView(warehouse, "sender_summary", query)
