"""Bulk updates and deletes. Non-idempotent changes are applied once per output directory and `run` name."""

from tallyhouse.plans.maintenance.catalogue import order_maintenance_script
from tallyhouse.plans.maintenance.customers import update_customers_audited
from tallyhouse.plans.maintenance.organisation import (
    add_column_backfill,
    delete_ended_projects,
    delete_unstaffed_departments,
    department_budget_from_pay,
)
from tallyhouse.plans.maintenance.salaries import (
    promote_sales_audited,
    raise_by_department_budget,
    raise_returning,
    staff_maintenance_script,
)

__all__ = [
    "add_column_backfill",
    "delete_ended_projects",
    "delete_unstaffed_departments",
    "department_budget_from_pay",
    "order_maintenance_script",
    "promote_sales_audited",
    "raise_by_department_budget",
    "raise_returning",
    "staff_maintenance_script",
    "update_customers_audited",
]
