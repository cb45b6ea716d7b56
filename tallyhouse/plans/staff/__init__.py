"""Lists and reports on employees, departments, projects and assignment hours."""

from tallyhouse.plans.staff.departments import (
    department_dashboard,
    department_head_counts,
    department_hiring_grid,
    department_names_in_use,
    department_pay_report,
    department_statistics,
    salary_totals,
    well_paid_departments,
)
from tallyhouse.plans.staff.people import (
    employee_directory,
    employee_managers,
    employee_name_sets,
    employee_search_lists,
    management_chains,
    paid_above_any_sales,
)
from tallyhouse.plans.staff.projects import (
    employees_with_assignments,
    project_approval_status,
    project_hours,
    project_labels,
    projects_not_in_assignments,
    unassigned_employees,
    workload_ranking,
)
from tallyhouse.plans.staff.rosters import (
    building_join_on_vs_where,
    department_head_reports,
    department_staff_projects,
    project_department_gaps,
    staff_department_roster,
)

__all__ = [
    "building_join_on_vs_where",
    "department_dashboard",
    "department_head_counts",
    "department_head_reports",
    "department_hiring_grid",
    "department_names_in_use",
    "department_pay_report",
    "department_staff_projects",
    "department_statistics",
    "employee_directory",
    "employee_managers",
    "employee_name_sets",
    "employee_search_lists",
    "employees_with_assignments",
    "management_chains",
    "paid_above_any_sales",
    "project_approval_status",
    "project_department_gaps",
    "project_hours",
    "project_labels",
    "projects_not_in_assignments",
    "salary_totals",
    "staff_department_roster",
    "unassigned_employees",
    "well_paid_departments",
    "workload_ranking",
]
