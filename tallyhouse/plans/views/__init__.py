"""Audience-specific views, updatable views and materialized views."""

from tallyhouse.plans.views.named import (
    audience_views,
    employee_details_view,
    write_through_view,
)
from tallyhouse.plans.views.stored import (
    project_team_size,
    refresh_department_summary,
    refresh_summary_by_key,
)

__all__ = [
    "audience_views",
    "employee_details_view",
    "project_team_size",
    "refresh_department_summary",
    "refresh_summary_by_key",
    "write_through_view",
]
