"""Processing of the account change log, including commits, rollbacks and savepoints."""

from tallyhouse.plans.changes.jobs import (
    apply_committed_changes,
    audit_row_changes,
    classify_logged_changes,
)

__all__ = ["apply_committed_changes", "audit_row_changes", "classify_logged_changes"]
