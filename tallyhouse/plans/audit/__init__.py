"""Jobs that query the JSON before and after row images in the audit log."""

from tallyhouse.plans.audit.history import (
    accounts_as_of,
    audit_field_changes,
    audit_trail_gaps,
)
from tallyhouse.plans.audit.reconciliation import reconcile_ledger_with_audit
from tallyhouse.plans.audit.search import audit_json_preview, audit_json_search
from tallyhouse.plans.audit.trail import audit_records_between, compact_audit_trail

__all__ = [
    "accounts_as_of",
    "audit_field_changes",
    "audit_json_preview",
    "audit_json_search",
    "audit_records_between",
    "audit_trail_gaps",
    "compact_audit_trail",
    "reconcile_ledger_with_audit",
]
