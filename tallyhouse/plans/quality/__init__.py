"""Data quality jobs that apply check, unique and foreign key constraints to existing tables."""

from tallyhouse.plans.quality.bank_keys import check_bank_keys
from tallyhouse.plans.quality.integrity import (
    delete_cascade,
    delete_restrict,
    foreign_key_orphans,
)
from tallyhouse.plans.quality.rules import (
    audit_constraints,
    check_row_rules,
    reject_repeated_assignments,
    unique_contacts_first_wins,
)

__all__ = [
    "audit_constraints",
    "check_bank_keys",
    "check_row_rules",
    "delete_cascade",
    "delete_restrict",
    "foreign_key_orphans",
    "reject_repeated_assignments",
    "unique_contacts_first_wins",
]
