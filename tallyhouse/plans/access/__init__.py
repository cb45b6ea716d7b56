"""Role memberships and privileges, derived from grant and revoke events in the audit log."""

from tallyhouse.plans.access.jobs import effective_privileges, role_membership_closure

__all__ = ["effective_privileges", "role_membership_closure"]
