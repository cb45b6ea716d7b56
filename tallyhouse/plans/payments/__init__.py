"""Validation, ordered settlement and ledger posting for transfers and payroll batches."""

from tallyhouse.plans.payments.guarded import guarded_transfers
from tallyhouse.plans.payments.jobs import (
    book_settled_transfers,
    payment_audit_events,
    payroll_payments,
    post_payments_audited,
    process_payment_queue,
    run_payroll_batches,
    settle_transfers,
    validate_transfers,
)
from tallyhouse.plans.payments.pending import post_pending_transfers
from tallyhouse.plans.payments.retries import carry_failed_salaries

__all__ = [
    "book_settled_transfers",
    "carry_failed_salaries",
    "guarded_transfers",
    "payment_audit_events",
    "payroll_payments",
    "post_payments_audited",
    "post_pending_transfers",
    "process_payment_queue",
    "run_payroll_batches",
    "settle_transfers",
    "validate_transfers",
]
