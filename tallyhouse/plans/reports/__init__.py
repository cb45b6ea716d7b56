"""Management and compliance reports on the bank's accounts and ledger."""

from tallyhouse.plans.reports.balances import (
    customer_account_balances,
    customer_balance_summary,
    top_customers_by_balance,
)
from tallyhouse.plans.reports.counterparties import (
    account_counterparties,
    new_payment_pairs,
    recurring_payment_pairs,
)
from tallyhouse.plans.reports.estimates import (
    approx_amount_quantiles,
    approx_daily_active_accounts,
)
from tallyhouse.plans.reports.limits import (
    account_daily_outflow,
    customer_daily_outflow,
    daily_limit_breaches,
)
from tallyhouse.plans.reports.risk import reversal_risk_scores
from tallyhouse.plans.reports.salary_batches import batch_processing_summary
from tallyhouse.plans.reports.statements import account_statements
from tallyhouse.plans.reports.suspicious import suspicious_activity
from tallyhouse.plans.reports.volumes import daily_transaction_report

__all__ = [
    "account_counterparties",
    "account_daily_outflow",
    "account_statements",
    "approx_amount_quantiles",
    "approx_daily_active_accounts",
    "batch_processing_summary",
    "customer_account_balances",
    "customer_balance_summary",
    "customer_daily_outflow",
    "daily_limit_breaches",
    "daily_transaction_report",
    "new_payment_pairs",
    "recurring_payment_pairs",
    "reversal_risk_scores",
    "suspicious_activity",
    "top_customers_by_balance",
]
