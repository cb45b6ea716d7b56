"""Refresh the four materialized reports after transactions are posted."""

from datetime import datetime

from tallyhouse.plans.reports.balances import build_balance_summary
from tallyhouse.plans.reports.salary_batches import batch_summary
from tallyhouse.plans.reports.suspicious import detect_suspicious_activity
from tallyhouse.plans.reports.volumes import build_daily_report
from tallyhouse.session import run_concurrently
from tallyhouse.sources.warehouse import Warehouse


def refresh_reports(warehouse: Warehouse, as_of: datetime) -> None:
    """Recompute the reports from the warehouse's current tables and publish them together."""
    customers, accounts, exchange_rates, ledger = map(
        warehouse.read,
        ("bank_customers", "bank_accounts", "exchange_rates", "bank_transactions"),
    )
    report_builders = {
        "customer_balance_summary": lambda: build_balance_summary(
            customers, accounts, exchange_rates, ledger, as_of
        ),
        "daily_transaction_report": lambda: build_daily_report(ledger),
        "suspicious_activity": lambda: detect_suspicious_activity(
            ledger, accounts, customers
        ),
        "batch_processing_summary": lambda: batch_summary(warehouse.read("audit_log")),
    }
    warehouse.publish(
        dict(
            zip(
                report_builders,
                run_concurrently(warehouse.spark, report_builders.values()),
                strict=True,
            )
        )
    )
