"""Persist the results of a payment run so that each request is applied exactly once."""

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull

from tallyhouse.operators.joins import filter_new_keys
from tallyhouse.plans.ledger import build_balance_merge, postings
from tallyhouse.plans.payments import balance_trail, journal, records
from tallyhouse.plans.payments.bank import Bank
from tallyhouse.session import run_concurrently
from tallyhouse.sources.merge import Merge
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse

OUTCOMES_TABLE = "payment_outcomes"
BALANCE_UPDATES_TABLE = "balance_updates"


def book_requests(
    warehouse: Warehouse,
    requests: DataFrame,
    kinds: Collection[str],
    bank: Bank | None = None,
    *,
    audit_balances_as: str | None = None,
    ledger_totals: Mapping[str, Merge] | None = None,
) -> None:
    """Settle requests that have no stored outcome yet. `bank` defaults to the full warehouse tables.

    Outcomes, balances, ledger rows and audit records are published atomically in one release, so
    readers never see a debit without its credit and a run that fails before publishing posts nothing.
    If `audit_balances_as` names a user, the release also records the account row before and after
    each debit and credit. `ledger_totals` are merged in the same release, with their watermark set
    to the last transaction ID before this run.
    """
    requests = requests.filter(col("kind").isin(*kinds))
    if warehouse.has(OUTCOMES_TABLE):
        new_requests = filter_new_keys(
            requests, read_outcomes(warehouse, *kinds), "request_id"
        )
        requests = requests if new_requests is requests else materialize(new_requests)
        if requests.isEmpty():
            return
    entries, last_transaction_id, last_log_id = run_concurrently(
        warehouse.spark,
        [
            lambda: journal.settle_requests(
                requests, bank or Bank.read(warehouse), kinds
            ),
            partial(warehouse.last_id, "bank_transactions"),
            partial(warehouse.last_id, "audit_log"),
        ],
    )
    staged_outcomes = warehouse.stage(
        OUTCOMES_TABLE, journal.assign_ids(entries, last_transaction_id, last_log_id)
    )
    entries = staged_outcomes.rows
    payment_count, audit_count = entries.agg(
        count("transaction_id"), count("log_id")
    ).first()
    account_totals = postings(entries.filter(isnotnull("transaction_id")))
    accounts = warehouse.read("bank_accounts")
    appends = {
        OUTCOMES_TABLE: staged_outcomes,
        "bank_transactions": records.build_ledger_rows(entries),
        "audit_log": records.audit_records(entries),
    }
    if audit_balances_as is not None:
        updates = materialize(
            balance_trail.build_balance_updates(
                entries, accounts, last_transaction_id, last_log_id + audit_count
            )
        )
        appends[BALANCE_UPDATES_TABLE] = updates.drop("account")
        appends["audit_log"] = appends["audit_log"].union(
            balance_trail.build_audit_records(updates, audit_balances_as)
        )
        audit_count += 2 * payment_count
    totals_merges = dict(ledger_totals or {})
    last_ids = {
        "bank_transactions": last_transaction_id + payment_count,
        "audit_log": last_log_id + audit_count,
    }
    warehouse.publish(
        append=appends,
        merge=totals_merges
        | {"bank_accounts": build_balance_merge(accounts, account_totals)},
        last_ids=last_ids | dict.fromkeys(totals_merges, last_transaction_id),
    )


def read_outcomes(warehouse: Warehouse, *kinds: str) -> DataFrame:
    """Read the stored request-level outcomes for the given kinds, excluding individual payroll items."""
    return warehouse.read(OUTCOMES_TABLE).filter(
        col("kind").isin(*kinds) & (col("item_no") == 0)
    )
