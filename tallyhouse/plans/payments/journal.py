"""Build the journal of a payment run, from which all stored results are derived.

The journal has one entry per request, with `item_no` 0, and one per item of an accepted payroll batch.
Entries that moved money have a `transaction_id`; audited entries have an `event` and a `log_id`.
"""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, when

from tallyhouse.operators.joins import union_all
from tallyhouse.operators.ordered import earlier, running_sum
from tallyhouse.plans.payments import payroll, transfers
from tallyhouse.plans.payments.bank import Bank
from tallyhouse.plans.payments.funds import compute_prior_totals
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize

_JOURNAL_COLUMN_TYPES = {
    "request_id": "bigint",
    "item_no": "int",
    "kind": "string",
    "requested_at": "timestamp_ntz",
    "success": "boolean",
    "code": "string",
    "message": "string",
    "from_account_number": "string",
    "to_account_number": "string",
    "iin": "string",
    "from_account_id": "bigint",
    "to_account_id": "bigint",
    "amount": "decimal(15,2)",
    "currency": "string",
    "to_currency": "string",
    "exchange_rate": "decimal(10,6)",
    "amount_kzt": "decimal(20,2)",
    "credited": "decimal(24,2)",
    "description": "string",
    "sender_balance": "decimal(38,2)",
    "total_amount": "decimal(38,2)",
    "paid_count": "bigint",
    "failed_count": "bigint",
    "processed_amount": "decimal(38,2)",
    "failed_items": "string",
    "event": "string",
}


def settle_requests(
    requests: DataFrame, bank: Bank, kinds: Collection[str]
) -> DataFrame:
    """Evaluate requests of the given kinds in `request_id` order against a shared set of balances."""
    queue_types = {"transfer": _TransferQueue, "payroll": _PayrollQueue}
    if len(kinds) > 1:
        bank = bank.with_stored_parties()
    queues = run_concurrently(
        requests.sparkSession,
        (partial(queue_types[kind], requests, bank) for kind in kinds),
    )
    prior_totals = compute_prior_totals(union_all(queue.legs() for queue in queues))
    if len(queues) > 1:
        prior_totals = materialize(prior_totals)
    return materialize(union_all(queue.entries(prior_totals) for queue in queues))


def assign_ids(
    entries: DataFrame, last_transaction_id: int, last_log_id: int
) -> DataFrame:
    """Assign sequential IDs to payments and audit events, ordered by `request_id` and `item_no`."""
    is_paid = isnotnull("credited")
    is_audited = isnotnull("event")
    with_offsets = earlier(
        entries,
        [],
        ["request_id", "item_no"],
        transaction_id=running_sum(is_paid.cast("int")),
        log_id=running_sum(is_audited.cast("int")),
    )
    return with_offsets.withColumns(
        {
            "transaction_id": when(
                is_paid, col("transaction_id") + (last_transaction_id + 1)
            ),
            "log_id": when(is_audited, col("log_id") + (last_log_id + 1)),
        }
    )


class _TransferQueue:
    """Builds the balance and daily limit legs, and then the journal entries, for screened transfers."""

    def __init__(self, requests: DataFrame, bank: Bank):
        self._screened = materialize(transfers.screen_transfers(requests, bank))

    def legs(self) -> DataFrame:
        return transfers.legs(self._screened)

    def entries(self, prior_totals: DataFrame) -> DataFrame:
        return _to_journal_entries(
            transfers.judge_in_order(self._screened, prior_totals),
            item_no="0",
            kind="'transfer'",
            from_account_id="sender.account_id",
            to_account_id="receiver.account_id",
            to_currency="receiver.currency",
            exchange_rate="base_rate",
            event="if(success, 'transfer', 'transfer_failed')",
        )


class _PayrollQueue:
    """Builds the balance and daily limit legs, and then the journal entries, for screened payroll batches."""

    def __init__(self, requests: DataFrame, bank: Bank):
        self._items = materialize(payroll.screen_batches(requests, bank))
        self._batches = materialize(payroll.summarize(self._items))

    def legs(self) -> DataFrame:
        return payroll.legs(self._items, self._batches)

    def entries(self, prior_totals: DataFrame) -> DataFrame:
        batches = materialize(payroll.evaluate_in_order(self._batches, prior_totals))
        items = self._items.filter(isnotnull("item_no")).join(
            batches.filter("success"), "request_id", "left_semi"
        )
        payer_exprs = dict(
            kind="'payroll'",
            from_account_id="company.account_id",
            currency="company.currency",
        )
        item_entries = _to_journal_entries(
            items,
            **payer_exprs,
            to_account_id="payee.account_id",
            to_currency="payee.currency",
            exchange_rate="pair_rate",
            description="concat('SALARY: ', coalesce(description, 'Monthly salary'))",
            event="if(success, 'salary_payment', 'salary_payment_failed')",
        )
        return item_entries.union(
            _to_journal_entries(
                batches,
                **payer_exprs,
                item_no="0",
                event="if(success, 'batch_summary', NULL)",
            )
        )


def _to_journal_entries(rows: DataFrame, **given: str) -> DataFrame:
    """Cast `rows` to the journal schema, with SQL expression overrides in `given`. Missing columns are null."""
    column_exprs = {name: name for name in rows.columns} | given
    return rows.selectExpr(
        *(
            f"CAST({column_exprs.get(name, 'NULL')} AS {data_type}) AS {name}"
            for name, data_type in _JOURNAL_COLUMN_TYPES.items()
        )
    )
