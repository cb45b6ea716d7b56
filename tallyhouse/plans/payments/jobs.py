"""Jobs that process the payment request queue."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tallyhouse.functions.money import zero_if_null
from tallyhouse.operators.joins import union_all
from tallyhouse.plans.ledger import deduplicate_requests, postings
from tallyhouse.plans.payments import payroll, transfers
from tallyhouse.plans.payments.bank import Bank
from tallyhouse.plans.payments.booking import (
    BALANCE_UPDATES_TABLE,
    OUTCOMES_TABLE,
    book_requests,
    read_outcomes,
)
from tallyhouse.plans.reports.refresh import refresh_reports
from tallyhouse.policy import REPORT_TIME
from tallyhouse.sources.scratch import materialize, scoped, scratch_scope
from tallyhouse.sources.snapshot import Snapshot
from tallyhouse.sources.warehouse import Warehouse


@scoped
def validate_transfers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each transfer independently against the current balances, without posting it.

    Publishes `valid_transfers` and `rejected_transfers`, and returns each request's result code.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    screened = transfers.screen_transfers(
        warehouse.read("payment_requests"), Bank.read(warehouse)
    )
    evaluated = materialize(
        transfers.evaluate_independently(screened).drop("sender", "receiver")
    )
    is_valid = col("success")
    warehouse.publish(
        {
            "valid_transfers": evaluated.filter(is_valid).drop("message"),
            "rejected_transfers": evaluated.filter(~is_valid),
        }
    )
    return union_all(
        map(warehouse.read, ("valid_transfers", "rejected_transfers"))
    ).select("request_id", "code")


def settle_transfers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Settle queued transfers in order. Earlier ones consume balance and daily limit, and can fund later ones.

    Publishes outcomes, balances, ledger rows and audit records, and returns each request's result
    code and transferred amounts.
    """
    warehouse = _run_booking(spark, input_dir, output_dir, "transfer")
    return read_outcomes(warehouse, "transfer").select(
        "request_id", "code", "amount_kzt", "credited"
    )


def book_settled_transfers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Settle queued transfers and return the rows appended to the ledger, with their assigned IDs."""
    warehouse = _run_booking(spark, input_dir, output_dir, "transfer")
    outcomes = read_outcomes(warehouse, "transfer").select(
        "request_id", "transaction_id"
    )
    return _join_appended_rows(
        outcomes, warehouse.read("bank_transactions"), "transaction_id"
    ).select(
        "request_id",
        "transaction_id",
        "from_account_id",
        "to_account_id",
        "amount",
        "currency",
        "exchange_rate",
        "amount_kzt",
        "created_at",
        "description",
    )


@scoped
def payroll_payments(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Explode payroll batches into individual payments, each with its payee and amounts or an error code.

    The company's balance and status are not checked, and nothing is posted. Publishes
    `payroll_items`, and `unreadable_payrolls` with the payloads that cannot be parsed.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    requests = warehouse.read("payment_requests")
    screened = materialize(payroll.screen_batches(requests, Bank.read(warehouse)))
    items = screened.filter("company IS NOT NULL AND item_no IS NOT NULL").selectExpr(
        "request_id",
        "item_no",
        "iin",
        "amount",
        "payee.account_id AS payee_account_id",
        "code",
        "credited",
        "amount_kzt",
    )
    parse_errors = screened.selectExpr("request_id", "payload_fault AS reason").dropna()
    malformed_batches = deduplicate_requests(
        requests.join(parse_errors, "request_id"), "payroll", "payments_json", "reason"
    )
    warehouse.publish(
        {"payroll_items": items, "unreadable_payrolls": malformed_batches}
    )
    return warehouse.read("payroll_items")


def run_payroll_batches(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Settle payroll batches in order. A funded batch pays its valid items and reports the failed ones.

    Publishes outcomes, balances, ledger rows and audit records. A batch's stored outcome also includes
    a summary message and its failed items as a JSON array.
    """
    warehouse = _run_booking(spark, input_dir, output_dir, "payroll")
    return read_outcomes(warehouse, "payroll").select(
        "request_id",
        "code",
        "total_amount",
        "paid_count",
        "failed_count",
        "processed_amount",
    )


def process_payment_queue(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Run the full pipeline: settle transfers and payroll together, book them and refresh the reports.

    Returns each account's opening balance, turnover and closing balance. Rerunning with the same
    output directory resumes an interrupted run, or books only the requests that have arrived since.
    """
    warehouse = _run_booking(spark, input_dir, output_dir, "transfer", "payroll")
    with scratch_scope(spark):
        refresh_reports(warehouse, as_of)
    input_snapshot = Snapshot(spark, input_dir)
    # The input may be a previous run's output, so exclude payments already reflected in its balances.
    turnover = postings(
        warehouse.read(OUTCOMES_TABLE).filter(
            col("transaction_id") > input_snapshot.last_id("bank_transactions")
        )
    )
    debited = zero_if_null("debited")
    credited = zero_if_null("credited")
    return (
        input_snapshot.read("bank_accounts")
        .join(turnover, "account_id", "left")
        .select(
            "account_id",
            col("balance").alias("opening_balance"),
            debited.alias("debited"),
            credited.alias("credited"),
            (col("balance") - debited + credited).alias("closing_balance"),
        )
    )


def payment_audit_events(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Settle all queued requests and return the records appended to the audit log."""
    warehouse = _run_booking(spark, input_dir, output_dir, "transfer", "payroll")
    events = warehouse.read(OUTCOMES_TABLE).select(
        "request_id", "item_no", "event", "success", "code", "log_id"
    )
    return _join_appended_rows(events, warehouse.read("audit_log"), "log_id").select(
        "request_id",
        "item_no",
        "event",
        "table_name",
        "changed_by",
        when(~col("success"), col("code")).alias("error_code"),
        "changed_at",
        "new_values",
    )


@scoped
def post_payments_audited(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    changed_by: str = "system"
) -> DataFrame:
    """Settle all queued requests, logging the account row before and after each debit and credit.

    Returns those balance updates. They are published atomically with the balances, so the audit
    trail covers every change.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    requests = warehouse.read("payment_requests")
    book_requests(
        warehouse, requests, ("transfer", "payroll"), audit_balances_as=changed_by
    )
    if not warehouse.has(BALANCE_UPDATES_TABLE):
        raise LookupError(
            "every request is booked already, and without an audit of the balances"
        )
    updates = warehouse.read(BALANCE_UPDATES_TABLE).drop("requested_at")
    audit_records = warehouse.read("audit_log").select(
        "log_id", "old_values", "new_values", "changed_at"
    )
    return _join_appended_rows(updates, audit_records, "log_id").drop("log_id")


def _run_booking(
    spark: SparkSession, input_dir: str, output_dir: str | None, *kinds: str
) -> Warehouse:
    warehouse = Warehouse(spark, input_dir, output_dir)
    with scratch_scope(spark):
        book_requests(warehouse, warehouse.read("payment_requests"), kinds)
    return warehouse


def _join_appended_rows(
    entries: DataFrame, table: DataFrame, join_key: str
) -> DataFrame:
    """Join outcomes to the rows appended for them, filtering on the minimum ID to prune older files."""
    min_id = entries.agg(F.min(join_key)).first()[0]
    return entries.join(table.filter(col(join_key) >= lit(min_id)), join_key)
