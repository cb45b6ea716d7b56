"""Test payment jobs against a reference model that processes requests sequentially."""

import json
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.plans import layouts, payments, reports
from tallyhouse.plans.payments.booking import read_outcomes
from tallyhouse.sources.warehouse import Warehouse
from tests import awkward
from tests.models.bank import SUCCESS_CODE, SerialBank
from tests.models.values import try_cast_field, try_parse_json
from tests.support import assert_rows_equal, load_rows, collect_rows, write_tables

AUDIT_JSON_KEYS = {
    "transfer": {
        "from_account",
        "to_account",
        "amount",
        "currency",
        "converted_amount",
        "to_currency",
        "status",
    },
    "transfer_failed": {
        "from_account",
        "to_account",
        "amount",
        "currency",
        "error",
        "error_code",
    },
    "salary_payment": {
        "type",
        "company_account",
        "employee_iin",
        "amount",
        "status",
        "converted_amount",
    },
    "salary_payment_failed": {
        "type",
        "company_account",
        "employee_iin",
        "amount",
        "status",
        "error_code",
    },
    "batch_summary": {
        "type",
        "total_payments",
        "successful",
        "failed",
        "total_amount",
        "processing_time",
    },
}


def get_expected_statements(bank: SerialBank) -> list[tuple]:
    return [
        (a.account_id, a.opening, a.debited, a.credited, a.balance)
        for a in bank.accounts.values()
    ]


def assert_balances(warehouse: Warehouse, bank: SerialBank) -> None:
    balances_df = warehouse.read("bank_accounts").select("account_id", "balance")
    assert_rows_equal(
        balances_df,
        [(account.account_id, account.balance) for account in bank.accounts.values()],
    )


def test_edge_case_data_covers_every_result_code(awkward_dir):
    processed = SerialBank(awkward_dir).run("transfer", "payroll")
    codes = {
        kind: {request.code for request in processed if request.kind == kind}
        for kind in ("transfer", "payroll")
    }
    assert codes["transfer"] == {
        SUCCESS_CODE,
        "BADAM",
        "ACCNF",
        "ACCIN",
        "CUSBL",
        "CURMM",
        "INSUB",
        "EXCNF",
        "LIMEX",
    }
    assert codes["payroll"] == {
        SUCCESS_CODE,
        "ACCNF",
        "ACCIN",
        "CUSBL",
        "BADJS",
        "INSUB",
    }
    item_error_codes = {
        item.code
        for request in processed
        if request.kind == "payroll"
        for item in request.failed
    }
    assert item_error_codes == {"EMP001", "EMP002", "EXC001", "BADAM"}


def test_transfers_settle_in_order(spark, input_dir, output_dir):
    bank = SerialBank(input_dir)
    processed = bank.run("transfer")
    result = payments.settle_transfers(spark, input_dir, output_dir)
    assert_rows_equal(
        result, [(r.request_id, r.code, r.amount_kzt, r.credited) for r in processed]
    )
    warehouse = Warehouse(spark, input_dir, output_dir)
    assert_balances(warehouse, bank)
    assert (
        read_outcomes(warehouse, "transfer")
        .filter("message IS NULL OR success != (code = '00000')")
        .isEmpty()
    )
    log = warehouse.read("audit_log")
    assert (
        log.count()
        == log.select("log_id").distinct().count()
        == len(load_rows(input_dir, "audit_log")) + len(processed)
    )

    accepted = [request for request in processed if request.code == SUCCESS_CODE]
    assert_rows_equal(
        payments.book_settled_transfers(spark, input_dir, output_dir),
        [
            (
                r.request_id,
                transaction_id,
                r.sender.account_id,
                r.receiver.account_id,
                r.amount,
                r.currency,
            )
            + (r.base_rate, r.amount_kzt, r.requested_at, r.description)
            for transaction_id, r in enumerate(accepted, bank.last_transaction_id + 1)
        ],
    )
    ledger = Warehouse(spark, input_dir, output_dir).read("bank_transactions")
    assert ledger.count() == len(load_rows(input_dir, "bank_transactions")) + len(
        accepted
    )


def test_guarded_transfers_debit_and_credit_atomically(spark, input_dir, output_dir):
    bank = SerialBank(input_dir)
    expected = bank.guarded()
    for _ in range(2):
        assert_rows_equal(
            payments.guarded_transfers(spark, input_dir, output_dir), expected
        )
        assert_balances(Warehouse(spark, input_dir, output_dir), bank)


def test_payroll_items_are_exploded_and_currency_converted(
    spark, input_dir, output_dir
):
    bank = SerialBank(input_dir)
    batches = [request for request in bank.requests if request.kind == "payroll"]
    assert_rows_equal(
        payments.payroll_payments(spark, input_dir, output_dir),
        [
            (
                batch.request_id,
                item.number,
                item.iin,
                item.amount,
                item.payee and item.payee.account_id,
                item.code,
                item.credited,
                item.amount_kzt,
            )
            for batch in batches
            for item in bank.items(batch) or ()
        ],
    )
    quarantined_ids = {
        row.request_id
        for row in Warehouse(spark, input_dir, output_dir)
        .read("unreadable_payrolls")
        .collect()
    }
    for batch in batches:
        if batch.from_account_number in bank.accounts:
            assert (batch.request_id in quarantined_ids) == (bank.items(batch) is None)


def test_payroll_batches_run_in_order(spark, input_dir, output_dir):
    bank = SerialBank(input_dir)
    processed = bank.run("payroll")
    assert_rows_equal(
        payments.run_payroll_batches(spark, input_dir, output_dir),
        [
            (
                r.request_id,
                r.code,
                r.total,
                len(r.paid),
                len(r.failed),
                sum(i.amount for i in r.paid),
            )
            for r in processed
        ],
    )
    warehouse = Warehouse(spark, input_dir, output_dir)
    assert_balances(warehouse, bank)
    failures = {
        row.request_id: json.loads(row.failed_items)
        for row in read_outcomes(warehouse, "payroll").collect()
    }
    for request in processed:
        assert [item["error_code"] for item in failures[request.request_id]] == [
            item.code for item in request.failed
        ]
    posted_df = warehouse.read("bank_transactions").filter(
        col("transaction_id") > bank.last_transaction_id
    )
    assert posted_df.filter(col("description").startswith("SALARY: ")).count() == sum(
        len(r.paid) for r in processed
    )


def test_transfers_and_payroll_share_account_balances(spark, input_dir, output_dir):
    bank = SerialBank(input_dir)
    processed = bank.run("transfer", "payroll")
    assert_rows_equal(
        payments.process_payment_queue(spark, input_dir, output_dir),
        get_expected_statements(bank),
    )

    expected = []
    for request in processed:
        if request.kind == "transfer":
            events = [
                (
                    0,
                    "transfer" if request.code == SUCCESS_CODE else "transfer_failed",
                    request.code,
                )
            ]
        else:
            events = (
                [(0, "batch_summary", SUCCESS_CODE)]
                if request.code == SUCCESS_CODE
                else []
            )
            events += [
                (item.number, "salary_payment", SUCCESS_CODE) for item in request.paid
            ]
            events += [
                (item.number, "salary_payment_failed", item.code)
                for item in request.failed
            ]
        origin = (
            ("transactions", "system")
            if request.kind == "transfer"
            else ("batch_processing", "batch_processor")
        )
        expected += [
            (
                request.request_id,
                item_no,
                event,
                *origin,
                None if code == SUCCESS_CODE else code,
                request.requested_at,
            )
            for item_no, event, code in events
        ]
    records = payments.payment_audit_events(spark, input_dir, output_dir).collect()
    assert_rows_equal([record[:-1] for record in records], expected)
    payloads = {
        record[:2]: json.loads(record.new_values, parse_float=Decimal)
        for record in records
    }
    assert all(
        AUDIT_JSON_KEYS[record.event] <= payloads[record[:2]].keys()
        for record in records
    )
    for request in processed:
        items = (
            {0: request}
            if request.kind == "transfer"
            else {i.number: i for i in request.paid + request.failed}
        )
        for item_no, item in items.items():
            payload = payloads[request.request_id, item_no]
            assert (payload["amount"], payload.get("converted_amount")) == (
                item.amount,
                item.credited,
            )


@pytest.mark.parametrize(
    "stops_at", [1, 2], ids=["before the postings", "before the reports"]
)
def test_interrupted_run_resumes_without_duplicate_postings(
    spark, awkward_dir, output_dir, stop_before_release, stops_at
):
    bank = SerialBank(awkward_dir)
    with stop_before_release(stops_at):
        payments.process_payment_queue(spark, awkward_dir, output_dir)
    if stops_at == 1:
        assert_balances(Warehouse(spark, awkward_dir, output_dir), bank)
    bank.run("transfer", "payroll")
    assert_rows_equal(
        payments.process_payment_queue(spark, awkward_dir, output_dir),
        get_expected_statements(bank),
    )
    warehouse = Warehouse(spark, awkward_dir, output_dir)
    assert_balances(warehouse, bank)
    reported_count = (
        warehouse.read("daily_transaction_report")
        .agg(F.sum("transaction_count"))
        .first()[0]
    )
    assert (
        reported_count
        == warehouse.read("bank_transactions").filter("status = 'completed'").count()
    )
    assert all(
        map(
            warehouse.has,
            (
                "customer_balance_summary",
                "suspicious_activity",
                "batch_processing_summary",
            ),
        )
    )


def test_incremental_run_posts_only_new_requests(spark, tmp_path, output_dir):
    tables = awkward.generate_tables(seed=2)
    input_path = write_tables(
        tmp_path / "input",
        **tables | {"payment_requests": tables["payment_requests"][:250]},
    )
    payments.process_payment_queue(spark, input_path, output_dir)
    write_tables(tmp_path / "input", **tables)
    bank = SerialBank(input_path)
    bank.run("transfer", "payroll")
    assert_rows_equal(
        payments.process_payment_queue(spark, input_path, output_dir),
        get_expected_statements(bank),
    )


def test_post_pending_transfers_is_idempotent(spark, awkward_dir, output_dir):
    posted = collect_rows(
        payments.post_pending_transfers(spark, awkward_dir, output_dir)
    )
    assert (
        posted
        and payments.post_pending_transfers(spark, awkward_dir, output_dir).isEmpty()
    )
    warehouse = Warehouse(spark, awkward_dir, output_dir)
    balances = dict(
        collect_rows(warehouse.read("bank_accounts").select("account_id", "balance"))
    )
    assert all(balances[account_id] == balance for account_id, *_, balance in posted)
    assert warehouse.read("bank_transactions").count() == len(
        load_rows(awkward_dir, "bank_transactions")
    )


def test_payment_queue_end_to_end(spark, tmp_path, output_dir):
    """Cover limit boundaries, a debit funded by an earlier credit, conversion via the base currency and payroll."""

    def make_transfer(sender: str, receiver: str, amount: str, currency: str) -> dict:
        return dict(
            kind="transfer",
            from_account_number=sender,
            to_account_number=receiver,
            amount=amount,
            currency=currency,
        )

    # All customers and taxpayer numbers are synthetic.
    salaries_json = '[{"iin": "000000000003", "amount": 100}, {"iin": "999999999999", "amount": 50}]'
    queue = [
        (make_transfer("A", "B", "1000.01", "KZT"), "INSUB"),
        (make_transfer("A", "B", "1000", "KZT"), SUCCESS_CODE),
        (make_transfer("B", "A", "10", "KZT"), "CURMM"),
        (make_transfer("B", "A", "2.22", "USD"), SUCCESS_CODE),
        (make_transfer("B", "C", "1", "USD"), SUCCESS_CODE),
        (
            {
                "kind": "payroll",
                "from_account_number": "A",
                "payments_json": salaries_json,
            },
            SUCCESS_CODE,
        ),
        (make_transfer("A", "C", "400.01", "KZT"), "LIMEX"),
        (make_transfer("A", "C", "400", "KZT"), SUCCESS_CODE),
    ]
    input_path = write_tables(
        tmp_path / "input",
        bank_customers=[
            dict(
                customer_id=i,
                tin=f"{i:012}",
                full_name="N",
                status="active",
                daily_limit_kzt=1500,
            )
            for i in (1, 2, 3)
        ],
        bank_accounts=[
            dict(
                account_id=i,
                customer_id=i,
                account_number=name,
                currency=currency,
                balance=balance,
                is_active=True,
            )
            for i, (name, currency, balance) in enumerate(
                [("A", "KZT", 1000), ("B", "USD", 1), ("C", "RUB", 0)], 1
            )
        ],
        exchange_rates=[
            (1, "USD", "KZT", "450.5", "2024-01-01", None),
            (2, "KZT", "USD", "0.00222", "2024-01-01", None),
            (3, "KZT", "RUB", "0.2", "2024-01-01", None),
            (4, "RUB", "KZT", "5", "2024-01-01", None),
        ],
        payment_requests=[
            request | {"request_id": request_id, "requested_at": "2024-05-31 09:00"}
            for request_id, (request, _) in enumerate(queue)
        ],
    )
    balances_df = payments.process_payment_queue(spark, input_path, output_dir).select(
        "account_id", "closing_balance"
    )
    assert_rows_equal(
        balances_df, [(1, Decimal("500.11")), (2, 0), (3, Decimal("190.10"))]
    )
    warehouse = Warehouse(spark, input_path, output_dir)
    codes = read_outcomes(warehouse, "transfer", "payroll").select("request_id", "code")
    assert_rows_equal(codes, enumerate(code for _, code in queue))
    summary = warehouse.read("customer_balance_summary").select(
        "customer_id", "limit_used_percent", "balance_rank"
    )
    assert_rows_equal(summary, [(1, 100, 2), (2, Decimal("96.71"), 3), (3, 0, 1)])
    batches = reports.batch_processing_summary(spark, input_path, output_dir)
    assert_rows_equal(
        batches.select(
            "company_account", "total_successful", "total_failed", "total_amount"
        ),
        [("A", 1, 1, 150)],
    )


def test_payees_are_identified_by_taxpayer_number(spark, input_dir):
    tin_counts = Counter()
    for request in load_rows(input_dir, "payment_requests"):
        items = try_parse_json(request.payments_json)
        if (
            request.kind == "payroll"
            and isinstance(items, list)
            and all(isinstance(item, dict) for item in items)
        ):
            tin_counts.update(try_cast_field(item, "iin", "string") for item in items)
    del tin_counts[None]
    customers = {
        row.tin: (row.customer_id, row.full_name, row.status)
        for row in load_rows(input_dir, "bank_customers")
    }
    expected = [
        (tin, count, *customers.get(tin, (None,) * 3))
        for tin, count in tin_counts.items()
    ]
    assert_rows_equal(layouts.payee_tin_lookup(spark, input_dir), expected)
