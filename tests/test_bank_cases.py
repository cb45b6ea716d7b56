"""Tests for the bank jobs using small synthetic datasets and hand-computed expected results."""

import json
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from tallyhouse.plans import (
    audit,
    currency,
    layouts,
    loads,
    maintenance,
    payments,
    quality,
    reports,
)
from tallyhouse.plans.audit.trail import control_totals
from tallyhouse.plans.changes import classify_logged_changes
from tallyhouse.sources.snapshot import read_table
from tallyhouse.sources.warehouse import Warehouse
from tests import awkward
from tests.models import feed as feed_model
from tests.support import assert_rows_equal, get_final_plan, collect_rows, write_tables

NOON = datetime(2024, 5, 30, 12)
CUSTOMERS = [
    dict(
        customer_id=1,
        tin="000000000001",
        full_name="Ada",
        status="active",
        email="Ada@X.test",
    ),
    dict(
        customer_id=2,
        tin="000000000002",
        full_name="Bo",
        status="active",
        email="ada@x.test",
        daily_limit_kzt=900,
    ),
    dict(
        customer_id=3,
        tin="000000000003",
        full_name="Cy",
        status="active",
        daily_limit_kzt=5,
    ),
]
ACCOUNTS = [
    dict(
        account_id=1,
        customer_id=1,
        account_number="A",
        currency="KZT",
        balance=1000,
        is_active=True,
    ),
    dict(
        account_id=2,
        customer_id=2,
        account_number="B",
        currency="USD",
        balance=10,
        is_active=True,
    ),
    dict(
        account_id=3,
        customer_id=3,
        account_number="C",
        currency="EUR",
        balance=None,
        is_active=False,
    ),
]
RATES = [
    dict(
        rate_id=1,
        from_currency="KZT",
        to_currency="USD",
        rate="0.002",
        valid_from="2024-01-01",
    ),
    dict(
        rate_id=2,
        from_currency="USD",
        to_currency="KZT",
        rate=500,
        valid_from="2024-01-01",
    ),
]


@pytest.fixture
def bank(spark, tmp_path):
    def write_bank_tables(**tables) -> str:
        default_tables = dict(
            bank_customers=CUSTOMERS, bank_accounts=ACCOUNTS, exchange_rates=RATES
        )
        return write_tables(tmp_path / "bank", **default_tables | tables)

    return write_bank_tables


def make_transaction(number, sender, receiver, amount, **overrides):
    row = dict(
        transaction_id=number,
        from_account_id=sender,
        to_account_id=receiver,
        amount=amount,
        amount_kzt=amount,
    )
    return (
        row
        | dict(currency="KZT", type="transfer", status="completed", created_at=NOON)
        | overrides
    )


def transfer(number, receiver, amount):
    request = dict(
        request_id=number, requested_at=NOON, kind="transfer", from_account_number="A"
    )
    return request | dict(to_account_number=receiver, amount=amount, currency="KZT")


def payroll(number, payments_json, company_account="A"):
    return dict(
        request_id=number,
        requested_at=NOON,
        kind="payroll",
        from_account_number=company_account,
        payments_json=payments_json,
    )


def make_audit_record(number, new_values, record_id=0):
    return dict(
        log_id=number,
        table_name="transactions",
        record_id=record_id,
        action="INSERT",
        new_values=new_values,
    )


def test_rejects_json_injection_in_payrolls_and_feed_rows(spark, bank, output_dir):
    common_fields = dict(statement_id=1, target="customers", received_at=NOON)
    bank_dir = bank(
        payment_requests=[
            payroll(request_id, payload)
            for request_id, payload in enumerate(awkward.JSON_INJECTION_PAYROLLS)
        ],
        insert_feed=[
            dict(common_fields, line_id=line_id, row_json=payload)
            for line_id, payload in enumerate(awkward.JSON_INJECTION_OBJECTS)
        ],
    )
    assert [
        row.code
        for row in payments.run_payroll_batches(spark, bank_dir, output_dir).collect()
    ] == ["BADJS"] * 2
    assert_rows_equal(
        read_table(spark, output_dir, "bank_accounts"),
        read_table(spark, bank_dir, "bank_accounts"),
    )
    assert {
        row.outcome for row in loads.load_shop_tables(spark, bank_dir).collect()
    } == {"malformed"}


def test_audited_payments_log_every_balance_update(spark, bank, output_dir):
    salaries_json = (
        '[{"iin": "nobody", "amount": 1}, {"iin": "000000000002", "amount": 250}]'
    )
    requests = [
        transfer(1, "B", 500),
        transfer(2, "A", 100),
        transfer(3, "B", 501),
        payroll(4, salaries_json),
    ]
    bank_dir = bank(
        payment_requests=requests + requests[:1], audit_log=[make_audit_record(7, None)]
    )
    for _ in range(2):
        updates = payments.post_payments_audited(spark, bank_dir, output_dir).collect()
    expected = [
        (1, 0, "debit", 1, 1000, 500),
        (1, 0, "credit", 2, 10, 11),
        (2, 0, "debit", 1, 500, 400),
        (2, 0, "credit", 1, 400, 500),
        (4, 2, "debit", 1, 500, 250),
        (4, 2, "credit", 2, 11, Decimal("11.5")),
    ]
    assert_rows_equal([update[:6] for update in updates], expected)
    audit_rows = sorted(read_table(spark, output_dir, "audit_log").collect())
    assert [row.log_id for row in audit_rows] == list(range(7, 20))
    after_images = [
        json.loads(row.new_values)
        for row in audit_rows
        if (row.table_name, row.action) == ("accounts", "UPDATE")
    ]
    assert [image["balance"] for image in after_images] == [
        update[-1] for update in expected
    ]
    assert after_images[0] == ACCOUNTS[0] | dict(
        balance=500, opened_at=None, closed_at=None
    )
    audited_df = audit.accounts_as_of(spark, output_dir, as_of=NOON).select(
        "account_id", "balance"
    )
    assert_rows_equal(
        audited_df,
        read_table(spark, output_dir, "bank_accounts")
        .select("account_id", "balance")
        .dropna(),
    )
    assert (
        max(read_table(spark, output_dir, "bank_transactions").collect()).description
        == "SALARY: Monthly salary"
    )


def test_chained_run_counts_only_new_payments(spark, bank, tmp_path):
    first_dir = str(tmp_path / "first")
    second_dir = str(tmp_path / "second")
    payments.settle_transfers(
        spark, bank(payment_requests=[transfer(1, "B", 500)]), first_dir
    )
    bank(payment_requests=[transfer(1, "B", 500), transfer(2, "B", 250)])
    expected = [
        (1, 500, 250, 0, 250),
        (2, 11, 0, Decimal("0.5"), Decimal("11.5")),
        (3, None, 0, 0, None),
    ]
    assert_rows_equal(
        payments.process_payment_queue(spark, first_dir, second_dir), expected
    )
    stored_df = read_table(spark, second_dir, "bank_accounts").select(
        "account_id", "balance"
    )
    assert_rows_equal(stored_df, [(row[0], row[-1]) for row in expected])


def test_validation_writes_valid_and_rejected_transfers(spark, bank, output_dir):
    bank_dir = bank(
        payment_requests=[
            transfer(1, "B", 1000),
            transfer(2, "B", 1000),
            transfer(3, "C", 1),
        ]
    )
    assert_rows_equal(
        payments.validate_transfers(spark, bank_dir, output_dir),
        [(1, "00000"), (2, "00000"), (3, "ACCIN")],
    )
    assert_rows_equal(
        read_table(spark, output_dir, "valid_transfers").select("request_id"),
        [(1,), (2,)],
    )
    assert_rows_equal(
        read_table(spark, output_dir, "rejected_transfers").select(
            "request_id", "code"
        ),
        [(3, "ACCIN")],
    )


def test_failed_salaries_carry_over_to_next_batch_only(spark, bank):
    failing_item = '{"iin": 77, "amount": "1.005", "note": [1.10]}'
    first_batch = f'[{failing_item}, {{"iin": "000000000002", "amount": 5}}, {{"iin": "x", "amount": 0}}, {failing_item}]'
    requests = [
        payroll(1, first_batch),
        payroll(2, "[1]"),
        payroll(3, "[]", "B"),
        payroll(4, "[]"),
        payroll(5, "[{}]"),
    ]
    result = sorted(
        payments.carry_failed_salaries(
            spark, bank(payment_requests=requests * 2)
        ).collect()
    )
    expected = [
        (1, None, 4, 4, 0, "77"),
        (3, None, 0, 0, 0, None),
        (4, 1, 0, 2, Decimal("2.02"), "77"),
    ]
    assert [row[:-1] for row in result] == [*expected, (5, 4, 1, 1, 0, None)]
    assert result[2].payments_json.replace(
        " ", ""
    ) == f"[{failing_item},{failing_item}]".replace(" ", "")


def test_customer_updates_apply_sequentially(spark, bank, output_dir):
    ledger = [
        make_transaction(1, 1, 2, 5_000_001),
        make_transaction(2, 2, 1, 5_000_000),
        make_transaction(3, 3, None, 6_000_000, type="withdrawal"),
    ]
    changes = sorted(
        maintenance.update_customers_audited(
            spark, bank(bank_transactions=ledger), output_dir
        ).collect()
    )
    assert [change[:6] for change in changes] == [
        (1, 1, "active", "active", None, 1_000_000),
        (2, 1, "active", "frozen", 1_000_000, 1_000_000),
        (2, 3, "active", "frozen", 5, 5),
        (3, 3, "frozen", "blocked", 5, 5),
    ]
    assert json.loads(changes[2].old_values) == CUSTOMERS[2] | dict(
        phone=None, email=None, created_at=None
    )
    audit_rows = sorted(read_table(spark, output_dir, "audit_log").collect())
    assert [(row.old_values, row.new_values) for row in audit_rows] == [
        change[6:] for change in changes
    ]
    stored_df = read_table(spark, output_dir, "bank_customers").select(
        "customer_id", "status"
    )
    assert_rows_equal(stored_df, [(1, "frozen"), (2, "active"), (3, "blocked")])


def test_statement_closing_balance_matches_stored_balance(spark, bank):
    ledger = [
        make_transaction(1, 1, 2, 500),
        make_transaction(2, 1, 1, 30),
        make_transaction(3, 3, 1, -7),
        make_transaction(4, 1, 2, 9, status="failed"),
    ]
    statements_df = reports.account_statements(
        spark, bank(bank_transactions=[*ledger, make_transaction(5, 99, 2, 250)])
    )
    assert_rows_equal(
        statements_df.drop("created_at"),
        [
            (1, "debit", 1, 1, -500, 1007),
            (2, "debit", 1, 2, -30, 977),
            (2, "credit", 1, 3, 30, 1007),
            (3, "credit", 1, 4, -7, 1000),
            (1, "credit", 2, 1, 1, Decimal("9.5")),
            (5, "credit", 2, 2, Decimal("0.5"), 10),
            (3, "debit", 3, 1, None, None),
        ],
    )


def test_daily_outflow_report_and_sql_function(spark, bank):
    ledger = [
        make_transaction(1, 9, 1, 5),
        make_transaction(2, 9, None, 7, type=None),
        make_transaction(3, 9, 1, 1, created_at=None),
    ]
    report_df = reports.account_daily_outflow(spark, bank(bank_transactions=ledger))
    assert_rows_equal(report_df, [(9, NOON.date(), 2, 12, 5)])
    query = "SELECT account_outflow(9, DATE '2024-05-30'), account_outflow(9, DATE '2024-05-31')"
    assert_rows_equal(spark.sql(query), [(12, None)])


def test_customer_balances_have_one_row_per_active_account(spark, bank):
    bank_dir = bank(
        bank_accounts=[account | dict(customer_id=1) for account in ACCOUNTS]
    )
    expected = [(1, 1, "KZT", 1000, 1000, 6000), (2, 1, "USD", 10, 5000, 6000)]
    assert_rows_equal(reports.customer_account_balances(spark, bank_dir), expected)


def test_reconciliation_reports_first_discrepancy(spark, bank):
    valid_image = dict(
        amount="5.004",
        currency="KZT",
        from_account="A",
        to_account="B",
        status="completed",
    )
    overrides_by_id = {
        1: {},
        2: dict(amount=6, status="x"),
        3: dict(to_account="b"),
        4: dict(status=None),
        5: {},
        9: {},
    }
    audit_rows = [
        make_audit_record(txn_id, json.dumps(valid_image | overrides), txn_id)
        for txn_id, overrides in overrides_by_id.items()
    ]
    audit_rows += [
        make_audit_record(10, "{", 5),
        make_audit_record(11, "[]", 6),
        make_audit_record(12, "{}"),
    ]
    ledger = [make_transaction(txn_id, 1, 2, 5) for txn_id in range(1, 8)] + [
        make_transaction(8, 1, 2, 5, description="SALARY: May")
    ]
    assert_rows_equal(
        audit.reconcile_ledger_with_audit(
            spark, bank(bank_transactions=ledger, audit_log=audit_rows)
        ),
        [
            (1, 1, 1, "agrees"),
            (2, 1, 2, "amount_differs"),
            (3, 1, 3, "party_differs"),
            (4, 1, 4, "status_differs"),
            (5, 2, 10, "repeated"),
            (6, 1, 11, "unreadable"),
            (7, 0, None, "unaudited"),
            (9, 1, 9, "unbooked"),
        ],
    )


def test_lookups_use_stored_keys_instead_of_source_tables(spark, bank, output_dir):
    images = [
        '{"from_account": "B", "to_account": "C", "tin": 1}',
        '{"email": "ADA@x.test", "account_number": "B"}',
    ]
    images += ['{"employee_iin": "000000000003"}', '{"tin": "cut off"']
    bank_dir = bank(
        audit_log=[
            make_audit_record(log_id, image) for log_id, image in enumerate(images)
        ]
    )
    layouts.build_stored_keys(spark, bank_dir, output_dir)
    for table in ("bank_accounts", "bank_customers"):
        Path(bank_dir, f"{table}.parquet").write_text("made unreadable for the test")
    expected = [
        ("email", "ADA@x.test", 2, None, 1),
        ("account_number", "B", 1, 2, 2),
        ("account_number", "C", 0, None, None),
        ("tin", "000000000003", 1, None, 3),
    ]
    assert_rows_equal(layouts.lookup_stored_keys(spark, bank_dir, output_dir), expected)
    for row in expected:
        assert_rows_equal(
            lookup_df := layouts.lookup_key(
                spark, output_dir, kind=row[0], value=row[1]
            ),
            [row],
        )
    assert "EqualTo(key,000000000003)" in get_final_plan(lookup_df)


def test_reports_duplicate_keys_and_length_violations(spark, bank, output_dir):
    extra_customers = [
        dict(
            customer_id=n, tin="000000000001", full_name="𠮷" * (96 + n), phone="1" * 20
        )
        for n in (4, 5)
    ]
    bank_dir = bank(
        bank_customers=CUSTOMERS + extra_customers,
        exchange_rates=[*RATES, RATES[0] | dict(rate_id=3)],
    )
    assert_rows_equal(
        quality.check_bank_keys(spark, bank_dir, output_dir),
        [
            ("tin_unique", 5, 2, 4, 3),
            ("account_number_unique", 3, 0, None, 1),
            ("rate_start_unique", 3, 1, 3, 2),
            ("tin_length", 5, 0, None, 12),
            ("full_name_width", 5, 1, 5, 101),
            ("phone_width", 2, 0, None, 20),
            ("email_width", 2, 0, None, 10),
            ("account_number_width", 3, 0, None, 1),
        ],
    )
    violations_df = read_table(spark, output_dir, "bank_key_breaches").drop("value")
    assert_rows_equal(
        violations_df,
        [
            ("tin_unique", 4),
            ("tin_unique", 5),
            ("rate_start_unique", 3),
            ("full_name_width", 5),
        ],
    )


def test_compaction_preserves_records_and_range_query_prunes_partitions(
    spark, bank, output_dir, stop_before_release
):
    timestamps = ["2024-05-02 23:59", "2024-05-01", None, "2024-05-02"]
    bank_dir = bank(
        audit_log=[
            make_audit_record(log_id, "{𠮷") | dict(changed_at=ts)
            for log_id, ts in enumerate(timestamps)
        ]
    )
    audit_df = read_table(spark, bank_dir, "audit_log")
    Warehouse(spark, bank_dir, output_dir).publish(append={"audit_log": audit_df})
    with stop_before_release(2):
        audit.compact_audit_trail(spark, bank_dir, output_dir)
    totals_before = collect_rows(
        control_totals(read_table(spark, output_dir, "audit_log"))
    )
    assert (date(2024, 5, 2), "transactions", "INSERT", 4, 0, 3, 8) in totals_before
    assert_rows_equal(
        audit.compact_audit_trail(spark, bank_dir, output_dir), totals_before
    )
    Warehouse(spark, bank_dir, output_dir).publish(append={"audit_log": audit_df})
    assert_rows_equal(
        read_table(spark, output_dir, "audit_log"), collect_rows(audit_df) * 3
    )
    for file in Path(output_dir).glob("audit_log/*/*=2024-05-01/*.parquet"):
        file.write_text("made unreadable for the test")
    day = date(2024, 5, 2)
    result_df = audit.audit_records_between(spark, output_dir, first=day, last=day)
    assert_rows_equal(result_df.select("log_id"), [(0,), (3,)] * 3)


def test_incremental_loads_account_for_existing_rows(spark, input_dir, output_dir):
    expected = feed_model.compute_daily_shop_outcomes(input_dir)
    for _ in range(2):
        assert_rows_equal(
            loads.load_shop_increments(spark, input_dir, output_dir), expected
        )
    accepted_order_ids = [
        (key,)
        for _, target, _, outcome, key in expected
        if (target, outcome) == ("orders", "accepted")
    ]
    assert_rows_equal(
        read_table(spark, output_dir, "shop_orders").select("order_id"),
        accepted_order_ids,
    )
    assert read_table(spark, output_dir, "shop_quarantine").count() == sum(
        row[3] != "accepted" for row in expected
    )


def test_currency_conversion_uses_first_available_route(spark, bank):
    eur_rate = dict(
        rate_id=3,
        from_currency="EUR",
        to_currency="KZT",
        rate="550.0004",
        valid_from="2024-01-01",
    )
    ledger = [
        make_transaction(1, 2, 1, 3),
        make_transaction(2, 1, 2, "2.5"),
        make_transaction(3, 3, 2, 10, currency="EUR"),
        make_transaction(4, 1, 3, 1),
    ]
    ledger += [
        make_transaction(5, 1, 2, 1, created_at=None),
        make_transaction(6, 1, 99, 1),
    ]
    assert_rows_equal(
        currency.convert_currency(
            spark, bank(bank_transactions=ledger, exchange_rates=[*RATES, eur_rate])
        ),
        [
            (1, "KZT", "same", 1, 3),
            (2, "USD", "direct", Decimal("0.002"), Decimal("0.01")),
            (3, "USD", "via_base", Decimal("1.100001"), 11),
            (4, "EUR", "none", None, None),
            (5, "USD", "none", None, None),
        ],
    )


def test_account_pairs_use_null_safe_equality(spark, bank):
    in_april = dict(created_at="2024-04-30 23:59:59")
    ledger = [
        make_transaction(1, None, 1, 1, **in_april),
        make_transaction(2, None, 1, 1),
        make_transaction(3, 1, 2, 1, **in_april),
        make_transaction(4, 2, 1, 1),
    ]
    ledger += [
        make_transaction(5, 3, 3, 1, created_at=None),
        make_transaction(6, 7, 8, 1, status="failed"),
    ]
    bank_dir = bank(bank_transactions=ledger)
    assert_rows_equal(
        reports.account_counterparties(spark, bank_dir),
        [(None, 1), (1, None), (1, 2), (2, 1), (3, 3)],
    )
    assert_rows_equal(reports.recurring_payment_pairs(spark, bank_dir), [(None, 1)])
    assert_rows_equal(reports.new_payment_pairs(spark, bank_dir), [(2, 1)])


def test_daily_limit_breach_reports_first_transfer_over_limit(spark, bank):
    ledger = [
        make_transaction(txn_id, 2, 1, amount)
        for txn_id, amount in enumerate([900, 1, -100, 200])
    ]
    ledger += [make_transaction(8, 3, 1, 5), make_transaction(9, 1, 2, 10**9)]
    breaches_df = reports.daily_limit_breaches(spark, bank(bank_transactions=ledger))
    assert_rows_equal(breaches_df, [(2, NOON.date(), 2, 900, 4, 1001, 1)])


def test_delete_restrict_keeps_accounts_referenced_by_ledger(spark, bank, output_dir):
    accounts = [
        dict(account_id=account_id, is_active=is_active)
        for account_id, is_active in enumerate([True, None, False, False])
    ]
    ledger = [
        make_transaction(5, 3, 3, 1),
        make_transaction(6, None, 3, 1, status="failed"),
    ]
    bank_dir = bank(bank_accounts=accounts, bank_transactions=ledger)
    for _ in range(2):
        assert_rows_equal(
            quality.delete_restrict(spark, bank_dir, output_dir),
            [(2, 0, None, True), (3, 2, 5, False)],
        )
    assert_rows_equal(
        read_table(spark, output_dir, "bank_accounts").select("account_id"),
        [(0,), (1,), (3,)],
    )


def test_receiver_lookup_requires_exact_match_on_active_account(spark, bank):
    requests = [
        transfer(request_id, receiver, 1)
        for request_id, receiver in enumerate(["B", "b", "C", None])
    ]
    resolved_df = layouts.active_account_lookup(
        spark, bank(payment_requests=requests * 2)
    )
    assert_rows_equal(
        resolved_df, [(0, 2, 2), (1, None, None), (2, None, None), (3, None, None)]
    )


def test_assigns_one_outcome_per_logged_change(spark, bank):
    operations = [
        (1, "update"),
        (1, "savepoint"),
        (2, "delete"),
        (1, "update"),
        (1, "rollback_to"),
        (1, "commit"),
    ]
    operations += [(1, "insert"), (2, "rollback"), (3, "insert")]
    common_fields = dict(account_id=1, savepoint_name="s", changed_at=NOON)
    change_log = [
        dict(common_fields, seq=seq, txn_id=txn_id, op=op)
        for seq, (txn_id, op) in enumerate(operations)
    ]
    expected = [
        (0, 1, 5, "committed"),
        (2, 2, 7, "rolled_back"),
        (3, 1, 5, "undone"),
        (6, 1, 5, "after_end"),
    ]
    assert_rows_equal(
        classify_logged_changes(spark, bank(account_changes=change_log)),
        [*expected, (8, 3, None, "open")],
    )
