"""Tests for the before and after row images recorded for account debits and credits."""

import re

from tallyhouse.plans.payments import balance_trail
from tallyhouse.sources.scratch import materialize
from tests.support import assert_rows_equal, get_final_plan, create_df

ACCOUNTS_SCHEMA = (
    "account_id bigint, note string, balance decimal(15,2), opened_at timestamp_ntz"
)
JOURNAL_SCHEMA = (
    "request_id bigint, item_no int, requested_at timestamp_ntz, transaction_id bigint, "
    "from_account_id bigint, to_account_id bigint, amount decimal(15,2), credited decimal(24,2)"
)


def test_serializes_account_once_for_all_updates(spark):
    # The note deliberately mimics the enclosing JSON.
    accounts_df = create_df(
        spark,
        ACCOUNTS_SCHEMA,
        [(10, '"balance":0}', "0.10", "2024-01-01"), (20, None, None, None)],
    )
    journal_df = create_df(
        spark,
        JOURNAL_SCHEMA,
        [(n, 0, "2024-05-31", n, 10, 20, "0.10", "5") for n in (1, 2)],
    )
    audit_df = balance_trail.build_audit_records(
        materialize(balance_trail.build_balance_updates(journal_df, accounts_df, 0, 0)),
        "clerk",
    )
    payer_template = r'{"account_id":10,"note":"\"balance\":0}","balance":%s,"opened_at":"2024-01-01T00:00:00.000000"}'
    payee_json = '{"account_id":20,"note":null,"balance":null,"opened_at":null}'
    expected = [
        (1, 10, "UPDATE", payer_template % "0.10", payer_template % "0.00"),
        (2, 20, "UPDATE", payee_json, payee_json),
        (3, 10, "UPDATE", payer_template % "0.00", payer_template % "-0.10"),
        (4, 20, "UPDATE", payee_json, payee_json),
    ]
    assert_rows_equal(
        audit_df.select("log_id", "record_id", "action", "old_values", "new_values"),
        expected,
    )
    assert not re.search("to_json|StructsToJson", get_final_plan(audit_df))
