"""Tests that the change-log jobs match a row-by-row replay."""

import json
from decimal import Decimal

from tallyhouse.operators import changelog
from tallyhouse.plans import changes
from tallyhouse.sources.tables import ACCOUNT_CHANGES, BANK_ACCOUNTS
from tallyhouse.sources.warehouse import Warehouse
from tests.models.changes import replay_changes
from tests.support import assert_rows_equal, create_df, load_rows


def test_apply_committed_changes_is_idempotent(spark, input_dir, output_dir):
    state = replay_changes(input_dir)
    expected = [
        (*row.values(), state.wrote[key][1]) for key, row in state.accounts.items()
    ]
    for _ in range(2):
        assert_rows_equal(
            changes.apply_committed_changes(spark, input_dir, output_dir), expected
        )


def test_each_applied_change_is_audited_once(spark, input_dir, output_dir):
    history = replay_changes(input_dir).history
    changes.audit_row_changes(spark, input_dir, output_dir)
    records_by_seq = {
        row.seq: row
        for row in changes.audit_row_changes(spark, input_dir, output_dir).collect()
    }
    assert len(records_by_seq) == len(history)
    for change, old, new in history:
        record = records_by_seq[change.seq]
        images = [
            text and json.loads(text, parse_float=Decimal)
            for text in (record.old_values, record.new_values)
        ]
        assert images == [old, new]
        assert record.action == (
            "INSERT" if old is None else "DELETE" if new is None else "UPDATE"
        )
        assert (record.old_balance, record.new_balance) == (
            old and old["balance"],
            new and new["balance"],
        )
        assert (record.record_id, record.changed_by) == (
            change.account_id,
            change.changed_by,
        )
    existing_rows = load_rows(input_dir, "audit_log")
    audit_df = Warehouse(spark, input_dir, output_dir).read("audit_log")
    appended_rows = (
        audit_df.filter(audit_df.log_id > existing_rows[-1].log_id)
        .orderBy("log_id")
        .collect()
    )
    assert [(row.table_name, row.changed_at) for row in appended_rows] == [
        ("accounts", c.changed_at) for c, *_ in history
    ]


def test_merge_preserves_other_columns_unless_row_was_deleted(spark):
    accounts_df = create_df(
        spark,
        BANK_ACCOUNTS.schema,
        [{"account_id": key, "customer_id": 7} for key in (1, 2, 3)],
    )
    operations = [("update", 1), ("delete", 2), ("insert", 2), ("commit", None)]
    change_log_df = create_df(
        spark,
        ACCOUNT_CHANGES.schema,
        [
            dict(seq=seq, txn_id=1, op=op, account_id=key, new_row={"balance": 5})
            for seq, (op, key) in enumerate(operations)
        ],
    )
    merged_df = changelog.compute_net_changes(
        accounts_df,
        changelog.committed_changes(change_log_df, "account_id"),
        "account_id",
    ).into(accounts_df)
    assert_rows_equal(
        merged_df.select("account_id", "customer_id", "balance"),
        [(1, 7, 5), (2, None, 5), (3, 7, None)],
    )
