"""Tests that jobs parsing the audit log's JSON match results computed with Python's JSON parser."""

from collections import defaultdict
from datetime import datetime
from itertools import pairwise

from tallyhouse.plans import audit, reports
from tallyhouse.plans.audit.search import STANDARD_PATTERNS
from tests.models.values import canonical, try_cast_field, parse_object
from tests.support import assert_rows_equal, load_rows, collect_rows

MONEY_TYPE = "decimal(15,2)"


def load_audit_records(input_dir: str, table_name: str | None = None) -> list:
    rows = [
        row
        for row in load_rows(input_dir, "audit_log")
        if table_name in (None, row.table_name)
    ]
    for row in rows:
        row.old, row.new = parse_object(row.old_values), parse_object(row.new_values)
    return rows


def matches_pattern(record, pattern: dict) -> bool:
    return all(
        canonical((record.new or {}).get(key)) == canonical(value)
        for key, value in pattern.items()
    )


def test_accounts_as_of(spark, input_dir):
    latest_records = {
        row.record_id: row
        for row in load_audit_records(input_dir, "accounts")
        if row.action in ("INSERT", "UPDATE", "DELETE")
        and row.changed_at
        and row.changed_at <= datetime(2024, 5, 15)
    }
    field_types = {"currency": "string", "balance": MONEY_TYPE, "is_active": "boolean"}
    assert_rows_equal(
        audit.accounts_as_of(spark, input_dir),
        [
            (
                key,
                row.log_id,
                *(
                    try_cast_field(row.new, name, sql_type)
                    for name, sql_type in field_types.items()
                ),
            )
            for key, row in latest_records.items()
            if row.action != "DELETE"
        ],
    )


def test_audit_trail_gaps(spark, input_dir):
    expected = []
    for prev_row, row in pairwise(
        sorted(load_audit_records(input_dir, "accounts"), key=lambda row: row.record_id)
    ):
        balances = try_cast_field(prev_row.new, "balance", MONEY_TYPE), try_cast_field(
            row.old, "balance", MONEY_TYPE
        )
        if (
            prev_row.record_id == row.record_id
            and None not in balances
            and balances[0] != balances[1]
        ):
            expected.append((row.log_id, row.record_id, prev_row.log_id, *balances))
    assert expected
    assert_rows_equal(audit.audit_trail_gaps(spark, input_dir), expected)


def test_audit_field_changes(spark, input_dir):
    expected = []
    for row in load_audit_records(input_dir):
        if row.action == "UPDATE" and None not in (row.old, row.new):
            field_changes = dict.fromkeys(row.old, "removed") | dict.fromkeys(
                row.new, "added"
            )
            for name in row.old.keys() & row.new.keys():
                field_changes[name] = (
                    canonical(row.old[name]) != canonical(row.new[name]) and "changed"
                )
            expected += [
                (row.log_id, name, row.table_name, row.record_id, change)
                for name, change in field_changes.items()
                if change
            ]
    assert_rows_equal(audit.audit_field_changes(spark, input_dir), expected)


def test_json_search_and_preview(spark, input_dir):
    rows = load_audit_records(input_dir)
    assert_rows_equal(
        audit.audit_json_search(spark, input_dir),
        [
            (name, row.log_id, row.table_name, row.record_id, row.changed_at)
            for name, pattern in STANDARD_PATTERNS.items()
            for row in rows
            if matches_pattern(row, pattern)
        ],
    )
    preview = collect_rows(audit.audit_json_preview(spark, input_dir))
    assert len(set(preview)) == len(preview) == 10
    assert set(preview) <= {
        (row.log_id, "success", row.new_values)
        for row in rows
        if matches_pattern(row, {"status": "success"})
    }


def test_batch_processing_summary(spark, input_dir):
    groups = defaultdict(list)
    for row in load_audit_records(input_dir, "batch_processing"):
        if row.action == "INSERT" and matches_pattern(row, {"type": "batch_summary"}):
            company_key = (
                try_cast_field(row.new, name, "string")
                for name in ("company_account", "company_currency")
            )
            groups[row.changed_at and row.changed_at.date(), *company_key].append(row)

    def sum_field(rows: list, name: str, sql_type: str):
        values = [
            value
            for row in rows
            if (value := try_cast_field(row.new, name, sql_type)) is not None
        ]
        return sum(values) if values else None

    assert_rows_equal(
        reports.batch_processing_summary(spark, input_dir),
        [
            (
                *key,
                len(rows),
                sum_field(rows, "successful", "int"),
                sum_field(rows, "failed", "int"),
            )
            + (
                sum_field(rows, "total_amount", MONEY_TYPE),
                key[0] and max(row.changed_at for row in rows),
            )
            for key, rows in groups.items()
        ],
    )
