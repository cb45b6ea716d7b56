"""Test that streaming results match batch results regardless of micro-batch boundaries, failures and restarts."""

import json
from datetime import datetime
from decimal import Decimal
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tallyhouse import streaming
from tallyhouse.plans import equivalent_sql
from tallyhouse.plans.payments.booking import read_outcomes
from tallyhouse.session import BATCH_BYTES, BROADCAST_ROWS
from tallyhouse.sources.tables import TABLE_SPECS
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import changes, feed, monitoring, payments
from tallyhouse.streaming.replay import replay, replay_in_order
from tallyhouse.streaming.sinks import publish_sink, read_appended
from tests.models import changes as change_model
from tests.models import feed as feed_model
from tests.models.bank import SerialBank
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    load_rows,
    write_tables,
)


@pytest.fixture
def resumed(spark, input_dir, output_dir, stop_before_release):
    """Run a streaming job with a failure injected in its second micro-batch, then restart it."""

    def run(job):
        with stop_before_release(2):
            job(spark, input_dir, output_dir)
        return job(spark, input_dir, output_dir)

    return run


@pytest.fixture
def deliver(spark, awkward_dir, tmp_path, output_dir):
    """Restart a stream for each batch of input rows and return the resulting warehouse."""

    def run(build_writer, table: str, *batches: list) -> Warehouse:
        source_dir = tmp_path / "inbox"
        schema = TABLE_SPECS[table].schema
        source_dir.mkdir()
        for index, rows in enumerate(batches):
            pq.write_table(
                create_arrow_table(schema, map(vars, rows)),
                source_dir / f"{index}.parquet",
            )
            writer = build_writer(
                spark.readStream.schema(schema).parquet(str(source_dir)),
                Warehouse(spark, awkward_dir, output_dir),
            )
            writer.trigger(availableNow=True).start().awaitTermination()
        return Warehouse(spark, awkward_dir, output_dir)

    return run


def test_replay_delivers_ordered_batches(spark, awkward_dir, output_dir):
    batches = []

    def record_batch_ids(stream_df, warehouse):
        return publish_sink(
            stream_df,
            warehouse,
            "ids",
            lambda batch_df: batches.append(
                sorted(row[0] for row in batch_df.collect())
            ),
        )

    replay_in_order(
        Warehouse(spark, awkward_dir, output_dir),
        "bank_transactions",
        record_batch_ids,
        5,
    )
    assert len(batches) == 5
    assert sum(batches, []) == [
        row.transaction_id for row in load_rows(awkward_dir, "bank_transactions")
    ]


def test_replay_streams_multi_file_table_in_place_with_byte_limited_batches(
    spark, awkward_dir, tmp_path, configure
):
    ledger_df = Warehouse(spark, awkward_dir).read("bank_transactions")
    ledger_df.repartition(5).write.parquet(f"{tmp_path}/bank_transactions.parquet")
    configure({BATCH_BYTES: 1})
    batch_sizes = []

    def record_batch_sizes(stream_df, warehouse):
        return publish_sink(
            stream_df,
            warehouse,
            "sizes",
            lambda batch_df: batch_sizes.append(batch_df.count()),
        )

    replay(
        Warehouse(spark, str(tmp_path), f"{tmp_path}/output"),
        "bank_transactions",
        record_batch_sizes,
        2,
    )
    assert (len(batch_sizes), sum(batch_sizes)) == (5, ledger_df.count())
    assert not list(Path(tmp_path, "output").rglob("*.parquet"))


def test_settlement(resumed, input_dir):
    expected = [
        (r.request_id, r.code, r.credited, r.sender_balance)
        for r in SerialBank(input_dir).run("transfer")
    ]
    assert_rows_equal(resumed(streaming.stream_settle_transfers), expected)


def test_settlement_does_not_rewrite_past_daily_totals(
    spark, tmp_path, output_dir, configure
):
    configure({BROADCAST_ROWS: 0})
    amount_fields = dict(amount=40, amount_kzt=40, currency="KZT")
    completed_transfer = dict(
        amount_fields, from_account_id=1, type="transfer", status="completed"
    )
    request = dict(
        amount_fields,
        kind="transfer",
        from_account_number="A",
        to_account_number="A",
        requested_at="2024-05-31",
    )
    folder = write_tables(
        tmp_path / "input",
        bank_customers=[
            dict(
                customer_id=1,
                tin="1",
                full_name="N",
                status="active",
                daily_limit_kzt=100,
            )
        ],
        bank_accounts=[
            dict(
                account_id=1,
                customer_id=1,
                account_number="A",
                currency="KZT",
                balance=50,
            )
        ],
        bank_transactions=[
            dict(completed_transfer, transaction_id=day, created_at=f"2024-05-{day}")
            for day in (30, 31)
        ],
        payment_requests=[
            dict(request, request_id=request_id) for request_id in (1, 2)
        ],
    )
    settled_df = streaming.stream_settle_transfers(spark, folder, output_dir, batches=2)
    assert_rows_equal(
        settled_df.select("request_id", "code"), [(1, "00000"), (2, "LIMEX")]
    )
    daily_sent_df = Warehouse(spark, folder, output_dir).read(payments.DAILY_SENT_TABLE)
    totals = daily_sent_df.select(
        "transfer_date", "amount_kzt", "_metadata.file_path"
    ).collect()
    totals_with_release = [
        (day.day, amount, int(Path(file).parent.name.split("-")[0]))
        for day, amount, file in totals
    ]
    assert_rows_equal(totals_with_release, [(30, 40, 1), (31, 80, 2)])


def test_daily_limit(resumed, input_dir):
    assert_rows_equal(
        resumed(streaming.stream_daily_limit), SerialBank(input_dir).limit_decisions()
    )


def test_account_replication(resumed, input_dir):
    state = change_model.replay_changes(input_dir)
    expected = [
        (*row.values(), state.wrote[key][0]) for key, row in state.accounts.items()
    ]
    assert_rows_equal(resumed(streaming.stream_apply_changes), expected)


def test_feed_ingest(resumed, input_dir):
    expected = [
        (line.line_id, line.target, line.fault or "staged")
        for line in feed_model.read_lines(input_dir)
    ]
    assert_rows_equal(resumed(streaming.stream_feed_ingest), expected)


@pytest.mark.parametrize("input_dir", ["awkward"], indirect=True)
@pytest.mark.parametrize(
    "job",
    [
        streaming.stream_daily_volume,
        streaming.stream_hourly_velocity,
        streaming.stream_rapid_transactions,
    ],
)
def test_monitoring_jobs_match_equivalent_sql(resumed, input_dir, job):
    assert_matches_sql(resumed(job), equivalent_sql(job), input_dir)


def test_audit_trail(spark, input_dir):
    valid_changes = [
        row
        for row in load_rows(input_dir, "account_changes")
        if change_model.is_valid_change(row)
    ]
    records = streaming.stream_audit_trail(spark, input_dir).orderBy("seq").collect()
    for row, record in zip(valid_changes, records, strict=True):
        after_image = (
            None
            if row.op == "delete" or row.new_row is None
            else change_model.build_row_image(row.account_id, row.new_row)
        )
        assert record[:5] == (
            row.seq,
            row.txn_id,
            row.account_id,
            row.op.upper(),
            after_image and after_image["balance"],
        )
        assert (
            record.new_values and json.loads(record.new_values, parse_float=Decimal)
        ) == after_image
        assert record[6:] == (row.changed_by, row.changed_at)


def test_already_published_batch_is_skipped_on_retry(spark, awkward_dir, output_dir):
    def run_copy(fail_after_publish: bool):
        def build_writer(stream_df, warehouse):
            def process_batch(batch_df):
                warehouse.publish(append={"copy": batch_df})
                if fail_after_publish:
                    raise OSError("stopped for the test")

            return publish_sink(stream_df, warehouse, "copy", process_batch)

        replay(
            Warehouse(spark, awkward_dir, output_dir),
            "bank_transactions",
            build_writer,
            2,
        )

    with pytest.raises(Exception, match="stopped for the test"):
        run_copy(fail_after_publish=True)
    run_copy(fail_after_publish=False)
    warehouse = Warehouse(spark, awkward_dir, output_dir)
    assert_rows_equal(warehouse.read("copy"), warehouse.read("bank_transactions"))


def test_late_duplicate_requests_do_not_change_balances(deliver, awkward_dir):
    requests = load_rows(awkward_dir, "payment_requests")
    warehouse = deliver(
        payments.settlement,
        "payment_requests",
        requests[:300],
        requests[:50],
        requests[100:],
    )
    expected = [
        (request.request_id, request.sender_balance)
        for request in SerialBank(awkward_dir).run("transfer")
    ]
    assert_rows_equal(
        read_outcomes(warehouse, "transfer").select("request_id", "sender_balance"),
        expected,
    )


def test_late_duplicate_requests_do_not_count_toward_daily_limit(deliver, awkward_dir):
    requests = load_rows(awkward_dir, "payment_requests")
    warehouse = deliver(
        payments.daily_limit, "payment_requests", requests[:300], requests[100:]
    )
    assert_rows_equal(
        warehouse.read(payments.DECISIONS_TABLE).drop("transfer_date"),
        SerialBank(awkward_dir).limit_decisions(),
    )


def test_late_duplicate_changes_are_audited_once(deliver, awkward_dir):
    change_log = load_rows(awkward_dir, "account_changes")
    audit_df = read_appended(
        deliver(
            changes.audit_trail, "account_changes", change_log[300:], change_log[:500]
        ),
        "change_trail",
    )
    assert_rows_equal(
        audit_df.select("seq"),
        [(row.seq,) for row in change_log if change_model.is_valid_change(row)],
    )


def test_late_duplicate_changes_are_applied_once(deliver, awkward_dir):
    change_log = load_rows(awkward_dir, "account_changes")
    accounts_df = deliver(
        changes.account_copy, "account_changes", change_log[:400], change_log[100:]
    ).read("bank_accounts")
    expected = [
        tuple(row.values())
        for row in change_model.replay_changes(awkward_dir).accounts.values()
    ]
    assert_rows_equal(accounts_df.select("account_id", *change_model.FIELDS), expected)


def test_late_duplicate_feed_lines_are_staged_once(deliver, awkward_dir):
    lines = load_rows(awkward_dir, "insert_feed")
    warehouse = deliver(feed.feed_ingest, "insert_feed", lines[300:], lines[:500])
    tables = [
        feed.QUARANTINE_TABLE,
        *(f"staged_{target}" for target in feed_model.COLUMNS),
    ]
    assert sum(warehouse.read(name).count() for name in tables) == len(lines)


def test_large_alerts_resume_after_restart(deliver, awkward_dir):
    ledger = load_rows(awkward_dir, "bank_transactions")
    warehouse = deliver(
        monitoring.large_alerts, "bank_transactions", ledger[250:], ledger[:250]
    )
    assert_matches_sql(
        read_appended(warehouse, "large_alerts"),
        equivalent_sql(streaming.stream_large_alerts),
        awkward_dir,
    )


def test_late_event_is_counted_in_its_event_time_window(deliver):
    def make_transactions(*timestamps: str) -> list[SimpleNamespace]:
        return [
            SimpleNamespace(
                from_account_id=1, status="completed", amount_kzt=1, created_at=ts
            )
            for ts in timestamps
        ]

    build_writer = partial(monitoring.hourly_velocity, max_per_hour=1)
    initial_rows = make_transactions("2024-05-01 09:00", "2024-05-01 09:30")
    newer_rows = make_transactions("2024-05-09")
    late_rows = make_transactions("2024-05-01 09:59")
    warehouse = deliver(
        build_writer, "bank_transactions", initial_rows, newer_rows, late_rows
    )
    assert_rows_equal(
        warehouse.read("busy_hours"), [(1, datetime(2024, 5, 1, 9), 3, 3)]
    )
