"""Tests for publishing, scratch tables, materialized views, table layouts and delimited files."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, raise_error, xxhash64

from tallyhouse.operators.constraints import ConstraintViolation
from tallyhouse.operators.views import ViewNotRefreshedError, MaterializedView
from tallyhouse.plans import layouts, maintenance, payments, staff, views
from tallyhouse.plans.layouts.ledger_copies import account_activity, transfers_since
from tallyhouse.plans.views.stored import define_project_overview
from tallyhouse.sources.delimited import read_delimited, write_delimited
from tallyhouse.sources.files import Location
from tallyhouse.sources.merge import DELETED_COLUMN, Merge
from tallyhouse.sources.scratch import (
    materialize,
    new_scratch_path,
    scratch_scope,
    shared_folder,
)
from tallyhouse.sources.specs import Field, TableSpec
from tallyhouse.sources.warehouse import Warehouse
from tests import awkward
from tests.support import (
    assert_rows_equal,
    get_final_plan,
    create_df,
    collect_rows,
    write_tables,
)


@pytest.fixture
def reopen(spark, awkward_dir, output_dir):
    return lambda: Warehouse(spark, awkward_dir, output_dir)


def test_failed_publish_commits_no_tables(spark, reopen):
    reopen().publish({"a": spark.range(1), "b": spark.range(1)})
    with pytest.raises(Exception, match="broken on purpose"):
        reopen().publish(
            {
                "a": spark.range(2),
                "b": spark.range(1).filter(raise_error("broken on purpose").isNull()),
            }
        )
    assert reopen().read("a").count() == reopen().read("b").count() == 1


def test_reads_are_snapshot_isolated_and_stale_writes_are_rejected(spark, reopen):
    reopen().publish({"a": spark.range(1)})
    stale_warehouse = reopen()
    reopen().publish({"a": spark.range(2)})
    assert stale_warehouse.read("a").count() == 1
    with pytest.raises(FileExistsError):
        stale_warehouse.publish({"a": spark.range(3)})
    assert reopen().read("a").count() == 2


def test_publishing_named_step_is_idempotent(spark, reopen):
    for _ in range(2):
        reopen().publish(append={"a": spark.range(2)}, step="two rows")
    assert reopen().read("a").count() == 2


def test_append_writes_only_new_rows_and_allows_type_widening(
    spark, reopen, output_dir
):
    existing_df = reopen().read("bank_transactions")
    widened_df = existing_df.limit(1).withColumn(
        "amount_kzt", lit(10**17).cast("decimal(20,2)")
    )
    reopen().publish(append={"bank_transactions": widened_df})
    assert_rows_equal(reopen().read("bank_transactions"), existing_df.union(widened_df))
    assert spark.read.parquet(f"{output_dir}/bank_transactions/*").count() == 1


def test_scratch_uses_shared_folder_and_cleanup_removes_only_scratch(spark, tmp_path):
    with scratch_scope(spark):
        file = materialize(spark.range(3)).inputFiles()[0]
        assert (
            spark.conf.get("spark.checkpoint.dir", "tallyhouse-") in file
            and Location(spark, file).exists()
        )
    assert not Location(spark, file).exists()
    Location(spark, str(tmp_path)).remove_temporary()
    assert tmp_path.exists()


def test_job_returning_published_tables_cleans_up_scratch(
    spark, awkward_dir, output_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "tallyhouse.sources.scratch.shared_folder", lambda _: str(tmp_path / "shared")
    )
    assert payments.validate_transfers(spark, awkward_dir, output_dir).count() > 0
    assert list((tmp_path / "shared").iterdir()) == []


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=cluster_context))


def test_materialized_view_requires_initial_refresh_and_stays_stale_until_next_refresh(
    reopen,
):
    warehouse = reopen()
    view = define_project_overview(warehouse)
    with pytest.raises(ViewNotRefreshedError):
        view.read()
    initial_rows = collect_rows(view.refresh())
    warehouse.publish({"projects": warehouse.read("projects").limit(0)})
    assert_rows_equal(view.read(), initial_rows)
    assert initial_rows and view.refresh().isEmpty()


def test_refresh_by_key_matches_full_refresh(spark, awkward_dir, tmp_path):
    incremental_dir = str(tmp_path / "merged")
    full_dir = str(tmp_path / "fresh")
    views.refresh_summary_by_key(
        spark, awkward_dir, incremental_dir, day=date(2024, 5, 1)
    )
    views.refresh_summary_by_key(spark, awkward_dir, incremental_dir)
    views.refresh_summary_by_key(spark, awkward_dir, full_dir)
    assert_rows_equal(
        *(
            Warehouse(spark, awkward_dir, folder).read("sender_summary")
            for folder in (incremental_dir, full_dir)
        )
    )
    assert views.refresh_summary_by_key(spark, awkward_dir, incremental_dir).isEmpty()


def test_refresh_by_key_requires_unique_key(spark, reopen):
    MaterializedView(reopen(), "numbers", lambda: spark.range(2)).refresh()
    with pytest.raises(ConstraintViolation):
        MaterializedView(
            reopen(), "numbers", lambda: spark.range(2).union(spark.range(1))
        ).refresh_by_key(["id"])
    assert reopen().read("numbers").count() == 2


def test_reading_recent_transfers_prunes_older_partitions(
    spark, awkward_dir, output_dir, reopen
):
    layouts.recent_transfers_clustered(spark, awkward_dir, output_dir)
    assert_rows_equal(
        reopen().read("ledger_by_date").drop("created_on"),
        reopen().read("bank_transactions"),
    )
    for file in Path(output_dir).glob("ledger_by_date/*/*/*.parquet"):
        rows = (
            pq.ParquetFile(file)
            .read(["status", "type", "created_at"])
            .drop_null()
            .to_pylist()
        )
        assert rows == sorted(
            rows, key=lambda row: (row["status"], row["type"], row["created_at"])
        )
    older_files = list(
        Path(output_dir).glob("ledger_by_date/*/created_on=2024-04*/*.parquet")
    )
    for file in older_files:
        file.write_text("made unreadable for the test")
    assert older_files and transfers_since(reopen(), date(2024, 5, 24)).collect()


def test_bucketing_avoids_shuffle_after_catalog_reset(
    spark, awkward_dir, output_dir, reopen, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    expected = collect_rows(
        layouts.account_activity_bucketed(spark, awkward_dir, output_dir)
    )
    for table in spark.catalog.listTables(pattern="tallyhouse_*"):
        spark.sql(f"DROP TABLE {table.name}")
    bucketed_df = reopen().read("ledger_by_account")
    assert_rows_equal(
        bucketed_df.drop("sender_class"), reopen().read("bank_transactions")
    )
    assert_rows_equal(
        bucketed_df.filter("sender_class = 'busy'")
        .select("from_account_id")
        .distinct(),
        [(1,)],
    )
    assert_rows_equal(account_activity(reopen()), expected)
    plan = get_final_plan(account_activity(reopen()))
    assert (
        plan.count("Bucketed: true") == 2
        and plan.count("Exchange hashpartitioning") == 1
    )


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.text(' ,"\\\n\r\t\0%0AN# ﻿\x85é𠮷', max_size=6), min_size=100, max_size=100
    )
)
def test_delimited_files_round_trip_arbitrary_text(spark, texts):
    spec = TableSpec("notes", (Field("id", "bigint"), Field("a"), Field("b")))
    texts += [*awkward.TEXTS, "\\N", '""', "x" * 100_000]
    rows = [(index, text, texts[index - 1]) for index, text in enumerate(texts)]
    folder = new_scratch_path(spark)
    write_delimited(create_df(spark, spec.schema, rows), spec, folder)
    assert_rows_equal(
        read_delimited(spark, spec, folder), [(*row, None) for row in rows]
    )


def test_append_after_merge_adds_rows_and_merge_accepts_any_key(spark, reopen):
    def make_df(*rows):
        return create_df(spark, "id bigint, value string", rows)

    reopen().publish({"t": make_df((1, "a"), (2, "b"))})
    reopen().publish(merge={"t": Merge(make_df((2, "B")), ["id"])})
    reopen().publish(append={"t": make_df((1, "again"))})
    assert_rows_equal(reopen().read("t"), [(1, "a"), (2, "B"), (1, "again")])
    reopen().publish(merge={"t": Merge(make_df((7, "a")), ["value"])})
    reopen().compact("t")
    assert_rows_equal(reopen().read("t"), [(7, "a"), (2, "B"), (1, "again")])
    assert len(reopen().paths("t")) == 1


def test_merge_rewrites_only_files_with_matching_keys(spark, awkward_dir, tmp_path):
    warehouse = Warehouse(spark, awkward_dir, str(tmp_path / "odd name%41"))
    df = spark.range(400, numPartitions=4).withColumn("value", xxhash64("id"))
    warehouse.publish({"t": df})
    expected = dict(collect_rows(df))
    original_files = set(warehouse.read("t").inputFiles())

    def merge_and_count_original_files(changes: dict[int | None, int | None]) -> int:
        rows = [(key, value, value is None) for key, value in changes.items()]
        warehouse.publish(
            merge={
                "t": Merge(
                    create_df(
                        spark,
                        f"id bigint, value bigint, {DELETED_COLUMN} boolean",
                        rows,
                    ),
                    ["id"],
                )
            }
        )
        expected.update(changes)
        assert_rows_equal(
            warehouse.read("t"), [row for row in expected.items() if row[1] is not None]
        )
        return len(original_files & set(warehouse.read("t").inputFiles()))

    assert merge_and_count_original_files({None: 5, -1: 7}) == 4
    assert merge_and_count_original_files({1: 10, 2: None, None: 6}) == 3
    assert merge_and_count_original_files({2: 20, 399: None}) == 2


def test_posting_transfers_rewrites_only_affected_date_partition(
    spark, tmp_path, output_dir
):
    transfer = dict(
        from_account_id=1,
        to_account_id=1,
        amount=5,
        amount_kzt=5,
        currency="KZT",
        type="transfer",
    )
    status_by_timestamp = {
        "2024-05-01": "completed",
        "2024-05-02": "pending",
        "2024-05-02 09:00": "failed",
        None: "failed",
    }
    ledger = [
        dict(transfer, transaction_id=n, created_at=ts, status=status_by_timestamp[ts])
        for n, ts in enumerate(status_by_timestamp)
    ]
    accounts = [dict(account_id=1, currency="KZT", balance=9)]
    folder = write_tables(
        tmp_path / "bank", bank_transactions=ledger, bank_accounts=accounts
    )
    original_files = set(layouts.compact_table(spark, folder, output_dir).inputFiles())
    payments.post_pending_transfers(spark, folder, output_dir)
    updated_df = Warehouse(spark, folder, output_dir).read("bank_transactions")
    (rewritten_file,) = original_files - set(updated_df.inputFiles())
    assert "=2024-05-02/" in rewritten_file
    assert_rows_equal(
        updated_df.select("transaction_id", "status"),
        enumerate(["completed", "completed", "failed", "failed"]),
    )


def test_output_dir_can_be_used_as_next_job_input(spark, awkward_dir, tmp_path):
    first_dir = str(tmp_path / "first")
    second_dir = str(tmp_path / "second")
    maintenance.raise_returning(spark, awkward_dir, first_dir, amount=1)
    maintenance.raise_returning(spark, first_dir, second_dir, amount=2)
    payrolls = [
        staff.salary_totals(spark, folder).first().total_payroll
        for folder in (awkward_dir, first_dir, second_dir)
    ]
    assert payrolls[2] - payrolls[1] == 2 * (payrolls[1] - payrolls[0]) > 0
    assert_rows_equal(
        staff.project_labels(spark, second_dir),
        staff.project_labels(spark, awkward_dir),
    )


def test_staged_rows_are_written_once_and_visible_only_after_publish(
    spark, empty_dir, output_dir
):
    warehouse = Warehouse(spark, empty_dir, output_dir)
    warehouse.publish({"numbers": spark.range(2)})
    staged = warehouse.stage("numbers", spark.range(2, 4))
    assert_rows_equal(staged.rows, [(2,), (3,)])
    assert_rows_equal(
        Warehouse(spark, empty_dir, output_dir).read("numbers"), [(0,), (1,)]
    )
    warehouse.publish(append={"numbers": staged})
    assert_rows_equal(warehouse.read("numbers"), [(0,), (1,), (2,), (3,)])
    assert set(staged.rows.inputFiles()) < set(warehouse.read("numbers").inputFiles())
    with pytest.raises(ValueError, match="before another release"):
        warehouse.publish(append={"numbers": staged})
