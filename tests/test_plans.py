"""Test that physical plans retain the optimisations needed to scale to large tables."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, count, when

from tallyhouse.operators import joins
from tallyhouse.operators.uniqueness import first_wins
from tallyhouse.plans import audit, currency, loads, payments, reports, staff
from tests.support import get_final_plan


@pytest.fixture
def no_broadcast(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})


@pytest.mark.parametrize(
    "join",
    [
        lambda df, keys_df: df.join(
            joins.per_key(df, ["key"], count("*").alias("size")), "key"
        ),
        lambda df, keys_df: joins.flag_matches(df, ["key"], keys_df, "found"),
        lambda df, keys_df: joins.flag_not_in(df, "key", keys_df, "absent"),
        lambda df, keys_df: joins.full_join(
            df, keys_df.withColumn("label", -col("key")), ["key"]
        ),
        lambda df, keys_df: joins.with_children(keys_df, df, ["key"]),
        lambda df, keys_df: first_wins(df, "id", [["key"]]),
    ],
    ids=[
        "per_key",
        "flag_matches",
        "flag_not_in",
        "full_join",
        "with_children",
        "first_wins",
    ],
)
def test_aqe_splits_skewed_join_key(spark, configure, no_broadcast, join):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": 64,
        }
    )
    skewed_df = spark.range(0, 90_000, 1, 8).withColumn(
        "key", when(col("id") % 3 == 0, 0).otherwise(col("id"))
    )
    assert "skew=true" in get_final_plan(
        join(skewed_df, spark.range(50_000).select((col("id") * 2).alias("key")))
    )


def test_rate_lookup_uses_broadcast_join_without_shuffle(
    spark, awkward_dir, no_broadcast
):
    plan = get_final_plan(currency.ledger_rate_audit(spark, awkward_dir))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, awkward_dir):
    plan = get_final_plan(reports.daily_transaction_report(spark, awkward_dir))
    assert "EqualTo(status,completed)" in plan
    assert re.findall(r"(\w+):", re.search(r"ReadSchema: (.*)", plan)[1]) == [
        "amount_kzt",
        "type",
        "status",
        "created_at",
    ]


@pytest.mark.parametrize(
    ("job", "parses"),
    [
        (audit.audit_json_search, 1),
        (audit.accounts_as_of, 1),
        (audit.audit_field_changes, 2),
    ],
)
def test_each_json_document_is_parsed_once(spark, awkward_dir, job, parses):
    assert get_final_plan(job(spark, awkward_dir)).count("from_json(") == parses


@pytest.mark.parametrize("name", staff.__all__)
def test_staff_jobs_avoid_cartesian_and_nested_loop_joins(
    spark, awkward_dir, no_broadcast, name
):
    plan = get_final_plan(getattr(staff, name)(spark, awkward_dir))
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_balance_summary_prunes_unused_scans_and_aggregates(spark, awkward_dir):
    plan = get_final_plan(
        reports.customer_balance_summary(spark, awkward_dir).select(
            "full_name", "balance_rank"
        )
    )
    assert "bank_transactions" not in plan and "collect_list" not in plan


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (loads.load_shop_tables, "insert_feed"),
        (reports.suspicious_activity, "bank_transactions"),
    ],
)
def test_large_input_is_scanned_once(spark, awkward_dir, monkeypatch, job, table):
    written_dfs = []
    original_init = DataFrameWriter.__init__
    monkeypatch.setattr(
        DataFrameWriter,
        "__init__",
        lambda self, df: written_dfs.append(df) or original_init(self, df),
    )
    result = job(spark, awkward_dir)
    plans = [
        df._jdf.queryExecution().sparkPlan().toString() for df in (*written_dfs, result)
    ]
    assert sum(plan.count(f"/{table}.parquet") for plan in plans) == 1


def test_transfers_and_payroll_share_one_account_lookup(
    spark, awkward_dir, monkeypatch
):
    calls = []
    original_by_number = payments.bank.by_number
    monkeypatch.setattr(
        payments.bank,
        "by_number",
        lambda *args: calls.append(args) or original_by_number(*args),
    )
    payments.process_payment_queue(spark, awkward_dir)
    assert len(calls) == 1
