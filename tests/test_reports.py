"""Tests for report views, SQL functions, approximate aggregates and the risk model."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, datetime, timedelta

import pandas as pd
from pyspark.sql.functions import col, when

from tallyhouse.plans import currency, reports
from tallyhouse.plans.reports import risk
from tallyhouse.sources.snapshot import read_table
from tallyhouse.sources.warehouse import Warehouse
from tests.support import assert_rows_equal, data_dir, load_rows, collect_rows


def load_completed_transactions(input_dir: str) -> list:
    return [
        row
        for row in load_rows(input_dir, "bank_transactions")
        if row.status == "completed"
    ]


def test_reports_are_published_as_views_newest_first(spark, awkward_dir):
    reports.daily_transaction_report(spark, awkward_dir)
    reports.suspicious_activity(spark, awkward_dir)
    for view, column in (
        ("daily_transaction_report", "transaction_date"),
        ("suspicious_activity", "created_at"),
    ):
        times = [
            row[column]
            for row in spark.sql(f"SELECT * FROM {view}").collect()
            if row[column]
        ]
        assert times and times == sorted(times, reverse=True)


def test_balance_summary_respects_as_of_timestamp(spark, awkward_dir):
    reports.customer_balance_summary(spark, awkward_dir, as_of=datetime(2020, 1, 1))
    accounts = [
        row
        for row in load_rows(awkward_dir, "bank_accounts")
        if row.is_active and row.customer_id == 1
    ]
    kzt_balances = [row.balance or 0 for row in accounts if row.currency == "KZT"]
    row = spark.sql(
        "SELECT * FROM customer_balance_summary WHERE customer_id = 1"
    ).first()
    assert (row.total_balance_kzt, row.limit_used_percent) == (sum(kzt_balances), 0)


def test_rapid_transfer_rule_matches_pairwise_comparison(
    spark, awkward_dir, tiny_tasks
):
    customer_ids = {row.customer_id for row in load_rows(awkward_dir, "bank_customers")}
    account_ids = {
        row.account_id
        for row in load_rows(awkward_dir, "bank_accounts")
        if row.customer_id in customer_ids
    }
    rows = [
        row
        for row in load_completed_transactions(awkward_dir)
        if row.from_account_id in account_ids and row.created_at
    ]
    expected = {
        (row.transaction_id,)
        for index, row in enumerate(rows)
        for prior in rows[:index]
        if prior.from_account_id == row.from_account_id
        and row.created_at - prior.created_at < timedelta(seconds=60)
    }
    alerts_df = reports.suspicious_activity(spark, awkward_dir)
    assert_rows_equal(
        alerts_df.filter(col("reason").startswith("Rapid")).select("transaction_id"),
        expected,
    )


def test_rate_lookup_is_callable_from_sql(spark, awkward_dir):
    expected = currency.rate_lookup(spark, awkward_dir).select("request_id", "rate")
    sql_result = spark.sql(
        "SELECT request_id, exchange_rate(currency, 'KZT', requested_at) FROM {requests} WHERE kind = 'transfer'",
        requests=read_table(spark, awkward_dir, "payment_requests").distinct(),
    )
    assert_rows_equal(sql_result, expected)
    assert (
        spark.sql(
            "SELECT exchange_rate('GBP', 'USD', TIMESTAMP_NTZ '2024-05-31')"
        ).first()[0]
        == 1
    )


def test_daily_outflow_is_callable_from_sql(spark, awkward_dir):
    report = reports.customer_daily_outflow(spark, awkward_dir, day=date(2024, 5, 30))
    expected = collect_rows(report.select("customer_id", "outflow_kzt"))
    assert any(amount for _, amount in expected)
    assert_rows_equal(
        spark.sql("SELECT id, daily_outflow(id) FROM range(1, 22)"),
        [*expected, (21, 0)],
    )


def test_approx_active_account_counts_are_within_tolerance(spark, input_dir):
    pairs_by_day = defaultdict(list)
    for row in load_completed_transactions(input_dir):
        if row.created_at:
            pairs_by_day[row.created_at.date()].append(
                (row.from_account_id, row.to_account_id)
            )
    result = collect_rows(reports.approx_daily_active_accounts(spark, input_dir))
    assert_rows_equal(
        [row[:2] for row in result],
        [(day, len(pairs)) for day, pairs in pairs_by_day.items()],
    )
    for day, _, *estimates in result:
        for estimate, account_ids in zip(
            estimates, zip(*pairs_by_day[day], strict=True), strict=True
        ):
            exact_count = len(set(account_ids) - {None})
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_approx_quantiles_are_within_tolerance(spark, input_dir):
    amounts = defaultdict(list)
    for row in sorted(
        load_completed_transactions(input_dir), key=lambda row: row.amount_kzt
    ):
        amounts[row.currency].append(row.amount_kzt)
    result = collect_rows(reports.approx_amount_quantiles(spark, input_dir))
    assert len(result) == 4 * len(amounts)
    for currency_code, per_mille, count, amount in result:
        min_rank = bisect_left(amounts[currency_code], amount) + 1
        max_rank = bisect_right(amounts[currency_code], amount)
        tolerance = 0.0005 * count + 1
        assert count == len(amounts[currency_code]) and min_rank <= max_rank
        assert min_rank - tolerance <= count * per_mille / 1000 <= max_rank + tolerance


def test_risk_model_ranks_holdout_reversals_without_label_leakage(spark, tmp_path):
    input_path = data_dir("sf0.1")
    scores = reports.reversal_risk_scores(spark, input_path)
    holdout_df = read_table(spark, input_path, "bank_transactions").filter(
        "created_at >= '2024-05-15'"
    )
    scores_pdf = pd.DataFrame(
        collect_rows(
            scores.join(holdout_df, "transaction_id").select("risk", "status")
        ),
        columns=["risk", "status"],
    )
    assert len(scores_pdf) == holdout_df.count() and scores_pdf.risk.between(0, 1).all()
    labelled_pdf = scores_pdf[scores_pdf.status.isin(["completed", "reversed"])]
    is_reversed = labelled_pdf.status == "reversed"
    auc = (
        labelled_pdf.risk.rank()[is_reversed].mean() - (is_reversed.sum() + 1) / 2
    ) / (~is_reversed).sum()
    assert auc >= 0.70
    assert abs(labelled_pdf.risk.mean() / is_reversed.mean() - 1) <= 0.25

    is_holdout = col("created_at") >= "2024-05-15"
    relabelled_df = read_table(spark, input_path, "bank_transactions").withColumns(
        {
            "status": when(is_holdout, "reversed").otherwise(col("status")),
            "completed_at": when(~is_holdout, col("completed_at")),
        }
    )
    relabelled_df.repartition(5).write.parquet(
        str(tmp_path / "bank_transactions.parquet")
    )
    assert_rows_equal(reports.reversal_risk_scores(spark, str(tmp_path)), scores)


def test_risk_falls_back_to_reversal_rate_when_a_class_is_missing(
    spark, awkward_dir, output_dir
):
    warehouse = Warehouse(spark, awkward_dir, output_dir)
    ledger = warehouse.read("bank_transactions")
    for status, reversal_rate in (
        ("reversed", 1.0),
        ("completed", 0.0),
        ("pending", 0.0),
    ):
        risk.train(warehouse, ledger.filter(col("status") == status))
        assert_rows_equal(
            risk.score(warehouse, ledger).select("risk").distinct(), [(reversal_rate,)]
        )
