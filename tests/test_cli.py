"""Tests for the command-line interface."""

from datetime import datetime

import pytest

from tallyhouse import cli
from tallyhouse.catalog import JOBS
from tests.support import assert_rows_equal


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert JOBS.keys() <= set(capsys.readouterr().out.split())


def test_option_types_are_inferred_from_defaults():
    parse_args = cli.build_parser().parse_args
    top_args = parse_args(
        [
            "top_customers_by_balance",
            "--input",
            "tables",
            "--count",
            "5",
            "--as-of",
            "2024-05-01T12:00",
        ]
    )
    assert (top_args.count, top_args.as_of) == (5, datetime(2024, 5, 1, 12))
    search_args = parse_args(
        [
            "audit_json_search",
            "--input",
            "tables",
            "--patterns",
            '{"late": {"days": 3}}',
        ]
    )
    assert search_args.patterns == {"late": {"days": 3}}
    assert (
        parse_args(
            ["load_shop_tables", "--input", "tables", "--output", "shop", "--strict"]
        ).strict
        is True
    )


def test_job_publishes_tables_and_writes_result(
    spark, awkward_dir, output_dir, tmp_path
):
    result_dir = str(tmp_path / "result")
    cli.main(
        [
            "raise_returning",
            "--input",
            awkward_dir,
            "--output",
            output_dir,
            "--result",
            result_dir,
            "--amount",
            "7",
        ]
    )
    assert {
        row[0]
        for row in spark.read.parquet(result_dir)
        .selectExpr("new_salary - old_salary")
        .collect()
    } == {7, None}
    query = "SELECT emp_id, salary FROM employees WHERE department = 'IT'"
    assert_rows_equal(
        cli.sql(spark, output_dir, query=query),
        spark.read.parquet(result_dir).select("emp_id", "new_salary"),
    )


def test_sql_command_queries_input_tables(spark, awkward_dir, capsys):
    cli.main(
        [
            "sql",
            "--input",
            awkward_dir,
            "--query",
            "SELECT count(*) AS heads FROM employees",
        ]
    )
    assert "150" in capsys.readouterr().out
