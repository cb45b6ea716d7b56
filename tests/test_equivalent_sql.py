"""Tests that each job with an equivalent SQL query matches DuckDB's result on the same tables."""

import pytest

from tallyhouse.catalog import JOBS
from tallyhouse.plans import equivalent_sql
from tests.support import assert_matches_sql

JOBS_WITH_SQL = [name for name, job in JOBS.items() if equivalent_sql(job)]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_equivalent_sql(spark, input_dir, name):
    assert_matches_sql(
        JOBS[name](spark, input_dir), equivalent_sql(JOBS[name]), input_dir
    )
