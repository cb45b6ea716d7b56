"""Tests that jobs handle empty input tables while running concurrently in one Spark session."""

from concurrent.futures import ThreadPoolExecutor

from tallyhouse.catalog import JOBS

JOBS_WITH_CUSTOM_INPUTS = ("load_bank_files", "lookup_key")
EMPTY_INPUT_ROW_COUNTS = {
    "salary_totals": 1,
    "audit_constraints": 7,
    "check_bank_keys": 8,
}


def test_jobs_run_concurrently_on_empty_tables(spark, empty_dir):
    job_names = [name for name in JOBS if name not in JOBS_WITH_CUSTOM_INPUTS]
    with ThreadPoolExecutor(6) as pool:
        row_counts = pool.map(
            lambda name: len(JOBS[name](spark, empty_dir).collect()), job_names
        )
    assert (
        dict(zip(job_names, row_counts, strict=True))
        == dict.fromkeys(job_names, 0) | EMPTY_INPUT_ROW_COUNTS
    )
