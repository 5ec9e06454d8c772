"""Tests that every deterministic job exactly matches its SQL or plain Python reference implementation."""

from importlib.resources import files

import pytest

from platbook.catalog import JOBS
from platbook.statements import load_statement
from tests.support.compare import assert_same_rows, run_sql
from tests.support.plain_jobs import ReferenceJobs, expected_rows

SQL_REFERENCE_JOBS = {
    job: job
    for job in JOBS
    if (files("platbook.plans") / "sql" / f"{job}.sql").is_file()
}
SQL_REFERENCE_JOBS["stream_running_profile"] = "running_profile"
PYTHON_REFERENCE_JOBS = [
    job
    for job in JOBS
    if hasattr(ReferenceJobs, job) and job != "batched_extraction_run"
]


@pytest.mark.parametrize("job", SQL_REFERENCE_JOBS)
def test_job_matches_sql_reference(spark, data_dir, job):
    assert_same_rows(
        JOBS[job](spark, data_dir),
        run_sql(load_statement(SQL_REFERENCE_JOBS[job]), data_dir),
    )


@pytest.mark.parametrize("job", PYTHON_REFERENCE_JOBS)
def test_job_matches_python_reference(spark, data_dir, job):
    assert_same_rows(JOBS[job](spark, data_dir), expected_rows(job, data_dir))
