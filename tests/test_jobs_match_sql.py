"""Tests that every job expressible in SQL matches its reference query and has a scalable plan."""

import pytest

from citeweave.catalog import discover_jobs
from tests.comparing import check_against_sql, get_reference_sql
from tests.plain_jobs import ReferenceJobs

# Exclude jobs with a Python reference: they are checked against both references in a single run.
SQL_CHECKED_JOBS = [
    name
    for name, job in discover_jobs().items()
    if get_reference_sql(job) and name not in vars(ReferenceJobs)
]


@pytest.mark.parametrize("name", SQL_CHECKED_JOBS)
def test_job_matches_reference_sql(spark, awkward_dir, name):
    check_against_sql(spark, awkward_dir, discover_jobs()[name])
