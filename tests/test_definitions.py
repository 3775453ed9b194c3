"""Check that every job with a SQL definition returns the same result as that SQL."""

import pytest

from cohortlens.cli import find_jobs
from cohortlens.definitions import get_sql_definition
from tests.support import assert_matches_sql, submit_parametrized_checks

DEFINED_JOBS = {
    name: job for name, job in find_jobs().items() if get_sql_definition(job)
}


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_dir, sample_dir):
    study_dirs = {"awkward": awkward_dir, "sample": sample_dir}

    def compare(name, study):
        job = DEFINED_JOBS[name]
        assert_matches_sql(job(spark, study_dirs[study]), job, study_dirs[study])

    yield from submit_parametrized_checks(request, compare)


@pytest.mark.parametrize("name", DEFINED_JOBS)
@pytest.mark.parametrize("study", ["awkward", "sample"])
def test_job_matches_sql_definition(request, comparisons, name, study):
    comparisons[request.node.nodeid].result()
