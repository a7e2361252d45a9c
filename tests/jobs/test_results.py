"""Verify each job's output against its reference SQL query."""

import pytest

from clickmill.session import settings
from tests.jobs.cases import EXPECTED
from tests.support.duck import assert_matches_sql, connect
from tests.support.parallel import started_for_each_job
from tests.support.settings import LARGE_TABLE_SETTINGS, NON_UTC_SETTINGS


@pytest.fixture(scope="module")
def sample_results(request, spark, sample):
    with started_for_each_job(
        request, spark, lambda session, job: job(session, sample.folder).toArrow()
    ) as results:
        yield results


@pytest.fixture(scope="module")
def awkward_results(request, spark, awkward_tables):
    def run_job(session, job):
        with settings(session, LARGE_TABLE_SETTINGS | NON_UTC_SETTINGS):
            return job(session, awkward_tables.folder).toArrow()

    with started_for_each_job(request, spark, run_job) as results:
        yield results


@pytest.mark.parametrize("job", EXPECTED)
def test_matches_reference_sql_on_sample_data(sample_results, sample, job):
    assert (
        assert_matches_sql(
            sample_results[job].result(), connect(sample.folder), EXPECTED[job]
        )
        > 0
    )


@pytest.mark.parametrize("job", EXPECTED)
def test_matches_reference_sql_on_edge_cases(awkward_results, awkward_tables, job):
    assert (
        assert_matches_sql(
            awkward_results[job].result(), connect(awkward_tables.folder), EXPECTED[job]
        )
        > 0
    )
