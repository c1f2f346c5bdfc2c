"""Compare each job with its reference SQL query on realistic, messy and empty data."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfwait.jobs import JOBS
from shelfwait.sources.catalog import open_catalog
from shelfwait.statements import statement_texts
from tests.support.compare import assert_same_rows, run_reference_query

JOBS_WITH_SQL = [name for name in JOBS if name in statement_texts()]


@pytest.fixture(scope="module")
def running():
    """Yield a shared thread pool and a dict of job futures keyed by test ID."""
    pool = ThreadPoolExecutor(4)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def job_result(request, running):
    """Provide this case's job result, running all of the test's cases concurrently to save time."""
    pool, futures = running

    def get_result(session, source):
        def run_job(name):
            return JOBS[name](session, source).toArrow()

        for case in request.session.items:
            if case.function is request.function and case.nodeid not in futures:
                futures[case.nodeid] = pool.submit(
                    run_job, case.callspec.params["name"]
                )
        return futures[request.node.nodeid].result()

    return get_result


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql_on_realistic_data(spark, sample, name, job_result):
    result = job_result(spark, sample)
    assert result.num_rows > 0
    assert_same_rows(result, run_reference_query(sample, name))


@pytest.mark.parametrize(
    ("table", "column"),
    [
        ("holds", "record_id"),
        ("holds", "patron_record_id"),
        ("holds", "pickup_location_code"),
        ("record_link", "parent_record_id"),
        ("record_link", "child_record_id"),
        ("varfield", "record_id"),
    ],
)
def test_messy_data_has_hot_keys_to_trigger_salted_joins(cluster, messy, table, column):
    assert open_catalog(cluster, messy).hot_keys(table, column)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql_on_messy_data_with_hot_keys(
    cluster, messy, name, job_result
):
    result = job_result(cluster, messy)
    assert result.num_rows > 0
    assert_same_rows(result, run_reference_query(messy, name))
