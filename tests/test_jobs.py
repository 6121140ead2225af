"""Tests that each built-in job matches its reference SQL, if any, and handles edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from clickloom.operators.skew import MIN_HEAVY_ROWS
from tests import builders
from tests.support import (
    JOBS,
    SQL_BY_JOB_NAME,
    assert_same_rows,
    query,
    collect_rows,
    settings,
)

# Disable broadcast joins and force skew splitting so that tiny tables get the same query plans as large ones.
LARGE_DATA_CONFIG = {"spark.sql.autoBroadcastJoinThreshold": "-1", MIN_HEAVY_ROWS: "2"}


def run_selected_jobs(request, spark, data_dir):
    """Run the jobs for the selected tests that use the requesting fixture, and return futures keyed by job name.

    The jobs run concurrently because each spends most of its time waiting on Spark.
    """
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            name: pool.submit(
                lambda job: collect_rows(job(spark, data_dir)), JOBS[name]
            )
            for name in names
        }


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory, spark):
    return builders.write_tables(
        tmp_path_factory.mktemp("empty"), screens=[{"screen_no": 1, "screen_name": "a"}]
    )


@pytest.fixture(scope="module")
def standard_results(request, spark, data_dir):
    return run_selected_jobs(request, spark, data_dir)


@pytest.fixture(scope="module")
def odd_results(request, spark, odd_dir):
    with settings(spark, LARGE_DATA_CONFIG):
        return run_selected_jobs(request, spark, odd_dir)


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_dir):
    return run_selected_jobs(request, spark, empty_dir)


@pytest.mark.parametrize("name", SQL_BY_JOB_NAME)
def test_job_matches_reference_sql(standard_results, data_dir, name):
    expected = query(data_dir, SQL_BY_JOB_NAME[name])
    assert expected
    assert_same_rows(standard_results[name].result(), expected)


@pytest.mark.parametrize("name", JOBS)
def test_job_on_edge_case_and_skewed_tables(odd_results, odd_dir, name):
    rows = odd_results[name].result()
    assert rows
    if name in SQL_BY_JOB_NAME:
        assert_same_rows(rows, query(odd_dir, SQL_BY_JOB_NAME[name]))


@pytest.mark.parametrize("name", JOBS)
def test_job_on_empty_tables(empty_results, empty_dir, name):
    assert_same_rows(
        empty_results[name].result(),
        query(empty_dir, SQL_BY_JOB_NAME[name]) if name in SQL_BY_JOB_NAME else [],
    )
