"""Tests that jobs with a reference SQL query return the same rows as that query."""

import pytest

from clickloom.llm import jobs
from tests.llm.corpus import query
from tests.support import assert_same_rows, collect_rows

SQL_BY_JOB = {
    jobs.quality_verdicts: jobs.BASE_MEASURES_SQL,
    jobs.archived_pages: jobs.ARCHIVED_PAGES_SQL,
    jobs.frequent_lines: jobs.FREQUENT_LINES_SQL,
    jobs.benchmark_overlap: jobs.BENCHMARK_OVERLAP_SQL,
}


@pytest.mark.parametrize("tables", ["data_dir", "odd_corpus_dir"])
@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, request, job, tables):
    corpus_dir = request.getfixturevalue(tables)
    expected = query(corpus_dir, SQL_BY_JOB[job])
    assert_same_rows(
        collect_rows(job(spark, corpus_dir).select(*expected[0])), expected
    )
