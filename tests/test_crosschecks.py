"""Check that every job with a reference SQL query returns the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from optionbook.cli import get_all_jobs
from optionbook.crosscheck import has_sql, get_job_sql
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    collect_rows,
    sample_data_dir,
    query_duckdb,
    write_tables,
)

JOBS = {name: job for name, job in get_all_jobs().items() if has_sql(name)}


@pytest.fixture(scope="module")
def data_dirs(tmp_path_factory):
    return {
        "sample": sample_data_dir("sf0.01"),
        "odd": write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables()),
    }


@pytest.fixture(scope="module")
def results(request, spark, data_dirs):
    """Yield futures for the selected jobs. They run concurrently because jobs on small tables are mostly idle."""

    def run_job(name, tables):
        return collect_rows(JOBS[name](spark, data_dirs[tables]))

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_job, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(results, data_dirs, name, tables):
    expected = query_duckdb(get_job_sql(name), data_dirs[tables])
    assert expected, "these tables do not exercise the job"
    assert_same_rows(results[name, tables].result(), expected)
