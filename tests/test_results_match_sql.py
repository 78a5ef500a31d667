"""Test that every job with a reference SQL query returns the same columns, types and rows as that query."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from routeledger.jobs import JOBS
from tests.support import assert_matches_sql


def get_expected_sql(job_name):
    module_name = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(import_module(module_name), job_name.upper(), None)
        if find_spec(module_name)
        else None
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_data, odd_data):
    """Run the SQL comparisons for the selected jobs concurrently, since one small job leaves most cores idle."""

    def compare(job_name):
        for data_dir in (sample_data, odd_data):
            assert_matches_sql(
                JOBS[job_name](spark, data_dir), get_expected_sql(job_name), data_dir
            )

    job_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if test.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(compare, name) for name in job_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in JOBS if get_expected_sql(name)])
def test_job_matches_reference_sql_on_sample_and_edge_case_data(comparisons, name):
    comparisons[name].result()
