"""Check that every job with a SQL equivalent returns the same rows as its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from reelmill.reports import discover_reports, iter_job_modules
from tests.support import assert_same_rows, query_duckdb

MAX_CONCURRENT_JOBS = 5

REPORTS = discover_reports()
SQL_BY_JOB = {
    name.removesuffix("_SQL").lower(): statement
    for module in iter_job_modules()
    for name, statement in vars(module).items()
    if name.endswith("_SQL")
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Map each selected test case to a future of (columns, rows). Small jobs mostly wait, so they run concurrently."""

    def run_report(name, data_dir):
        result_df = REPORTS[name](spark, data_dir)
        return result_df.columns, result_df.collect()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_result_equals_sql
    ]
    executor = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    yield {
        (case["name"], case["tables"]): executor.submit(
            run_report, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    executor.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "messy_dir", "empty_dir"])
@pytest.mark.parametrize("name", sorted(SQL_BY_JOB))
def test_result_equals_sql(request, results, name, tables):
    expected_columns, expected_rows = query_duckdb(
        request.getfixturevalue(tables), SQL_BY_JOB[name]
    )
    actual_columns, actual_rows = results.pop((name, tables)).result()
    assert actual_columns == expected_columns
    assert_same_rows(actual_rows, expected_rows)
    assert expected_rows or tables == "empty_dir"


@pytest.mark.parametrize("name", sorted(REPORTS.keys() - SQL_BY_JOB.keys()))
def test_estimates_return_no_rows_and_preserve_schema_on_empty_input(
    spark, name, messy_dir, empty_dir
):
    messy_df = REPORTS[name](spark, messy_dir)
    empty_df = REPORTS[name](spark, empty_dir)
    assert messy_df.collect()
    assert not empty_df.collect()
    assert messy_df.dtypes == empty_df.dtypes
