"""Verify that job results match their SQL definitions."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame

from strandwork.catalog import discover_jobs
from strandwork.definitions import load_sql_definitions
from tests.odd_rows import write_study_with_edge_cases
from tests.sql_comparison import assert_matches_sql

DEFINITIONS = load_sql_definitions()
JOBS = discover_jobs()


@pytest.fixture(scope="module")
def tables(data_folder, tmp_path_factory):
    folder = tmp_path_factory.mktemp("study")
    write_study_with_edge_cases(data_folder / "sf0.001", folder)
    return folder


@pytest.fixture(scope="module")
def comparisons(spark, tables, written_plans, request):
    """Run the selected jobs' SQL comparisons concurrently, since each leaves most cores idle."""

    def run_and_compare(job_name: str) -> DataFrame:
        result_df = JOBS[job_name](spark, str(tables))
        assert_matches_sql(result_df, DEFINITIONS[job_name], tables)
        return result_df

    selected_tests = [
        test for test in request.session.items if "comparisons" in test.fixturenames
    ]
    job_names = [test.callspec.params["name"] for test in selected_tests]
    pool = ThreadPoolExecutor(4)
    yield {job_name: pool.submit(run_and_compare, job_name) for job_name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name",
    ["extract_sample_sequences", "correct_read_errors"],
)
def test_job_matches_sql_without_broadcast(spark, tables, name, without_broadcast):
    assert_matches_sql(JOBS[name](spark, str(tables)), DEFINITIONS[name], tables)
