"""Test that deterministic jobs match their reference SQL and that all jobs handle empty tables."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from offerloom.jobs import JOBS
from tests.builders import write_tables
from tests.compare import REFERENCE_SQL, assert_matches_sql
from tests.odd_crawl import generate_edge_case_crawl


@pytest.fixture(scope="module")
def odd_data(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_crawl(seed=1)
    )


@pytest.fixture(scope="module")
def empty_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def outcomes() -> dict[tuple[str, str], Future]:
    return {}


@pytest.fixture
def check(spark, request, outcomes) -> Callable[..., None]:
    """Return a function that validates a job's output for an input directory.

    A small job uses only one core, so the first parametrized case of a test runs all selected
    cases concurrently. The remaining cases reuse the cached results.
    """

    def run_and_validate(name: str, data_dir: str, empty_ok: bool) -> None:
        result_df = JOBS[name](spark, data_dir)
        if name in REFERENCE_SQL:
            assert_matches_sql(result_df, REFERENCE_SQL[name], data_dir, empty_ok)
        else:
            assert result_df.collect() == []

    def check_job(name: str, data_dir: str, empty_ok: bool = False) -> None:
        if (name, data_dir) not in outcomes:
            cases = [
                item
                for item in request.session.items
                if item.function is request.function
            ]
            with ThreadPoolExecutor(4) as pool:
                for job_name in (case.callspec.params["name"] for case in cases):
                    outcomes[job_name, data_dir] = pool.submit(
                        run_and_validate, job_name, data_dir, empty_ok
                    )
        outcomes[name, data_dir].result()

    return check_job


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_job_matches_sql_on_realistic_data(check, crawl_data, name):
    check(name, crawl_data)


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_job_matches_sql_on_edge_cases(check, many_partitions, odd_data, name):
    check(name, odd_data)


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(check, empty_data, name):
    check(name, empty_data, empty_ok=True)
