"""Compare each job with its SQL specification on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_tables_equal, run_sql
from tillwise.cli import discover_jobs
from tillwise.specifications import get_specification

JOBS = discover_jobs()
SHOPS = ("sample_shop", "awkward_shop", "empty_shop")
CASES = [
    (name, shop)
    for shop in SHOPS
    for name, job in JOBS.items()
    if get_specification(job) or shop == "empty_shop"
]


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future per selected case. Small jobs are mostly idle, so they run concurrently."""
    items = (item for item in request.session.items if "results" in item.fixturenames)
    selected_cases = [item.callspec.params for item in items]

    def run_job(name, source):
        return JOBS[name](spark, source).toArrow()

    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["shop"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(case["shop"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "shop"), CASES)
def test_job_matches_its_specification(request, results, name, shop):
    result = results[name, shop].result()
    if statement := get_specification(JOBS[name]):
        assert_tables_equal(result, run_sql(request.getfixturevalue(shop), statement))
    if shop == "awkward_shop":
        assert result.num_rows > 0
