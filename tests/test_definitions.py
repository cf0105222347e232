"""Verify that every job with a reference SQL query returns the same result as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cartmill.catalog import jobs
from cartmill.definitions import get_reference_sql
from cartmill.errors import EmptyTable
from tests.support.results import (
    LARGE_DATA_CONF,
    assert_matches_reference_sql,
    settings,
)

# Dataset fixtures to test against, mapped to their Spark configuration overrides.
CONF_BY_SHOP = {
    "supplied": {},
    "awkward": {**LARGE_DATA_CONF, "spark.sql.session.timeZone": "America/New_York"},
    "empty": {},
}


@pytest.fixture(scope="module", params=CONF_BY_SHOP)
def shop(request):
    return request.param


@pytest.fixture(scope="module")
def comparisons(request, spark, shop):
    """Compare each selected job with its reference SQL and return the futures by job name.

    Small jobs spend most of their time waiting, so the comparisons run concurrently.
    """
    shop_dir = request.getfixturevalue(shop)
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    selected_jobs = [jobs()[case["name"]] for case in cases if case["shop"] == shop]

    def compare(job):
        assert_matches_reference_sql(job(spark, shop_dir), job, shop_dir)

    with settings(spark, CONF_BY_SHOP[shop]), ThreadPoolExecutor(max_workers=4) as pool:
        return {job.__name__: pool.submit(compare, job) for job in selected_jobs}


@pytest.mark.parametrize(
    "name", [name for name, job in jobs().items() if get_reference_sql(job)]
)
def test_job_matches_reference_sql(comparisons, shop, name):
    if (shop, name) == ("empty", "collect_entity_ids"):
        assert isinstance(comparisons[name].exception(), EmptyTable)
    else:
        comparisons[name].result()
