"""Tests that every job with an exact result matches its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.helpers import LARGE_SCALE_CONF, assert_matches_reference_sql, settings
from tierline.jobs import get_all_jobs
from tierline.statements import get_job_statement

JOBS_WITH_SQL = {
    name: job for name, job in sorted(get_all_jobs().items()) if get_job_statement(job)
}
DATASETS = {
    "small": ("small_book", {}),
    "awkward": ("awkward_book", {}),
    "awkward_as_if_huge": ("awkward_book", LARGE_SCALE_CONF),
    "empty": ("empty_book", {}),
}


@pytest.fixture(scope="module", params=DATASETS)
def comparisons(request, spark):
    """Yield futures for the selected SQL comparisons on one dataset, keyed by job name.

    Comparisons run concurrently because a single one leaves cores idle.
    """
    fixture_name, conf = DATASETS[request.param]
    data_dir = request.getfixturevalue(fixture_name)
    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
        and item.callspec.params["comparisons"] == request.param
    ]

    def compare(job):
        assert_matches_reference_sql(job, job(spark, data_dir), data_dir)

    with settings(spark, conf):
        pool = ThreadPoolExecutor(5)
        yield {
            name: pool.submit(compare, JOBS_WITH_SQL[name]) for name in selected_jobs
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()


def test_only_separately_tested_jobs_lack_reference_sql():
    assert set(get_all_jobs()) - set(JOBS_WITH_SQL) == {
        "cluster_live_snapshot",
        "approx_borrowers_by_tier",
        "approx_principal_quantiles",
        "sampled_misattribution",
        "default_model",
        "downgrade_model",
        "unresolved_tier_model",
    }
