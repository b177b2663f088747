"""Test that every plan with a reference SQL statement returns the same result as that statement."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from clicktide.plans.index import discover_plans
from tests.comparing import assert_matches_sql
from tests.sessions import DATASET_CONFS, settings

PLANS = discover_plans()
SQL_STATEMENTS = {
    name: statement
    for name, plan in PLANS.items()
    if (statement := getattr(inspect.getmodule(plan), f"{name.upper()}_SQL", None))
}


@pytest.fixture(scope="module", params=DATASET_CONFS)
def comparisons(request, spark):
    """Compare each selected plan to its SQL on one dataset and return futures by plan name.

    The comparisons run concurrently because small jobs spend most of their time waiting.
    """
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    tests = [
        test for test in request.session.items if "comparisons" in test.fixturenames
    ]
    selected_params = [test.callspec.params for test in tests]
    plan_names = [
        params["name"]
        for params in selected_params
        if params["comparisons"] == request.param
    ]

    def compare(name):
        assert_matches_sql(PLANS[name](spark, data_dir), data_dir, SQL_STATEMENTS[name])

    with settings(spark, DATASET_CONFS[request.param]), ThreadPoolExecutor(
        max_workers=5
    ) as pool:
        futures = {name: pool.submit(compare, name) for name in plan_names}
    assert not spark.streams.active
    return futures


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_plan_matches_reference_sql(comparisons, name):
    comparisons[name].result()


def test_only_approximate_model_and_free_text_plans_lack_reference_sql():
    assert set(PLANS) - set(SQL_STATEMENTS) == {
        "active_users_approx",
        "arrival_delay_quantiles",
        "audience_overlap",
        "backfill_handover",
        "item_browse_rank",
        "item_recommendations",
        "kpi_service",
        "publish_events",
        "purchase_propensity",
        "reach_rollup",
        "stream_active_users",
        "stream_deduplicated_kpis",
        "stream_heavy_hitters",
        "traffic_forecast",
        "user_segments",
        "window_revision_log",
    }
