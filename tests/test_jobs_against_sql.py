"""Every job with a reference SQL query matches it on generated, edge-case and empty tables."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tallywatch import jobs
from tallywatch.definitions import has_sql, get_job_sql
from tests.compare import assert_matches_sql
from tests.plans import (
    LARGE_SCALE_SETTINGS,
    changed_settings,
    get_physical_plan,
    recorded_plans,
)

JOBS_WITH_SQL = [name for name in jobs.__all__ if has_sql(name)]

# These jobs fail their data quality checks without payments and targets; their own tests cover that.
QUALITY_GATED_JOBS = ("dashboard_refresh", "run_summary")

# Both cross join operators, plus row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def run_selected_comparisons(request, spark, source) -> dict[str, Future]:
    """Concurrently run the SQL comparisons for all selected tests that use the requesting fixture.

    Query planning dominates on small tables, so this takes a third of the sequential runtime.
    """

    def check_job(name: str) -> int:
        with recorded_plans() as plans:
            result = getattr(jobs, name)(spark, source)
        plans.append(get_physical_plan(result))
        assert not [
            operator for operator in UNSCALABLE_OPERATORS if operator in "".join(plans)
        ]
        return assert_matches_sql(result, source, get_job_sql(name))

    selected_tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    job_names = [test.callspec.params["name"] for test in selected_tests]
    with ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(check_job, name) for name in job_names}


@pytest.fixture(scope="module")
def on_generated(request, spark, data_dir):
    return run_selected_comparisons(request, spark, data_dir / "sf0.01")


@pytest.fixture(scope="module")
def on_awkward(request, spark, awkward):
    with changed_settings(spark, LARGE_SCALE_SETTINGS):
        return run_selected_comparisons(request, spark, awkward)


@pytest.fixture(scope="module")
def on_empty(request, spark, empty):
    return run_selected_comparisons(request, spark, empty)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_generated_tables(on_generated, name):
    assert on_generated[name].result() > 0


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_case_tables_with_large_scale_plans(on_awkward, name):
    assert on_awkward[name].result() > 0


@pytest.mark.parametrize(
    "name", [name for name in JOBS_WITH_SQL if name not in QUALITY_GATED_JOBS]
)
def test_matches_sql_on_empty_tables(on_empty, name):
    on_empty[name].result()
