"""Test that every report with reference SQL returns the same rows as that SQL in DuckDB.

Each report runs on the generated tables, then on edge-case data with thresholds low enough to trigger every skew-handling path.
"""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from foreblock.queries.catalog import get_reports
from foreblock.session import temporary_settings
from tests.support import TINY_SHARDS, assert_same_table, get_physical_plan, run_sql


def get_reference_sql(report_name: str) -> str | None:
    module_name = f"{get_reports()[report_name].__module__}_sql"
    return (
        getattr(import_module(module_name), report_name.upper(), None)
        if find_spec(module_name)
        else None
    )


@pytest.fixture(
    scope="module",
    params=[("data_dir", {}), ("odd_dir", TINY_SHARDS)],
    ids=["generated", "odd"],
)
def outcomes(spark, request):
    """Yield a future per selected report, run concurrently because one report on tables this small leaves most cores idle."""
    input_dir = request.getfixturevalue(request.param[0])
    settings = request.param[1]
    test_items = [item for item in request.session.items if item.path == request.path]
    selected_reports = dict.fromkeys(
        item.callspec.params["name"] for item in test_items
    )

    def run_report(name: str):
        result_df = get_reports()[name](spark, input_dir)
        return (
            result_df.toArrow(),
            run_sql(get_reference_sql(name), input_dir),
            get_physical_plan(result_df),
        )

    with temporary_settings(spark, settings):
        pool = ThreadPoolExecutor(4)
        yield {name: pool.submit(run_report, name) for name in selected_reports}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in get_reports() if get_reference_sql(name)]
)
def test_report_matches_reference_sql(outcomes, name):
    actual, expected, plan = outcomes[name].result()
    assert_same_table(actual, expected)
    assert not any(
        operator in plan
        for operator in (
            "CartesianProduct",
            "BroadcastNestedLoopJoin",
            "BatchEvalPython",
        )
    )
