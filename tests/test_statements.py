"""Test that each job with a reference SQL statement returns the same result as that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cartilha.registry import discover_jobs
from cartilha.statements import load_sql_statements
from tests.support import assert_same_rows, get_physical_plan, stated

JOBS_WITH_SQL = [name for name in discover_jobs() if name in load_sql_statements()]
SOURCE_FIXTURES = ["small_source", "awkward_source", "empty_source"]


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Run all selected cases concurrently, since small jobs spend most of their time waiting."""

    def run_job(name, source):
        result_df = discover_jobs()[name](spark, source)
        return result_df.toArrow(), get_physical_plan(result_df)

    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_items]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["source"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(case["source"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("source", SOURCE_FIXTURES)
def test_job_matches_reference_sql(request, outcomes, name, source):
    actual, plan = outcomes[name, source].result()
    expected = stated(name, request.getfixturevalue(source))

    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_same_rows(actual, expected)
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython"):
        assert operator not in plan
