"""Run every job on sample, messy and empty tables, comparing it with its SQL definition if it has one."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_definition, get_executed_plan
from tillwatch.definitions import has_definition
from tillwatch.jobs import discover_jobs

JOBS = discover_jobs()
DATA_FIXTURES = ("sample_data", "messy_data", "empty_data")
SLOW_PLAN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


def check_job(spark, name, data, folder):
    if data == "messy_data":
        # Disable automatic broadcast joins to exercise the code paths used for large tables.
        spark = spark.newSession()
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    result_df = JOBS[name](spark, folder)
    rows = (
        assert_matches_definition(result_df, name, folder)
        if has_definition(name)
        else result_df.collect()
    )
    assert rows or data == "empty_data", "the comparison proves nothing without rows"
    assert not [
        operator
        for operator in SLOW_PLAN_OPERATORS
        if operator in get_executed_plan(result_df)
    ]


@pytest.fixture(scope="module")
def checks(request, spark):
    """Run the selected cases concurrently, since a single job on tables this small leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_job
    ]
    cases = [
        case
        for case in cases
        if case["data"] != "sample_data" or "TEST_DATA_DIR" in os.environ
    ]
    data_dirs = {case["data"]: request.getfixturevalue(case["data"]) for case in cases}
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["data"]): pool.submit(
            check_job, spark, **case, folder=data_dirs[case["data"]]
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("data", DATA_FIXTURES)
def test_job(request, checks, name, data):
    request.getfixturevalue(data)
    checks[name, data].result()
