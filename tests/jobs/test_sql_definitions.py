"""Tests that every job with a SQL definition matches that query's result on edge-case data."""

import pytest

from fitloom.plans import get_all_jobs, load_sql_definitions
from tests.comparison import assert_same_rows, run_sql

DEFINITIONS = load_sql_definitions()
DEFINED_JOBS = [
    pytest.param(name, marks=pytest.mark.job(name, "odd"))
    for name in get_all_jobs()
    if name in DEFINITIONS
]


@pytest.mark.parametrize("name", DEFINED_JOBS)
def test_job_matches_sql_definition(name, run):
    assert run.result.num_rows > 0
    assert_same_rows(run.result, run_sql(run.data_dir, DEFINITIONS[name]))


@pytest.mark.parametrize("name", DEFINED_JOBS)
def test_plan_has_no_cartesian_product_nested_loop_join_or_python_udf(name, run):
    assert not [
        node
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
        if node in run.plan
    ]
