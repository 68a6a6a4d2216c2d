"""Tests that each plan with an SQL definition returns the same result as that SQL."""

from __future__ import annotations

import pytest

from tests.comparison import assert_same_table, run_sql
from tickloom.plans.definitions import load_plan_sql, plan_sql_path
from tickloom.plans.index import all_plans
from tickloom.session import run_concurrently

PLANS = all_plans()
PLANS_WITH_SQL = [name for name, plan in PLANS.items() if plan_sql_path(plan).exists()]


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_sql_definition(spark, sample_dir, odd_dir, empty_dir, name):
    plan = PLANS[name]
    data_dirs = [sample_dir, odd_dir, empty_dir]
    results = run_concurrently(
        spark, lambda data_dir: plan(spark, data_dir).toArrow(), data_dirs
    )
    for data_dir, result in zip(data_dirs, results):
        print(f"comparing on {data_dir}")
        expected = run_sql(load_plan_sql(plan), data_dir)
        assert_same_table(result, expected)
        assert expected.num_rows or data_dir == empty_dir


@pytest.mark.parametrize("name", [name for name in PLANS if name not in PLANS_WITH_SQL])
def test_plan_without_sql_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert PLANS[name](spark, empty_dir).collect() == []
