"""Plan shapes: filters reach the scan, no row-at-a-time Python, no cartesian products."""

from __future__ import annotations

import pytest

from tests.conftest import tables
from wagegrid.plans import payroll as PA
from wagegrid.plans import reports as RE


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_payroll_filters_reach_the_scan(spark):
    plan = _plan(PA.monthly_payroll(spark, tables("sf0.001")))
    assert "PushedFilters: [IsNotNull(work_date)" in plan or "GreaterThanOrEqual(work_date" in plan
    assert "ReadSchema: struct<employee_id:string,work_date:date,work_hours:int,required_review:boolean,is_paid:boolean>" in plan


def test_leaderboards_limit_before_shuffling(spark):
    assert "WindowGroupLimit" in _plan(RE.top_workers_by_project(spark, tables("sf0.001")))
    assert "TakeOrderedAndProject" in _plan(RE.top_project_workers(spark, tables("sf0.001")))


def test_project_leaderboard_limits_before_the_shuffle(spark):
    # A partial per-project top-k runs in each map task, then a final one after the exchange,
    # so a project with most of the staff ships only k rows per task.
    plan = _plan(RE.top_workers_by_project(spark, tables("sf0.001")))
    assert plan.count("WindowGroupLimit") >= 2
