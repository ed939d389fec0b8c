"""Rates that raises take beyond what the tables can store: null there, and no reason for a job to fail."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from wagegrid.functions.columns import price_hours
from wagegrid.plans import cycle as CY
from wagegrid.plans import month_ends as ME
from wagegrid.plans import payroll as PA
from wagegrid.plans import rate_ledger as RL
from wagegrid.sources.tables import SCHEMAS
from wagegrid.streaming import rates as SR

# Made up for the test: BACK leaves the range and returns to it, HIGH stays beyond it.
BACK, HIGH, USUAL, IDLE = (f"{n}0000000-0000-4000-8000-000000000000" for n in "abcd")
RATES = {BACK: 2_000_000_000, HIGH: 2_000_000_000, USUAL: 1000, IDLE: 700}
CHANGES = [[(BACK, 50), (HIGH, 50)], [(BACK, -50), (USUAL, 10)]]
# By batch and position.
NEW_RATES = {(1, 0): None, (1, 1): None, (2, 0): 1_500_000_000, (2, 1): 1100}
FINAL = {BACK: 1_500_000_000, HIGH: None, USUAL: 1100, IDLE: 700}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("large-rates")
    noon = dt.datetime(2024, 6, 3, 12)
    project = "e0000000-0000-4000-8000-000000000000"
    payloads = [json.dumps([{"employee_id": e, "rate_change": c} for e, c in batch]) for batch in CHANGES]
    days = [dt.date(2024, month, 5) for month in (3, 6)]
    rows = {
        "employees": [(e, f"Person {e[0]}", rate) for e, rate in RATES.items()],
        "rate_payloads": [(n, noon, payload) for n, payload in enumerate(payloads, 1)],
        "projects": [(project, "Made up", 100, True)],
        "work_logs": [(10 * i + j, e, project, day, 8, False, False, noon) for i, day in enumerate(days) for j, e in enumerate(RATES)],
    }
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def by_step(rows, rate):
    return {(r["batch_id"], r["pos"]): r[rate] for r in rows.collect()}


def by_person(rows, key="employee_id", value="rate"):
    return {r[key]: r[value] for r in rows.collect()}


def test_payroll_after_rate_changes(spark, folder):
    found = PA.payroll_after_rate_changes(spark, folder)
    assert by_person(found, "id", "salary") == {e: rate and 8 * rate for e, rate in FINAL.items()}


def test_pay_too_large_for_its_column_is_null(spark):
    hours = spark.createDataFrame([(100, 2_000_000_000), (800, 2_000_000_000)], "hours int, rate int")
    assert [r[0] for r in hours.select(price_hours("hours", "rate")).collect()] == [200_000_000_000, None]


def test_month_cycle(spark, folder):
    assert by_person(CY.month_cycle(spark, folder), "id", "salary") == {e: rate and 8 * rate for e, rate in FINAL.items()}


def test_rate_ledger(spark, folder):
    found = RL.rate_history_ledger_job(spark, folder)
    applied = found.where("source = 'payload'").orderBy("employee_id", "version").collect()
    assert [(r["employee_id"], r["rate"]) for r in applied] == [(BACK, None), (BACK, FINAL[BACK]), (HIGH, None), (USUAL, 1100)]
    assert by_person(found.where("source = 'scaling'"))[HIGH] is None


def test_month_end_sequence(spark, folder):
    found = ME.month_end_sequence_job(spark, folder).where("month = '2024-06-01'")
    assert by_person(found, value="salary") == {e: rate and 8 * rate for e, rate in FINAL.items()}


def test_rate_stream(spark, folder):
    assert by_step(SR.stream_rate_history(spark, folder), "rate") == NEW_RATES


def test_rate_stream_with_its_quarantine(spark, folder):
    assert by_step(SR.rate_history_stream_job(spark, folder), "rate") == NEW_RATES
