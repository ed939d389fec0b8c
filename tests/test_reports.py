"""Queries checked without SQL: namesakes, approximate dashboards, rule boundaries."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import tables
from wagegrid.operators import payroll as P
from wagegrid.operators import projects as PR
from wagegrid.operators import reports as RP
from wagegrid.operators import timesheets as TS
from wagegrid.plans import approx as AP
from wagegrid.plans import reports as RE
from wagegrid.policy import CODED, STATED


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_namesakes_match_python(spark, scale):
    folder = tables(scale)
    groups = defaultdict(set)
    for e in pq.read_table(f"{folder}/employees.parquet").to_pylist():
        if e["name"] is not None:
            groups[" ".join(e["name"].split()).lower()].add(e["employee_id"])
    want = {k: sorted(v) for k, v in groups.items() if len(v) >= 2}
    got = {r.name_key: list(r.employee_ids) for r in RE.namesake_employees(spark, folder).collect()}
    assert got == want


def test_approx_distinct_within_bounds(spark):
    folder = tables("sf0.01")
    logs = spark.read.parquet(f"{folder}/work_logs.parquet")
    exact = {
        (r.project_id, r.month): r.n
        for r in logs.groupBy("project_id", F.trunc("work_date", "month").alias("month"))
        .agg(F.count_distinct("employee_id").alias("n"))
        .collect()
    }
    approx = {(r.project_id, r.month): r.people for r in AP.approx_project_participants(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    close = sum(abs(approx[k] - n) <= 0.05 * n for k, n in exact.items())
    assert close >= 0.95 * len(exact)
    assert all(approx[k] == n for k, n in exact.items() if n < 10)
    daily_exact = {r.work_date: r.n for r in logs.groupBy("work_date").agg(F.count_distinct("employee_id").alias("n")).collect()}
    daily = {r.work_date: r.people for r in AP.approx_daily_active_staff(spark, folder).collect()}
    assert sum(abs(daily[d] - n) <= 0.05 * n for d, n in daily_exact.items()) >= 0.95 * len(daily_exact)


def test_quantiles_within_rank_bounds(spark):
    folder = tables("sf0.01")
    hours = defaultdict(list)
    for r in pq.read_table(f"{folder}/work_logs.parquet", columns=["project_id", "work_hours"]).to_pylist():
        hours[r["project_id"]].append(r["work_hours"])
    for r in AP.approx_entry_hours_quantiles(spark, folder).collect():
        values = sorted(hours[r.project_id])
        n = len(values)
        assert r.entries == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            lo = max(0, int(q * n - 0.01 * n) - 1)
            hi = min(n - 1, int(q * n + 0.01 * n) + 1)
            assert values[lo] <= got <= values[hi]


def test_unknown_project_leaderboard_fails(spark):
    folder = tables("sf0.001")
    with pytest.raises(ValueError, match="PROJECT_NOT_FOUND"):
        RE.top_project_workers(spark, folder, project_id="00000000-0000-4000-8000-000000000000")


@pytest.mark.parametrize(
    "begin,end,reason",
    [
        (dt.date(2024, 3, 1), dt.date(2024, 4, 30), "MONTH_MISMATCH"),
        (dt.date(2023, 3, 1), dt.date(2024, 3, 31), "YEAR_MISMATCH"),
        (dt.date(2024, 3, 31), dt.date(2024, 3, 1), "BEGIN_AFTER_END"),
        (dt.date(2024, 3, 2), dt.date(2024, 3, 31), "NOT_MONTH_START"),
        (dt.date(2024, 2, 1), dt.date(2024, 2, 28), "NOT_MONTH_END"),
        (None, dt.date(2024, 2, 29), "MISSING_VALUE"),
    ],
)
def test_period_checks(spark, begin, end, reason):
    with pytest.raises(ValueError, match=reason):
        P.check_period(begin, end)
    df = spark.createDataFrame([(1, begin, end)], "period_id bigint, month_begin date, month_end date")
    assert P.check_pay_periods(df).first().reason == reason


def test_leap_february_is_valid(spark):
    P.check_period(dt.date(2024, 2, 1), dt.date(2024, 2, 29))


def _ids(n):
    return [f"00000000-0000-4000-8000-{i:012d}" for i in range(n)]


def test_validation_order_and_flags(spark):
    e, p = _ids(2), _ids(4)[2:]
    staff = spark.createDataFrame([(e[0], "A", 600)], "employee_id string, name string, rate int")
    register = spark.createDataFrame(
        [(p[0], "open", 10, True), (p[1], "shut", 10, False)],
        "project_id string, name string, estimated_time int, is_active boolean",
    )
    day = dt.datetime(2024, 3, 10, 9, 0)
    # Made-up submissions, one per rule; ids are typed with padding and upper case on purpose.
    rows = [
        (1, day, e[0], "bad-id", dt.date(2024, 3, 9), 8),
        (2, day, e[1], p[1], dt.date(2024, 3, 9), 8),
        (3, day, e[0], p[1], dt.date(2024, 3, 9), 8),
        (4, day, e[0], p[0], dt.date(2024, 3, 9), 25),
        (5, day, e[0], p[0], None, 8),
        (6, day, "  " + e[0].upper() + "\t", p[0], dt.date(2024, 3, 3), 17),
        (7, day, e[0], p[0], dt.date(2024, 3, 2), 1),
        (8, day, e[0], p[0], dt.date(2024, 3, 11), 24),
        (8, day, e[0], p[0], dt.date(2024, 3, 11), 24),
    ]
    req = spark.createDataFrame(
        rows, "request_id bigint, submitted_at timestamp, employee_id string, project_id string, work_date date, work_hours int"
    )
    v = TS.validate_requests(req, staff, register, CODED)
    reasons = {r.request_id: r.reject_reason for r in v.collect()}
    assert reasons == {
        1: "PROJECT_NOT_FOUND",
        2: "EMPLOYEE_NOT_FOUND",
        3: "PROJECT_CLOSED",
        4: "HOURS_OUT_OF_RANGE",
        5: "MISSING_VALUE",
        6: None,
        7: None,
        8: None,
    }
    flags = {r.request_id: (r.long_entry, r.future_entry, r.stale_entry) for r in TS.flag_requests(v).collect()}
    assert flags == {6: (True, False, False), 7: (False, False, True), 8: (True, True, False)}


def test_bonus_rules_worked(spark):
    util = spark.createDataFrame(
        [("a", 32, True, 30, 3, 2), ("b", 100, True, 30, 5, 70)],
        "project_id string, estimated_time int, is_active boolean, actual_hours bigint, participants bigint, saved_hours bigint",
    )
    coded = {r.project_id: r.bonus_hours for r in PR.project_bonus(util, CODED).collect()}
    stated = {r.project_id: r.bonus_hours for r in PR.project_bonus(util, STATED).collect()}
    assert coded == {"a": 0, "b": 14}
    assert stated == {"b": 10}


def test_salary_worked_values(spark):
    df = spark.createDataFrame([(160, 1000), (161, 1000), (161, 501)], "h bigint, r int")
    from wagegrid.functions.columns import price_hours

    got = [str(r.s) for r in df.select(price_hours("h", "r").alias("s")).collect()]
    assert got == ["160000.00", "161250.00", "80786.25"]


def test_leaderboard_merges_namesakes_only_as_coded(spark):
    e = _ids(4)
    proj = "00000000-0000-4000-8000-00000000aaaa"
    # Made-up staff: two namesakes with equal totals, one other person, one without a name.
    staff = spark.createDataFrame(
        [(e[0], "Ann", 600), (e[1], "Ann", 600), (e[2], "Bob", 600), (e[3], None, 600)],
        "employee_id string, name string, rate int",
    )
    register = spark.createDataFrame([(proj, "p", 10, True)], "project_id string, name string, estimated_time int, is_active boolean")
    logs = spark.createDataFrame(
        [(e[0], proj, 5), (e[1], proj, 5), (e[2], proj, 5), (e[3], proj, 9)],
        "employee_id string, project_id string, work_hours int",
    )
    coded = [tuple(r) for r in RP.top_project_workers(logs, staff, register, proj, CODED).collect()]
    stated = [tuple(r) for r in RP.top_project_workers(logs, staff, register, proj, STATED).collect()]
    assert coded == [(1, None, 9), (2, "Ann", 5), (3, "Bob", 5)]
    assert stated == [(1, e[3], None, 9), (2, e[0], "Ann", 5), (3, e[1], "Ann", 5)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_history_rate_payroll_matches_python(spark, scale):
    from decimal import Decimal

    from wagegrid.plans import payroll as PA

    folder = tables(scale)
    begin, end = dt.date(2024, 3, 1), dt.date(2024, 3, 31)
    current = {e["employee_id"]: e["rate"] for e in pq.read_table(f"{folder}/employees.parquet").to_pylist()}
    hist = defaultdict(list)
    for h in {tuple(r.values()) for r in pq.read_table(f"{folder}/rate_history.parquet").to_pylist()}:
        hid, emp, rate, day = h
        if emp is not None and rate is not None and day is not None and rate > 0:
            hist[emp].append((day, hid, rate))
    days = defaultdict(lambda: defaultdict(int))
    for r in pq.read_table(f"{folder}/work_logs.parquet").to_pylist():
        if begin <= r["work_date"] <= end and not r["required_review"] and not r["is_paid"]:
            days[r["employee_id"]][r["work_date"]] += r["work_hours"]
    want = {}
    for emp, per_day in days.items():
        done, pay = 0, Decimal(0)
        for day in sorted(per_day):
            h = per_day[day]
            rows = sorted(x for x in hist.get(emp, []) if x[0] <= day)
            rate = rows[-1][2] if rows else current.get(emp)
            if rate is None:
                pay = None
                break
            regular = max(min(h, 160 - done), 0)
            pay += regular * rate + Decimal(h - regular) * rate * Decimal("1.25")
            done += h
        want[emp] = (sum(per_day.values()), None if pay is None else pay.quantize(Decimal("0.01")))
    got = {r.id: (r.worked_hours, r.salary) for r in PA.payroll_at_history_rates(spark, folder).collect()}
    assert got == want
