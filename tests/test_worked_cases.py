"""Hand-worked cases of the rules, on small rows built by the tests.

All ids, names and figures below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wagegrid.operators import history as H
from wagegrid.operators import projects as PR
from wagegrid.operators import rates as R
from wagegrid.operators import timesheets as TS
from wagegrid.operators.payroll import split_payment_shortfall
from wagegrid.policy import CODED, STATED
from wagegrid.sources.tables import SCHEMAS

A = "00000000-0000-4000-8000-00000000000a"
B = "00000000-0000-4000-8000-00000000000b"
DAY = dt.date(2024, 1, 5)


def _staff(spark, *rates):
    ids = [A, B][: len(rates)]
    return spark.createDataFrame(
        [(i, "x", r) for i, r in zip(ids, rates)], "employee_id string, name string, rate int"
    )


def _changes(spark, *rows):
    return spark.createDataFrame(
        [(b, p, e, c, DAY) for b, p, e, c in rows],
        "batch_id bigint, pos int, employee_id string, rate_change int, from_date date",
    )


@pytest.mark.parametrize(
    "start,changes,want",
    [(1000, [10, -5], 1045), (510, [-10, 10], 550), (510, [10, -10], 505), (999, [-5], 950)],
)
def test_rate_fold_compounds_in_order(spark, start, changes, want):
    rows = [(1, i, A, c) for i, c in enumerate(changes)]
    steps = R.fold_rate_changes(_staff(spark, start), _changes(spark, *rows))
    final = R.final_rates(_staff(spark, start), steps)
    assert final.filter(F.col("employee_id") == A).first().rate == want


def test_unknown_employee_is_skipped(spark):
    unknown = "00000000-0000-4000-8000-0000000000ff"
    steps = R.fold_rate_changes(_staff(spark, 800), _changes(spark, (1, 0, unknown, 10)))
    assert steps.count() == 0
    assert R.final_rates(_staff(spark, 800), steps).first().rate == 800


def test_coded_indexation_uses_rounded_mean(spark):
    staff = spark.createDataFrame(
        [(A, "x", 1000), (B, "x", 1000), ("00000000-0000-4000-8000-00000000000c", "x", 1001)],
        "employee_id string, name string, rate int",
    )
    assert sorted(r.new_rate for r in R.index_rates(staff, 5, CODED).collect()) == [1050, 1050, 1051]


def _util(spark, estimate, worked, people, active=True):
    saved = None if estimate is None or worked is None else estimate - worked
    return spark.createDataFrame(
        [("p", estimate, active, worked, people, saved)],
        "project_id string, estimated_time int, is_active boolean, actual_hours bigint, participants bigint, saved_hours bigint",
    )


def test_bonus_cap(spark):
    assert PR.project_bonus(_util(spark, 100, 30, 2)).first().bonus_hours == 16


@pytest.mark.parametrize("estimate,worked,people", [(None, 10, 2), (10, 10, 2), (10, None, 0)])
def test_no_saving_leaves_open_as_coded_but_closes_as_stated(spark, estimate, worked, people):
    req = spark.createDataFrame([(1, "p", DAY)], "request_id bigint, project_id string, requested_on date")
    # Plain project ids are not UUIDs; use a UUID-shaped one for the request and the register.
    pid = "00000000-0000-4000-8000-0000000000aa"
    req = req.withColumn("project_id", F.lit(pid))
    util = _util(spark, estimate, worked, people).withColumn("project_id", F.lit(pid))
    assert PR.close_outcomes(req, util, CODED).first().outcome == "LEFT_OPEN"
    assert PR.close_outcomes(req, util, STATED).first().outcome == "CLOSED"


def _requests(spark, rows):
    return spark.createDataFrame(
        rows, "request_id bigint, submitted_at timestamp, employee_id string, project_id string, work_date date, work_hours int"
    )


def _registers(spark):
    pid = "00000000-0000-4000-8000-0000000000aa"
    staff = _staff(spark, 700)
    projects = spark.createDataFrame(
        [(pid, "p", 10, True)], "project_id string, name string, estimated_time int, is_active boolean"
    )
    return pid, staff, projects


def test_hours_boundaries_and_flags(spark):
    pid, staff, projects = _registers(spark)
    today = dt.datetime(2023, 4, 10, 12, 0)
    rows = [
        (1, today, A, pid, dt.date(2023, 4, 9), 0),
        (2, today, A, pid, dt.date(2023, 4, 9), 1),
        (3, today, A, pid, dt.date(2023, 4, 9), 24),
        (4, today, A, pid, dt.date(2023, 4, 9), 25),
        (5, today, A, pid, dt.date(2023, 4, 9), 16),
        (6, today, A, pid, dt.date(2023, 4, 9), 17),
        (7, today, A, pid, dt.date(2023, 4, 2), 2),
        (8, today, A, pid, dt.date(2023, 4, 3), 2),
        (9, today, A, pid, dt.date(2023, 4, 10), 2),
        (10, today, A, pid, dt.date(2023, 4, 11), 2),
    ]
    v = TS.validate_requests(_requests(spark, rows), staff, projects)
    reasons = {r.request_id: r.reject_reason for r in v.collect()}
    assert reasons[1] == reasons[4] == "HOURS_OUT_OF_RANGE"
    assert reasons[2] is reasons[3] is None
    flagged = {r.request_id: r.required_review for r in TS.flag_requests(v).collect()}
    assert flagged[5] is False and flagged[6] is True
    assert [flagged[i] for i in (7, 8, 9, 10)] == [True, False, False, True]


def test_day_total_rule_flags_both_entries(spark):
    pid, staff, projects = _registers(spark)
    at = dt.datetime(2024, 1, 5, 18, 0)
    rows = [(1, at, A, pid, DAY, 9), (2, at, A, pid, DAY, 9)]
    v = TS.validate_requests(_requests(spark, rows), staff, projects)
    assert {r.required_review for r in TS.flag_requests(v).collect()} == {False}
    empty = spark.createDataFrame([], "employee_id string, work_date date, work_hours int")
    daily = TS.flag_requests_daily(v, empty, STATED)
    assert {(r.day_total, r.required_review) for r in daily.collect()} == {(18, True)}


def test_name_only_write_is_history_only_as_coded(spark):
    at = dt.datetime(2024, 1, 5, 9, 0)
    writes = spark.createDataFrame(
        [(1, A, "INSERT", "Ann", 700, at), (2, A, "UPDATE", "Anne", 700, at)],
        "change_id bigint, employee_id string, op string, name string, rate int, changed_at timestamp",
    )
    assert H.capture_history(writes, CODED).count() == 2
    assert H.capture_history(writes, STATED).count() == 1


def test_a_month_paid_in_parts_loses_overtime(spark):
    def entries(number, person, *hours):
        # Paid, then unpaid hours.
        return [(number + paid, person, "p", dt.date(2023, 5, 2), h, False, bool(paid), None) for paid, h in zip((1, 0), hours)]

    rows = [*entries(1, "split", 120, 60), *entries(3, "short", 100, 60), *entries(5, "unpaid", 0, 200), *entries(7, "unknown", 120, 60)]
    logs = spark.createDataFrame(rows, SCHEMAS["work_logs"])
    staff = spark.createDataFrame([(name, name, 1000) for name in ("split", "short", "unpaid")], SCHEMAS["employees"])
    lost = [tuple(map(str, row)) for row in split_payment_shortfall(logs, staff).collect()]
    assert lost == [("2023-05-01", "split", "120", "60", "65000.00", "5000.00")]
