"""Month ends in sequence against plain Python that handles one request after the other."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict
from decimal import Decimal

import pytest

from tests.conftest import tables
from wagegrid.operators import rates as R
from wagegrid.plans import month_ends as M
from wagegrid.policy import CODED
from wagegrid.sources.tables import read_table

UUID = re.compile("[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}")


def canonical(text):
    text = (text or "").strip().lower()
    return text if UUID.fullmatch(text) else None


def payrolls(spark, folder):
    rows = {name: read_table(spark, folder, name).collect() for name in ("log_requests", "close_requests", "work_logs", "employees", "projects")}
    changes = R.accepted_changes(R.parse_rate_payloads(read_table(spark, folder, "rate_payloads"))).collect()
    dates = [r[0] for r in read_table(spark, folder, "rate_payloads").selectExpr("to_date(submitted_at)").collect()]
    rate = {r["employee_id"]: r["rate"] for r in rows["employees"]}
    estimate = {r["project_id"]: r["estimated_time"] for r in rows["projects"]}
    is_open = {r["project_id"]: r["is_active"] for r in rows["projects"]}
    log = [(r["employee_id"], r["project_id"], r["work_date"], r["work_hours"], r["required_review"] or r["is_paid"], False) for r in rows["work_logs"]]
    requests = {r["request_id"]: r for r in rows["log_requests"]}
    dates += [r["submitted_at"].date() for r in requests.values()] + [r["requested_on"] for r in rows["close_requests"]]
    month, paid = min(dates).replace(day=1), {}
    while month <= max(dates):
        same = lambda day: day.replace(day=1) == month
        for r in requests.values():
            who, what, day = canonical(r["employee_id"]), canonical(r["project_id"]), r["submitted_at"].date()
            if same(day) and who in rate and is_open.get(what) and 1 <= (r["work_hours"] or 0) <= 24 and r["work_date"]:
                flagged = r["work_hours"] > 16 or r["work_date"] > day or r["work_date"] < day - dt.timedelta(7)
                log.append((who, what, r["work_date"], r["work_hours"], flagged, False))
        for r in sorted((r for r in changes if same(r["from_date"])), key=lambda r: (r["batch_id"], r["pos"])):
            if r["employee_id"] in rate:
                rate[r["employee_id"]] = R.rate_step(rate[r["employee_id"]], r["rate_change"], CODED)[0]
        spent, team = defaultdict(int), defaultdict(set)
        for who, what, _, hours, _, _ in log:
            spent[what] += hours
            team[what].add(who)
        for r in sorted((r for r in rows["close_requests"] if same(r["requested_on"])), key=lambda r: (r["requested_on"], r["request_id"])):
            what = canonical(r["project_id"])
            if is_open.get(what) and estimate[what] is not None and team[what] and estimate[what] > spent[what]:
                is_open[what] = False
                bonus = min(16, (estimate[what] - spent[what]) // len(team[what]))
                log += [(who, what, r["requested_on"], bonus, False, True) for who in team[what]]
        hours, bonuses = defaultdict(int), defaultdict(int)
        for who, _, day, worked, left_out, bonus in log:
            if same(day) and not left_out:
                hours[who] += worked
                bonuses[who] += worked if bonus else 0
        for who, worked in hours.items():
            pay = who in rate and (min(worked, 160) + max(worked - 160, 0) * Decimal("1.25")) * rate[who]
            paid[month, who] = (worked, bonuses[who], Decimal(pay).quantize(Decimal("0.01")) if who in rate else None)
        month = (month + dt.timedelta(31)).replace(day=1)
    return paid


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_month_ends_equal_requests_handled_one_by_one(spark, tmp_path, scale, monkeypatch):
    out, finished, pay = str(tmp_path), [], M.pay_month

    def failing(entries, rates, month, policy):
        finished.append(month)
        if len(finished) == 3:
            raise RuntimeError("lost the connection")
        return pay(entries, rates, month, policy)

    # The first run fails when it is about to pay its third month; the second one takes over there.
    monkeypatch.setattr(M, "pay_month", failing)
    with pytest.raises(RuntimeError, match="lost"):
        M.run_month_end_sequence_job(spark, tables(scale), out)
    found = M.run_month_end_sequence_job(spark, tables(scale), out)
    assert finished[2] == finished[3]
    rows = {(r["month"], r["employee_id"]): (r["worked_hours"], r["bonus_hours"], r["salary"]) for r in found["payroll"].collect()}
    assert rows == payrolls(spark, tables(scale))
    assert found["payroll"].count() == len(rows)
    assert found["rejected_payloads"].count() == R.payload_rejects(read_table(spark, tables(scale), "rate_payloads")).count()
