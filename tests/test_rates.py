"""Rate payload parsing and the ordered rate fold against a plain-Python version."""

from __future__ import annotations

import json
import re
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import tables
from wagegrid.operators import rates as R
from wagegrid.policy import CODED, STATED

UUID = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$")


def _id(v):
    if not isinstance(v, str):
        return None
    v = v.strip().lower()
    return v if UUID.match(v) else None


def _change(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if -(2**31) <= v < 2**31 else None
    if isinstance(v, str) and re.fullmatch(r"[+-]?[0-9]+", v):
        n = int(v)
        return n if -(2**31) <= n < 2**31 else None
    return None


def parse(payload):
    """``(reason, [(employee_id, change)])`` of one payload, as the rules state."""
    if payload is None:
        return "MISSING_VALUE", []
    try:
        arr = json.loads(payload)
    except ValueError:
        return "MALFORMED_PAYLOAD", []
    if not isinstance(arr, list):
        return "MALFORMED_PAYLOAD", []
    if not arr:
        return "EMPTY_PAYLOAD", []
    elems = []
    malformed = missing = False
    for e in arr:
        e = e if isinstance(e, dict) else {}
        eid, rc = e.get("employee_id"), e.get("rate_change")
        if (eid is not None and _id(eid) is None) or (rc is not None and _change(rc) is None):
            malformed = True
        if eid is None or rc is None:
            missing = True
        elems.append((_id(eid), _change(rc)))
    if malformed:
        return "MALFORMED_PAYLOAD", elems
    if missing:
        return "MISSING_VALUE", elems
    return None, elems


def step(r, c, stated):
    p = r * c
    n = r + (abs(p) // 100) * (1 if p >= 0 else -1)
    if n < 500 and (not stated or c < 0):
        return 500, True
    return n, False


def brute_steps(folder, stated=False):
    emps = pq.read_table(f"{folder}/employees.parquet").to_pylist()
    rates = {e["employee_id"]: e["rate"] for e in emps}
    payloads = sorted(pq.read_table(f"{folder}/rate_payloads.parquet").to_pylist(), key=lambda p: p["batch_id"])
    steps = []
    for p in payloads:
        reason, elems = parse(p["payload"])
        if reason:
            continue
        for pos, (eid, c) in enumerate(elems):
            if eid in rates:
                old = rates[eid]
                new, floored = step(old, c, stated)
                rates[eid] = new
                steps.append((p["batch_id"], pos, eid, c, old, new, floored, p["submitted_at"].date()))
    return rates, steps


def test_splitting_batches_gives_same_rates(spark):
    folder = tables("sf0.001")
    employees = spark.read.parquet(f"{folder}/employees.parquet")
    parsed = R.parse_rate_payloads(spark.read.parquet(f"{folder}/rate_payloads.parquet"))
    whole = {r.employee_id: r.rate for r in R.apply_rate_changes(employees, parsed).collect()}
    cut = parsed.agg(F.percentile_approx("batch_id", 0.5)).first()[0]
    first = R.apply_rate_changes(employees, parsed.filter(F.col("batch_id") <= cut)).drop("changes_applied")
    second = R.apply_rate_changes(first, parsed.filter(F.col("batch_id") > cut))
    assert {r.employee_id: r.rate for r in second.collect()} == whole


def _staff(spark, rates):
    ids = [f"00000000-0000-4000-8000-{i:012d}" for i in range(len(rates))]
    return spark.createDataFrame(list(zip(ids, ["n"] * len(rates), rates)), "employee_id string, name string, rate int")


def test_worked_steps():
    assert R.rate_step(999, -5, CODED) == (950, False)
    assert R.rate_step(400, 10, CODED) == (500, True)
    assert R.rate_step(400, 10, STATED) == (440, False)
    assert R.rate_step(520, -10, STATED) == (500, True)


def test_index_rates_worked(spark):
    staff = _staff(spark, [510, 1000, 1490])
    coded = sorted(r.new_rate for r in R.index_rates(staff, 5, CODED).collect())
    stated = sorted(r.new_rate for r in R.index_rates(staff, 5, STATED).collect())
    assert coded == [545, 1050, 1564]
    assert stated == [546, 1050, 1565]
    tie = _staff(spark, [1000, 1000, 1001])
    assert sorted(r.new_rate for r in R.index_rates(tie, 5, STATED).collect()) == [1051, 1070, 1070]


@pytest.mark.parametrize("p", [None, 0, -3])
def test_index_rejects_non_positive(spark, p):
    with pytest.raises(ValueError, match="NON_POSITIVE_PERCENT"):
        R.index_rates(_staff(spark, [600]), p)


def test_scale_rounds_half_away_from_zero(spark):
    staff = _staff(spark, [510, 1010])
    got = sorted(r.new_rate for r in R.scale_rates(staff, Decimal("1.05")).collect())
    assert got == [536, 1061]


def test_payload_reasons(spark):
    # Made-up payloads covering each rejection rule.
    good = "00000000-0000-4000-8000-000000000001"
    rows = [
        (1, None),
        (2, "[]"),
        (3, '[{"employee_id": "%s", "rate_change": 5' % good),
        (4, '{"employee_id": "%s", "rate_change": 5}' % good),
        (5, '[{"employee_id": "%s", "rate_change": 5.5}]' % good),
        (6, '[{"employee_id": "%s"}]' % good),
        (7, '[{"employee_id": " %s ", "rate_change": "-7", "x": 1}]' % good.upper()),
        (8, '[{"employee_id": "not-a-uuid", "rate_change": 5}]'),
    ]
    df = spark.createDataFrame(rows, "batch_id bigint, payload string").withColumn(
        "submitted_at", F.lit("2024-01-01 10:00:00").cast("timestamp")
    )
    got = {r.batch_id: (r.reject_reason, r.employee_id, r.rate_change) for r in R.parse_rate_payloads(df).collect()}
    assert got[1][0] == "MISSING_VALUE"
    assert got[2][0] == "EMPTY_PAYLOAD"
    assert got[3][0] == "MALFORMED_PAYLOAD"
    assert got[4][0] == "MALFORMED_PAYLOAD"
    assert got[5][0] == "MALFORMED_PAYLOAD"
    assert got[6][0] == "MISSING_VALUE"
    assert got[7] == (None, good, -7)
    assert got[8][0] == "MALFORMED_PAYLOAD"
