"""The common rate history against plain Python that applies one change after the other."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests.conftest import tables
from wagegrid.operators import rates as R
from wagegrid.plans import rate_ledger as L
from wagegrid.policy import CODED
from wagegrid.sources.tables import SCHEMAS, read_table

DAY = dt.date(2024, 7, 1)


def history(spark, folder):
    """Every row of the history: the five kinds of changes, each applied in a loop."""
    rate, version, rows = {}, {}, []

    def write(person, new, day, source):
        version[person] = version.get(person, -1 if source == "seed" else 0) + 1
        rate[person] = new
        rows.append((person, version[person], new, day, source))

    for r in read_table(spark, folder, "employees").collect():
        write(r["employee_id"], r["rate"], dt.date(2020, 12, 26), "seed")
    writes = {r["change_id"]: r for r in read_table(spark, folder, "employee_writes").collect()}
    for _, r in sorted(writes.items()):
        write(r["employee_id"], r["rate"], r["changed_at"].date(), "feed")
    changes = R.accepted_changes(R.parse_rate_payloads(read_table(spark, folder, "rate_payloads"))).collect()
    for r in sorted(changes, key=lambda r: (r["batch_id"], r["pos"])):
        if r["employee_id"] in rate:
            write(r["employee_id"], R.rate_step(rate[r["employee_id"]], r["rate_change"], CODED)[0], r["from_date"], "payload")
    mean = (2 * sum(rate.values()) + len(rate)) // (2 * len(rate))
    for person, old in list(rate.items()):
        write(person, old + old * (7 if old < mean else 5) // 100, DAY, "indexation")
    for person, old in list(rate.items()):
        write(person, int((old * Decimal("1.05")).quantize(Decimal(1), ROUND_HALF_UP)), DAY, "scaling")
    return rows, rate


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_the_history_equals_changes_applied_one_by_one(spark, tmp_path, scale):
    path = str(tmp_path / "history")
    rows, rates = history(spark, tables(scale))
    found = L.run_rate_history_ledger_job(spark, tables(scale), ledger_path=path)
    columns = ["employee_id", "version", "rate", "from_date", "source"]
    assert sorted(map(tuple, found["rate_history"].select(columns).collect())) == sorted(rows)
    assert {r["employee_id"]: r["rate"] for r in found["employees"].collect()} == rates
    # The same files and the same day again: nothing is new.
    again = L.run_rate_history_ledger_job(spark, tables(scale), ledger_path=path)
    assert again["rate_history"].count() == len(rows)


def test_later_changes_continue_the_versions(spark, tmp_path):
    ledger = L.open_rate_ledger(spark, str(tmp_path))
    L.seed(ledger, spark.createDataFrame([("a", "A", 1000)], SCHEMAS["employees"]))
    write = lambda change, person, rate: spark.createDataFrame([(change, person, "UPDATE", "N", rate, None)], SCHEMAS["employee_writes"])
    for change, person, rate in [(5, "a", 1100), (3, "a", 900), (6, "b", 2000), (6, "b", 2000), (7, "a", 1200)]:
        L.record_writes(ledger, write(change, person, rate))
    L.index_everyone(ledger, 10, DAY)
    L.index_everyone(ledger, 10, DAY)
    L.index_everyone(ledger, 10, dt.date(2025, 7, 1))
    found = sorted((r["employee_id"], r["version"], r["rate"]) for r in ledger.read().collect())
    assert found == [("a", 0, 1000), ("a", 1, 1100), ("a", 2, 1200), ("a", 3, 1344), ("a", 4, 1505), ("b", 1, 2000), ("b", 2, 2200), ("b", 3, 2420)]
