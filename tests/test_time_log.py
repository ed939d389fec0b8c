"""The shared time log: streams, closures and payments that count once, whatever is delivered or run again."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import tables
from tests.oracle import assert_same
from wagegrid.plans import time_log as TL
from wagegrid.sources.ledger import Ledger
from wagegrid.sources.tables import SCHEMAS, read_table
from wagegrid.streaming import time_log as SL


def company(spark, folder, scale, feed, order, parts=3):
    """A copy of small tables in which ``feed`` arrives in several files, the newest rows first."""
    for name in ("employees", "projects", "work_logs", "pay_periods"):
        read_table(spark, tables(scale), name).write.parquet(f"{folder}/{name}.parquet")
    rows = read_table(spark, tables(scale), feed)
    edges = rows.approxQuantile(order, [i / parts for i in range(1, parts)], 0.01)
    part = sum((F.col(order) <= edge).cast("int") for edge in edges)
    return [rows.where(part == i).coalesce(1) for i in range(parts)]


def deliver(folder, feed, rows):
    rows.write.mode("append").parquet(f"{folder}/{feed}.parquet")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_streamed_timesheets_are_logged_and_paid_once(spark, tmp_path, scale):
    folder, out = str(tmp_path / "tables"), str(tmp_path / "out")
    first, second, third = company(spark, folder, scale, "log_requests", "request_id")
    deliver(folder, "log_requests", first)
    deliver(folder, "log_requests", second)
    SL.timesheet_stream_payroll_job(spark, folder, out, max_files_per_trigger=1)
    deliver(folder, "log_requests", third)
    deliver(folder, "log_requests", first)
    paid = SL.timesheet_stream_payroll_job(spark, folder, out, max_files_per_trigger=1)
    assert_same(paid, tables(scale), SL.TIMESHEET_STREAM_PAYROLL_JOB_SQL)

    # Another run of the whole feed, with a checkpoint of its own, on the same log.
    log = SL.run_timesheet_feed(spark, folder, str(tmp_path / "again"), log_path=f"{out}/time_log")
    assert_same(TL.payroll_by_origin(log.read(), read_table(spark, folder, "employees")), tables(scale), SL.TIMESHEET_STREAM_PAYROLL_JOB_SQL)
    rejects = TL.open_rejects(spark, f"{out}/rejects").read()
    requests = read_table(spark, tables(scale), "log_requests").select("request_id").distinct().count()
    logged = log.read().where("origin = 'request'")
    assert rejects.count() + logged.count() == requests
    assert log.read().select("log_id").distinct().count() == log.read().count()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_a_close_feed_pays_each_project_once(spark, tmp_path, scale):
    folder, out = str(tmp_path / "tables"), str(tmp_path / "out")
    early, middle, late = company(spark, folder, scale, "close_requests", "request_id")
    for rows in (late, middle):
        deliver(folder, "close_requests", rows)
        SL.project_closure_stream_job(spark, folder, out, max_files_per_trigger=1)
    deliver(folder, "close_requests", early)
    deliver(folder, "close_requests", late)
    posted = SL.project_closure_stream_job(spark, folder, out, max_files_per_trigger=1)
    assert_same(posted, tables(scale), SL.PROJECT_CLOSURE_STREAM_JOB_SQL)
    log, register = SL.run_closure_feed(spark, folder, out)
    closed = read_table(spark, folder, "projects").join(register.read().where("not is_active"), "project_id", "left_semi").where("is_active")
    assert closed.count() == posted.select("project_id").distinct().count()
    assert log.read().select("log_id").distinct().count() == log.read().count()


def test_projects_registered_later_can_be_closed(spark, tmp_path):
    folder, out = str(tmp_path), str(tmp_path / "out")
    ids = [f"00000000-0000-0000-0000-00000000000{i}" for i in range(3)]
    day = dt.date(2024, 5, 6)
    log = [(i, ids[2], ids[i], day, 5, False, False, None) for i in (0, 1)]
    spark.createDataFrame(log, SCHEMAS["work_logs"]).write.parquet(f"{folder}/work_logs.parquet")
    for i in (0, 1):
        spark.createDataFrame([(ids[i], "new", 100, True)], SCHEMAS["projects"]).write.mode("append").parquet(f"{folder}/projects.parquet")
        deliver(folder, "close_requests", spark.createDataFrame([(i, ids[i], day)], SCHEMAS["close_requests"]))
        posted = SL.project_closure_stream_job(spark, folder, out)
        assert sorted(r["project_id"] for r in posted.collect()) == ids[: i + 1]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_settled_hours_are_paid_once(spark, tmp_path, scale):
    path = str(tmp_path / "time_log")
    stored = read_table(spark, tables(scale), "work_logs")
    paid = TL.run_payroll_settlement_job(spark, tables(scale), log_path=path)
    assert_same(paid["payments"], tables(scale), TL.PAYROLL_SETTLEMENT_JOB_SQL)
    after = paid["time_log"].select(stored.columns)
    turned = paid["payments"].agg(F.sum("entries")).first()[0]
    assert after.where("is_paid").count() == stored.where("is_paid").count() + turned
    assert after.drop("is_paid").exceptAll(stored.drop("is_paid")).isEmpty()
    assert after.count() == stored.count()
    assert TL.run_payroll_settlement_job(spark, tables(scale), log_path=path)["payments"].isEmpty()


def test_settling_one_month_keeps_the_files_of_the_others(spark, tmp_path):
    log = TL.open_time_log(spark, str(tmp_path), read_table(spark, tables("sf0.001"), "work_logs"))
    before = set(log.manifest().folders)
    march = [(1, dt.date(2024, 3, 1), dt.date(2024, 3, 31))]
    periods = spark.createDataFrame(march, SCHEMAS["pay_periods"])
    TL.settle_periods(log, periods, read_table(spark, tables("sf0.001"), "employees"))
    after = set(log.manifest().folders)
    assert {folder.rpartition("=")[2] for folder in before - after} == {"2024-03-01"}
    assert len(before) == len(after)


def test_a_commit_counts_once_and_as_a_whole(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path), SCHEMAS["close_requests"], id_column="request_id")
    rows = spark.createDataFrame([(7, "p", None)], SCHEMAS["close_requests"])
    assert ledger.read().count() == 0
    for number in range(1, 12):
        assert ledger.commit(rows, "feed", number).number == ledger.manifest().number == number
    assert ledger.read().count() == 11
    assert ledger.committed("feed", 11) and not ledger.committed("feed", 12) and not ledger.committed("other", 0)
    # A part without a manifest, as a job leaves it that fails half-way.
    rows.write.parquet(f"{tmp_path}/data/part=lost")
    assert ledger.read().count() == 11
    assert ledger.commit(rows, replaced=[""]).largest_id == 7
    assert ledger.read().count() == 1
    # Another job has committed since this one looked.
    stale = ledger.manifest()
    ledger.manifest = lambda: type(stale)(stale.number - 1)
    with pytest.raises(RuntimeError, match="another job"):
        ledger.commit(rows)
    assert len(os.listdir(f"{tmp_path}/manifests")) > 12


@pytest.mark.parametrize("few", [0, 100])
def test_settling_marks_the_hours_of_known_people_only(spark, tmp_path, monkeypatch, few):
    monkeypatch.setattr(TL, "FEW_PEOPLE", few)
    in_place = []
    commit = Ledger.commit
    monkeypatch.setattr(Ledger, "commit", lambda *args, **options: in_place.append(options.get("in_place")) or commit(*args, **options))
    people = ["known", "unknown", "known", None]
    rows = [(n, person, "p", dt.date(2024, 3, 5 + n), 8, n == 2, False, None) for n, person in enumerate(people)]
    log = TL.open_time_log(spark, str(tmp_path), spark.createDataFrame(rows, SCHEMAS["work_logs"]))
    periods = spark.createDataFrame([(1, dt.date(2024, 3, 1), dt.date(2024, 3, 31))], SCHEMAS["pay_periods"])
    paid = TL.settle_periods(log, periods, spark.createDataFrame([("known", "Made up", 1000)], SCHEMAS["employees"]))
    assert [(row["employee_id"], row["entries"]) for row in paid.collect()] == [("known", 1)]
    assert {row["log_id"]: row["is_paid"] for row in log.read().collect()} == {0: True, 1: False, 2: False, 3: False}
    assert in_place[-1] == (few > 0)
