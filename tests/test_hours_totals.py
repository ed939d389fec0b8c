"""Hours totals that follow the shared time log: equal to a full scan, whatever the log goes through."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import tables
from tests.oracle import assert_same, rows_of
from wagegrid.operators import reports as R
from wagegrid.plans import hours_totals as HT
from wagegrid.plans import time_log as TL
from wagegrid.sources.ledger import Ledger
from wagegrid.sources.tables import SCHEMAS, read_table


def scanned(log):
    """The totals of the whole log, summed at once."""
    review = F.when(F.col("required_review"), F.col("work_hours")).otherwise(0)
    return log.read().groupBy(F.col("work_month").alias("month"), "project_id", "employee_id").agg(
        F.count("*").alias("entries"), F.sum("work_hours").alias("work_hours"), F.sum(review).alias("review_hours")
    )


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_totals_follow_submissions_closures_and_payments(spark, tmp_path, scale):
    path = str(tmp_path / "time_log")
    done = TL.run_hours_totals_job(spark, tables(scale), str(tmp_path), path)
    assert_same(done["totals"], tables(scale), TL.HOURS_TOTALS_JOB_SQL)
    entries = done["time_log"].count()

    # All requests once more, in one batch.
    log, rejects = TL.open_time_log(spark, path, None), TL.open_rejects(spark, f"{tmp_path}/rejects")
    projects, employees = read_table(spark, tables(scale), "projects"), read_table(spark, tables(scale), "employees")
    TL.log_timesheets(log, rejects, read_table(spark, tables(scale), "log_requests"), employees, projects)
    assert log.read().count() == entries
    assert rows_of(HT.monthly_hours(HT.update_totals(log))) == rows_of(done["totals"])

    TL.close_projects(log, read_table(spark, tables(scale), "close_requests"), projects)
    TL.settle_periods(log, read_table(spark, tables(scale), "pay_periods"), employees)
    totals = HT.update_totals(log)
    assert rows_of(HT.monthly_hours(totals)) == rows_of(scanned(log))
    assert rows_of(R.rank_project_workers(HT.person_hours(totals), employees)) == rows_of(R.top_workers_by_project(log.read(), employees))


def test_an_update_reads_and_writes_only_what_changed(spark, tmp_path):
    def entry(number, day, hours):
        return number, "e", "p", day, hours, False, False, None

    first = [entry(1, dt.date(2024, 1, 5), 8), entry(2, dt.date(2024, 2, 5), 8), entry(3, None, 2)]
    log = TL.open_time_log(spark, str(tmp_path), spark.createDataFrame(first, SCHEMAS["work_logs"]))
    HT.update_totals(log)
    totals = Ledger(spark, f"{tmp_path}/hours_totals", HT.HOURS_TOTALS, ["month"])
    before, seen = totals.manifest(), log.manifest()
    more = [entry(4, dt.date(2024, 2, 6), 4), entry(5, None, 1)]
    log.commit(TL._entries(spark.createDataFrame(more, SCHEMAS["work_logs"]), TL.REQUEST, F.col("log_id")))
    new = set(log.manifest().folders) - set(seen.folders)
    files = log.changes(seen.number, log.manifest().number).inputFiles()
    assert files and all(any(folder in file for folder in new) for file in files)

    hours = {row["month"]: (row["entries"], row["work_hours"]) for row in HT.monthly_hours(HT.update_totals(log)).collect()}
    assert hours == {dt.date(2024, 1, 1): (1, 8), dt.date(2024, 2, 1): (2, 12), None: (2, 3)}
    kept = set(before.folders) & set(totals.manifest().folders)
    assert [folder.partition("/")[2] for folder in kept] == ["month=2024-01-01"]
    HT.update_totals(log)
    assert totals.manifest().number == before.number + 1


def test_an_empty_log_has_no_totals(spark, tmp_path):
    log = TL.open_time_log(spark, str(tmp_path), spark.createDataFrame([], SCHEMAS["work_logs"]))
    assert HT.update_totals(log).isEmpty()
    assert HT.update_totals(log).isEmpty()


def test_a_small_change_leaves_the_sums_of_its_month_in_place(spark, tmp_path):
    def entry(number, person):
        return number, person, "p", dt.date(2024, 1, 5), 8, False, False, None

    def hours(log):
        return {row["employee_id"]: (row["entries"], row["work_hours"]) for row in HT.monthly_hours(HT.update_totals(log)).collect()}

    log = TL.open_time_log(spark, str(tmp_path), spark.createDataFrame([entry(n, f"e{n}") for n in range(9)], SCHEMAS["work_logs"]))
    expected = {f"e{n}": (1, 8) for n in range(9)}
    assert hours(log) == expected
    totals = Ledger(spark, f"{tmp_path}/hours_totals", HT.HOURS_TOTALS, ["month"])
    (first,) = totals.manifest().folders
    for count in range(2, HT.MOST_PARTS + 2):
        log.commit(TL._entries(spark.createDataFrame([entry(count * 10, "e1")], SCHEMAS["work_logs"]), TL.REQUEST, F.col("log_id")))
        assert hours(log) == expected | {"e1": (count, 8 * count)}
        assert (first in totals.manifest().folders) == (count <= HT.MOST_PARTS)
    assert len(totals.manifest().folders) == 1
