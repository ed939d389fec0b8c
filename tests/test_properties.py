"""Properties of the jobs: idempotent reruns, no double bonuses, partition independence."""

from __future__ import annotations

import os
import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import tables
from wagegrid.operators import history as H
from wagegrid.operators import projects as PR
from wagegrid.operators import rates as R
from wagegrid.plans import history as HP
from wagegrid.plans import timesheets as TP
from wagegrid.sources.tables import read_table


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_merge_rerun_changes_nothing(spark):
    folder = tables("odd")
    run = tempfile.mkdtemp(prefix="merge-")
    first = HP.run_merge_employee_changes_job(spark, folder, run)
    writes = read_table(spark, folder, "employee_writes")
    assert _rows(first["rate_history"]) == _rows(H.capture_history(writes))
    again = HP.run_merge_employee_changes_job(
        spark,
        folder,
        tempfile.mkdtemp(prefix="merge-"),
        staff_path=f"{run}/{_run_id(run)}/employees",
        history_path=f"{run}/{_run_id(run)}/rate_history",
    )
    assert again["appended"].count() == 0
    assert _rows(again["employees"]) == _rows(first["employees"])
    assert _rows(again["rate_history"]) == _rows(first["rate_history"])


def test_merge_in_two_deliveries_equals_one(spark):
    """Merging the feed's older half, then the whole feed, records each write once."""
    folder = tables("odd")
    writes = read_table(spark, folder, "employee_writes")
    cut = writes.agg(F.percentile_approx("change_id", 0.5)).first()[0]
    part = tempfile.mkdtemp(prefix="merge-input-")
    read_table(spark, folder, "employees").write.parquet(f"{part}/employees.parquet")
    writes.filter(F.col("change_id") <= cut).write.parquet(f"{part}/employee_writes.parquet")
    run = tempfile.mkdtemp(prefix="merge-")
    first = HP.run_merge_employee_changes_job(spark, part, run)
    second = HP.run_merge_employee_changes_job(
        spark,
        folder,
        tempfile.mkdtemp(prefix="merge-"),
        staff_path=f"{run}/{_run_id(run)}/employees",
        history_path=f"{run}/{_run_id(run)}/rate_history",
    )
    whole = H.capture_history(writes)
    assert first["appended"].count() + second["appended"].count() == whole.count()
    assert _rows(second["rate_history"]) == _rows(whole)
    direct = H.merge_employee_changes(read_table(spark, folder, "employees"), writes)
    assert _rows(second["employees"].select("employee_id", "name", "rate")) == _rows(
        direct.select("employee_id", "name", "rate")
    )


def _run_id(root):
    (job,) = os.listdir(os.path.join(root, "merge_employee_changes_job"))
    return os.path.join("merge_employee_changes_job", job)


def test_accepted_plus_rejected_is_distinct_requests(spark):
    folder = tables("odd")
    out = TP.run_work_log_ingest_job(spark, folder, tempfile.mkdtemp(prefix="ingest-"))
    distinct = read_table(spark, folder, "log_requests").select("request_id").distinct().count()
    assert out["accepted"].count() + out["rejected"].count() == distinct
    ids = out["work_logs"].select("log_id")
    assert ids.distinct().count() == ids.count()


def test_closing_twice_pays_once(spark):
    folder = tables("sf0.001")
    logs = read_table(spark, folder, "work_logs")
    projects = read_table(spark, folder, "projects")
    requests = read_table(spark, folder, "close_requests")
    pairs = PR.employee_project_hours(logs)
    first = PR.close_outcomes(requests, PR.project_utilisation(projects, pairs))
    after = PR.projects_after_close(projects, first).drop("closed_on")
    bonus = PR.bonus_log_rows(logs, PR.bonus_entries(first, pairs))
    logs_2 = logs.unionByName(bonus)
    pairs_2 = PR.employee_project_hours(logs_2)
    second = PR.close_outcomes(requests, PR.project_utilisation(after, pairs_2))
    closed_first = {r.project_id for r in first.filter("outcome = 'CLOSED'").collect()}
    assert not second.filter(F.col("outcome") == "CLOSED").filter(F.col("project_id").isin(list(closed_first) or [""])).count()
    paid = PR.bonus_entries(first, pairs).groupBy("project_id", "employee_id").count()
    assert paid.filter("count > 1").count() == 0


@settings(max_examples=5, deadline=None)
@given(st.integers(min_value=1, max_value=9))
def test_results_do_not_depend_on_partitioning(spark, parts):
    folder = tables("sf0.001")
    employees = read_table(spark, folder, "employees")
    parsed = R.parse_rate_payloads(read_table(spark, folder, "rate_payloads"))
    base = _rows(R.apply_rate_changes(employees, parsed))
    shuffled = R.apply_rate_changes(employees.repartition(parts), parsed.repartition(parts + 1))
    assert _rows(shuffled) == base


def test_sliced_numbering_equals_row_number(spark):
    from pyspark.sql import Window

    from wagegrid.operators.numbering import number_within

    # Made-up rows for the test: one hot key with most rows, a NULL key, gaps in the order values.
    rows = [("hot", i * 3) for i in range(200)] + [("cold", 7), ("cold", 2), (None, 5), (None, 40)]
    df = spark.createDataFrame(rows, "k string, o bigint")
    got = number_within(df, "k", "o", width=8)
    want = df.withColumn("seq", F.row_number().over(Window.partitionBy("k").orderBy("o")))
    assert _rows(got) == _rows(want)


def test_prefix_sliced_numbering_equals_row_number(spark):
    from pyspark.sql import Window

    from wagegrid.operators.numbering import number_within, prefix_slices

    # Made-up rows for the test: uuid-like ids under one hot key, a repeated id, a NULL id and a NULL key.
    ids = [f"{i:03x}{i * 7919 % 4096:03x}-id" for i in range(300)]
    rows = [("hot", x) for x in ids] + [("hot", ids[5]), ("hot", None), (None, "abc"), ("cold", "zz")]
    df = spark.createDataFrame(rows, "k string, o string")
    got = number_within(df, "k", "o", slices=prefix_slices("o", 2))
    want = df.withColumn("seq", F.row_number().over(Window.partitionBy("k").orderBy("o")))
    assert _rows(got) == _rows(want)


def test_bonus_log_ids_follow_request_then_employee_order(spark):
    import datetime as dt

    # Made-up rows for the test: stored ids with a gap, two requests, participants listed out of order.
    logs = spark.createDataFrame([(4,), (11,)], "log_id bigint")
    day = dt.date(2024, 3, 31)
    people = [(20, "c"), (7, "b"), (20, "a"), (7, "d"), (20, "b")]
    entries = spark.createDataFrame(
        [(r, e, f"p{r}", day, 8, False, True) for r, e in people],
        "request_id bigint, employee_id string, project_id string, work_date date,"
        " work_hours int, required_review boolean, is_paid boolean",
    )
    got = sorted((r.log_id, r.project_id, r.employee_id) for r in PR.bonus_log_rows(logs, entries).collect())
    ordered = sorted(people)
    want = [(11 + i + 1, f"p{r}", e) for i, (r, e) in enumerate(ordered)]
    assert got == want


def test_rate_timeline_equals_window_version(spark):
    import datetime as dt

    from pyspark.sql import Window

    # Made-up history for the test: one employee with many rows across months, two rows on one day,
    # and a second employee with a single row.
    base = dt.date(2023, 1, 1)
    rows = [(i, "e1", 100 + i, base + dt.timedelta(days=i * 9)) for i in range(60)]
    rows += [(100, "e1", 999, base + dt.timedelta(days=18)), (200, "e2", 300, base)]
    history = spark.createDataFrame(rows, "history_id bigint, employee_id string, rate int, from_date date")
    w = Window.partitionBy("employee_id").orderBy("from_date", "history_id")
    want = H.valid_history(history).select(
        "employee_id",
        F.row_number().over(w).cast("int").alias("seq"),
        "history_id",
        "rate",
        "from_date",
        F.date_sub(F.lead("from_date").over(w), 1).alias("valid_to"),
    )
    assert _rows(H.rate_timeline(history)) == _rows(want)


@settings(max_examples=8, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "b", None]), st.integers(min_value=-50, max_value=50)),
        max_size=40,
        unique=True,
    )
)
def test_numbering_matches_row_number_on_random_rows(spark, rows):
    from pyspark.sql import Window

    from wagegrid.operators.numbering import number_within

    df = spark.createDataFrame(rows, "k string, o bigint")
    got = number_within(df, "k", "o", width=4)
    want = df.withColumn("seq", F.row_number().over(Window.partitionBy("k").orderBy("o")))
    assert _rows(got) == _rows(want)
