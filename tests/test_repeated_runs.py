"""Jobs run again on what they wrote, and inputs that only look valid."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.conftest import tables
from wagegrid import sql
from wagegrid.operators import rates as R
from wagegrid.operators import reports as RE
from wagegrid.plans import history, payroll
from wagegrid.sources.tables import SCHEMAS, read_table


@pytest.fixture
def company(spark, tmp_path):
    """A copy of small tables with the time log stored by month."""
    for name in SCHEMAS:
        rows = read_table(spark, tables("sf0.01"), name)
        writer = rows.write
        if name == "work_logs":
            writer = rows.withColumn("work_month", F.trunc("work_date", "month")).write.partitionBy("work_month")
        writer.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def files(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_staff_writes_are_recorded_once_over_two_runs(spark, company):
    path = f"{company}/recorded"
    first = history.run_rate_history_capture_job(spark, company, history_path=path)["rate_history"].count()
    assert first == read_table(spark, company, "employee_writes").select("change_id").distinct().count()
    assert history.run_rate_history_capture_job(spark, company, history_path=path)["rate_history"].count() == first


def test_a_merged_staff_feed_appends_nothing_more(spark, company):
    path = f"{company}/recorded"
    history.run_rate_history_capture_job(spark, company, history_path=path)
    assert history.merge_employee_changes_job(spark, company).count() == spark.read.parquet(path).count()
    assert history.run_merge_employee_changes_job(spark, company, history_path=path)["appended"].count() == 0


def test_a_late_staff_write_does_not_replace_a_newer_one(spark, company):
    feed, path = f"{company}/employee_writes.parquet", f"{company}/late-history"
    person = read_table(spark, company, "employees").first()["employee_id"]
    columns = SCHEMAS["employee_writes"]

    def deliver(change, rate):
        spark.createDataFrame([(change, person, "UPDATE", f"name {rate}", rate, None)], columns).write.mode("overwrite").parquet(feed)

    deliver(10, 1000)
    first = history.run_merge_employee_changes_job(spark, company)
    first["rate_history"].write.parquet(path)
    first["employees"].drop("source").write.parquet(f"{company}/staff")
    deliver(5, 700)
    second = history.run_merge_employee_changes_job(spark, company, staff_path=f"{company}/staff", history_path=path)
    assert second["employees"].where(F.col("employee_id") == person).first()["rate"] == 1000
    assert second["rate_history"].count() == 2


def test_requested_periods_prune_the_months_of_the_log(spark, company):
    plan = payroll.payroll_for_periods(spark, company)._jdf.queryExecution().executedPlan().toString()
    assert "dynamicpruning" in plan and "work_month" in plan


ONE = '{"employee_id": "4be1d6a0-93c2-4f57-a8e5-2c7d90f1b36e", "rate_change": 5}'


@pytest.mark.parametrize(
    ("payload", "reason"),
    [
        (f"[{ONE}]", None),
        (f" [{ONE}]\n", None),
        (f"[{ONE}]".replace("5}", '5, "note": 1, "note": 2}'), None),
        (f"[{ONE}]".replace('"', "'"), "MALFORMED_PAYLOAD"),
        (f"[{ONE}] trailing", "MALFORMED_PAYLOAD"),
        (f"[{ONE}][{ONE}]", "MALFORMED_PAYLOAD"),
        (f"[{ONE}],[{ONE}]", "MALFORMED_PAYLOAD"),
        (ONE, "MALFORMED_PAYLOAD"),
        ('["' + ONE.replace('"', '\\"') + '"]', "MISSING_VALUE"),
        (f"[{ONE}]".replace("5}", '"5\\n"}'), "MALFORMED_PAYLOAD"),
        ("[null]", "MISSING_VALUE"),
        ("[]", "EMPTY_PAYLOAD"),
        (None, "MISSING_VALUE"),
    ],
)
def test_only_valid_payloads_are_accepted(spark, payload, reason):
    row = spark.createDataFrame([(1, None, payload)], SCHEMAS["rate_payloads"])
    assert [r["reject_reason"] for r in R.parse_rate_payloads(row).collect()] == [reason]


def test_payloads_are_parsed_once(spark):
    employees, payloads = (read_table(spark, tables("sf0.001"), name) for name in ("employees", "rate_payloads"))
    steps = R.rate_change_steps(employees, R.parse_rate_payloads(payloads))
    plan = steps._jdf.queryExecution().optimizedPlan().toString()
    # The usual parser, and the one for payloads in which some elements are no objects.
    assert plan.count("from_json") == 2


def test_names_are_compared_by_folded_case_and_any_white_space(spark):
    names = [("a", "Anna Straße"), ("b", "ANNA  STRASSE "), ("c", "Anna Strase")]
    rows = spark.createDataFrame([(i, n, 1000) for i, n in names], SCHEMAS["employees"])
    assert [r["employee_ids"] for r in RE.namesakes(rows).collect()] == [["a", "b"]]


@pytest.mark.parametrize("function", ["calculate_month_salary", "month_review_warnings"])
@pytest.mark.parametrize("period", ["'2024-03-31', DATE '2024-03-01'", "'2031-03-05', DATE '2031-03-31'"])
def test_invalid_periods_fail_without_log_rows_too(spark, function, period):
    sql.register(spark, tables("sf0.001"))
    with pytest.raises(PySparkException, match="BEGIN_AFTER_END|NOT_MONTH_START"):
        spark.sql(f"SELECT * FROM {function}(DATE {period})").collect()
