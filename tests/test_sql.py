"""The SQL table functions give the DataFrame reports' rows and reject bad arguments."""

from __future__ import annotations


import pytest

from tests.conftest import tables
from wagegrid import sql
from wagegrid.plans import payroll as PA
from wagegrid.plans import reports as RE


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def folder(spark):
    path = tables("odd")
    sql.register(spark, path)
    return path


def test_month_salary_matches(spark, folder):
    got = spark.sql("SELECT * FROM calculate_month_salary(DATE '2024-03-01', DATE '2024-03-31')")
    assert _rows(got) == _rows(PA.monthly_payroll(spark, folder))


def test_month_warnings_match(spark, folder):
    got = spark.sql("SELECT * FROM month_review_warnings(DATE '2024-03-01', DATE '2024-03-31')")
    assert _rows(got) == _rows(PA.review_warnings(spark, folder))


def test_best_workers_match(spark, folder):
    got = spark.sql(f"SELECT * FROM best_project_workers('{RE.LEADERBOARD_PROJECT}')")
    want = RE.top_project_workers(spark, folder).select("employee", "work_hours")
    assert [tuple(r) for r in got.collect()] == [tuple(r) for r in want.orderBy("rank").collect()]


@pytest.mark.parametrize(
    "begin,end,reason",
    [
        ("2024-03-01", "2024-04-30", "MONTH_MISMATCH"),
        ("2024-03-02", "2024-03-31", "NOT_MONTH_START"),
        ("2024-02-01", "2024-02-28", "NOT_MONTH_END"),
    ],
)
def test_bad_period_fails(spark, folder, begin, end, reason):
    with pytest.raises(Exception, match=reason):
        spark.sql(f"SELECT * FROM calculate_month_salary(DATE '{begin}', DATE '{end}')").collect()


def test_unknown_project_fails(spark, folder):
    with pytest.raises(Exception, match="PROJECT_NOT_FOUND"):
        spark.sql("SELECT * FROM best_project_workers('00000000-0000-4000-8000-000000000000')").collect()

