"""Payroll reports and the monthly payroll job."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagegrid.operators import payroll as P
from wagegrid.operators.rates import apply_rate_changes, parse_rate_payloads
from wagegrid.policy import CODED
from wagegrid.sources.store import workspace
from wagegrid.sources.tables import read_table

# The standard reporting month of these reports.
MONTH_BEGIN = dt.date(2024, 3, 1)
MONTH_END = dt.date(2024, 3, 31)


def monthly_payroll(
    spark: SparkSession, tables_dir: str, begin: dt.date = MONTH_BEGIN, end: dt.date = MONTH_END
) -> DataFrame:
    """Salary per person for one month: payable hours at the current rate, with overtime."""
    logs = read_table(spark, tables_dir, "work_logs")
    employees = read_table(spark, tables_dir, "employees")
    return P.monthly_payroll(logs, employees, begin, end, CODED)


MONTHLY_PAYROLL_SQL = """
WITH hours AS (
  SELECT employee_id, CAST(sum(work_hours) AS BIGINT) AS worked_hours
  FROM work_logs
  WHERE work_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
    AND required_review = false AND is_paid = false
  GROUP BY employee_id)
SELECT h.employee_id AS id, h.worked_hours,
       CAST(CASE WHEN h.worked_hours <= 160 THEN h.worked_hours * e.rate
                 ELSE 160 * e.rate + (h.worked_hours - 160) * e.rate * 1.25 END
            AS DECIMAL(14,2)) AS salary
FROM hours h LEFT JOIN employees e USING (employee_id)
"""


def monthly_payroll_stated(
    spark: SparkSession, tables_dir: str, begin: dt.date = MONTH_BEGIN, end: dt.date = MONTH_END
) -> DataFrame:
    """The four-column payroll with the employee's name, most hours first."""
    logs = read_table(spark, tables_dir, "work_logs")
    employees = read_table(spark, tables_dir, "employees")
    return P.monthly_payroll_named(logs, employees, begin, end, CODED)


MONTHLY_PAYROLL_STATED_SQL = """
WITH hours AS (
  SELECT employee_id, CAST(sum(work_hours) AS BIGINT) AS worked_hours
  FROM work_logs
  WHERE work_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
    AND required_review = false AND is_paid = false
  GROUP BY employee_id)
SELECT h.employee_id AS id, e.name AS employee, h.worked_hours,
       CAST(CASE WHEN h.worked_hours <= 160 THEN h.worked_hours * e.rate
                 ELSE 160 * e.rate + (h.worked_hours - 160) * e.rate * 1.25 END
            AS DECIMAL(14,2)) AS salary
FROM hours h LEFT JOIN employees e USING (employee_id)
ORDER BY h.worked_hours DESC
"""


def review_warnings(
    spark: SparkSession, tables_dir: str, begin: dt.date = MONTH_BEGIN, end: dt.date = MONTH_END
) -> DataFrame:
    """People with flagged, unpaid hours in the month and the payroll's warning text."""
    logs = read_table(spark, tables_dir, "work_logs")
    employees = read_table(spark, tables_dir, "employees")
    return P.review_warnings(logs, employees, begin, end)


REVIEW_WARNINGS_SQL = """
WITH people AS (
  SELECT DISTINCT employee_id FROM work_logs
  WHERE work_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
    AND required_review = true AND is_paid = false)
SELECT p.employee_id AS id, e.name,
       'Warning! Employee with id = ' || p.employee_id || ', name = '
         || coalesce(e.name, 'NULL') || ' hours must be reviewed!' AS message
FROM people p LEFT JOIN employees e USING (employee_id)
"""


def review_warnings_stated(
    spark: SparkSession, tables_dir: str, begin: dt.date = MONTH_BEGIN, end: dt.date = MONTH_END
) -> DataFrame:
    """The short stated warning, with the hours awaiting review."""
    logs = read_table(spark, tables_dir, "work_logs")
    employees = read_table(spark, tables_dir, "employees")
    return P.review_warnings_short(logs, employees, begin, end)


REVIEW_WARNINGS_STATED_SQL = """
WITH people AS (
  SELECT employee_id, CAST(sum(work_hours) AS BIGINT) AS flagged_hours FROM work_logs
  WHERE work_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
    AND required_review = true AND is_paid = false
  GROUP BY employee_id)
SELECT p.employee_id AS id, p.flagged_hours,
       'Warning! Employee ' || coalesce(e.name, 'NULL') || ' hours must be reviewed!' AS message
FROM people p LEFT JOIN employees e USING (employee_id)
"""


def payroll_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly payroll of every month in the time log, in one pass."""
    logs = read_table(spark, tables_dir, "work_logs")
    employees = read_table(spark, tables_dir, "employees")
    return P.payroll_by_month(logs, employees, CODED)


PAYROLL_BY_MONTH_SQL = """
WITH hours AS (
  SELECT CAST(date_trunc('month', work_date) AS DATE) AS month, employee_id,
         CAST(sum(work_hours) AS BIGINT) AS worked_hours
  FROM work_logs WHERE required_review = false AND is_paid = false
  GROUP BY 1, 2)
SELECT h.month, h.employee_id AS id, h.worked_hours,
       CAST(CASE WHEN h.worked_hours <= 160 THEN h.worked_hours * e.rate
                 ELSE 160 * e.rate + (h.worked_hours - 160) * e.rate * 1.25 END
            AS DECIMAL(14,2)) AS salary
FROM hours h LEFT JOIN employees e USING (employee_id)
"""


def overtime_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who worked beyond the standard month, by month, and what the extra hours cost."""
    logs = read_table(spark, tables_dir, "work_logs")
    employees = read_table(spark, tables_dir, "employees")
    return P.overtime_by_month(logs, employees, CODED)


OVERTIME_BY_MONTH_SQL = """
WITH hours AS (
  SELECT CAST(date_trunc('month', work_date) AS DATE) AS month, employee_id,
         CAST(sum(work_hours) AS BIGINT) AS worked_hours
  FROM work_logs WHERE required_review = false AND is_paid = false
  GROUP BY 1, 2)
SELECT h.month, h.employee_id AS id, h.worked_hours - 160 AS overtime_hours,
       CAST((h.worked_hours - 160) * e.rate * 1.25 AS DECIMAL(14,2)) AS overtime_pay
FROM hours h LEFT JOIN employees e USING (employee_id)
WHERE h.worked_hours > 160
"""


def check_pay_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each requested pay period checked to be exactly one calendar month."""
    return P.check_pay_periods(read_table(spark, tables_dir, "pay_periods"))


CHECK_PAY_PERIODS_SQL = """
WITH r AS (
  SELECT period_id, month_begin, month_end,
         CASE WHEN month_begin IS NULL OR month_end IS NULL THEN 'MISSING_VALUE'
              WHEN month(month_begin) <> month(month_end) THEN 'MONTH_MISMATCH'
              WHEN year(month_begin) <> year(month_end) THEN 'YEAR_MISMATCH'
              WHEN month_begin > month_end THEN 'BEGIN_AFTER_END'
              WHEN day(month_begin) <> 1 THEN 'NOT_MONTH_START'
              WHEN month_end <> last_day(month_end) THEN 'NOT_MONTH_END'
         END AS reason
  FROM pay_periods)
SELECT period_id, month_begin, month_end, reason IS NULL AS valid, reason FROM r
"""


def payroll_for_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payroll rows for every valid requested period; invalid periods give none."""
    periods = read_table(spark, tables_dir, "pay_periods")
    logs = read_table(spark, tables_dir, "work_logs")
    employees = read_table(spark, tables_dir, "employees")
    return P.payroll_for_periods(periods, logs, employees, CODED).withColumnRenamed(
        "employee_id", "id"
    )


_PERIOD_PAYROLL_SQL = """
WITH valid AS (
  SELECT period_id, month_begin, month_end FROM pay_periods
  WHERE month_begin IS NOT NULL AND month_end IS NOT NULL
    AND month(month_begin) = month(month_end) AND year(month_begin) = year(month_end)
    AND month_begin <= month_end AND day(month_begin) = 1 AND month_end = last_day(month_end)),
hours AS (
  SELECT v.period_id, l.employee_id, CAST(sum(l.work_hours) AS BIGINT) AS worked_hours
  FROM valid v JOIN work_logs l ON l.work_date BETWEEN v.month_begin AND v.month_end
  WHERE l.required_review = false AND l.is_paid = false
  GROUP BY 1, 2)
SELECT h.period_id, h.employee_id AS {id}, h.worked_hours,
       CAST(CASE WHEN h.worked_hours <= 160 THEN h.worked_hours * e.rate
                 ELSE 160 * e.rate + (h.worked_hours - 160) * e.rate * 1.25 END
            AS DECIMAL(14,2)) AS salary
FROM hours h LEFT JOIN employees e USING (employee_id)
"""

PAYROLL_FOR_PERIODS_SQL = _PERIOD_PAYROLL_SQL.format(id="id")


def unpaid_hours_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per person, logged hours neither paid nor awaiting review."""
    return P.unpaid_hours_backlog(read_table(spark, tables_dir, "work_logs"))


UNPAID_HOURS_BACKLOG_SQL = """
SELECT employee_id, CAST(sum(work_hours) AS BIGINT) AS unpaid_hours,
       count(DISTINCT date_trunc('month', work_date)) AS months, min(work_date) AS oldest
FROM work_logs WHERE is_paid = false AND required_review = false
GROUP BY employee_id
"""


def payroll_after_rate_changes(
    spark: SparkSession, tables_dir: str, begin: dt.date = MONTH_BEGIN, end: dt.date = MONTH_END
) -> DataFrame:
    """The month's payroll priced again at the rates left by all accepted rate changes."""
    logs = read_table(spark, tables_dir, "work_logs")
    employees = read_table(spark, tables_dir, "employees")
    payloads = read_table(spark, tables_dir, "rate_payloads")
    new_rates = apply_rate_changes(employees, parse_rate_payloads(payloads), CODED)
    payroll = P.monthly_payroll(logs, employees, begin, end, CODED)
    return P.reprice(payroll, new_rates, CODED)


def run_monthly_payroll_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> dict[str, DataFrame]:
    """Check every requested period, then write payroll, warnings and refused periods.

    Outputs (Parquet folders in the run folder): ``payroll`` (``period_id,
    employee_id, worked_hours, salary``), ``warnings`` (one per person with
    flagged unpaid hours in a valid period) and ``rejected_periods`` (each
    invalid period with its reason).  No hours are marked paid.
    """
    ws = workspace(spark, "monthly_payroll_job", out_dir)
    periods = read_table(spark, tables_dir, "pay_periods")
    logs = read_table(spark, tables_dir, "work_logs")
    employees = read_table(spark, tables_dir, "employees")
    checked = P.check_pay_periods(periods)
    return {
        "rejected_periods": ws.write(checked.filter(~F.col("valid")).drop("valid"), "rejected_periods"),
        "payroll": ws.write(P.payroll_for_periods(periods, logs, employees, CODED), "payroll"),
        "warnings": ws.write(P.warnings_for_periods(periods, logs, employees), "warnings"),
    }


def monthly_payroll_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the monthly payroll job and return the written payroll rows."""
    return run_monthly_payroll_job(spark, tables_dir)["payroll"]


MONTHLY_PAYROLL_JOB_SQL = _PERIOD_PAYROLL_SQL.format(id="employee_id")


def payroll_at_history_rates(
    spark: SparkSession, tables_dir: str, begin: dt.date = MONTH_BEGIN, end: dt.date = MONTH_END
) -> DataFrame:
    """The month's pay with each day priced at the rate the history says was in force."""
    from wagegrid.operators.history import rate_timeline

    logs = read_table(spark, tables_dir, "work_logs")
    employees = read_table(spark, tables_dir, "employees")
    timeline = rate_timeline(read_table(spark, tables_dir, "rate_history"))
    return P.payroll_at_history_rates(logs, employees, timeline, begin, end, CODED)


def project_labour_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each project cost in pay per month, everyone's pay shared over their projects."""
    return P.project_labour_cost(read_table(spark, tables_dir, "work_logs"), read_table(spark, tables_dir, "employees"))


PROJECT_LABOUR_COST_SQL = """
WITH p AS (
  SELECT date_trunc('month', work_date)::DATE AS month, employee_id, project_id, sum(work_hours) AS hours
  FROM work_logs WHERE NOT required_review GROUP BY ALL),
t AS (
  SELECT p.*, e.rate, sum(hours) OVER (PARTITION BY month, employee_id) AS h
  FROM p LEFT JOIN employees e USING (employee_id)),
c AS (
  SELECT *, (least(h, 160) * rate + greatest(h - 160, 0) * rate * 1.25)::DOUBLE * hours / nullif(h, 0) AS share FROM t)
SELECT project_id, month, sum(hours)::BIGINT AS hours, count(*) AS people, coalesce(sum(share), 0) AS cost,
       sum(CASE WHEN rate IS NULL THEN hours ELSE 0 END)::BIGINT AS unpriced_hours
FROM c GROUP BY project_id, month
"""


def split_payment_shortfall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overtime pay that people lose because a month was paid in parts."""
    return P.split_payment_shortfall(read_table(spark, tables_dir, "work_logs"), read_table(spark, tables_dir, "employees"))


SPLIT_PAYMENT_SHORTFALL_SQL = """
WITH h AS (
  SELECT date_trunc('month', work_date)::DATE AS month, employee_id,
         sum(CASE WHEN is_paid THEN work_hours ELSE 0 END)::BIGINT AS paid_hours,
         sum(CASE WHEN is_paid THEN 0 ELSE work_hours END)::BIGINT AS unpaid_hours
  FROM work_logs WHERE NOT required_review GROUP BY 1, 2),
s AS (
  SELECT h.*, rate::DECIMAL(18,2) * (least(paid_hours + unpaid_hours, 160) + 1.25 * greatest(paid_hours + unpaid_hours - 160, 0)) AS together,
         rate::DECIMAL(18,2) * (least(paid_hours, 160) + 1.25 * greatest(paid_hours - 160, 0)) AS before,
         rate::DECIMAL(18,2) * (least(unpaid_hours, 160) + 1.25 * greatest(unpaid_hours - 160, 0)) AS alone
  FROM h JOIN employees USING (employee_id))
SELECT month, employee_id, paid_hours, unpaid_hours, (together - before)::DECIMAL(14,2) AS due,
       (together - before - alone)::DECIMAL(14,2) AS shortfall
FROM s WHERE together - before - alone > 0
"""
