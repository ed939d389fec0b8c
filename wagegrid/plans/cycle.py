"""A whole month end as one job: ingest, re-rate, close projects, pay.

Each stage reads what the previous stage wrote, so the stages see one
another's effects exactly as a sequence of calls would: submitted entries
count toward closures and pay, bonus entries posted by a closure are paid,
and pay uses the rates left by the accepted rate changes.  Every stage's
output is written to the run folder and read back, which keeps the plans
short and lets a lost executor recompute from the last written stage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wagegrid.operators import payroll as P
from wagegrid.operators import projects as PR
from wagegrid.operators import rates as R
from wagegrid.operators import timesheets as TS
from wagegrid.policy import CODED, Policy
from wagegrid.sources.store import workspace
from wagegrid.sources.tables import read_table

# The month the cycle closes: the last month of the time log.
CYCLE_BEGIN = dt.date(2024, 6, 1)
CYCLE_END = dt.date(2024, 6, 30)


def run_month_cycle(
    spark: SparkSession,
    tables_dir: str,
    begin: dt.date = CYCLE_BEGIN,
    end: dt.date = CYCLE_END,
    out_dir: str | None = None,
    policy: Policy = CODED,
) -> dict[str, DataFrame]:
    """Run the four stages; returns every written table of the run."""
    P.check_period(begin, end)
    ws = workspace(spark, "month_cycle", out_dir)
    logs = read_table(spark, tables_dir, "work_logs")
    employees = read_table(spark, tables_dir, "employees")
    projects = read_table(spark, tables_dir, "projects")

    # 1. Timesheets: admitted submissions join the time log.
    validated = ws.write(
        TS.validate_requests(read_table(spark, tables_dir, "log_requests"), employees, projects, policy),
        "ingest_validated",
    )
    flagged = TS.flag_requests(validated, policy)
    logs_1 = ws.extend_time_log(logs, TS.new_log_rows(logs, flagged), "work_logs_ingested")

    # 2. Rate changes, in submission order, give the new staff snapshot.
    parsed = R.parse_rate_payloads(read_table(spark, tables_dir, "rate_payloads"))
    steps = ws.write(R.rate_change_steps(employees, parsed, policy), "rate_steps")
    staff = ws.write(R.staff_after_steps(employees, steps), "employees")

    # 3. Closures are decided on the time log including the new entries.
    pairs = ws.write(PR.employee_project_hours(logs_1), "project_hours")
    outcomes = ws.write(
        PR.close_outcomes(
            read_table(spark, tables_dir, "close_requests"), PR.project_utilisation(projects, pairs), policy
        ),
        "close_outcomes",
    )
    bonus = PR.bonus_log_rows(logs_1, PR.bonus_entries(outcomes, pairs))
    logs_2 = ws.extend_time_log(logs_1, bonus, "work_logs")
    register = ws.write(PR.projects_after_close(projects, outcomes).drop("closed_on"), "projects")

    # 4. Payroll of the month on the final log and rates.
    payroll = ws.write(P.monthly_payroll(logs_2, staff, begin, end, policy), "payroll")
    warnings = ws.write(P.review_warnings(logs_2, staff, begin, end), "warnings")
    return {
        "work_logs": logs_2,
        "employees": staff,
        "projects": register,
        "close_outcomes": outcomes,
        "rejected_requests": TS.rejected_requests(validated),
        "payroll": payroll,
        "warnings": warnings,
    }


def month_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the month end and return its payroll: ``id, worked_hours, salary``."""
    return run_month_cycle(spark, tables_dir)["payroll"]
