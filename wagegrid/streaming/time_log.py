"""Timesheets and close requests as live feeds into the shared time log.

Both feeds decide each micro-batch on the registers and the log as they then stand, and commit
its entries as one batch.  A restart repeats at most the last micro-batch, which the log
recognises; a file that is delivered again, also to another run, holds requests that the log knows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagegrid.plans import time_log as TL
from wagegrid.plans.projects import BONUS_ENTRIES_SQL
from wagegrid.plans.timesheets import _VALIDATED
from wagegrid.sources.ledger import Ledger
from wagegrid.sources.store import workspace
from wagegrid.sources.tables import SCHEMAS, read_table, stream_table
from wagegrid.streaming.runner import run_available_now


def run_timesheet_feed(
    spark: SparkSession, tables_dir: str, root: str, log_path: str | None = None, max_files_per_trigger: int | None = None
) -> Ledger:
    """Log all timesheets available now and return the shared time log, by default one under ``root``.

    Refused requests go to the ledger ``root/rejects``.
    """
    log = TL.open_time_log(spark, log_path or f"{root}/time_log", read_table(spark, tables_dir, "work_logs"))
    rejects = TL.open_rejects(spark, f"{root}/rejects")
    checkpoint = f"{root}/_checkpoints/timesheets"

    def handle(batch: DataFrame, number: int) -> None:
        employees, projects = read_table(spark, tables_dir, "employees"), read_table(spark, tables_dir, "projects")
        TL.log_timesheets(log, rejects, batch, employees, projects, checkpoint, number)

    run_available_now(stream_table(spark, tables_dir, "log_requests", max_files_per_trigger), checkpoint, foreach_batch=handle)
    return log


def timesheet_stream_payroll_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream timesheets into the time log and pay every month from all of its hours."""
    ws = workspace(spark, "timesheet_stream_payroll_job")
    log = run_timesheet_feed(spark, tables_dir, out_dir or ws.root, max_files_per_trigger=max_files_per_trigger)
    return ws.write(TL.payroll_by_origin(log.read(), read_table(spark, tables_dir, "employees")), "payroll")


TIMESHEET_STREAM_PAYROLL_JOB_SQL = f"""
WITH v AS ({_VALIDATED}),
l AS (SELECT employee_id, work_date, work_hours AS stored, 0 AS streamed FROM work_logs WHERE NOT required_review AND NOT is_paid
      UNION ALL
      SELECT employee_id, work_date, 0, work_hours FROM v
      WHERE reject_reason IS NULL AND NOT (long_entry OR future_entry OR stale_entry)),
h AS (SELECT CAST(date_trunc('month', work_date) AS DATE) AS month, employee_id, CAST(sum(stored) AS BIGINT) AS stored_hours,
             CAST(sum(streamed) AS BIGINT) AS streamed_hours, CAST(sum(stored + streamed) AS BIGINT) AS worked_hours
      FROM l GROUP BY 1, 2)
SELECT h.*, CAST(CASE WHEN worked_hours <= 160 THEN worked_hours * e.rate
                      ELSE 160 * e.rate + (worked_hours - 160) * e.rate * 1.25 END AS DECIMAL(14,2)) AS salary
FROM h LEFT JOIN employees e USING (employee_id)
"""


def run_closure_feed(
    spark: SparkSession, tables_dir: str, root: str, log_path: str | None = None, max_files_per_trigger: int | None = None
) -> tuple[Ledger, Ledger]:
    """Handle all close requests available now; returns the shared time log and the project register.

    The register is read again for each micro-batch, so projects can be added while the feed runs.  The
    one returned has the closed projects inactive; it is a ledger of whole snapshots.
    """
    log = TL.open_time_log(spark, log_path or f"{root}/time_log", read_table(spark, tables_dir, "work_logs"))
    register = Ledger(spark, f"{root}/projects", SCHEMAS["projects"])
    checkpoint = f"{root}/_checkpoints/closures"

    def handle(batch: DataFrame, number: int) -> None:
        projects = read_table(spark, tables_dir, "projects")
        TL.close_projects(log, batch, projects, checkpoint, number)
        register.commit(TL.register_after_closures(log, projects), replaced=[""])

    run_available_now(stream_table(spark, tables_dir, "close_requests", max_files_per_trigger), checkpoint, foreach_batch=handle)
    return log, register


def project_closure_stream_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Handle close requests as they arrive and return the bonus entries they added to the time log."""
    root = out_dir or workspace(spark, "project_closure_stream_job").root
    log, _ = run_closure_feed(spark, tables_dir, root, max_files_per_trigger=max_files_per_trigger)
    return log.read().where(F.col("origin") == TL.BONUS).select(
        "request_id", "project_id", "employee_id", "work_date", "work_hours", "required_review", "is_paid"
    )


PROJECT_CLOSURE_STREAM_JOB_SQL = f"""
SELECT request_id, project_id, employee_id, work_date, work_hours, required_review, is_paid FROM ({BONUS_ENTRIES_SQL}) b
"""
