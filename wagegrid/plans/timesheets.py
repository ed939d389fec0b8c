"""Timesheet ingest queries, the ingest job and checks of the stored time log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagegrid.operators import timesheets as TS
from wagegrid.policy import CODED, STATED
from wagegrid.sources.store import workspace
from wagegrid.sources.tables import read_table


def _validated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TS.validate_requests(
        read_table(spark, tables_dir, "log_requests"),
        read_table(spark, tables_dir, "employees"),
        read_table(spark, tables_dir, "projects"),
        CODED,
    )


def normalise_log_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per distinct submission, ids in canonical form or NULL with a flag."""
    return TS.normalise_requests(read_table(spark, tables_dir, "log_requests")).drop(
        "raw_employee_id", "raw_project_id"
    )


# Canonical id: trimmed of blanks, lower-cased, NULL unless 8-4-4-4-12 hex digits.
_NORM = r"""CASE WHEN regexp_full_match(lower(trim({c}, ' ' || chr(9) || chr(10) || chr(13))),
                  '[0-9a-f]{{8}}-[0-9a-f]{{4}}-[0-9a-f]{{4}}-[0-9a-f]{{4}}-[0-9a-f]{{12}}')
           THEN lower(trim({c}, ' ' || chr(9) || chr(10) || chr(13))) END"""

_DISTINCT_REQUESTS = f"""
  SELECT DISTINCT request_id, submitted_at, CAST(submitted_at AS DATE) AS submit_date,
         {_NORM.format(c="employee_id")} AS employee_id, {_NORM.format(c="project_id")} AS project_id,
         employee_id AS raw_employee_id, project_id AS raw_project_id, work_date, work_hours
  FROM log_requests"""

_VALIDATED = f"""
  WITH r AS ({_DISTINCT_REQUESTS})
  SELECT r.*,
         CASE WHEN p.project_id IS NULL THEN 'PROJECT_NOT_FOUND'
              WHEN e.employee_id IS NULL THEN 'EMPLOYEE_NOT_FOUND'
              WHEN NOT p.is_active THEN 'PROJECT_CLOSED'
              WHEN r.work_hours IS NULL OR r.work_hours NOT BETWEEN 1 AND 24 THEN 'HOURS_OUT_OF_RANGE'
              WHEN r.work_date IS NULL THEN 'MISSING_VALUE' END AS reject_reason,
         r.work_hours > 16 AS long_entry,
         r.work_date > r.submit_date AS future_entry,
         r.work_date < r.submit_date - INTERVAL 7 DAY AS stale_entry
  FROM r LEFT JOIN projects p ON p.project_id = r.project_id
         LEFT JOIN employees e ON e.employee_id = r.employee_id"""

NORMALISE_LOG_REQUESTS_SQL = f"""
WITH r AS ({_DISTINCT_REQUESTS})
SELECT request_id, submitted_at, submit_date, employee_id, project_id, work_date, work_hours,
       employee_id IS NULL AS bad_employee_id, project_id IS NULL AS bad_project_id
FROM r
"""


def dedupe_log_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request ids delivered more than once, with the number of copies."""
    return TS.retried_requests(read_table(spark, tables_dir, "log_requests"))


DEDUPE_LOG_REQUESTS_SQL = """
SELECT request_id, count(*) AS copies, min(submitted_at) AS first_seen, max(submitted_at) AS last_seen
FROM log_requests GROUP BY request_id HAVING count(*) > 1
"""


def validate_work_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct submission with the first failing admission check, NULL if admitted."""
    return _validated(spark, tables_dir).select(
        "request_id", "employee_id", "project_id", "work_date", "work_hours", "reject_reason"
    )


VALIDATE_WORK_LOGS_SQL = f"""
WITH v AS ({_VALIDATED})
SELECT request_id, employee_id, project_id, work_date, work_hours, reject_reason FROM v
"""


def flag_work_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admitted submissions with the review reasons and ``required_review``."""
    return TS.flag_requests(_validated(spark, tables_dir), CODED).select(
        "request_id", "long_entry", "future_entry", "stale_entry", "required_review"
    )


FLAG_WORK_LOGS_SQL = f"""
WITH v AS ({_VALIDATED})
SELECT request_id, long_entry, future_entry, stale_entry,
       long_entry OR future_entry OR stale_entry AS required_review
FROM v WHERE reject_reason IS NULL
"""


def flag_work_logs_daily_stated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review flags with day totals over accepted and stored entries of the same person and day."""
    logs = read_table(spark, tables_dir, "work_logs")
    return TS.flag_requests_daily(_validated(spark, tables_dir), logs, STATED).select(
        "request_id", "day_total", "required_review"
    )


FLAG_WORK_LOGS_DAILY_STATED_SQL = f"""
WITH v AS ({_VALIDATED}),
a AS (SELECT * FROM v WHERE reject_reason IS NULL),
d AS (SELECT employee_id, work_date, sum(work_hours) AS h FROM
        (SELECT employee_id, work_date, work_hours FROM a
         UNION ALL SELECT employee_id, work_date, work_hours FROM work_logs) x
      GROUP BY 1, 2)
SELECT a.request_id, CAST(d.h AS BIGINT) AS day_total,
       d.h > 16 OR a.future_entry OR a.stale_entry AS required_review
FROM a JOIN d USING (employee_id, work_date)
"""


def accepted_work_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The time log after ingest: stored entries plus admitted submissions."""
    logs = read_table(spark, tables_dir, "work_logs")
    return TS.time_log_after_ingest(logs, TS.flag_requests(_validated(spark, tables_dir), CODED))


ACCEPTED_WORK_LOGS_SQL = f"""
WITH v AS ({_VALIDATED})
SELECT 'stored' AS source, log_id AS ref, employee_id, project_id, work_date, work_hours,
       required_review, is_paid FROM work_logs
UNION ALL
SELECT 'request', request_id, employee_id, project_id, work_date, work_hours,
       long_entry OR future_entry OR stale_entry, false
FROM v WHERE reject_reason IS NULL
"""


def rejected_work_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refused submissions with their raw values and reason."""
    return TS.rejected_requests(_validated(spark, tables_dir))


REJECTED_WORK_LOGS_SQL = f"""
WITH v AS ({_VALIDATED})
SELECT request_id, submitted_at, raw_employee_id AS employee_id, raw_project_id AS project_id,
       work_date, work_hours, reject_reason
FROM v WHERE reject_reason IS NOT NULL
"""


def log_reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per submission day and outcome: distinct submissions and their hours."""
    return TS.reject_summary(_validated(spark, tables_dir), CODED)


LOG_REJECT_SUMMARY_SQL = f"""
WITH v AS ({_VALIDATED})
SELECT submit_date,
       coalesce(reject_reason, CASE WHEN long_entry OR future_entry OR stale_entry
                                    THEN 'ACCEPTED_FLAGGED' ELSE 'ACCEPTED_CLEAR' END) AS outcome,
       count(*) AS requests, CAST(sum(work_hours) AS BIGINT) AS hours
FROM v GROUP BY 1, 2
"""


def duplicate_work_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored entries recorded more than once under different log ids."""
    return TS.duplicate_entries(read_table(spark, tables_dir, "work_logs"))


DUPLICATE_WORK_LOGS_SQL = """
SELECT employee_id, project_id, work_date, work_hours, count(*) AS copies,
       list(log_id ORDER BY log_id) AS log_ids
FROM work_logs GROUP BY 1, 2, 3, 4 HAVING count(*) > 1
"""


def orphan_work_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored entries naming staff or projects missing from the registers."""
    return TS.orphan_entries(
        read_table(spark, tables_dir, "work_logs"),
        read_table(spark, tables_dir, "employees"),
        read_table(spark, tables_dir, "projects"),
    )


ORPHAN_WORK_LOGS_SQL = """
SELECT l.log_id, l.employee_id, l.project_id, e.employee_id IS NULL AS unknown_employee,
       p.project_id IS NULL AS unknown_project
FROM work_logs l LEFT JOIN employees e ON e.employee_id = l.employee_id
                 LEFT JOIN projects p ON p.project_id = l.project_id
WHERE e.employee_id IS NULL OR p.project_id IS NULL
"""


def review_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per employee, stored entries awaiting review and not yet paid."""
    return TS.review_queue(
        read_table(spark, tables_dir, "work_logs"), read_table(spark, tables_dir, "employees")
    )


REVIEW_QUEUE_SQL = """
WITH w AS (SELECT employee_id, count(*) AS entries, CAST(sum(work_hours) AS BIGINT) AS hours,
                  min(work_date) AS oldest, max(work_date) AS newest
           FROM work_logs WHERE required_review AND NOT is_paid GROUP BY employee_id)
SELECT w.employee_id, e.name, w.entries, w.hours, w.oldest, w.newest
FROM w LEFT JOIN employees e USING (employee_id)
"""


def long_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a person logged more than 16 hours in total."""
    return TS.long_days(read_table(spark, tables_dir, "work_logs"), CODED)


LONG_DAYS_SQL = """
SELECT employee_id, work_date, CAST(sum(work_hours) AS BIGINT) AS day_hours, count(*) AS entries,
       count(DISTINCT project_id) AS projects, bool_or(required_review) AS any_flagged
FROM work_logs GROUP BY 1, 2 HAVING sum(work_hours) > 16
"""


def run_work_log_ingest_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, log_path: str | None = None
) -> dict[str, DataFrame]:
    """Validate and flag submissions; write accepted entries, the new time log and the quarantine.

    Outputs: ``accepted`` (admitted submissions, one per request id),
    ``work_logs`` (stored entries plus the admitted ones as new log rows with
    ``is_paid`` false; new ``log_id`` values continue after the largest stored
    one in ``request_id`` order) and ``rejected`` (refused submissions with
    their reason).  Accepted plus rejected equals the distinct request ids.
    ``log_path`` names a time log partitioned by ``work_month`` to append the new rows to.
    """
    ws = workspace(spark, "work_log_ingest_job", out_dir)
    logs = read_table(spark, tables_dir, "work_logs")
    validated = ws.write(_validated(spark, tables_dir), "validated")
    flagged = TS.flag_requests(validated, CODED)
    accepted = ws.write(TS.accepted_entries(flagged).drop("is_paid"), "accepted")
    rejected = ws.write(TS.rejected_requests(validated), "rejected")
    new_logs = TS.new_log_rows(logs, flagged)
    time_log = ws.extend_time_log(logs, new_logs, log_path=log_path)
    return {"accepted": accepted, "rejected": rejected, "work_logs": time_log}


def work_log_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the ingest job and return the written accepted entries."""
    return run_work_log_ingest_job(spark, tables_dir)["accepted"]


WORK_LOG_INGEST_JOB_SQL = f"""
WITH v AS ({_VALIDATED})
SELECT request_id, employee_id, project_id, work_date, work_hours,
       long_entry OR future_entry OR stale_entry AS required_review
FROM v WHERE reject_reason IS NULL
"""


def ingest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct submissions, accepted and rejected counts of one ingest run."""
    v = _validated(spark, tables_dir)
    return v.agg(
        F.count(F.lit(1)).alias("submissions"),
        F.count(F.when(F.col("reject_reason").isNull(), 1)).alias("accepted"),
        F.count(F.col("reject_reason")).alias("rejected"),
    )
