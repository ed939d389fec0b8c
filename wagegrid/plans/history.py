"""Rate history queries and the seed, capture and audit jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagegrid.operators import history as H
from wagegrid.policy import CODED, STATED
from wagegrid.sources.store import workspace
from wagegrid.sources.tables import HISTORY_SCHEMA, SCHEMAS, read_table
from wagegrid.streaming.runner import path_exists

# Day of the standard "rate in force" report.
AS_OF_DAY = dt.date(2024, 3, 31)


def seed_rate_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One opening history row per current employee at the founding date."""
    return H.seed_history(read_table(spark, tables_dir, "employees"), CODED)


SEED_RATE_HISTORY_SQL = """
SELECT employee_id, 0 AS version, rate, DATE '2020-12-26' AS from_date FROM employees
"""


def capture_rate_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows of every staff write, even one that keeps the rate."""
    return H.capture_history(read_table(spark, tables_dir, "employee_writes"), CODED)


_DISTINCT_WRITES = """
  SELECT DISTINCT change_id, employee_id, op, name, rate, changed_at FROM employee_writes"""

CAPTURE_RATE_HISTORY_SQL = f"""
WITH w AS ({_DISTINCT_WRITES})
SELECT employee_id,
       CAST(row_number() OVER (PARTITION BY employee_id ORDER BY change_id) AS INTEGER) AS version,
       rate, CAST(changed_at AS DATE) AS from_date, change_id
FROM w
"""


def capture_rate_history_stated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows of hires and actual rate changes only."""
    return H.capture_history(read_table(spark, tables_dir, "employee_writes"), STATED)


CAPTURE_RATE_HISTORY_STATED_SQL = f"""
WITH w AS ({_DISTINCT_WRITES}),
k AS (SELECT *, lag(rate) OVER (PARTITION BY employee_id ORDER BY change_id) AS prev,
             row_number() OVER (PARTITION BY employee_id ORDER BY change_id) AS n
      FROM w),
kept AS (SELECT * FROM k WHERE op = 'INSERT' OR n = 1 OR prev IS DISTINCT FROM rate)
SELECT employee_id,
       CAST(row_number() OVER (PARTITION BY employee_id ORDER BY change_id) AS INTEGER) AS version,
       rate, CAST(changed_at AS DATE) AS from_date, change_id
FROM kept
"""


def check_rate_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (history row id, broken constraint) of the exported history, with its row count."""
    return H.audit_history(
        read_table(spark, tables_dir, "rate_history"), read_table(spark, tables_dir, "employees"), CODED
    )


_VIOLATIONS = """
  WITH h AS (SELECT h.*, count(*) OVER (PARTITION BY history_id) AS id_rows,
                    e.employee_id IS NOT NULL AS known
             FROM rate_history h LEFT JOIN employees e USING (employee_id)),
  v AS (SELECT history_id, 'DUPLICATE_ID' AS violation FROM h WHERE id_rows > 1
        UNION ALL SELECT history_id, 'NULL_EMPLOYEE' FROM h WHERE employee_id IS NULL
        UNION ALL SELECT history_id, 'UNKNOWN_EMPLOYEE' FROM h WHERE employee_id IS NOT NULL AND NOT known
        UNION ALL SELECT history_id, 'NULL_RATE' FROM h WHERE rate IS NULL
        UNION ALL SELECT history_id, 'NON_POSITIVE_RATE' FROM h WHERE rate <= 0
        UNION ALL SELECT history_id, 'NULL_FROM_DATE' FROM h WHERE from_date IS NULL
        UNION ALL SELECT history_id, 'EARLY_FROM_DATE' FROM h WHERE from_date < DATE '2020-12-26')"""

CHECK_RATE_HISTORY_SQL = f"""
{_VIOLATIONS}
SELECT history_id, violation, count(*) AS rows FROM v GROUP BY 1, 2
"""


def _valid_history_sql() -> str:
    return """
  SELECT DISTINCT history_id, employee_id, rate, from_date FROM rate_history
  WHERE employee_id IS NOT NULL AND rate IS NOT NULL AND from_date IS NOT NULL AND rate > 0"""


def rate_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each employee's rate periods: start day and last day of every rate."""
    return H.rate_timeline(read_table(spark, tables_dir, "rate_history"))


RATE_TIMELINE_SQL = f"""
WITH v AS ({_valid_history_sql()})
SELECT employee_id,
       CAST(row_number() OVER w AS INTEGER) AS seq, history_id, rate, from_date,
       CAST(lead(from_date) OVER w - INTERVAL 1 DAY AS DATE) AS valid_to
FROM v WINDOW w AS (PARTITION BY employee_id ORDER BY from_date, history_id)
"""


def current_rate_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current rates that disagree with, or are missing from, the history."""
    return H.reconcile_rates(
        read_table(spark, tables_dir, "rate_history"), read_table(spark, tables_dir, "employees")
    )


CURRENT_RATE_RECONCILIATION_SQL = f"""
WITH v AS ({_valid_history_sql()}),
l AS (SELECT employee_id, arg_max(rate, (from_date, history_id)) AS history_rate
      FROM v GROUP BY employee_id)
SELECT e.employee_id, e.rate AS current_rate, l.history_rate,
       CASE WHEN l.history_rate IS NULL THEN 'NO_HISTORY' ELSE 'MISMATCH' END AS status
FROM employees e LEFT JOIN l USING (employee_id)
WHERE l.history_rate IS NULL OR l.history_rate <> e.rate
UNION ALL
SELECT h.employee_id, CAST(NULL AS INTEGER), l.history_rate, 'UNKNOWN_EMPLOYEE'
FROM (SELECT DISTINCT employee_id FROM rate_history WHERE employee_id IS NOT NULL) h
     LEFT JOIN l USING (employee_id)
WHERE h.employee_id NOT IN (SELECT employee_id FROM employees)
"""


def rate_as_of(spark: SparkSession, tables_dir: str, day: dt.date = AS_OF_DAY) -> DataFrame:
    """Each employee's rate in force on ``day`` according to the history."""
    return H.latest_rates(read_table(spark, tables_dir, "rate_history"), day)


RATE_AS_OF_SQL = f"""
WITH v AS ({_valid_history_sql()})
SELECT employee_id, arg_max(rate, (from_date, history_id)) AS rate, max(from_date) AS from_date
FROM v WHERE from_date <= DATE '2024-03-31' GROUP BY employee_id
"""


def run_rate_history_seed_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> dict[str, DataFrame]:
    """Write the opening history table: one row per current employee."""
    ws = workspace(spark, "rate_history_seed_job", out_dir)
    seeded = H.seed_history(read_table(spark, tables_dir, "employees"), CODED)
    return {"rate_history": ws.write(seeded, "rate_history")}


def rate_history_seed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the seed job and return the written history."""
    return run_rate_history_seed_job(spark, tables_dir)["rate_history"]


RATE_HISTORY_SEED_JOB_SQL = SEED_RATE_HISTORY_SQL


def run_rate_history_capture_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, history_path: str | None = None
) -> dict[str, DataFrame]:
    """Append one history row per staff write that the history does not record yet.

    The history is the table at ``history_path``, which the first run creates, or else
    one of this run's own.  A write delivered twice, in one run or in two, is
    recorded once; the versions follow ``change_id`` order within a run.
    """
    path = history_path or workspace(spark, "rate_history_capture_job", out_dir).path("rate_history")
    recorded = spark.createDataFrame([], HISTORY_SCHEMA)
    if path_exists(spark, path):
        recorded = spark.read.schema(HISTORY_SCHEMA).parquet(path)
    H.uncaptured_history(recorded, read_table(spark, tables_dir, "employee_writes")).write.mode("append").parquet(path)
    return {"rate_history": spark.read.schema(HISTORY_SCHEMA).parquet(path)}


def rate_history_capture_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the capture job and return the written history."""
    return run_rate_history_capture_job(spark, tables_dir)["rate_history"]


RATE_HISTORY_CAPTURE_JOB_SQL = CAPTURE_RATE_HISTORY_SQL


def run_rate_history_audit_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> dict[str, DataFrame]:
    """Write every violating (history_id, violation) pair and a count per violation."""
    ws = workspace(spark, "rate_history_audit_job", out_dir)
    found = ws.write(
        H.audit_history(
            read_table(spark, tables_dir, "rate_history"),
            read_table(spark, tables_dir, "employees"),
            CODED,
        ),
        "violations",
    )
    summary = ws.write(
        found.groupBy("violation").agg(
            F.count(F.lit(1)).alias("ids"), F.sum("rows").cast("bigint").alias("rows")
        ),
        "summary",
    )
    return {"violations": found, "summary": summary}


def rate_history_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the audit job and return the written violations."""
    return run_rate_history_audit_job(spark, tables_dir)["violations"].select("history_id", "violation")


RATE_HISTORY_AUDIT_JOB_SQL = f"""
{_VIOLATIONS}
SELECT DISTINCT history_id, violation FROM v
"""


def run_merge_employee_changes_job(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    staff_path: str | None = None,
    history_path: str | None = None,
) -> dict[str, DataFrame]:
    """Merge the change feed into the staff table and append the merged writes to the history.

    ``staff_path`` is the staff snapshot to merge into (by default the
    ``employees`` table) and ``history_path`` the history table to append to
    (by default a new one in the run folder).  Outputs: ``employees``, the
    merged snapshot keyed by ``employee_id`` with the ``source`` of each row;
    ``appended``, the history rows this run added; ``rate_history``, the
    whole history after the append.

    The latest write per person wins by ``change_id``, also over later runs: one that
    arrives after a newer one only enters the history.  Writes already in
    the history are not recorded again, so rerunning on the written snapshot
    and history with the same feed leaves both as they were.
    """
    ws = workspace(spark, "merge_employee_changes_job", out_dir)
    if staff_path:
        employees = spark.read.schema(SCHEMAS["employees"]).parquet(staff_path)
    else:
        employees = read_table(spark, tables_dir, "employees")
    writes = read_table(spark, tables_dir, "employee_writes")
    if history_path:
        existing = spark.read.schema(HISTORY_SCHEMA).parquet(history_path)
    else:
        history_path = ws.path("rate_history")
        existing = spark.createDataFrame([], HISTORY_SCHEMA)
    merged = ws.write(H.merge_employee_changes(employees, H.latest_writes(existing, writes)), "employees")
    appended = ws.write(H.uncaptured_history(existing, writes), "appended")
    appended.write.mode("append").parquet(history_path)
    history = spark.read.schema(HISTORY_SCHEMA).parquet(history_path)
    if not H.uncaptured_history(history, writes).isEmpty():
        raise RuntimeError(f"staff writes are missing in the history at {history_path}")
    return {"employees": merged, "appended": appended, "rate_history": history}


def merge_employee_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the merge job and return the history rows it appended."""
    return run_merge_employee_changes_job(spark, tables_dir)["appended"]


def merge_employee_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the merge job and return the written staff snapshot."""
    return run_merge_employee_changes_job(spark, tables_dir)["employees"]


MERGE_EMPLOYEE_CHANGES_SQL = """
WITH w AS (SELECT employee_id, arg_max({'name': name, 'rate': rate}, change_id) AS w
           FROM employee_writes GROUP BY employee_id),
l AS (SELECT employee_id, w.name AS name, w.rate AS rate FROM w)
SELECT coalesce(l.employee_id, e.employee_id) AS employee_id,
       CASE WHEN l.employee_id IS NOT NULL THEN l.name ELSE e.name END AS name,
       CASE WHEN l.employee_id IS NOT NULL THEN l.rate ELSE e.rate END AS rate,
       CASE WHEN l.employee_id IS NOT NULL THEN 'feed' ELSE 'table' END AS source
FROM employees e FULL JOIN l USING (employee_id)
"""
