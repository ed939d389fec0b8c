"""Read-back reports: leaderboards, the rate roster, project status, timesheets, namesakes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wagegrid.operators import reports as RP
from wagegrid.policy import CODED, STATED
from wagegrid.sources.tables import read_table

# The large, long-running project the standard leaderboard is drawn for.
LEADERBOARD_PROJECT = "4be1d6a0-93c2-4f57-a8e5-2c7d90f1b36e"
# The person and month of the standard timesheet.
TIMESHEET_EMPLOYEE = "0c5e9a72-1f3b-4d86-b0a4-7e21c98d5f13"
TIMESHEET_BEGIN = dt.date(2024, 3, 1)
TIMESHEET_END = dt.date(2024, 3, 31)


def top_project_workers(
    spark: SparkSession, tables_dir: str, project_id: str = LEADERBOARD_PROJECT
) -> DataFrame:
    """The three names with most hours on one project; namesakes with equal totals merge."""
    return RP.top_project_workers(
        read_table(spark, tables_dir, "work_logs"),
        read_table(spark, tables_dir, "employees"),
        read_table(spark, tables_dir, "projects"),
        project_id,
        CODED,
    )


TOP_PROJECT_WORKERS_SQL = f"""
WITH t AS (SELECT employee_id, CAST(sum(work_hours) AS BIGINT) AS work_hours FROM work_logs
           WHERE project_id = '{LEADERBOARD_PROJECT}' GROUP BY employee_id),
d AS (SELECT DISTINCT e.name AS employee, t.work_hours
      FROM t LEFT JOIN employees e USING (employee_id))
SELECT CAST(row_number() OVER (ORDER BY work_hours DESC, employee COLLATE "C" ASC NULLS LAST)
            AS INTEGER) AS rank, employee, work_hours
FROM d ORDER BY rank LIMIT 3
"""


def top_project_workers_stated(
    spark: SparkSession, tables_dir: str, project_id: str = LEADERBOARD_PROJECT
) -> DataFrame:
    """The three people with most hours on one project, each person separately."""
    return RP.top_project_workers(
        read_table(spark, tables_dir, "work_logs"),
        read_table(spark, tables_dir, "employees"),
        read_table(spark, tables_dir, "projects"),
        project_id,
        STATED,
    )


TOP_PROJECT_WORKERS_STATED_SQL = f"""
WITH t AS (SELECT employee_id, CAST(sum(work_hours) AS BIGINT) AS work_hours FROM work_logs
           WHERE project_id = '{LEADERBOARD_PROJECT}' GROUP BY employee_id)
SELECT CAST(row_number() OVER (ORDER BY t.work_hours DESC, e.name COLLATE "C" ASC NULLS LAST,
                                        t.employee_id) AS INTEGER) AS rank,
       t.employee_id, e.name AS employee, t.work_hours
FROM t LEFT JOIN employees e USING (employee_id) ORDER BY rank LIMIT 3
"""


def top_workers_by_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top three contributors of every project in one pass."""
    return RP.top_workers_by_project(
        read_table(spark, tables_dir, "work_logs"), read_table(spark, tables_dir, "employees"), CODED
    )


TOP_WORKERS_BY_PROJECT_SQL = """
WITH t AS (SELECT project_id, employee_id, CAST(sum(work_hours) AS BIGINT) AS work_hours
           FROM work_logs GROUP BY 1, 2),
r AS (SELECT t.project_id, t.employee_id, e.name AS employee, t.work_hours,
             row_number() OVER (PARTITION BY t.project_id ORDER BY t.work_hours DESC,
                                e.name COLLATE "C" ASC NULLS LAST, t.employee_id) AS rank
      FROM t LEFT JOIN employees e USING (employee_id))
SELECT project_id, CAST(rank AS INTEGER) AS rank, employee_id, employee, work_hours
FROM r WHERE rank <= 3
"""


def rate_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff by hourly rate with their position in the list."""
    return RP.rate_roster(read_table(spark, tables_dir, "employees"))


RATE_ROSTER_SQL = """
SELECT row_number() OVER (ORDER BY rate, employee_id) AS position, employee_id, name, rate
FROM employees
"""


def project_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register rows of the projects named in close requests."""
    return RP.project_status(
        read_table(spark, tables_dir, "projects"), read_table(spark, tables_dir, "close_requests")
    )


PROJECT_STATUS_SQL = """
WITH r AS (SELECT lower(trim(project_id, ' ' || chr(9) || chr(10) || chr(13))) AS project_id,
                  count(*) AS requests
           FROM close_requests GROUP BY 1)
SELECT p.project_id, p.name, p.estimated_time, p.is_active, r.requests
FROM projects p JOIN r USING (project_id)
"""


def timesheet(
    spark: SparkSession,
    tables_dir: str,
    employee_id: str = TIMESHEET_EMPLOYEE,
    begin: dt.date = TIMESHEET_BEGIN,
    end: dt.date = TIMESHEET_END,
) -> DataFrame:
    """One person's time entries for a month."""
    return RP.timesheet(read_table(spark, tables_dir, "work_logs"), employee_id, begin, end)


TIMESHEET_SQL = f"""
SELECT * FROM work_logs
WHERE employee_id = '{TIMESHEET_EMPLOYEE}' AND work_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
"""


def namesake_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of people whose names match once case and spacing are ignored."""
    return RP.namesakes(read_table(spark, tables_dir, "employees"))


NAMESAKE_EMPLOYEES_SQL = r"""
WITH k AS (SELECT employee_id,
                  lower(regexp_replace(regexp_replace(name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))
                    AS name_key
           FROM employees WHERE name IS NOT NULL)
SELECT name_key, count(DISTINCT employee_id) AS people,
       list_sort(list(DISTINCT employee_id)) AS employee_ids
FROM k GROUP BY name_key HAVING count(DISTINCT employee_id) >= 2
"""
