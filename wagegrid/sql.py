"""SQL access: the tables as views and the reports as parameterised table functions.

After ``register(spark, tables_dir)`` a SQL user can write, for example::

    SELECT * FROM calculate_month_salary(DATE '2024-03-01', DATE '2024-03-31');
    SELECT * FROM best_project_workers('4be1d6a0-93c2-4f57-a8e5-2c7d90f1b36e');
    SELECT * FROM month_review_warnings(DATE '2024-03-01', DATE '2024-03-31');

The functions are SQL table functions, so Spark inlines their bodies into
the calling query and optimises them like any other SQL: the period and
project filters reach the Parquet scans.  Invalid arguments fail the query
with the same reason codes the DataFrame operators raise.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from wagegrid.sources.tables import SCHEMAS, read_table

# Period checks in order; raise_error stops the query with the reason.  They stand in a one-row
# branch of their own, which runs even when no log row lies in the period.
_PERIOD_CHECK = """
  CASE WHEN month_begin IS NULL OR month_end IS NULL THEN raise_error('MISSING_VALUE')
       WHEN month(month_begin) <> month(month_end) THEN raise_error('MONTH_MISMATCH')
       WHEN year(month_begin) <> year(month_end) THEN raise_error('YEAR_MISMATCH')
       WHEN month_begin > month_end THEN raise_error('BEGIN_AFTER_END')
       WHEN day(month_begin) <> 1 THEN raise_error('NOT_MONTH_START')
       WHEN month_end <> last_day(month_end) THEN raise_error('NOT_MONTH_END')
       ELSE true END"""

CALCULATE_MONTH_SALARY = f"""
CREATE OR REPLACE TEMPORARY FUNCTION calculate_month_salary(month_begin DATE, month_end DATE)
RETURNS TABLE (id STRING, worked_hours BIGINT, salary DECIMAL(14,2))
RETURN
  WITH hours AS (
    SELECT employee_id, CAST(sum(work_hours) AS BIGINT) AS worked_hours
    FROM work_logs
    WHERE work_date BETWEEN month_begin AND month_end
      AND NOT required_review AND NOT is_paid
    GROUP BY employee_id)
  SELECT h.employee_id, h.worked_hours,
         CAST(CAST(least(h.worked_hours, 160) * e.rate AS DECIMAL(24,2))
              + CAST(greatest(h.worked_hours - 160, 0) * e.rate AS DECIMAL(22,0)) * 1.25
              AS DECIMAL(14,2))
  FROM hours h LEFT JOIN employees e ON e.employee_id = h.employee_id
  UNION ALL
  SELECT CAST(NULL AS STRING), CAST(NULL AS BIGINT), CAST(NULL AS DECIMAL(14,2)) WHERE NOT ({_PERIOD_CHECK})
"""

MONTH_REVIEW_WARNINGS = f"""
CREATE OR REPLACE TEMPORARY FUNCTION month_review_warnings(month_begin DATE, month_end DATE)
RETURNS TABLE (id STRING, name STRING, message STRING)
RETURN
  WITH people AS (
    SELECT DISTINCT employee_id FROM work_logs
    WHERE work_date BETWEEN month_begin AND month_end
      AND required_review AND NOT is_paid)
  SELECT p.employee_id, e.name,
         concat('Warning! Employee with id = ', p.employee_id, ', name = ', coalesce(e.name, 'NULL'),
                ' hours must be reviewed!')
  FROM people p LEFT JOIN employees e ON e.employee_id = p.employee_id
  UNION ALL
  SELECT CAST(NULL AS STRING), CAST(NULL AS STRING), CAST(NULL AS STRING) WHERE NOT ({_PERIOD_CHECK})
"""

# The existence check is a second UNION ALL branch: both branches always run,
# so an unknown project fails the query even when it has no log rows.
BEST_PROJECT_WORKERS = """
CREATE OR REPLACE TEMPORARY FUNCTION best_project_workers(project STRING)
RETURNS TABLE (employee STRING, work_hours BIGINT)
RETURN
  WITH totals AS (
    SELECT employee_id, CAST(sum(work_hours) AS BIGINT) AS work_hours
    FROM work_logs WHERE project_id = project GROUP BY employee_id),
  named AS (
    SELECT DISTINCT e.name AS employee, t.work_hours
    FROM totals t LEFT JOIN employees e ON e.employee_id = t.employee_id),
  top AS (
    SELECT employee, work_hours FROM named
    ORDER BY work_hours DESC, employee ASC NULLS LAST LIMIT 3),
  known AS (
    SELECT CASE WHEN count(*) = 0 THEN raise_error('PROJECT_NOT_FOUND') ELSE 0 END AS missing
    FROM projects WHERE project_id = project)
  SELECT employee, work_hours FROM (
    SELECT employee, work_hours FROM top
    UNION ALL
    SELECT CAST(NULL AS STRING), CAST(NULL AS BIGINT) FROM known WHERE missing <> 0)
  ORDER BY work_hours DESC, employee ASC NULLS LAST
"""


FUNCTIONS = (CALCULATE_MONTH_SALARY, MONTH_REVIEW_WARNINGS, BEST_PROJECT_WORKERS)


def register(spark: SparkSession, tables_dir: str) -> None:
    """Register every table as a temporary view and the report functions over them."""
    for name in SCHEMAS:
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)
    for statement in FUNCTIONS:
        spark.sql(statement)
