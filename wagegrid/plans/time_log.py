"""The shared time log: stored entries, submitted timesheets and closure bonuses in one table.

Every entry knows its origin and the request behind it.  That keeps a request that is delivered again
from being logged again, and bonus hours from counting as hours spent on a project.  Additions and
payments are commits of a ledger, so payroll, closures and reports see whole batches only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wagegrid.functions.columns import normalise_uuid, price_hours
from wagegrid.operators import payroll as P
from wagegrid.operators import projects as PR
from wagegrid.operators import timesheets as TS
from wagegrid.plans.hours_totals import monthly_hours, person_hours, update_totals
from wagegrid.plans.timesheets import _VALIDATED
from wagegrid.policy import CODED, Policy
from wagegrid.sources.ledger import Ledger, partition_name
from wagegrid.sources.store import workspace
from wagegrid.sources.tables import SCHEMAS, read_table

STORED, REQUEST, BONUS = "stored", "request", "bonus"
# Up to so many ids, a few megabytes, are sent to every task.
FEW_PEOPLE = 100_000

TIME_LOG = T.StructType(
    [
        *SCHEMAS["work_logs"],
        # The timesheet or close request that led to the entry.
        T.StructField("request_id", T.LongType()),
        T.StructField("origin", T.StringType()),
        T.StructField("work_month", T.DateType()),
    ]
)
REJECTS = T.StructType(
    [*SCHEMAS["log_requests"], T.StructField("reject_reason", T.StringType()), T.StructField("submit_month", T.DateType())]
)


def open_time_log(spark: SparkSession, path: str, logs: DataFrame) -> Ledger:
    """The shared time log at ``path``; the first call starts it with the stored entries ``logs``."""
    log = Ledger(spark, path, TIME_LOG, ["origin", "work_month"], "log_id")
    if not log.manifest().number:
        log.commit(_entries(logs, STORED, F.lit(None).cast("long")))
    return log


def open_rejects(spark: SparkSession, path: str) -> Ledger:
    """The quarantine of refused timesheet requests at ``path``."""
    return Ledger(spark, path, REJECTS, ["submit_month"])


def _entries(rows: DataFrame, origin: str, request_id) -> DataFrame:
    return rows.select(
        *SCHEMAS["work_logs"].names,
        request_id.alias("request_id"),
        F.lit(origin).alias("origin"),
        F.trunc("work_date", "month").alias("work_month"),
    )


def _folders(entries: DataFrame) -> list[str]:
    """The partitions that hold ``entries``: a few for each month there is."""
    return [row[0] for row in entries.select(partition_name("origin", "work_month")).distinct().collect()]


def _largest(log: Ledger) -> DataFrame:
    """The largest ``log_id`` as a table of one row, for the functions that number new entries after it."""
    return log.spark.createDataFrame([(log.manifest().largest_id,)], "log_id long")


def _of_months(rows: DataFrame, months: DataFrame, month: str) -> DataFrame:
    """The request ids in ``rows`` from the months in ``months``, of which there is at most one row each."""
    return rows.join(F.broadcast(months.select(month).distinct()), month, "left_semi").select("request_id")


def log_timesheets(
    log: Ledger, rejects: Ledger, requests: DataFrame, employees: DataFrame, projects: DataFrame,
    feed: str | None = None, batch: int = 0, policy: Policy = CODED,
) -> None:
    """Decide timesheet requests, add the accepted ones to the log and the refused ones to ``rejects``.

    A request that either of them holds already is left out, whatever has changed since, and so is a
    ``batch`` that ``feed`` has committed before.
    """
    checked = TS.validate_requests(requests, employees, projects, policy)
    checked = checked.withColumns({"submit_month": F.trunc("submitted_at", "month"), "work_month": F.trunc("work_date", "month")}).persist()
    # A retried request repeats the whole row, so only the months of these requests can hold it.
    logged = _of_months(log.read().where(F.col("origin") == REQUEST), checked, "work_month")
    fresh = checked.join(logged.unionByName(_of_months(rejects.read(), checked, "submit_month")), "request_id", "left_anti").persist()
    if not (feed and rejects.committed(feed, batch)):
        refused = TS.rejected_requests(fresh.where("reject_reason is not null"))
        rejects.commit(refused.withColumn("submit_month", F.trunc("submitted_at", "month")), feed, batch)
    add_accepted(log, TS.flag_requests(fresh, policy), feed, batch)
    fresh.unpersist()
    checked.unpersist()


def add_accepted(log: Ledger, flagged: DataFrame, feed: str | None = None, batch: int = 0) -> None:
    """Add accepted timesheet requests to the log, unless ``feed`` has committed this ``batch`` before."""
    if feed and log.committed(feed, batch):
        return
    # New ids follow the largest one in the order of the requests.
    lowest = F.broadcast(flagged.agg(F.min("request_id").alias("lowest")))
    number = F.lit(log.manifest().largest_id + 1) + F.col("request_id") - F.col("lowest")
    rows = flagged.crossJoin(lowest).withColumns({"log_id": number, "is_paid": F.lit(False), "created_at": F.col("submitted_at")})
    log.commit(_entries(rows, REQUEST, F.col("request_id")), feed, batch)


def closures(log: Ledger) -> DataFrame:
    """``project_id, request_id, requested_on``: the projects closed with a bonus, read from their bonus entries."""
    posted = log.read().where(F.col("origin") == BONUS)
    return posted.groupBy("project_id").agg(F.min("request_id").alias("request_id"), F.min("work_date").alias("requested_on"))


def register_after_closures(log: Ledger, projects: DataFrame) -> DataFrame:
    """The project register with the projects that were closed with a bonus inactive."""
    closed = closures(log).select("project_id", F.lit(True).alias("closed"))
    return projects.join(closed, "project_id", "left").withColumn("is_active", F.col("is_active") & F.col("closed").isNull()).drop("closed")


def close_projects(
    log: Ledger, requests: DataFrame, projects: DataFrame, feed: str | None = None, batch: int = 0,
    policy: Policy = CODED,
) -> None:
    """Decide close requests on the log's hours totals and add the bonus entries of the closed projects.

    A project is paid once.  If a request turns up later that was made before the one that closed the project, the
    bonus entries are rewritten as that request's.  They never count as hours spent.
    """
    if feed and log.committed(feed, batch):
        return
    entries = log.read()
    named = requests.select("request_id", "requested_on", normalise_uuid("project_id").alias("project_id")).where("project_id is not null").persist()
    done = closures(log).withColumnsRenamed({"request_id": "old_request", "requested_on": "old_day"}).persist()
    spent = update_totals(log).where(F.col("origin") != BONUS)
    pairs = person_hours(spent.join(named.select("project_id"), "project_id", "left_semi")).persist()
    outcomes = PR.close_outcomes(named.join(done, "project_id", "left_anti"), PR.project_utilisation(projects, pairs), policy)
    bonuses = PR.bonus_entries(outcomes, pairs).persist()
    # The numbering leaves out the request, which names the project.
    request = bonuses.select("project_id", "request_id").distinct()
    new = _entries(PR.bonus_log_rows(_largest(log), bonuses).join(request, "project_id").withColumnRenamed("request_id", "by"), BONUS, F.col("by"))

    first = named.groupBy("project_id").agg(F.min(F.struct("requested_on", "request_id")).alias("first"))
    earlier = first.join(done, "project_id").where(F.col("first") < F.struct(F.col("old_day").alias("requested_on"), F.col("old_request").alias("request_id")))
    earlier = earlier.persist()
    folders = _folders(earlier.select(F.lit(BONUS).alias("origin"), F.trunc("old_day", "month").alias("work_month")))
    if folders:
        touched = entries.where(partition_name("origin", "work_month").isin(folders))
        moved = touched.join(earlier.select("project_id", "first"), "project_id", "left")
        moved = moved.withColumns({
            "request_id": F.coalesce("first.request_id", "request_id"),
            "work_date": F.coalesce("first.requested_on", "work_date"),
            "created_at": F.coalesce(F.col("first.requested_on").cast("timestamp"), "created_at"),
        })
        new = new.unionByName(_entries(moved, BONUS, F.col("request_id")))
    log.commit(new, feed, batch, folders)
    for table in (named, done, pairs, bonuses, earlier):
        table.unpersist()


def payroll_by_origin(entries: DataFrame, employees: DataFrame, policy: Policy = CODED) -> DataFrame:
    """Every month's pay with the hours of streamed timesheets apart; overtime counts from all hours together."""
    streamed = F.col("origin") == REQUEST
    hours = entries.where(~F.col("required_review") & ~F.col("is_paid")).groupBy(F.col("work_month").alias("month"), "employee_id").agg(
        F.sum(F.when(streamed, 0).otherwise(F.col("work_hours"))).cast("long").alias("stored_hours"),
        F.sum(F.when(streamed, F.col("work_hours")).otherwise(0)).cast("long").alias("streamed_hours"),
        F.sum("work_hours").cast("long").alias("worked_hours"),
    )
    return hours.join(employees.select("employee_id", "rate"), "employee_id", "left").select(
        "month", "employee_id", "stored_hours", "streamed_hours", "worked_hours", price_hours("worked_hours", "rate", policy).alias("salary")
    )


def settle_periods(log: Ledger, periods: DataFrame, employees: DataFrame, policy: Policy = CODED) -> DataFrame:
    """Pay the valid ``periods`` and mark the hours they cover as paid; returns what was paid.

    A month that is requested twice is paid under the lower ``period_id``.  Entries under review and those of
    unknown people stay unpaid.  Only months with newly paid entries are written
    again, and all of them change in one commit.  Their rows are not shuffled, unless very many people are unknown.
    """
    valid = P.check_pay_periods(periods).where("valid")
    months = valid.groupBy(F.col("month_begin").alias("work_month")).agg(F.min("period_id").alias("period_id"))
    staff = employees.select("employee_id", "rate", F.lit(True).alias("known"))
    due = ~F.col("required_review") & ~F.col("is_paid")
    entries = log.read()
    hours = entries.where(due).join(F.broadcast(months), "work_month").groupBy("period_id", "work_month", "employee_id")
    hours = hours.agg(F.count("*").alias("entries"), F.sum("work_hours").cast("long").alias("worked_hours")).join(staff, "employee_id", "left").persist()
    covered = hours.where("known")
    changed = _folders(entries.where(due).join(F.broadcast(covered.select("work_month").distinct()), "work_month", "left_semi"))
    paid = covered.select("period_id", "employee_id", "entries", "worked_hours", price_hours("worked_hours", "rate", policy).alias("salary"))
    if changed:
        rows = entries.where(partition_name("origin", "work_month").isin(changed))
        unknown = hours.where("known is null and employee_id is not null").select("employee_id", F.lit(True).alias("unknown")).distinct().persist()
        few = unknown.count() <= FEW_PEOPLE
        rows = rows.join(F.broadcast(unknown) if few else unknown, "employee_id", "left")
        paid_now = due & F.col("employee_id").isNotNull() & F.col("unknown").isNull()
        log.commit(rows.withColumn("is_paid", F.col("is_paid") | paid_now), replaced=changed, in_place=few)
        unknown.unpersist()
    return paid


def run_payroll_settlement_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, log_path: str | None = None
) -> dict[str, DataFrame]:
    """Pay every valid requested period and mark its hours as paid.

    Outputs: ``payments``, ``rejected_periods`` with their reasons, and ``time_log``.  ``log_path`` names
    the shared time log to settle, by default one of this run's own.  Running the job again on the same log pays nothing.
    """
    ws = workspace(spark, "payroll_settlement_job", out_dir)
    log = open_time_log(spark, log_path or ws.path("time_log"), read_table(spark, tables_dir, "work_logs"))
    periods, employees = read_table(spark, tables_dir, "pay_periods"), read_table(spark, tables_dir, "employees")
    refused = ws.write(P.check_pay_periods(periods).where("not valid").drop("valid"), "rejected_periods")
    payments = ws.write(settle_periods(log, periods, employees), "payments")
    return {"payments": payments, "rejected_periods": refused, "time_log": log.read()}


def payroll_settlement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settle all requested periods and return what was paid to whom."""
    return run_payroll_settlement_job(spark, tables_dir)["payments"]


PAYROLL_SETTLEMENT_JOB_SQL = """
WITH m AS (SELECT month_begin, month_end, min(period_id) AS period_id FROM pay_periods
           WHERE day(month_begin) = 1 AND month_end = last_day(month_begin) GROUP BY 1, 2),
h AS (SELECT m.period_id, l.employee_id, count(*) AS entries, CAST(sum(l.work_hours) AS BIGINT) AS worked_hours
      FROM work_logs l JOIN m ON l.work_date BETWEEN m.month_begin AND m.month_end
      WHERE NOT l.required_review AND NOT l.is_paid GROUP BY 1, 2)
SELECT h.*, CAST(CASE WHEN worked_hours <= 160 THEN worked_hours * e.rate
                      ELSE 160 * e.rate + (worked_hours - 160) * e.rate * 1.25 END AS DECIMAL(14,2)) AS salary
FROM h JOIN employees e USING (employee_id)
"""


def run_hours_totals_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, log_path: str | None = None
) -> dict[str, DataFrame]:
    """Log all submitted timesheets, month of submission by month, and keep the hours totals up with them.

    Outputs: ``totals`` per month, project and person, ``time_log`` and ``rejected``.  ``log_path`` names the shared
    time log, by default one under ``out_dir``.  Running the job again logs and counts only what is new.
    """
    root = out_dir or workspace(spark, "hours_totals_job").root
    log = open_time_log(spark, log_path or f"{root}/time_log", read_table(spark, tables_dir, "work_logs"))
    rejects = open_rejects(spark, f"{root}/rejects")
    employees, projects = read_table(spark, tables_dir, "employees"), read_table(spark, tables_dir, "projects")
    requests = read_table(spark, tables_dir, "log_requests")
    totals = update_totals(log)
    submitted = F.col("submitted_at")
    # One row for each calendar month.
    months = requests.select(F.trunc(submitted, "month").alias("month")).distinct().orderBy("month").collect()
    for (month,) in months:
        batch = requests.where((submitted >= F.lit(month)) & (submitted < F.add_months(F.lit(month), 1)))
        log_timesheets(log, rejects, batch, employees, projects)
        totals = update_totals(log)
    return {"totals": monthly_hours(totals), "time_log": log.read(), "rejected": rejects.read()}


def hours_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours per month, project and person after all submitted timesheets are logged."""
    return run_hours_totals_job(spark, tables_dir)["totals"]


HOURS_TOTALS_JOB_SQL = f"""
WITH v AS ({_VALIDATED}),
l AS (SELECT project_id, employee_id, work_date, work_hours, required_review FROM work_logs
      UNION ALL
      SELECT project_id, employee_id, work_date, work_hours, long_entry OR future_entry OR stale_entry
      FROM v WHERE reject_reason IS NULL)
SELECT CAST(date_trunc('month', work_date) AS DATE) AS month, project_id, employee_id, count(*) AS entries,
       CAST(sum(work_hours) AS BIGINT) AS work_hours,
       CAST(sum(CASE WHEN required_review THEN work_hours ELSE 0 END) AS BIGINT) AS review_hours
FROM l GROUP BY 1, 2, 3
"""
