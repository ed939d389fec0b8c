"""Timesheet ingest as a continuous stream, and live totals over it.

The ingest stream validates and flags each micro-batch against the staff
and project registers (stream-static joins) and writes it to two ledgers,
``accepted`` and ``rejected``, under ``batch=<id>/submit_date=<day>``.  A
request id that was already written by an earlier micro-batch is dropped
with an anti-join against the ledgers; since a retry repeats the whole row,
its submission day is known and only those days' ``submit_date`` folders
are read.  So
deduplication needs no state store that grows with every id ever seen, and
nothing is dropped for arriving late.  A micro-batch replayed after a
failure overwrites its own ``batch=<id>`` folder.

Review flags are judged against each request's own submission day, never
the processing day, so replays and restarts flag identically.

The live totals read the accepted (or rejected) ledger as a file stream --
every row in it is already distinct -- and keep one streaming aggregate per
group; each micro-batch writes the whole current result as a snapshot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wagegrid.functions.columns import price_hours
from wagegrid.operators import timesheets as TS
from wagegrid.plans import time_log as TL
from wagegrid.plans import timesheets as _TSQL
from wagegrid.policy import CODED, Policy
from wagegrid.sources.ledger import Ledger
from wagegrid.sources.store import workspace
from wagegrid.sources.tables import SCHEMAS, read_table, stream_table
from wagegrid.streaming.runner import (
    batch_ids,
    read_snapshot,
    run_available_now,
    snapshot_writer,
)

ACCEPTED_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("employee_id", T.StringType()),
        T.StructField("project_id", T.StringType()),
        T.StructField("work_date", T.DateType()),
        T.StructField("work_hours", T.IntegerType()),
        T.StructField("long_entry", T.BooleanType()),
        T.StructField("future_entry", T.BooleanType()),
        T.StructField("stale_entry", T.BooleanType()),
        T.StructField("required_review", T.BooleanType()),
        T.StructField("batch", T.LongType()),
        T.StructField("submit_date", T.DateType()),
    ]
)

REJECTED_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("employee_id", T.StringType()),
        T.StructField("project_id", T.StringType()),
        T.StructField("work_date", T.DateType()),
        T.StructField("work_hours", T.IntegerType()),
        T.StructField("reject_reason", T.StringType()),
        T.StructField("batch", T.LongType()),
        T.StructField("submit_date", T.DateType()),
    ]
)

_INGEST_COLUMNS = ["request_id", "employee_id", "project_id", "work_date", "work_hours", "required_review"]


def _seen_ids(spark: SparkSession, root: str, before: int, days: list) -> DataFrame | None:
    """``submit_date, request_id`` already written by micro-batches before ``before``.

    Only the ledger folders of ``days`` are read: the filter is on the
    ``submit_date`` partition column, so the scan is pruned to those days.
    """
    parts = []
    for ledger, schema in (("accepted", ACCEPTED_SCHEMA), ("rejected", REJECTED_SCHEMA)):
        path = f"{root}/{ledger}"
        if days and any(b < before for b in batch_ids(spark, path)):
            rows = spark.read.schema(schema).parquet(path).filter(
                (F.col("batch") < before) & F.col("submit_date").isin(days)
            )
            parts.append(rows.select("submit_date", "request_id"))
    if not parts:
        return None
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def ingest_batch_writer(
    employees: DataFrame, projects: DataFrame, root: str, policy: Policy = CODED, time_log: Ledger | None = None
):
    """foreachBatch function: validate, flag, drop already-seen ids, write both ledgers.

    Accepted entries also join the shared ``time_log``, if one is given.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        checked = TS.validate_requests(batch, employees, projects, policy).persist()
        # The distinct submission days of one micro-batch: a short list of dates.
        days = [r.submit_date for r in checked.select("submit_date").distinct().collect()]
        seen = _seen_ids(spark, root, batch_id, days)
        fresh = checked if seen is None else checked.join(seen, ["submit_date", "request_id"], "left_anti")
        fresh = fresh.withColumn("batch", F.lit(batch_id).cast("bigint")).persist()
        accepted = TS.flag_requests(fresh, policy).select(*ACCEPTED_SCHEMA.names)
        rejected = fresh.filter(F.col("reject_reason").isNotNull()).select(
            "request_id",
            "submitted_at",
            F.col("raw_employee_id").alias("employee_id"),
            F.col("raw_project_id").alias("project_id"),
            "work_date",
            "work_hours",
            "reject_reason",
            "batch",
            "submit_date",
        )
        for ledger, rows in (("accepted", accepted), ("rejected", rejected)):
            # Adjacent days go to the same task: otherwise every task writes a file for every day.
            by_day = rows.repartitionByRange("submit_date", "request_id")
            by_day.write.mode("overwrite").partitionBy("submit_date").parquet(f"{root}/{ledger}/batch={batch_id}")
        if time_log:
            TL.add_accepted(time_log, accepted, f"{root}/ingest", batch_id)
        fresh.unpersist()
        checked.unpersist()

    return handle


def run_ingest_stream(
    spark: SparkSession,
    tables_dir: str,
    root: str,
    policy: Policy = CODED,
    max_files_per_trigger: int | None = None,
    time_log: Ledger | None = None,
) -> None:
    """Process all submissions available now into the ledgers under ``root`` and the ``time_log``, if given."""
    stream = stream_table(spark, tables_dir, "log_requests", max_files_per_trigger)
    employees = read_table(spark, tables_dir, "employees")
    projects = read_table(spark, tables_dir, "projects")
    run_available_now(
        stream,
        f"{root}/_checkpoints/ingest",
        foreach_batch=ingest_batch_writer(employees, projects, root, policy, time_log),
    )


def accepted_ledger(spark: SparkSession, root: str) -> DataFrame:
    """All accepted submissions written so far."""
    if not batch_ids(spark, f"{root}/accepted"):
        return spark.createDataFrame([], ACCEPTED_SCHEMA)
    return spark.read.schema(ACCEPTED_SCHEMA).parquet(f"{root}/accepted")


def rejected_ledger(spark: SparkSession, root: str) -> DataFrame:
    """All rejected submissions written so far, with their reasons."""
    if not batch_ids(spark, f"{root}/rejected"):
        return spark.createDataFrame([], REJECTED_SCHEMA)
    return spark.read.schema(REJECTED_SCHEMA).parquet(f"{root}/rejected")


def work_log_stream_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Ingest the submission stream and return every accepted entry so far.

    Accepted entries join the time log in ``time_log`` of the run's folder.  For a log that other
    runs share, see ``wagegrid.streaming.time_log``.
    """
    root = out_dir or workspace(spark, "work_log_stream_job").root
    none_stored = spark.createDataFrame([], SCHEMAS["work_logs"])
    time_log = TL.open_time_log(spark, f"{root}/time_log", none_stored)
    run_ingest_stream(spark, tables_dir, root, CODED, max_files_per_trigger, time_log)
    return accepted_ledger(spark, root).select(*_INGEST_COLUMNS)


# -- live totals ------------------------------------------------------------------


def _ledger_stream(spark: SparkSession, root: str, ledger: str) -> DataFrame:
    schema = ACCEPTED_SCHEMA if ledger == "accepted" else REJECTED_SCHEMA
    return spark.readStream.schema(schema).parquet(f"{root}/{ledger}")


def _live_total(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None,
    job: str,
    ledger: str,
    build,
    finish,
    schema: T.StructType,
) -> DataFrame:
    """Ingest, then keep the grouped ``build(stream)`` in state and snapshot ``finish(result)``."""
    root = out_dir or workspace(spark, job).root
    run_ingest_stream(spark, tables_dir, root)
    path = f"{root}/{job}"
    write = snapshot_writer(path)
    run_available_now(
        build(_ledger_stream(spark, root, ledger)),
        f"{root}/_checkpoints/{job}",
        output_mode="complete",
        foreach_batch=lambda df, bid: write(finish(df), bid),
    )
    return read_snapshot(spark, path, schema)


PROJECT_HOURS_SCHEMA = T.StructType(
    [
        T.StructField("project_id", T.StringType()),
        T.StructField("hours", T.LongType()),
        T.StructField("people", T.LongType()),
        T.StructField("flagged_hours", T.LongType()),
    ]
)


def stream_project_hours(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running hours, head count and flagged hours per project from accepted submissions.

    The state holds one row per (project, person); the project roll-up, with
    its exact head count, is taken from that state in each micro-batch.
    """

    def build(s: DataFrame) -> DataFrame:
        h = F.col("work_hours")
        return s.groupBy("project_id", "employee_id").agg(
            F.sum(h).alias("hours"),
            F.sum(F.when(F.col("required_review"), h).otherwise(0)).alias("flagged_hours"),
        )

    def finish(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("project_id").agg(
            F.sum("hours").cast("bigint").alias("hours"),
            F.count(F.lit(1)).alias("people"),
            F.sum("flagged_hours").cast("bigint").alias("flagged_hours"),
        )

    return _live_total(
        spark, tables_dir, out_dir, "stream_project_hours", "accepted", build, finish, PROJECT_HOURS_SCHEMA
    )


DAILY_HOURS_SCHEMA = T.StructType(
    [
        T.StructField("employee_id", T.StringType()),
        T.StructField("work_date", T.DateType()),
        T.StructField("hours", T.LongType()),
        T.StructField("entries", T.LongType()),
        T.StructField("over_16", T.BooleanType()),
    ]
)


def stream_daily_hours(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, policy: Policy = CODED
) -> DataFrame:
    """Hours and entries per person and work day; late entries still update their day."""

    def build(s: DataFrame) -> DataFrame:
        return s.groupBy("employee_id", "work_date").agg(
            F.sum("work_hours").cast("bigint").alias("hours"), F.count(F.lit(1)).alias("entries")
        )

    def finish(days: DataFrame) -> DataFrame:
        return days.withColumn("over_16", F.col("hours") > policy.long_entry_hours)

    return _live_total(
        spark, tables_dir, out_dir, "stream_daily_hours", "accepted", build, finish, DAILY_HOURS_SCHEMA
    )


REVIEW_QUEUE_SCHEMA = T.StructType(
    [
        T.StructField("employee_id", T.StringType()),
        T.StructField("entries", T.LongType()),
        T.StructField("hours", T.LongType()),
        T.StructField("long_entries", T.LongType()),
        T.StructField("future_entries", T.LongType()),
        T.StructField("stale_entries", T.LongType()),
    ]
)


def stream_review_queue(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per person, submitted entries needing review, counted by reason."""

    def build(s: DataFrame) -> DataFrame:
        return (
            s.filter(F.col("required_review"))
            .groupBy("employee_id")
            .agg(
                F.count(F.lit(1)).alias("entries"),
                F.sum("work_hours").cast("bigint").alias("hours"),
                F.count(F.when(F.col("long_entry"), 1)).alias("long_entries"),
                F.count(F.when(F.col("future_entry"), 1)).alias("future_entries"),
                F.count(F.when(F.col("stale_entry"), 1)).alias("stale_entries"),
            )
        )

    return _live_total(
        spark, tables_dir, out_dir, "stream_review_queue", "accepted", build, lambda d: d, REVIEW_QUEUE_SCHEMA
    )


REJECT_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("hour", T.TimestampType()),
        T.StructField("reject_reason", T.StringType()),
        T.StructField("requests", T.LongType()),
    ]
)


def stream_reject_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rejected submissions per reason and submission hour."""

    def build(s: DataFrame) -> DataFrame:
        return s.groupBy(F.date_trunc("hour", "submitted_at").alias("hour"), "reject_reason").agg(
            F.count(F.lit(1)).alias("requests")
        )

    return _live_total(
        spark, tables_dir, out_dir, "stream_reject_counts", "rejected", build, lambda d: d, REJECT_COUNTS_SCHEMA
    )


# The payroll month the month-to-date figures are kept for.
MTD_BEGIN = dt.date(2024, 6, 1)
MTD_END = dt.date(2024, 6, 30)

MTD_SCHEMA = T.StructType(
    [
        T.StructField("employee_id", T.StringType()),
        T.StructField("worked_hours", T.LongType()),
        T.StructField("salary", T.DecimalType(14, 2)),
    ]
)


def stream_month_to_date_pay(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    begin: dt.date = MTD_BEGIN,
    end: dt.date = MTD_END,
    policy: Policy = CODED,
) -> DataFrame:
    """Month-to-date payable hours and pay per person from unflagged accepted submissions."""
    rates = read_table(spark, tables_dir, "employees").select("employee_id", "rate")

    def build(s: DataFrame) -> DataFrame:
        return (
            s.filter(~F.col("required_review") & F.col("work_date").between(F.lit(begin), F.lit(end)))
            .groupBy("employee_id")
            .agg(F.sum("work_hours").cast("bigint").alias("worked_hours"))
        )

    def finish(hours: DataFrame) -> DataFrame:
        return hours.join(rates, "employee_id", "left").select(
            "employee_id", "worked_hours", price_hours("worked_hours", "rate", policy).alias("salary")
        )

    return _live_total(
        spark, tables_dir, out_dir, "stream_month_to_date_pay", "accepted", build, finish, MTD_SCHEMA
    )


# -- reference SQL: the final result of each stream equals a batch query ------------

_ACCEPTED_SQL = f"""
  WITH v AS ({_TSQL._VALIDATED})
  SELECT *, long_entry OR future_entry OR stale_entry AS required_review
  FROM v WHERE reject_reason IS NULL"""

WORK_LOG_STREAM_JOB_SQL = _TSQL.WORK_LOG_INGEST_JOB_SQL

STREAM_PROJECT_HOURS_SQL = f"""
WITH a AS ({_ACCEPTED_SQL})
SELECT project_id, CAST(sum(work_hours) AS BIGINT) AS hours, count(DISTINCT employee_id) AS people,
       CAST(sum(CASE WHEN required_review THEN work_hours ELSE 0 END) AS BIGINT) AS flagged_hours
FROM a GROUP BY project_id
"""

STREAM_DAILY_HOURS_SQL = f"""
WITH a AS ({_ACCEPTED_SQL})
SELECT employee_id, work_date, CAST(sum(work_hours) AS BIGINT) AS hours, count(*) AS entries,
       sum(work_hours) > 16 AS over_16
FROM a GROUP BY employee_id, work_date
"""

STREAM_REVIEW_QUEUE_SQL = f"""
WITH a AS ({_ACCEPTED_SQL})
SELECT employee_id, count(*) AS entries, CAST(sum(work_hours) AS BIGINT) AS hours,
       count(*) FILTER (WHERE long_entry) AS long_entries,
       count(*) FILTER (WHERE future_entry) AS future_entries,
       count(*) FILTER (WHERE stale_entry) AS stale_entries
FROM a WHERE required_review GROUP BY employee_id
"""

STREAM_REJECT_COUNTS_SQL = f"""
WITH v AS ({_TSQL._VALIDATED})
SELECT date_trunc('hour', submitted_at) AS hour, reject_reason, count(*) AS requests
FROM v WHERE reject_reason IS NOT NULL GROUP BY 1, 2
"""

STREAM_MONTH_TO_DATE_PAY_SQL = f"""
WITH a AS ({_ACCEPTED_SQL}),
h AS (SELECT employee_id, CAST(sum(work_hours) AS BIGINT) AS worked_hours FROM a
      WHERE NOT required_review AND work_date BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'
      GROUP BY employee_id)
SELECT h.employee_id, h.worked_hours,
       CAST(CASE WHEN h.worked_hours <= 160 THEN h.worked_hours * e.rate
                 ELSE 160 * e.rate + (h.worked_hours - 160) * e.rate * 1.25 END
            AS DECIMAL(14,2)) AS salary
FROM h LEFT JOIN employees e USING (employee_id)
"""
