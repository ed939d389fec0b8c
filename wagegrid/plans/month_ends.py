"""All month ends in order, each on the tables that the last one left.

A month end logs the timesheets submitted in the month, changes rates, closes projects and then
pays the month.  The tables are ledgers: each step commits its month once, and a run that fails is
continued at the step it had reached by running it again on the same folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wagegrid.functions.columns import price_hours
from wagegrid.operators import rates as R
from wagegrid.plans import rate_ledger as RL
from wagegrid.plans import time_log as TL
from wagegrid.policy import CODED, Policy
from wagegrid.sources.ledger import Ledger
from wagegrid.sources.store import workspace
from wagegrid.sources.tables import read_table

_MONEY = "decimal(18,2)"
PAYROLL = T.StructType(
    [
        T.StructField("employee_id", T.StringType()),
        T.StructField("worked_hours", T.LongType()),
        T.StructField("bonus_hours", T.LongType()),
        T.StructField("salary", T.DecimalType(18, 2)),
        T.StructField("month", T.DateType()),
    ]
)
REJECTED_PAYLOADS = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("reject_reason", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)
# The feeds and the column that dates their requests.
_FEEDS = {"log_requests": "submitted_at", "rate_payloads": "submitted_at", "close_requests": "requested_on"}


def _month_number(month: dt.date) -> int:
    return month.year * 12 + month.month - 1


def pay_month(entries: DataFrame, rates: DataFrame, month: dt.date, policy: Policy = CODED) -> DataFrame:
    """``PAYROLL`` rows of one month: unpaid, unflagged hours at the current rates, and how many of them are closure bonuses."""
    due = entries.where((F.col("work_month") == F.lit(month)) & ~F.col("required_review") & ~F.col("is_paid"))
    bonus = F.when(F.col("origin") == TL.BONUS, F.col("work_hours")).otherwise(0)
    hours = due.groupBy("employee_id").agg(
        F.sum("work_hours").cast("long").alias("worked_hours"), F.sum(bonus).cast("long").alias("bonus_hours")
    )
    return hours.join(rates.select("employee_id", "rate"), "employee_id", "left").select(
        "employee_id", "worked_hours", "bonus_hours",
        price_hours("worked_hours", "rate", policy, _MONEY).alias("salary"), F.lit(month).alias("month"),
    )


def run_month_end_sequence_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None, policy: Policy = CODED) -> dict[str, DataFrame]:
    """Run every month end from the first to the last month of the three feeds.

    Outputs: ``payroll``, ``time_log``, ``rate_history``, ``projects``, ``rejected_requests`` and
    ``rejected_payloads``.  They are kept under ``out_dir``; running the job again there continues it.
    """
    root = out_dir or workspace(spark, "month_end_sequence_job").root
    employees, projects = read_table(spark, tables_dir, "employees"), read_table(spark, tables_dir, "projects")
    log = TL.open_time_log(spark, f"{root}/time_log", read_table(spark, tables_dir, "work_logs"))
    rejects = TL.open_rejects(spark, f"{root}/rejected_requests")
    rates = RL.open_rate_ledger(spark, f"{root}/rate_history")
    if not rates.manifest().number:
        RL.seed(rates, employees, policy)
    rejected_payloads = Ledger(spark, f"{root}/rejected_payloads", REJECTED_PAYLOADS)
    payroll = Ledger(spark, f"{root}/payroll", PAYROLL, ["month"])

    feeds = {name: read_table(spark, tables_dir, name).withColumn("month", F.trunc(date, "month")) for name, date in _FEEDS.items()}
    # One row for each feed and month.
    present = {(name, _month_number(r["month"])) for name, rows in feeds.items() for r in rows.where("month is not null").select("month").distinct().collect()}
    numbers = [number for _, number in present]
    for number in range(min(numbers), max(numbers) + 1) if numbers else ():
        if payroll.committed("month", number):
            continue
        month = dt.date(number // 12, number % 12 + 1, 1)
        of_month = {name: rows.where(F.col("month") == F.lit(month)).drop("month") for name, rows in feeds.items() if (name, number) in present}
        if "log_requests" in of_month:
            TL.log_timesheets(log, rejects, of_month["log_requests"], employees, TL.register_after_closures(log, projects), "month", number, policy)
        if "rate_payloads" in of_month:
            if not rejected_payloads.committed("month", number):
                rejected_payloads.commit(R.payload_rejects(of_month["rate_payloads"]), "month", number)
            RL.apply_payloads(rates, of_month["rate_payloads"], policy)
        if "close_requests" in of_month:
            TL.close_projects(log, of_month["close_requests"], projects, "closures", number, policy)
        payroll.commit(pay_month(log.read(), RL.current_rates(rates), month, policy), "month", number)
    return {
        "payroll": payroll.read(),
        "time_log": log.read(),
        "rate_history": rates.read(),
        "projects": TL.register_after_closures(log, projects),
        "rejected_requests": rejects.read(),
        "rejected_payloads": rejected_payloads.read(),
    }


def month_end_sequence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all month ends in order and return what each of them paid."""
    return run_month_end_sequence_job(spark, tables_dir)["payroll"].select("month", "employee_id", "worked_hours", "bonus_hours", "salary")
