"""Read-back reports: leaderboards, the rate roster, project status, timesheets, namesakes.

Leaderboards rank per project inside a window partitioned by project; Spark
applies the rank limit before the shuffle (``WindowGroupLimit``), so only
the top rows of each task travel.  The roster's positions are computed
without a single-partition window: the count of people at each rate is
turned into running offsets over the (small) set of distinct rates, and the
position inside a rate comes from a window partitioned by rate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagegrid.functions.columns import date_range_filter, name_key, normalise_uuid
from wagegrid.operators.numbering import number_within, prefix_slices
from wagegrid.operators.projects import employee_project_hours
from wagegrid.policy import CODED, Policy


def require_project(projects: DataFrame, project_id: str) -> None:
    """Raise ``ValueError('PROJECT_NOT_FOUND')`` unless the project is registered."""
    if not projects.filter(F.col("project_id") == project_id).limit(1).count():
        raise ValueError("PROJECT_NOT_FOUND")


def top_project_workers(
    logs: DataFrame,
    employees: DataFrame,
    projects: DataFrame,
    project_id: str,
    policy: Policy = CODED,
) -> DataFrame:
    """The people with most hours on one project.

    As coded: ``rank, employee, work_hours`` over distinct (name, total)
    pairs, so namesakes with equal totals merge.  As stated: ``rank,
    employee_id, employee, work_hours``, one row per person.  Ties break by
    name (code point order, NULLs last), then by id.
    """
    require_project(projects, project_id)
    k = policy.leaderboard_size
    totals = (
        logs.filter(F.col("project_id") == project_id)
        .groupBy("employee_id")
        .agg(F.sum("work_hours").cast("bigint").alias("work_hours"))
        .join(employees.select("employee_id", F.col("name").alias("employee")), "employee_id", "left")
    )
    if policy.stated:
        order = [F.col("work_hours").desc(), F.col("employee").asc_nulls_last(), F.col("employee_id")]
        cols = ["employee_id", "employee", "work_hours"]
        ranked = totals
    else:
        order = [F.col("work_hours").desc(), F.col("employee").asc_nulls_last()]
        cols = ["employee", "work_hours"]
        ranked = totals.select("employee", "work_hours").distinct()
    top = ranked.orderBy(*order).limit(k)
    # The k rows are numbered in one small task; the input is already cut to k.
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *cols)


def top_workers_by_project(
    logs: DataFrame, employees: DataFrame, policy: Policy = CODED
) -> DataFrame:
    """``project_id, rank, employee_id, employee, work_hours``: the top contributors of every project."""
    return rank_project_workers(employee_project_hours(logs), employees, policy)


def rank_project_workers(pair_hours: DataFrame, employees: DataFrame, policy: Policy = CODED) -> DataFrame:
    """The top contributors of every project from hours already summed per project and person."""
    named = pair_hours.select("project_id", "employee_id", "work_hours").join(
        employees.select("employee_id", F.col("name").alias("employee")), "employee_id", "left"
    )
    w = Window.partitionBy("project_id").orderBy(
        F.col("work_hours").desc(), F.col("employee").asc_nulls_last(), F.col("employee_id")
    )
    return (
        named.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= policy.leaderboard_size)
        .select("project_id", "rank", "employee_id", "employee", "work_hours")
    )


def rate_roster(employees: DataFrame) -> DataFrame:
    """``position, employee_id, name, rate``: staff by rate ascending, then id."""
    per_rate = employees.groupBy("rate").agg(F.count(F.lit(1)).alias("n"))
    # One row per distinct rate: bounded by the range of rates, not by staff.
    offsets = per_rate.select(
        "rate",
        (F.sum("n").over(Window.orderBy("rate")) - F.col("n")).alias("offset"),
    )
    # Within a rate, staff are numbered in id-prefix slices, so a rate most staff share
    # is still numbered by many tasks.
    inner = number_within(
        employees, "rate", "employee_id", name="inner", slices=prefix_slices("employee_id")
    )
    return (
        inner.join(offsets, "rate")
        .select(
            (F.col("offset") + F.col("inner")).cast("bigint").alias("position"),
            "employee_id",
            "name",
            "rate",
        )
    )


def project_status(projects: DataFrame, requests: DataFrame) -> DataFrame:
    """Register rows of the projects named in close requests, with how many requests name each."""
    named = (
        requests.select(normalise_uuid("project_id").alias("project_id"))
        .filter(F.col("project_id").isNotNull())
        .groupBy("project_id")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    return projects.join(named, "project_id").select(
        "project_id", "name", "estimated_time", "is_active", "requests"
    )


def timesheet(logs: DataFrame, employee_id: str, begin: dt.date, end: dt.date) -> DataFrame:
    """One person's entries in ``[begin, end]``, all columns of the time log."""
    return logs.filter(
        (F.col("employee_id") == employee_id) & date_range_filter(logs.columns, begin, end)
    ).drop("work_month")


def namesakes(employees: DataFrame) -> DataFrame:
    """``name_key, people, employee_ids`` of names shared by two or more people."""
    return (
        employees.filter(F.col("name").isNotNull())
        .groupBy(name_key("name").alias("name_key"))
        .agg(
            F.count_distinct("employee_id").alias("people"),
            F.sort_array(F.collect_set("employee_id")).alias("employee_ids"),
        )
        .filter(F.col("people") >= 2)
    )
