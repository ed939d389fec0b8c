"""Hours per month, project and person, kept up to date with the shared time log.

The totals lie beside the log they belong to and remember the log's manifest that they cover.  An update
reads only the folders that the log has gained or lost since then: new entries are added, and entries of
partitions that were written again, as payments do, are taken off and added back.  A small change is
added to its month as rows of its own, so it costs no more than its size.  A month is
summed up anew when it changes by half or has many such additions.  Closures and leaderboards then read a few
rows for each person instead of every entry ever logged.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wagegrid.sources.ledger import Ledger, partition_name

HOURS_TOTALS = T.StructType(
    [
        T.StructField("project_id", T.StringType()),
        T.StructField("employee_id", T.StringType()),
        # Where the entries come from, since bonus hours are no hours spent on a project.
        T.StructField("origin", T.StringType()),
        T.StructField("entries", T.LongType()),
        T.StructField("work_hours", T.LongType()),
        T.StructField("review_hours", T.LongType()),
        T.StructField("month", T.DateType()),
    ]
)
_KEY = ["month", "project_id", "employee_id", "origin"]
_SUMS = ["entries", "work_hours", "review_hours"]
_FEED = "time_log"
# A month with so many parts is summed up at its next change.
MOST_PARTS = 12


def _sums() -> list[Column]:
    return [F.sum(name).cast("long").alias(name) for name in _SUMS]


def _changes(log: Ledger, since: int, until: int) -> DataFrame:
    """What the sums gained or lost between two manifests of the log; rows whose sums stay as they were are left out."""
    hours = F.coalesce("work_hours", F.lit(0)) * F.col("change")
    rows = log.changes(since, until).select(
        F.col("work_month").alias("month"), "project_id", "employee_id", "origin",
        F.col("change").alias("entries"), hours.alias("work_hours"),
        F.when(F.col("required_review"), hours).otherwise(0).alias("review_hours"),
    )
    return rows.groupBy(_KEY).agg(*_sums()).where("entries <> 0 or work_hours <> 0 or review_hours <> 0")


def _rows_by_month(rows: DataFrame) -> dict[str, int]:
    """The number of rows in each partition: one for each month there is."""
    return dict(rows.groupBy(partition_name("month").alias("name")).count().collect())


def update_totals(log: Ledger) -> DataFrame:
    """Bring the totals of ``log`` up to date and return them as ``HOURS_TOTALS``.

    Several rows can have the same key: their sums add up, possibly to no entries.  An update that fails leaves the totals as they were; the next one takes in what it missed.
    """
    totals = Ledger(log.spark, f"{log.path}/hours_totals", HOURS_TOTALS, ["month"])
    covered, newest = totals.manifest().feeds.get(_FEED, 0), log.manifest().number
    if covered < newest:
        changes = _changes(log, covered, newest).persist()
        gained = _rows_by_month(changes)
        stored = _rows_by_month(totals.read().where(partition_name("month").isin(list(gained))))
        parts = Counter(folder.partition("/")[2] for folder in totals.manifest().folders)
        again = [name for name, rows in stored.items() if 2 * gained[name] >= rows or parts[name] >= MOST_PARTS]
        rows = changes
        if again:
            summed_up = partition_name("month").isin(again)
            merged = totals.read().unionByName(changes).where(summed_up).groupBy(_KEY).agg(*_sums())
            rows = changes.where(~summed_up).unionByName(merged.where("entries > 0"))
        totals.commit(rows, _FEED, newest, again)
        changes.unpersist()
    return totals.read()


def monthly_hours(totals: DataFrame) -> DataFrame:
    """``month, project_id, employee_id, entries, work_hours, review_hours`` of all entries, whatever their origin."""
    return totals.groupBy("month", "project_id", "employee_id").agg(*_sums()).where("entries > 0")


def person_hours(totals: DataFrame) -> DataFrame:
    """``project_id, employee_id, work_hours, entries`` over all months, as closures and leaderboards need them."""
    return totals.groupBy("project_id", "employee_id").agg(*_sums()).where("entries > 0").select("project_id", "employee_id", "work_hours", "entries")
