"""Project hours, closure decisions and bonus entries.

Closing a project pays each participant a share of the hours saved against
the estimate, capped at 16.  As coded the share is all saved hours and the
project is deactivated only when a bonus is due; as stated it is three
quarters, rounded down, never a zero-hour entry, and every closure
deactivates.

Plan shape: every per-project number derives from one grouped table of
``(project_id, employee_id) -> hours``, computed with map-side partial sums,
so a project holding a large share of all entries never lands whole in one
task.  Requests are ordered per project by taking the earliest request with
a grouped ``min`` and joining it back -- no global sort, no driver loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagegrid.functions.columns import month_start, normalise_uuid, trunc_div
from wagegrid.operators.numbering import number_within, prefix_slices
from wagegrid.policy import CODED, Policy

# Outcomes of a close request.
OUTCOMES = ("PROJECT_NOT_FOUND", "PROJECT_CLOSED", "CLOSED", "LEFT_OPEN")


def employee_project_hours(logs: DataFrame) -> DataFrame:
    """``project_id, employee_id, work_hours, entries``: all entries, any flags or date."""
    return logs.groupBy("project_id", "employee_id").agg(
        F.sum("work_hours").cast("bigint").alias("work_hours"),
        F.count(F.lit(1)).alias("entries"),
    )


def project_totals(pair_hours: DataFrame) -> DataFrame:
    """``project_id, actual_hours, participants`` from per-person project hours."""
    return pair_hours.groupBy("project_id").agg(
        F.sum("work_hours").cast("bigint").alias("actual_hours"),
        F.count(F.lit(1)).alias("participants"),
    )


def project_utilisation(projects: DataFrame, pair_hours: DataFrame) -> DataFrame:
    """Every project with its estimate, hours spent, distinct team size and saved hours."""
    return (
        projects.select("project_id", "estimated_time", "is_active")
        .join(project_totals(pair_hours), "project_id", "left")
        .select(
            "project_id",
            "estimated_time",
            "is_active",
            "actual_hours",
            F.coalesce("participants", F.lit(0)).alias("participants"),
            (F.col("estimated_time") - F.col("actual_hours")).alias("saved_hours"),
        )
    )


def bonus_hours(policy: Policy = CODED) -> Column:
    """Bonus per participant from ``saved_hours`` and ``participants``.

    Coded: ``min(16, trunc(saved / n))``.  Stated: ``min(16, floor(3 * saved / (4 * n)))``.
    """
    saved = F.col("saved_hours")
    n = F.col("participants")
    share = trunc_div(saved * policy.bonus_share_num, n * policy.bonus_share_den)
    return F.least(F.lit(policy.bonus_cap).cast("bigint"), share).cast("int")


def _eligible() -> Column:
    return (
        F.col("estimated_time").isNotNull()
        & (F.col("participants") > 0)
        & (F.col("saved_hours") > 0)
    )


def project_bonus(utilisation: DataFrame, policy: Policy = CODED) -> DataFrame:
    """``project_id, saved_hours, participants, bonus_hours`` of active under-budget projects."""
    bonus = utilisation.filter(F.col("is_active") & _eligible()).select(
        "project_id", "saved_hours", "participants", bonus_hours(policy).alias("bonus_hours")
    )
    if policy.stated:
        bonus = bonus.filter(F.col("bonus_hours") >= 1)
    return bonus


def close_outcomes(
    requests: DataFrame, utilisation: DataFrame, policy: Policy = CODED
) -> DataFrame:
    """Decide every close request, in ``(requested_on, request_id)`` order per project.

    Returns ``request_id, requested_on, project_id, outcome, actual_hours,
    saved_hours, participants, bonus_hours``.  The first request of an
    active project closes it (as coded only when a bonus is due, otherwise it
    is LEFT_OPEN and so are its later requests); later requests of a closed
    project answer PROJECT_CLOSED.
    """
    reqs = requests.select(
        "request_id", "requested_on", normalise_uuid("project_id").alias("project_id")
    )
    first = (
        reqs.filter(F.col("project_id").isNotNull())
        .groupBy("project_id")
        .agg(F.min(F.struct("requested_on", "request_id")).alias("first"))
    )
    known = utilisation.withColumn("known", F.lit(True))
    joined = reqs.join(known, "project_id", "left").join(first, "project_id", "left")
    is_first = (F.col("first.requested_on") == F.col("requested_on")) & (
        F.col("first.request_id") == F.col("request_id")
    )
    if policy.stated:
        outcome = (
            F.when(F.col("known").isNull(), F.lit("PROJECT_NOT_FOUND"))
            .when(~F.col("is_active") | ~is_first, F.lit("PROJECT_CLOSED"))
            .otherwise(F.lit("CLOSED"))
        )
    else:
        outcome = (
            F.when(F.col("known").isNull(), F.lit("PROJECT_NOT_FOUND"))
            .when(~F.col("is_active"), F.lit("PROJECT_CLOSED"))
            .when(~_eligible(), F.lit("LEFT_OPEN"))
            .when(is_first, F.lit("CLOSED"))
            .otherwise(F.lit("PROJECT_CLOSED"))
        )
    decided = joined.withColumn("outcome", outcome)
    bonus = bonus_hours(policy)
    if policy.stated:
        bonus_col = F.when(
            (F.col("outcome") == "CLOSED") & _eligible() & (bonus >= 1), bonus
        )
    else:
        bonus_col = F.when(F.col("outcome") == "CLOSED", bonus)
    counted = F.col("outcome").isin("CLOSED", "LEFT_OPEN")
    return decided.select(
        "request_id",
        "requested_on",
        "project_id",
        "outcome",
        "actual_hours",
        "saved_hours",
        F.when(counted, F.col("participants")).alias("participants"),
        bonus_col.alias("bonus_hours"),
    )


def bonus_entries(outcomes: DataFrame, pair_hours: DataFrame) -> DataFrame:
    """One time entry per participant of every project a request closed with a bonus."""
    closed = outcomes.filter(
        (F.col("outcome") == "CLOSED") & F.col("bonus_hours").isNotNull()
    ).select("request_id", "project_id", "requested_on", "bonus_hours")
    return closed.join(pair_hours.select("project_id", "employee_id"), "project_id").select(
        "request_id",
        "employee_id",
        "project_id",
        F.col("requested_on").alias("work_date"),
        F.col("bonus_hours").alias("work_hours"),
        F.lit(False).alias("required_review"),
        F.lit(False).alias("is_paid"),
    )


def projects_after_close(projects: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The register with closed projects inactive and their closing day in ``closed_on``."""
    closed = outcomes.filter(F.col("outcome") == "CLOSED").select(
        "project_id", F.col("requested_on").alias("closed_on")
    )
    return projects.join(closed, "project_id", "left").select(
        "project_id",
        "name",
        "estimated_time",
        (F.col("is_active") & F.col("closed_on").isNull()).alias("is_active"),
        "closed_on",
    )


def budget_overrun(utilisation: DataFrame) -> DataFrame:
    """Projects whose logged hours reached or passed the estimate."""
    over = F.col("actual_hours") - F.col("estimated_time")
    return utilisation.filter(
        F.col("estimated_time").isNotNull()
        & F.col("actual_hours").isNotNull()
        & (F.col("actual_hours") >= F.col("estimated_time"))
    ).select(
        "project_id",
        "is_active",
        "estimated_time",
        "actual_hours",
        over.alias("overrun_hours"),
        F.when(
            F.col("estimated_time") != 0, over.cast("double") * 100.0 / F.col("estimated_time")
        ).alias("overrun_pct"),
    )


def idle_projects(projects: DataFrame, logs: DataFrame) -> DataFrame:
    """Active projects with no time logged, which a closure would leave open."""
    return (
        projects.filter(F.col("is_active"))
        .join(logs.select("project_id"), "project_id", "left_anti")
        .select("project_id", "name", "estimated_time")
    )


def project_hours_by_month(logs: DataFrame) -> DataFrame:
    """Monthly hours and head count per project, split by review and payment state."""
    h = F.col("work_hours")
    return logs.groupBy("project_id", month_start("work_date").alias("month")).agg(
        F.sum(h).cast("bigint").alias("hours"),
        F.count_distinct("employee_id").alias("people"),
        F.sum(F.when(F.col("required_review"), h).otherwise(0)).cast("bigint").alias("flagged_hours"),
        F.sum(F.when(F.col("is_paid"), h).otherwise(0)).cast("bigint").alias("paid_hours"),
        F.sum(F.when(~F.col("required_review") & ~F.col("is_paid"), h).otherwise(0))
        .cast("bigint")
        .alias("payable_hours"),
    )


def bonus_log_rows(logs: DataFrame, entries: DataFrame) -> DataFrame:
    """Bonus entries as stored time-log rows with new ``log_id`` values.

    Ids continue after the largest stored ``log_id``: each closing request
    gets a block as large as its participant count, in ``request_id`` order,
    and each participant a slot in the block by ``employee_id``.  Only the
    per-request counts (one row per closed project) are ordered globally;
    the entries themselves are numbered inside their request's partition.
    """
    base = logs.agg(F.coalesce(F.max("log_id"), F.lit(0)).alias("base"))
    blocks = entries.groupBy("request_id").agg(F.count(F.lit(1)).alias("n"))
    starts = blocks.select(
        "request_id",
        (F.sum("n").over(Window.orderBy("request_id")) - F.col("n")).alias("start"),
    )
    slotted = number_within(
        entries, "request_id", "employee_id", name="slot", slices=prefix_slices("employee_id")
    )
    return (
        slotted.join(starts, "request_id")
        .crossJoin(F.broadcast(base))
        .select(
            (F.col("base") + F.col("start") + F.col("slot")).alias("log_id"),
            "employee_id",
            "project_id",
            "work_date",
            "work_hours",
            "required_review",
            "is_paid",
            F.col("work_date").cast("timestamp").alias("created_at"),
        )
    )
