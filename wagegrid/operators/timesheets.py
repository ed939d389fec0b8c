"""Timesheet ingest: normalise, validate, flag and append submitted entries.

A submission names an employee, a project, a day and hours.  It is admitted
if, in this order, the project exists, the employee exists, the project is
active, the hours are within 1..24 and a day is given; the first failing
check is the reason it is refused.  Admitted entries are flagged for review
when long, future-dated or stale, judged against the day they were
submitted, so a replay flags exactly as the first run did.

Plan shape: retried copies collapse in one aggregation on ``request_id``;
the staff and project registers join as dimensions (broadcast when the
planner's size check allows, else a shuffle join).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagegrid.functions.columns import normalise_uuid
from wagegrid.policy import CODED, Policy

# Reasons a submission is refused, in check order.
REJECT_REASONS = (
    "PROJECT_NOT_FOUND",
    "EMPLOYEE_NOT_FOUND",
    "PROJECT_CLOSED",
    "HOURS_OUT_OF_RANGE",
    "MISSING_VALUE",
)


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per ``request_id``; retried copies are identical, so any one is kept."""
    return requests.dropDuplicates(["request_id"])


def normalise_requests(requests: DataFrame) -> DataFrame:
    """Typed submissions with canonical ids and flags for ids that are not UUIDs.

    Keeps the raw id text as ``raw_employee_id`` / ``raw_project_id``.
    """
    emp = normalise_uuid("employee_id")
    proj = normalise_uuid("project_id")
    return distinct_requests(requests).select(
        "request_id",
        "submitted_at",
        F.to_date("submitted_at").alias("submit_date"),
        emp.alias("employee_id"),
        proj.alias("project_id"),
        "work_date",
        "work_hours",
        emp.isNull().alias("bad_employee_id"),
        proj.isNull().alias("bad_project_id"),
        F.col("employee_id").alias("raw_employee_id"),
        F.col("project_id").alias("raw_project_id"),
    )


def _reject_reason(policy: Policy) -> Column:
    hours = F.col("work_hours")
    return (
        F.when(F.col("project_active").isNull(), F.lit("PROJECT_NOT_FOUND"))
        .when(F.col("employee_known").isNull(), F.lit("EMPLOYEE_NOT_FOUND"))
        .when(~F.col("project_active"), F.lit("PROJECT_CLOSED"))
        .when(
            hours.isNull() | ~hours.between(policy.min_entry_hours, policy.max_entry_hours),
            F.lit("HOURS_OUT_OF_RANGE"),
        )
        .when(F.col("work_date").isNull(), F.lit("MISSING_VALUE"))
    )


def validate_requests(
    requests: DataFrame, employees: DataFrame, projects: DataFrame, policy: Policy = CODED
) -> DataFrame:
    """Normalised submissions with ``reject_reason`` (NULL when admitted)."""
    staff = employees.select("employee_id", F.lit(True).alias("employee_known"))
    register = projects.select("project_id", F.col("is_active").alias("project_active"))
    return (
        normalise_requests(requests)
        .join(register, "project_id", "left")
        .join(staff, "employee_id", "left")
        .withColumn("reject_reason", _reject_reason(policy))
        .drop("project_active", "employee_known")
    )


def review_flags(policy: Policy = CODED) -> dict[str, Column]:
    """Columns ``long_entry, future_entry, stale_entry`` judged against the submission day."""
    day = F.to_date("submitted_at")
    return {
        "long_entry": F.col("work_hours") > policy.long_entry_hours,
        "future_entry": F.col("work_date") > day,
        "stale_entry": F.col("work_date") < F.date_sub(day, policy.stale_days),
    }


def flag_requests(validated: DataFrame, policy: Policy = CODED) -> DataFrame:
    """Admitted submissions with the three review reasons and ``required_review``."""
    flags = review_flags(policy)
    return (
        validated.filter(F.col("reject_reason").isNull())
        .withColumns(flags)
        .withColumn(
            "required_review", F.col("long_entry") | F.col("future_entry") | F.col("stale_entry")
        )
    )


def flag_requests_daily(
    validated: DataFrame, logs: DataFrame, policy: Policy = CODED
) -> DataFrame:
    """Stated review rule: over 16 hours in one day counts accepted and stored entries together.

    Day totals are one grouped sum over the admitted submissions and the
    stored entries (map-side partial sums, so a busy day does not skew),
    joined back to the submissions.
    """
    flags = review_flags(policy)
    admitted = validated.filter(F.col("reject_reason").isNull())
    day_rows = admitted.select("employee_id", "work_date", "work_hours").unionByName(
        logs.select("employee_id", "work_date", "work_hours")
    )
    totals = day_rows.groupBy("employee_id", "work_date").agg(
        F.sum("work_hours").cast("bigint").alias("day_total")
    )
    return admitted.join(totals, ["employee_id", "work_date"], "left").withColumn(
        "required_review",
        (F.col("day_total") > policy.long_entry_hours) | flags["future_entry"] | flags["stale_entry"],
    )


def accepted_entries(flagged: DataFrame) -> DataFrame:
    """Admitted submissions in time-log form, ``is_paid`` false."""
    return flagged.select(
        "request_id",
        "employee_id",
        "project_id",
        "work_date",
        "work_hours",
        "required_review",
        F.lit(False).alias("is_paid"),
    )


def time_log_after_ingest(logs: DataFrame, flagged: DataFrame) -> DataFrame:
    """Stored entries (``source='stored'``) plus admitted submissions (``source='request'``)."""
    cols = ["employee_id", "project_id", "work_date", "work_hours", "required_review", "is_paid"]
    stored = logs.select(F.lit("stored").alias("source"), F.col("log_id").alias("ref"), *cols)
    added = accepted_entries(flagged).select(
        F.lit("request").alias("source"), F.col("request_id").alias("ref"), *cols
    )
    return stored.unionByName(added)


def rejected_requests(validated: DataFrame) -> DataFrame:
    """Quarantine rows: raw ids, day, hours, submission time and reason."""
    return validated.filter(F.col("reject_reason").isNotNull()).select(
        "request_id",
        "submitted_at",
        F.col("raw_employee_id").alias("employee_id"),
        F.col("raw_project_id").alias("project_id"),
        "work_date",
        "work_hours",
        "reject_reason",
    )


def ingest_outcomes(validated: DataFrame, policy: Policy = CODED) -> DataFrame:
    """Every submission with ``outcome``: its reason, ACCEPTED_CLEAR or ACCEPTED_FLAGGED."""
    flags = review_flags(policy)
    flagged = flags["long_entry"] | flags["future_entry"] | flags["stale_entry"]
    outcome = F.coalesce(
        F.col("reject_reason"),
        F.when(flagged, F.lit("ACCEPTED_FLAGGED")).otherwise(F.lit("ACCEPTED_CLEAR")),
    )
    return validated.withColumn("outcome", outcome)


def reject_summary(validated: DataFrame, policy: Policy = CODED) -> DataFrame:
    """``submit_date, outcome, requests, hours`` per submission day."""
    return (
        ingest_outcomes(validated, policy)
        .groupBy("submit_date", "outcome")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.sum("work_hours").cast("bigint").alias("hours"),
        )
    )


def retried_requests(requests: DataFrame) -> DataFrame:
    """``request_id, copies, first_seen, last_seen`` of ids delivered more than once."""
    return (
        requests.groupBy("request_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("submitted_at").alias("first_seen"),
            F.max("submitted_at").alias("last_seen"),
        )
        .filter(F.col("copies") > 1)
    )


# -- checks of the stored time log --------------------------------------------------


def duplicate_entries(logs: DataFrame) -> DataFrame:
    """Entries recorded more than once under different log ids, with the ids ascending.

    Copies are counted first with a map-side partial count; only the rows
    of repeated entries then go through the id collection, so the unique
    bulk of the log never builds per-key lists.
    """
    keys = ["employee_id", "project_id", "work_date", "work_hours"]
    repeated = (
        logs.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
        .select(*[F.col(k).alias(f"dup_{k}") for k in keys])
    )
    same = [logs[k].eqNullSafe(repeated[f"dup_{k}"]) for k in keys]
    return (
        logs.select(*keys, "log_id")
        .join(repeated, same, "left_semi")
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("copies"), F.sort_array(F.collect_list("log_id")).alias("log_ids"))
    )


def orphan_entries(logs: DataFrame, employees: DataFrame, projects: DataFrame) -> DataFrame:
    """Entries whose employee or project is missing from the registers."""
    staff = employees.select("employee_id", F.lit(True).alias("emp_known"))
    register = projects.select("project_id", F.lit(True).alias("proj_known"))
    return (
        logs.select("log_id", "employee_id", "project_id")
        .join(staff, "employee_id", "left")
        .join(register, "project_id", "left")
        .filter(F.col("emp_known").isNull() | F.col("proj_known").isNull())
        .select(
            "log_id",
            "employee_id",
            "project_id",
            F.col("emp_known").isNull().alias("unknown_employee"),
            F.col("proj_known").isNull().alias("unknown_project"),
        )
    )


def review_queue(logs: DataFrame, employees: DataFrame) -> DataFrame:
    """Per employee, stored entries awaiting review and not yet paid."""
    waiting = (
        logs.filter(F.col("required_review") & ~F.col("is_paid"))
        .groupBy("employee_id")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.sum("work_hours").cast("bigint").alias("hours"),
            F.min("work_date").alias("oldest"),
            F.max("work_date").alias("newest"),
        )
    )
    return waiting.join(employees.select("employee_id", "name"), "employee_id", "left").select(
        "employee_id", "name", "entries", "hours", "oldest", "newest"
    )


def long_days(logs: DataFrame, policy: Policy = CODED) -> DataFrame:
    """Days on which a person logged more than 16 hours across entries and projects."""
    return (
        logs.groupBy("employee_id", "work_date")
        .agg(
            F.sum("work_hours").cast("bigint").alias("day_hours"),
            F.count(F.lit(1)).alias("entries"),
            F.count_distinct("project_id").alias("projects"),
            F.bool_or("required_review").alias("any_flagged"),
        )
        .filter(F.col("day_hours") > policy.long_entry_hours)
    )


def new_log_rows(logs: DataFrame, flagged: DataFrame) -> DataFrame:
    """Admitted submissions as stored time-log rows.

    New ``log_id`` values are ``max(stored log_id) + 1 + (request_id -
    min(request_id))``: unique, above every stored id and stable on a rerun,
    computed from two one-row aggregates instead of a global row numbering.
    ``created_at`` is the submission time.
    """
    top = logs.agg(F.max("log_id").alias("max_log"))
    low = flagged.agg(F.min("request_id").alias("min_req"))
    bounds = F.broadcast(top.crossJoin(low))
    return flagged.crossJoin(bounds).select(
        (F.coalesce("max_log", F.lit(0)) + 1 + F.col("request_id") - F.col("min_req")).alias("log_id"),
        "employee_id",
        "project_id",
        "work_date",
        "work_hours",
        "required_review",
        F.lit(False).alias("is_paid"),
        F.col("submitted_at").alias("created_at"),
    )
