"""The rate history: seeding, capture from the staff change feed, audit and queries.

A history row says that an employee's rate was ``rate`` from ``from_date``.
Several rows of one person may share a date, so a per-employee ``version``
(or the exported ``history_id``) orders them.

Capture follows the staff change trigger: as coded every insert or update
is recorded, even one that keeps the rate; as stated only hires and actual
rate changes are.  A write delivered twice (same ``change_id``) is recorded
once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagegrid.operators.numbering import number_within
from wagegrid.policy import CODED, Policy

# Constraint violations of an exported history row.
VIOLATIONS = (
    "DUPLICATE_ID",
    "NULL_EMPLOYEE",
    "UNKNOWN_EMPLOYEE",
    "NULL_RATE",
    "NON_POSITIVE_RATE",
    "NULL_FROM_DATE",
    "EARLY_FROM_DATE",
)


def seed_history(employees: DataFrame, policy: Policy = CODED) -> DataFrame:
    """One opening row per employee at the founding date, ``version`` 0."""
    return employees.select(
        "employee_id",
        F.lit(0).alias("version"),
        "rate",
        F.lit(policy.founding_date).alias("from_date"),
    )


def distinct_writes(writes: DataFrame) -> DataFrame:
    """One row per ``change_id``; redelivered writes are identical copies."""
    return writes.dropDuplicates(["change_id"])


def capture_history(writes: DataFrame, policy: Policy = CODED) -> DataFrame:
    """``employee_id, version, rate, from_date, change_id`` rows the change trigger records.

    Versions count an employee's recorded writes in ``change_id`` order,
    from 1.  Stated rules keep only inserts, first writes and real changes;
    the previous write's rate is found by joining each write to the one
    numbered just before it.  Numbering is sliced (``number_within``), so an
    employee with a large share of the feed is spread over many tasks.
    """
    rows = distinct_writes(writes).select(
        "employee_id", "op", "rate", F.to_date("changed_at").alias("from_date"), "change_id"
    )
    if policy.stated:
        numbered = number_within(rows, "employee_id", "change_id")
        prev = numbered.select(
            F.col("employee_id").alias("prev_employee"),
            (F.col("seq") + 1).alias("prev_next"),
            F.col("rate").alias("prev_rate"),
        )
        joined = numbered.join(
            prev,
            numbered["employee_id"].eqNullSafe(prev["prev_employee"])
            & (numbered["seq"] == prev["prev_next"]),
            "left",
        )
        keep = (
            (F.col("op") == "INSERT")
            | (F.col("seq") == 1)
            | ~F.col("prev_rate").eqNullSafe(F.col("rate"))
        )
        rows = joined.filter(keep).select(*rows.columns)
    return number_within(rows, "employee_id", "change_id", name="version").select(
        "employee_id", "version", "rate", "from_date", "change_id"
    )


def latest_writes(existing: DataFrame, writes: DataFrame) -> DataFrame:
    """The writes that are no older than the newest one ``existing`` records for their employee."""
    newest = existing.groupBy("employee_id").agg(F.max("change_id").alias("newest"))
    joined = writes.join(newest, "employee_id", "left")
    return joined.where(F.col("newest").isNull() | (F.col("change_id") >= F.col("newest"))).select(writes.columns)


def uncaptured_history(existing: DataFrame, writes: DataFrame) -> DataFrame:
    """History rows for the writes that ``existing`` does not yet record.

    Writes already in the history (by ``change_id``) are skipped, so feeding
    the same writes again yields no rows.  New rows continue each employee's
    versions after the highest one recorded, in ``change_id`` order; on an
    empty history this is ``capture_history`` of the writes.
    """
    recorded = existing.select("change_id").distinct()
    base = existing.groupBy("employee_id").agg(F.max("version").alias("base"))
    fresh = distinct_writes(writes).join(recorded, "change_id", "left_anti")
    numbered = number_within(fresh, "employee_id", "change_id")
    return numbered.join(base, "employee_id", "left").select(
        "employee_id",
        (F.coalesce("base", F.lit(0)) + F.col("seq")).cast("int").alias("version"),
        "rate",
        F.to_date("changed_at").alias("from_date"),
        "change_id",
    )


def audit_history(history: DataFrame, employees: DataFrame, policy: Policy = CODED) -> DataFrame:
    """``history_id, violation, rows``: every declared constraint a history row breaks.

    Copies are first collapsed with a count (map-side), so an id repeated
    many times costs one row; ``DUPLICATE_ID`` then compares the copies of
    an id.
    """
    staff = employees.select("employee_id", F.lit(True).alias("known"))
    grouped = history.groupBy("history_id", "employee_id", "rate", "from_date").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_id = grouped.groupBy("history_id").agg(F.sum("n").alias("id_rows"))
    rows = grouped.join(per_id, "history_id").join(staff, "employee_id", "left")
    e, r, d = F.col("employee_id"), F.col("rate"), F.col("from_date")
    checks = [
        ("DUPLICATE_ID", F.col("id_rows") > 1),
        ("NULL_EMPLOYEE", e.isNull()),
        ("UNKNOWN_EMPLOYEE", e.isNotNull() & F.col("known").isNull()),
        ("NULL_RATE", r.isNull()),
        ("NON_POSITIVE_RATE", r <= 0),
        ("NULL_FROM_DATE", d.isNull()),
        ("EARLY_FROM_DATE", d < F.lit(policy.founding_date)),
    ]
    found = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull()
    )
    return (
        rows.select("history_id", "n", F.explode(found).alias("violation"))
        .groupBy("history_id", "violation")
        .agg(F.sum("n").alias("rows"))
    )


def valid_history(history: DataFrame) -> DataFrame:
    """Distinct rows with employee, rate and date set and a positive rate."""
    return (
        history.filter(
            F.col("employee_id").isNotNull()
            & F.col("rate").isNotNull()
            & F.col("from_date").isNotNull()
            & (F.col("rate") > 0)
        )
        .select("history_id", "employee_id", "rate", "from_date")
        .distinct()
    )


def rate_timeline(history: DataFrame) -> DataFrame:
    """``employee_id, seq, history_id, rate, from_date, valid_to`` rate periods.

    ``valid_to`` is the day before the next row's ``from_date`` (NULL for the
    last row).  Rows are numbered in monthly slices of ``from_date`` (``number_within``)
    and each row finds its successor by joining on (employee, number + 1),
    so a long history of one employee is spread over many tasks.
    """
    numbered = number_within(
        valid_history(history),
        "employee_id",
        ["from_date", "history_id"],
        slices=F.trunc("from_date", "month"),
    )
    following = numbered.select(
        F.col("employee_id").alias("next_employee"),
        (F.col("seq") - 1).alias("next_of"),
        F.col("from_date").alias("next_from"),
    )
    same = numbered["employee_id"].eqNullSafe(following["next_employee"]) & (
        numbered["seq"] == following["next_of"]
    )
    return numbered.join(following, same, "left").select(
        "employee_id",
        "seq",
        "history_id",
        "rate",
        "from_date",
        F.date_sub("next_from", 1).alias("valid_to"),
    )


def latest_rates(history: DataFrame, day=None) -> DataFrame:
    """``employee_id, rate, from_date`` of each employee's latest valid row (up to ``day``)."""
    rows = valid_history(history)
    if day is not None:
        rows = rows.filter(F.col("from_date") <= F.lit(day))
    order = F.struct("from_date", "history_id")
    return rows.groupBy("employee_id").agg(
        F.max_by("rate", order).alias("rate"), F.max("from_date").alias("from_date")
    )


def reconcile_rates(history: DataFrame, employees: DataFrame) -> DataFrame:
    """Current rates against the latest history rate: NO_HISTORY, MISMATCH, UNKNOWN_EMPLOYEE."""
    latest = latest_rates(history).select("employee_id", F.col("rate").alias("history_rate"))
    current = employees.select("employee_id", F.col("rate").alias("current_rate"), F.lit(True).alias("on_staff"))
    listed = history.filter(F.col("employee_id").isNotNull()).select("employee_id").distinct()
    unknown = (
        listed.join(current, "employee_id", "left_anti")
        .join(latest, "employee_id", "left")
        .select(
            "employee_id",
            F.lit(None).cast("int").alias("current_rate"),
            "history_rate",
            F.lit("UNKNOWN_EMPLOYEE").alias("status"),
        )
    )
    staff = (
        current.join(latest, "employee_id", "left")
        .withColumn(
            "status",
            F.when(F.col("history_rate").isNull(), F.lit("NO_HISTORY")).when(
                F.col("history_rate") != F.col("current_rate"), F.lit("MISMATCH")
            ),
        )
        .filter(F.col("status").isNotNull())
        .select("employee_id", "current_rate", "history_rate", "status")
    )
    return staff.unionByName(unknown)


def merge_employee_changes(employees: DataFrame, writes: DataFrame) -> DataFrame:
    """Upsert of the change feed: each employee's latest write by ``change_id`` wins.

    ``employee_id, name, rate, source`` with ``source`` 'feed' for rows taken
    from a write and 'table' for untouched rows.
    """
    latest = writes.groupBy("employee_id").agg(
        F.max_by(F.struct("name", "rate"), "change_id").alias("w")
    )
    return employees.join(latest, "employee_id", "full").select(
        "employee_id",
        F.when(F.col("w").isNotNull(), F.col("w.name")).otherwise(F.col("name")).alias("name"),
        F.when(F.col("w").isNotNull(), F.col("w.rate")).otherwise(F.col("rate")).alias("rate"),
        F.when(F.col("w").isNotNull(), F.lit("feed")).otherwise(F.lit("table")).alias("source"),
    )


def staff_view(writes: DataFrame) -> DataFrame:
    """``employee_id, name, rate, writes, last_change_id`` from the change feed alone."""
    return (
        distinct_writes(writes)
        .groupBy("employee_id")
        .agg(
            F.max_by(F.struct("name", "rate"), "change_id").alias("w"),
            F.count(F.lit(1)).alias("writes"),
            F.max("change_id").alias("last_change_id"),
        )
        .select("employee_id", "w.name", "w.rate", "writes", "last_change_id")
    )
