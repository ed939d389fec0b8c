"""One rate history that every change of rates is written to.

The opening load, staff changes, rate payloads, indexation and scaling each read the rates that the history
ends with and continue every person's versions.  So the highest version always holds the rate
in force, and no other table has to be kept in step.  Each change is known by its event: the staff
write, the payload, or the day of an indexation.  An event that is delivered or run again adds nothing.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wagegrid.operators import history as H
from wagegrid.operators import rates as R
from wagegrid.operators.numbering import integral_slices, number_within
from wagegrid.plans.rates import INDEX_PERCENT, SCALE_FACTOR
from wagegrid.policy import CODED, Policy
from wagegrid.sources.ledger import Ledger
from wagegrid.sources.store import workspace
from wagegrid.sources.tables import read_table

RATE_LEDGER = T.StructType(
    [
        T.StructField("employee_id", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("rate", T.IntegerType()),
        T.StructField("from_date", T.DateType()),
        # The staff write or payload behind the row; null for the whole staff's changes.
        T.StructField("event", T.LongType()),
        T.StructField("source", T.StringType()),
    ]
)
# The day of the standard indexation and scaling.
EFFECTIVE = dt.date(2024, 7, 1)


def open_rate_ledger(spark: SparkSession, path: str) -> Ledger:
    return Ledger(spark, path, RATE_LEDGER, ["source"])


def current_rates(ledger: Ledger) -> DataFrame:
    """``employee_id, rate, version``: everyone's last row."""
    rows = ledger.read()
    return rows.groupBy("employee_id").agg(F.max_by("rate", "version").alias("rate"), F.max("version").alias("version"))


def _commit(ledger: Ledger, rows: DataFrame, source: str, version: Column) -> None:
    """Add ``rows`` (``employee_id, rate, from_date, event``) with the given versions."""
    ledger.commit(rows.select("employee_id", version.cast("int").alias("version"), "rate", "from_date", F.col("event").cast("long").alias("event"), F.lit(source).alias("source")))


def _recorded(ledger: Ledger, source: str) -> DataFrame:
    return ledger.read().where(F.col("source") == source)


def _continue(ledger: Ledger, rows: DataFrame, source: str) -> None:
    """Add ``rows``, numbered by ``seq`` within each person, after the versions there are."""
    last = current_rates(ledger).select("employee_id", F.col("version").alias("last"))
    _commit(ledger, rows.join(last, "employee_id", "left"), source, F.coalesce("last", F.lit(0)) + F.col("seq"))


def seed(ledger: Ledger, employees: DataFrame, policy: Policy = CODED) -> None:
    """Open the history of everyone who has none, with version 0 on the founding date."""
    new = employees.join(ledger.read().select("employee_id"), "employee_id", "left_anti")
    _commit(ledger, H.seed_history(new, policy).withColumn("event", F.lit(None)), "seed", F.col("version"))


def record_writes(ledger: Ledger, writes: DataFrame) -> None:
    """Add a row for each new staff write, in ``change_id`` order.

    A write that arrives after a newer one of the same person was recorded is left out: it would
    bring back a rate that no longer holds.
    """
    newest = _recorded(ledger, "feed").groupBy("employee_id").agg(F.max("event").alias("newest"))
    fresh = H.distinct_writes(writes).join(newest, "employee_id", "left").where("newest is null or change_id > newest")
    fresh = fresh.select("employee_id", "rate", F.to_date("changed_at").alias("from_date"), F.col("change_id").alias("event"))
    _continue(ledger, number_within(fresh, "employee_id", "event"), "feed")


def apply_payloads(ledger: Ledger, payloads: DataFrame, policy: Policy = CODED) -> None:
    """Apply the rate payloads that the history does not know yet, one row per change."""
    known = _recorded(ledger, "payload").select(F.col("event").alias("batch_id")).distinct()
    changes = R.accepted_changes(R.parse_rate_payloads(payloads.join(known, "batch_id", "left_anti")))
    steps = R.fold_rate_changes(current_rates(ledger), changes, policy).select(
        "employee_id", F.col("new_rate").alias("rate"), "from_date", F.col("batch_id").alias("event"), "pos"
    )
    # Numbering reads the steps twice, so they are written once: the fold is the slow part.
    steps = workspace(ledger.spark, "rate_steps").write(steps, "steps")
    _continue(ledger, number_within(steps, "employee_id", ["event", "pos"], slices=integral_slices("event")), "payload")


def _change_everyone(ledger: Ledger, rates: DataFrame, source: str, day: dt.date) -> None:
    """Add everyone's ``new_rate``, unless the history has this change of that day."""
    if _recorded(ledger, source).where(F.col("from_date") == F.lit(day)).isEmpty():
        rows = rates.select("employee_id", F.col("new_rate").alias("rate"), F.lit(day).alias("from_date"), F.lit(None).alias("event"), F.lit(1).alias("seq"))
        _continue(ledger, rows, source)


def index_everyone(ledger: Ledger, p: int, day: dt.date, policy: Policy = CODED) -> None:
    """Raise all rates by ``p`` percent, two points more below the mean."""
    _change_everyone(ledger, R.index_rates(current_rates(ledger), p, policy), "indexation", day)


def scale_everyone(ledger: Ledger, factor: Decimal, day: dt.date) -> None:
    """Multiply all rates by ``factor``."""
    _change_everyone(ledger, R.scale_rates(current_rates(ledger), factor), "scaling", day)


def run_rate_history_ledger_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, ledger_path: str | None = None, day: dt.date = EFFECTIVE
) -> dict[str, DataFrame]:
    """Bring the rate history up to date with all five kinds of changes, in order.

    Outputs: ``rate_history`` and ``employees``, the staff with the names of their latest writes and the rates that
    the history ends with.  ``ledger_path`` names the history to continue, by default a new one.
    """
    R.check_percent(INDEX_PERCENT)
    ws = workspace(spark, "rate_history_ledger_job", out_dir)
    employees, writes = read_table(spark, tables_dir, "employees"), read_table(spark, tables_dir, "employee_writes")
    ledger = open_rate_ledger(spark, ledger_path or ws.path("rate_history"))
    seed(ledger, employees)
    record_writes(ledger, writes)
    apply_payloads(ledger, read_table(spark, tables_dir, "rate_payloads"))
    index_everyone(ledger, INDEX_PERCENT, day)
    scale_everyone(ledger, SCALE_FACTOR, day)
    names = H.merge_employee_changes(employees, writes).select("employee_id", "name")
    staff = ws.write(names.join(current_rates(ledger), "employee_id").select("employee_id", "name", "rate"), "employees")
    return {"rate_history": ledger.read(), "employees": staff}


def rate_history_ledger_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all rate changes to one history and return it."""
    return run_rate_history_ledger_job(spark, tables_dir)["rate_history"].select("employee_id", "version", "rate", "from_date", "source")
