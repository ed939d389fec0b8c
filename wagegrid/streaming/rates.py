"""Live rate feeds: rate-change payloads and the staff change feed as streams.

Both keep per-employee state with ``applyInPandasWithState``.  The state of
an employee holds that employee's ordered changes (or writes), so a change
arriving after a later one still takes its place: the fold is redone from
the earliest new position and the affected rows are emitted again with a
higher ``revision``.  The sinks are append-only; readers keep the highest
revision of every key, which is the result the batch jobs give, however
the rows fall into micro-batches and across restarts.

State size is one employee's changes, never a whole table, and the groups
are spread over the shuffle partitions by employee.
"""

from __future__ import annotations

import datetime as dt
import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from wagegrid.operators import rates as R
from wagegrid.policy import CODED, Policy
from wagegrid.session import ship_package
from wagegrid.sources.store import workspace
from wagegrid.sources.tables import read_table, stream_table
from wagegrid.streaming.runner import latest_revision, read_appended, run_available_now

STEP_OUT = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("employee_id", T.StringType()),
        T.StructField("rate_change", T.IntegerType()),
        T.StructField("old_rate", T.IntegerType()),
        T.StructField("new_rate", T.IntegerType()),
        T.StructField("floored", T.BooleanType()),
        T.StructField("from_date", T.DateType()),
        T.StructField("revision", T.LongType()),
    ]
)

STEP_STATE = T.StructType(
    [
        T.StructField("start_rate", T.IntegerType()),
        T.StructField("changes", T.StringType()),
        T.StructField("revision", T.LongType()),
    ]
)

REJECT_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("reject_reason", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)


def _fold_employee(policy: Policy):
    def fold(key, batches, state):
        (employee_id,) = key
        if state.exists:
            start, stored, revision = state.get
            changes = [tuple(c) for c in json.loads(stored)]
        else:
            start, changes, revision = None, [], 0
        known = {(c[0], c[1]) for c in changes}
        fresh = []
        for pdf in batches:
            if start is None and len(pdf):
                start = R.known_rate(pdf["start_rate"].iloc[0])
            for b, p, c, d in zip(pdf["batch_id"], pdf["pos"], pdf["rate_change"], pdf["from_date"]):
                k = (int(b), int(p))
                if k not in known:
                    known.add(k)
                    fresh.append((k[0], k[1], int(c), pd.Timestamp(d).date().isoformat()))
        if not fresh:
            return
        changes = sorted(changes + fresh)
        redo_from = min((c[0], c[1]) for c in fresh)
        revision += 1
        rate, rows = start, []
        for b, p, c, d in changes:
            new, floored = R.rate_step(rate, c, policy)
            if (b, p) >= redo_from:
                rows.append((b, p, employee_id, c, R.storable_rate(rate), R.storable_rate(new), floored, dt.date.fromisoformat(d), revision))
            rate = new
        state.update((start, json.dumps(changes), revision))
        yield pd.DataFrame(rows, columns=STEP_OUT.names).astype(
            {"pos": "int32", "rate_change": "int32", "old_rate": "Int32", "new_rate": "Int32", "floored": "boolean"}
        )

    return fold


def _step_stream(spark: SparkSession, tables_dir: str, policy: Policy, max_files: int | None) -> DataFrame:
    ship_package(spark)
    payloads = stream_table(spark, tables_dir, "rate_payloads", max_files)
    changes = R.accepted_changes(R.parse_rate_payloads(payloads))
    start = read_table(spark, tables_dir, "employees").select(
        "employee_id", F.col("rate").alias("start_rate")
    )
    return (
        changes.join(start, "employee_id")
        .groupBy("employee_id")
        .applyInPandasWithState(
            _fold_employee(policy), STEP_OUT, STEP_STATE, "append", GroupStateTimeout.NoTimeout
        )
    )


def run_rate_stream(
    spark: SparkSession,
    tables_dir: str,
    root: str,
    policy: Policy = CODED,
    max_files_per_trigger: int | None = None,
    with_rejects: bool = True,
) -> None:
    """Apply every payload available now; steps and rejected payloads go to two sinks."""
    run_available_now(
        _step_stream(spark, tables_dir, policy, max_files_per_trigger),
        f"{root}/_checkpoints/steps",
        path=f"{root}/steps",
    )
    if with_rejects:
        payloads = stream_table(spark, tables_dir, "rate_payloads", max_files_per_trigger)
        run_available_now(
            R.payload_rejects(payloads), f"{root}/_checkpoints/rejects", path=f"{root}/rejected_payloads"
        )


def rate_steps(spark: SparkSession, root: str) -> DataFrame:
    """The final version of every step written so far."""
    return latest_revision(read_appended(spark, f"{root}/steps", STEP_OUT), ["batch_id", "pos"])


def rejected_payloads(spark: SparkSession, root: str) -> DataFrame:
    return read_appended(spark, f"{root}/rejected_payloads", REJECT_SCHEMA)


def _history_view(steps: DataFrame) -> DataFrame:
    return steps.select("batch_id", "pos", "employee_id", F.col("new_rate").alias("rate"), "from_date")


def stream_rate_history(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """History rows of every applied step of the payload stream, in batch order."""
    root = out_dir or workspace(spark, "stream_rate_history").root
    run_rate_stream(spark, tables_dir, root, CODED, max_files_per_trigger, with_rejects=False)
    return _history_view(rate_steps(spark, root))


def rate_history_stream_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The live rate job: steps to the history sink, rejected payloads to the quarantine."""
    root = out_dir or workspace(spark, "rate_history_stream_job").root
    run_rate_stream(spark, tables_dir, root, CODED, max_files_per_trigger, with_rejects=True)
    return _history_view(rate_steps(spark, root))


# -- staff change feed --------------------------------------------------------------

CHANGE_OUT = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("employee_id", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("change_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("rate", T.IntegerType()),
        T.StructField("from_date", T.DateType()),
        T.StructField("writes", T.LongType()),
        T.StructField("revision", T.LongType()),
    ]
)

CHANGE_STATE = T.StructType(
    [T.StructField("writes", T.StringType()), T.StructField("revision", T.LongType())]
)


def _track_employee(key, batches, state):
    (employee_id,) = key
    if state.exists:
        stored, revision = state.get
        writes = [tuple(w) for w in json.loads(stored)]
    else:
        writes, revision = [], 0
    seen = {w[0] for w in writes}
    fresh = []
    for pdf in batches:
        for cid, name, rate, at in zip(pdf["change_id"], pdf["name"], pdf["rate"], pdf["changed_at"]):
            cid = int(cid)
            if cid not in seen:
                seen.add(cid)
                name = None if name is None or (isinstance(name, float) and pd.isna(name)) else str(name)
                fresh.append((cid, name, int(rate), pd.Timestamp(at).date().isoformat()))
    if not fresh:
        return
    writes = sorted(writes + fresh)
    first_new = min(w[0] for w in fresh)
    revision += 1
    rows = []
    for version, (cid, name, rate, day) in enumerate(writes, start=1):
        if cid >= first_new:
            rows.append(("history", employee_id, version, cid, name, rate, dt.date.fromisoformat(day), None, revision))
    last = writes[-1]
    rows.append(("staff", employee_id, None, last[0], last[1], last[2], None, len(writes), revision))
    state.update((json.dumps(writes), revision))
    out = pd.DataFrame(rows, columns=CHANGE_OUT.names)
    yield out.astype({"version": "Int32", "rate": "int32", "writes": "Int64"})


def run_change_stream(
    spark: SparkSession, tables_dir: str, root: str, max_files_per_trigger: int | None = None
) -> None:
    """Track every staff write available now: history rows and the current staff view."""
    ship_package(spark)
    writes = stream_table(spark, tables_dir, "employee_writes", max_files_per_trigger)
    tracked = writes.groupBy("employee_id").applyInPandasWithState(
        _track_employee, CHANGE_OUT, CHANGE_STATE, "append", GroupStateTimeout.NoTimeout
    )
    run_available_now(tracked, f"{root}/_checkpoints/changes", path=f"{root}/changes")


def change_history(spark: SparkSession, root: str) -> DataFrame:
    """Rate history rows of the feed so far, as the change trigger records them."""
    rows = read_appended(spark, f"{root}/changes", CHANGE_OUT).filter(F.col("kind") == "history")
    return latest_revision(
        rows.select("employee_id", "version", "rate", "from_date", "change_id", "revision"),
        ["employee_id", "version"],
    )


def staff_view(spark: SparkSession, root: str) -> DataFrame:
    rows = read_appended(spark, f"{root}/changes", CHANGE_OUT).filter(F.col("kind") == "staff")
    latest = latest_revision(
        rows.select("employee_id", "name", "rate", "writes", F.col("change_id").alias("last_change_id"), "revision"),
        ["employee_id"],
    )
    return latest


def stream_employee_changes(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Current staff view of the change feed: latest write per person and the write count."""
    root = out_dir or workspace(spark, "stream_employee_changes").root
    run_change_stream(spark, tables_dir, root, max_files_per_trigger)
    return staff_view(spark, root)


STREAM_EMPLOYEE_CHANGES_SQL = """
WITH w AS (SELECT DISTINCT change_id, employee_id, name, rate FROM employee_writes)
SELECT employee_id, arg_max({'name': name, 'rate': rate}, change_id).name AS name,
       arg_max({'name': name, 'rate': rate}, change_id).rate AS rate,
       count(*) AS writes, max(change_id) AS last_change_id
FROM w GROUP BY employee_id
"""
