"""Close requests as a live feed.

Per project, the state remembers the earliest request seen so far by
``(requested_on, request_id)``.  That request is the one that closes an
eligible project; when an earlier request arrives later, the previous
holder is emitted again as PROJECT_CLOSED with a higher ``revision``, so a
project is closed, and paid, exactly once however requests arrive and
across restarts.  The per-project numbers (hours, team size, saving) come
from the time log, summed once and written before the stream starts, so
micro-batches join a small table instead of re-reading the log.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from wagegrid.functions.columns import normalise_uuid
from wagegrid.operators import projects as PR
from wagegrid.plans.projects import PROJECT_CLOSURE_JOB_SQL
from wagegrid.policy import CODED
from wagegrid.session import ship_package
from wagegrid.sources.store import Workspace, workspace
from wagegrid.sources.tables import read_table, stream_table
from wagegrid.streaming.runner import latest_revision, path_exists, read_appended, run_available_now
from wagegrid.streaming.time_log import run_closure_feed

OUTCOME_OUT = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_on", T.DateType()),
        T.StructField("project_id", T.StringType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("participants", T.LongType()),
        T.StructField("bonus_hours", T.IntegerType()),
        T.StructField("revision", T.LongType()),
    ]
)

OUTCOME_STATE = T.StructType(
    [
        T.StructField("first_on", T.DateType()),
        T.StructField("first_id", T.LongType()),
        T.StructField("revision", T.LongType()),
    ]
)


def _decide(key, batches, state):
    (project_id,) = key
    rows = pd.concat(list(batches), ignore_index=True)
    if rows.empty:
        return
    first_on, first_id, revision = state.get if state.exists else (None, None, 0)
    revision += 1
    head = rows.iloc[0]
    out = []

    def emit(req_id, req_on, outcome, participants=None, bonus=None):
        out.append((int(req_id), req_on, project_id, outcome, participants, bonus, revision))

    if project_id is None or not bool(head["known"]):
        for r in rows.itertuples():
            emit(r.request_id, r.requested_on, "PROJECT_NOT_FOUND")
    elif not bool(head["is_active"]):
        for r in rows.itertuples():
            emit(r.request_id, r.requested_on, "PROJECT_CLOSED")
    elif not bool(head["eligible"]):
        for r in rows.itertuples():
            emit(r.request_id, r.requested_on, "LEFT_OPEN", int(head["participants"]))
    else:
        n, bonus = int(head["participants"]), int(head["bonus"])
        ordered = rows.sort_values(["requested_on", "request_id"])
        best = ordered.iloc[0]
        best_key = (pd.Timestamp(best["requested_on"]).date(), int(best["request_id"]))
        old_key = (first_on, first_id) if first_id is not None else None
        if old_key is None or best_key < old_key:
            if old_key is not None:
                emit(old_key[1], old_key[0], "PROJECT_CLOSED")
            first_on, first_id = best_key
        for r in rows.itertuples():
            if int(r.request_id) == first_id:
                emit(r.request_id, r.requested_on, "CLOSED", n, bonus)
            else:
                emit(r.request_id, r.requested_on, "PROJECT_CLOSED")
        state.update((first_on, first_id, revision))
    frame = pd.DataFrame(out, columns=OUTCOME_OUT.names)
    frame["requested_on"] = pd.to_datetime(frame["requested_on"]).dt.date
    yield frame.astype({"participants": "Int64", "bonus_hours": "Int32"})


def _project_facts(utilisation: DataFrame) -> DataFrame:
    eligible = (
        F.col("estimated_time").isNotNull() & (F.col("participants") > 0) & (F.col("saved_hours") > 0)
    )
    return utilisation.select(
        "project_id",
        F.lit(True).alias("known"),
        "is_active",
        F.coalesce(eligible, F.lit(False)).alias("eligible"),
        "participants",
        PR.bonus_hours(CODED).alias("bonus"),
    )


def run_close_stream(
    spark: SparkSession, tables_dir: str, root: str, max_files_per_trigger: int | None = None
) -> None:
    """Decide every close request available now; outcomes go to an append sink."""
    ship_package(spark)
    ws = Workspace(root)
    facts_path = ws.path("project_facts")
    if not path_exists(spark, facts_path):
        logs = read_table(spark, tables_dir, "work_logs")
        pairs = ws.write(PR.employee_project_hours(logs), "project_hours")
        projects = read_table(spark, tables_dir, "projects")
        ws.write(_project_facts(PR.project_utilisation(projects, pairs)), "project_facts")
    facts = spark.read.parquet(facts_path)
    requests = stream_table(spark, tables_dir, "close_requests", max_files_per_trigger).select(
        "request_id", "requested_on", normalise_uuid("project_id").alias("project_id")
    )
    decided = (
        requests.join(facts, "project_id", "left")
        .groupBy("project_id")
        .applyInPandasWithState(_decide, OUTCOME_OUT, OUTCOME_STATE, "append", GroupStateTimeout.NoTimeout)
    )
    run_available_now(decided, f"{root}/_checkpoints/close", path=f"{root}/outcomes")


def close_outcomes(spark: SparkSession, root: str) -> DataFrame:
    rows = read_appended(spark, f"{root}/outcomes", OUTCOME_OUT)
    return latest_revision(rows, ["request_id"])


def bonus_entries(spark: SparkSession, root: str) -> DataFrame:
    """One bonus entry per participant of every project the stream closed."""
    pairs = spark.read.parquet(f"{root}/project_hours")
    return PR.bonus_entries(close_outcomes(spark, root), pairs)


def stream_close_requests(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Close requests decided as they arrive, each against the register left by earlier ones.

    Their bonus entries join the shared time log in ``time_log`` of the run's folder.
    """
    root = out_dir or workspace(spark, "stream_close_requests").root
    run_close_stream(spark, tables_dir, root, max_files_per_trigger)
    run_closure_feed(spark, tables_dir, root, max_files_per_trigger=max_files_per_trigger)
    return close_outcomes(spark, root).select("request_id", "project_id", "outcome", "participants", "bonus_hours")


# The final outcomes of the stream equal the closure job's.
STREAM_CLOSE_REQUESTS_SQL = PROJECT_CLOSURE_JOB_SQL
