"""Streams equal their batch jobs, with out-of-order files and a restart mid-feed."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import tables
from wagegrid.plans import history as HP
from wagegrid.plans import time_log as TL
from wagegrid.plans import timesheets as TP
from wagegrid.operators import history as H
from wagegrid.sources.tables import SCHEMAS, read_table
from wagegrid.streaming import rates as SR
from wagegrid.streaming import timesheets as ST

SHARED = ["employees", "projects", "work_logs"]


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _feed_folder(src: str, table: str, order_col: str, parts: int) -> tuple[str, list]:
    """A scratch tables folder whose ``table`` is split into ``parts`` files, newest rows first."""
    root = tempfile.mkdtemp(prefix="wagegrid-feed-")
    for name in SHARED:
        shutil.copy(os.path.join(src, f"{name}.parquet"), os.path.join(root, f"{name}.parquet"))
    data = pq.read_table(os.path.join(src, f"{table}.parquet")).sort_by([(order_col, "descending")])
    n = data.num_rows
    chunks = [data.slice(i * n // parts, (i + 1) * n // parts - i * n // parts) for i in range(parts)]
    os.makedirs(os.path.join(root, f"{table}.parquet"))
    return root, chunks


def _deliver(root: str, table: str, chunks, upto: int, start: int = 0) -> None:
    for i in range(start, upto):
        pq.write_table(chunks[i], os.path.join(root, f"{table}.parquet", f"part-{i:03d}.parquet"))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_work_log_stream_equals_batch_across_restart(spark, scale):
    src = tables(scale)
    root, chunks = _feed_folder(src, "log_requests", "submitted_at", 3)
    out = tempfile.mkdtemp(prefix="wagegrid-out-")
    _deliver(root, "log_requests", chunks, 2)
    ST.work_log_stream_job(spark, root, out, max_files_per_trigger=1)
    _deliver(root, "log_requests", chunks, 3, start=2)
    # The same rows delivered again, as a retry of the whole feed, must add nothing.
    pq.write_table(chunks[0], os.path.join(root, "log_requests.parquet", "part-retry.parquet"))
    streamed = ST.work_log_stream_job(spark, root, out, max_files_per_trigger=1)
    assert _rows(streamed) == _rows(TP.work_log_ingest_job(spark, src))
    logged = TL.open_time_log(spark, f"{out}/time_log", read_table(spark, src, "work_logs")).read()
    assert _rows(logged.select(streamed.columns)) == _rows(streamed)
    rejected = ST.rejected_ledger(spark, out)
    assert rejected.count() == TP.rejected_work_logs(spark, src).count()
    totals = ST.stream_project_hours(spark, root, out)
    accepted = TP.work_log_ingest_job(spark, src)
    want = {
        r.project_id: (r.hours, r.people)
        for r in accepted.groupBy("project_id")
        .agg(F.sum("work_hours").alias("hours"), F.count_distinct("employee_id").alias("people"))
        .collect()
    }
    assert {r.project_id: (r.hours, r.people) for r in totals.collect()} == want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_change_stream_equals_batch(spark, scale):
    src = tables(scale)
    root, chunks = _feed_folder(src, "employee_writes", "change_id", 3)
    out = tempfile.mkdtemp(prefix="wagegrid-out-")
    _deliver(root, "employee_writes", chunks, 2)
    SR.stream_employee_changes(spark, root, out, max_files_per_trigger=1)
    _deliver(root, "employee_writes", chunks, 3, start=2)
    staff = SR.stream_employee_changes(spark, root, out, max_files_per_trigger=1)
    want = H.staff_view(read_table(spark, src, "employee_writes"))
    assert _rows(staff) == _rows(want.select(*staff.columns))
    history = SR.change_history(spark, out).select("employee_id", "version", "rate", "from_date", "change_id")
    assert _rows(history) == _rows(HP.capture_rate_history(spark, src))


def test_ingest_writes_few_files_for_each_day(spark):
    """However many tasks a micro-batch has, its ledgers get about one file a day."""
    root, out = tempfile.mkdtemp(prefix="wagegrid-feed-"), tempfile.mkdtemp(prefix="wagegrid-out-")
    noon, days, each = dt.datetime(2024, 3, 1, 12), 20, 40
    requests = [(n, noon + dt.timedelta(days=n % days), "nobody", "nothing", None, 1) for n in range(days * each)]
    for name in ("log_requests", "employees", "projects"):
        rows = requests if name == "log_requests" else []
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(os.path.join(root, f"{name}.parquet"))
    ST.run_ingest_stream(spark, root, out)
    written = ST.rejected_ledger(spark, out)
    assert written.count() == days * each
    assert len(written.inputFiles()) <= days + int(spark.conf.get("spark.sql.shuffle.partitions"))
