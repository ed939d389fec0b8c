"""Where jobs write: snapshots, appends and quarantines under one workspace.

Parquet folders cannot be updated in place, so a job never overwrites the
table it reads.  It writes each output to a new folder of its own run and
returns the written data read back, which also cuts the lineage: a lost
executor recomputes from the written files, not from the whole plan.

The workspace root is the cluster's shared ``spark.checkpoint.dir``.  Only a
local-mode session without that setting gets a fresh folder of its own,
since there every executor shares one file system.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagegrid.sources.tables import SCHEMAS


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set for local sessions if missing."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.removeprefix("file:")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="wagegrid-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def _with_month(logs: DataFrame) -> DataFrame:
    """A time log with its ``work_month``: the stored one, which prunes scans, or else computed."""
    return logs if "work_month" in logs.columns else logs.withColumn("work_month", F.trunc("work_date", "month"))


@dataclass(frozen=True)
class Workspace:
    """A folder of one job run; every output gets its own sub-folder."""

    root: str

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def write(self, df: DataFrame, name: str, mode: str = "errorifexists") -> DataFrame:
        """Write ``df`` as Parquet and return the written rows read back."""
        path = self.path(name)
        df.write.mode(mode).parquet(path)
        return df.sparkSession.read.parquet(path)

    def extend_time_log(self, logs: DataFrame, new: DataFrame, name: str = "work_logs", log_path: str | None = None) -> DataFrame:
        """Write the ``new`` entries of a time log and return them together with the stored ``logs``.

        Stored entries are not written again.  The new ones go to this run's folder, or
        are appended to the log at ``log_path``.  They are partitioned by ``work_month``
        (first day of the work month): readers filtering on ``work_date`` also
        filter on it (see ``date_range_filter``), so a month's report reads only that
        month's folders.
        """
        columns = SCHEMAS["work_logs"].fieldNames()
        kept = _with_month(logs)
        path = self.path(name)
        schema = _with_month(new.select(columns)).schema
        _with_month(new.select(columns)).hint("rebalance", "work_month").write.partitionBy("work_month").parquet(path)
        written = new.sparkSession.read.schema(schema).parquet(path)
        if log_path:
            written.write.mode("append").partitionBy("work_month").parquet(log_path)
        return kept.select(*columns, "work_month").unionByName(written)

    def append(self, df: DataFrame, name: str) -> DataFrame:
        return self.write(df, name, mode="append")

    def read(self, name: str) -> DataFrame:
        spark = SparkSession.getActiveSession()
        return spark.read.parquet(self.path(name))


def workspace(spark: SparkSession, job: str, root: str | None = None) -> Workspace:
    """A new, empty run folder for ``job`` under ``root`` or the checkpoint folder."""
    base = root or checkpoint_root(spark)
    return Workspace(os.path.join(base, job, uuid.uuid4().hex))
