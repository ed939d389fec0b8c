"""Declared schemas of the stored and request tables, and their readers.

Tables are Parquet files or folders named ``<table>.parquet`` under one
directory.  Reading with an explicit schema avoids inference, keeps the
column types stable and lets Catalyst prune columns and push filters into
the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _I, _L, _B, _D, _TS = (
    T.StringType(),
    T.IntegerType(),
    T.LongType(),
    T.BooleanType(),
    T.DateType(),
    T.TimestampType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    # Current staff snapshot, one row per person.
    "employees": _schema(("employee_id", _S), ("name", _S), ("rate", _I)),
    # Project register.
    "projects": _schema(
        ("project_id", _S), ("name", _S), ("estimated_time", _I), ("is_active", _B)
    ),
    # Stored time entries (the fact table).
    "work_logs": _schema(
        ("log_id", _L),
        ("employee_id", _S),
        ("project_id", _S),
        ("work_date", _D),
        ("work_hours", _I),
        ("required_review", _B),
        ("is_paid", _B),
        ("created_at", _TS),
    ),
    # Raw timesheet submissions; retries repeat whole rows.
    "log_requests": _schema(
        ("request_id", _L),
        ("submitted_at", _TS),
        ("employee_id", _S),
        ("project_id", _S),
        ("work_date", _D),
        ("work_hours", _I),
    ),
    # JSON arrays of percentage rate changes.
    "rate_payloads": _schema(("batch_id", _L), ("submitted_at", _TS), ("payload", _S)),
    # Requests to close a project.
    "close_requests": _schema(("request_id", _L), ("project_id", _S), ("requested_on", _D)),
    # Change feed of inserts and updates to staff rows.
    "employee_writes": _schema(
        ("change_id", _L),
        ("employee_id", _S),
        ("op", _S),
        ("name", _S),
        ("rate", _I),
        ("changed_at", _TS),
    ),
    # Exported history of hourly rates.
    "rate_history": _schema(
        ("history_id", _L), ("employee_id", _S), ("rate", _I), ("from_date", _D)
    ),
    # Requested payroll periods.
    "pay_periods": _schema(("period_id", _L), ("month_begin", _D), ("month_end", _D)),
}

# Schemas of the tables the jobs write.
HISTORY_SCHEMA = _schema(
    ("employee_id", _S), ("version", _I), ("rate", _I), ("from_date", _D), ("change_id", _L)
)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def stream_table(
    spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming read of a table folder: every new Parquet file is a new slice of the feed."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(tables_dir, name)
    if os.path.isfile(path):
        # A single file is read through a glob on its folder.
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path)
