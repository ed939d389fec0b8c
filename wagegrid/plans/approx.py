"""Approximate dashboards over the time log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagegrid.operators import approx as A
from wagegrid.sources.tables import read_table


def approx_project_participants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct people and exact hours per project and month."""
    return A.project_participants(read_table(spark, tables_dir, "work_logs"))


def approx_entry_hours_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of entry length per project."""
    return A.entry_hours_quantiles(read_table(spark, tables_dir, "work_logs"))


def approx_daily_active_staff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct people logging time per work day."""
    return A.daily_active_staff(read_table(spark, tables_dir, "work_logs"))
