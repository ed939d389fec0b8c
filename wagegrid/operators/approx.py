"""Approximate dashboards: distinct head counts and entry-length quantiles.

Distinct counts use mergeable HLL sketches (``hll_sketch_agg``), which are
exact while a group holds few values and keep a bounded size however many
values it has; the per-group sketches could be stored and unioned into
coarser roll-ups.  Quantiles use ``percentile_approx`` with a bounded
summary per group.  Both aggregate partially on the map side, so a hot
project or day never travels whole to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagegrid.functions.columns import month_start

# Sketch size: 2^14 registers, about 0.8% relative standard error.
HLL_LG_K = 14
# percentile_approx accuracy: rank error at most 1/accuracy of the row count.
QUANTILE_ACCURACY = 10_000


def _approx_distinct(col: str):
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), HLL_LG_K))


def project_participants(logs: DataFrame) -> DataFrame:
    """``project_id, month, people, hours`` with an approximate distinct head count."""
    return logs.groupBy("project_id", month_start("work_date").alias("month")).agg(
        _approx_distinct("employee_id").alias("people"),
        F.sum("work_hours").cast("bigint").alias("hours"),
    )


def daily_active_staff(logs: DataFrame) -> DataFrame:
    """``work_date, people, entries``: approximate distinct people logging time per day."""
    return logs.groupBy("work_date").agg(
        _approx_distinct("employee_id").alias("people"),
        F.count(F.lit(1)).alias("entries"),
    )


def entry_hours_quantiles(logs: DataFrame) -> DataFrame:
    """``project_id, entries, p50, p90`` of entry length per project."""
    q = F.percentile_approx("work_hours", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        logs.groupBy("project_id")
        .agg(F.count(F.lit(1)).alias("entries"), q.alias("q"))
        .select("project_id", "entries", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )
