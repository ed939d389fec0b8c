"""Row numbers within a key that stay spread out when one key holds most rows.

``row_number()`` over ``Window.partitionBy(key)`` sorts and numbers all of a
key's rows in one task, so a key with a third of the rows becomes a third of
the job in one task.  ``number_within`` gives the same numbers in slices: a
key's rows are cut into slices of consecutive order values, each slice is
numbered on its own (slices of one key land in different tasks), and the
slice's offset is the running total of the key's earlier slice sizes, taken
from a table of one count per slice (counted map-side).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Order values per slice for integral orders; a slice holds at most this many rows of one key.
DEFAULT_SLICE_WIDTH = 1 << 20

# Leading characters that slice a string order such as a uuid (16**3 slices for hex ids).
DEFAULT_PREFIX_CHARS = 3


def integral_slices(order: str, width: int = DEFAULT_SLICE_WIDTH) -> Column:
    """Slice number of an integral ``order``: runs of ``width`` consecutive values."""
    value = f"CAST(`{order}` AS BIGINT)"
    return F.expr(f"({value} - pmod({value}, {width})) div {width}")


def prefix_slices(order: str, chars: int = DEFAULT_PREFIX_CHARS) -> Column:
    """Slice of a string ``order``: its first ``chars`` characters, which never fall as the string rises."""
    return F.substring(F.col(order), 1, chars)


def number_within(
    df: DataFrame,
    key: str,
    order: str | list[str],
    name: str = "seq",
    width: int = DEFAULT_SLICE_WIDTH,
    slices: Column | None = None,
) -> DataFrame:
    """``df`` with ``name``: the 1-based position of each row among its key's rows by ``order``.

    The result equals ``row_number()`` over ``partitionBy(key).orderBy(*order)``.
    ``slices`` must not fall as ``order`` rises; by default ``order`` is one
    integral column, sliced into runs of ``width`` values.
    """
    columns = [order] if isinstance(order, str) else list(order)
    if slices is None and len(columns) != 1:
        raise ValueError("an order of several columns needs explicit slices")
    cut = integral_slices(columns[0], width) if slices is None else slices
    sliced = df.withColumn("_slice", cut)
    counts = sliced.groupBy(key, "_slice").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        F.col(key).alias("_key"),
        F.col("_slice").alias("_at"),
        (F.sum("_n").over(Window.partitionBy(key).orderBy("_slice")) - F.col("_n")).alias("_offset"),
    )
    inner = sliced.withColumn(
        "_i", F.row_number().over(Window.partitionBy(key, "_slice").orderBy(*columns))
    )
    same = [inner[key].eqNullSafe(offsets["_key"]), inner["_slice"].eqNullSafe(offsets["_at"])]
    return inner.join(offsets, same).select(
        *[inner[c] for c in df.columns], (F.col("_offset") + F.col("_i")).cast("int").alias(name)
    )
