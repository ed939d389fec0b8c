"""Connected components of a link table by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagegrid.llm.common import stored


def _digest(edges: DataFrame) -> tuple:
    # Of a few numbers, not of the links themselves.
    row = edges.agg(
        F.count("*"), F.bit_xor(F.xxhash64("node", "root")), F.coalesce(F.sum(F.hash("node", "root")), F.lit(0))
    ).first()
    return tuple(row)


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, root)`` for every node that occurs in ``links``, but for the roots themselves.

    ``root`` is the smallest node reachable.  Each round hangs a node's larger
    neighbours below its smallest neighbour and then its smaller ones too, so
    the number of rounds grows with the logarithm of a component's size.  All
    links stay in Spark; each round is written to the shared folder.
    """
    edges = stored(
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
        .where("node <> root")
        .distinct(),
        "links",
    )
    before, now = None, _digest(edges)
    while now != before and now[0]:
        both = edges.union(edges.select(F.col("root"), F.col("node")))
        low = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("low"))
        # Larger neighbours of a node move below its smallest neighbour.
        large = (
            edges.select(F.col("root").alias("at"), F.col("node").alias("far"))
            .join(low.withColumnRenamed("node", "at"), "at")
            .select(F.col("far").alias("node"), F.col("low").alias("root"))
            .distinct()
        )
        # Then a node and its smaller neighbours move below the smallest of these.
        least = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(least, "node")
        edges = stored(
            small.select(F.col("root").alias("node"), F.col("low").alias("root"))
            .where("node <> root")
            .union(least.select("node", F.col("low").alias("root")))
            .distinct(),
            "links",
        )
        before, now = now, _digest(edges)
    return edges
