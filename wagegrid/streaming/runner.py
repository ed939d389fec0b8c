"""Running streaming queries to completion and reading their sinks.

Every query is checkpointed in its own folder, so stopping and starting it
again resumes from the last committed micro-batch.  Sinks come in two kinds:

* append sinks (Parquet with the file sink's commit log) for rows that are
  only ever added, read back through the commit log so that a half-written
  batch is never seen;
* snapshot sinks for aggregates, where each micro-batch writes the whole
  current result to ``batch=<id>`` and readers take the newest one.  A
  replayed batch overwrites its own folder, so replays are harmless.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def batch_ids(spark: SparkSession, path: str) -> list[int]:
    """The ``batch=<id>`` sub-folders of ``path`` holding a finished write."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    ids = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch="):
            done = status.getPath().suffix("/_SUCCESS")
            if fs.exists(done):
                ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def run_available_now(
    stream: DataFrame,
    checkpoint: str,
    *,
    path: str | None = None,
    foreach_batch: Callable[[DataFrame, int], None] | None = None,
    output_mode: str = "append",
    name: str | None = None,
) -> None:
    """Process everything available now, then stop; raises if the query failed."""
    writer = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .outputMode(output_mode)
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    if foreach_batch is not None:
        writer = writer.foreachBatch(foreach_batch)
    else:
        writer = writer.format("parquet").option("path", path)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def snapshot_writer(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function writing each batch's full result to ``path/batch=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return write


def read_snapshot(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The newest snapshot under ``path``; empty with ``schema`` if none was written."""
    ids = batch_ids(spark, path)
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/batch={ids[-1]}")


def read_appended(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of an append sink; empty with ``schema`` if nothing was written yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def latest_revision(rows: DataFrame, keys: list[str], revision: str = "revision") -> DataFrame:
    """Per key, the row with the highest revision: the final value of a revised output."""
    cols = [c for c in rows.columns if c not in keys and c != revision]
    best = F.max_by(F.struct(*cols), revision).alias("r")
    return rows.groupBy(*keys).agg(best).select(*keys, *[F.col(f"r.{c}").alias(c) for c in cols])
