"""What several corpus operators share: reading, storing intermediate tables, small filters."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagegrid.sources.store import checkpoint_root
from wagegrid.sources.tables import table_path

# Characters that separate words: the space and U+0009 to U+000D.
SPACE = " \t\n\x0b\x0c\r"
SPACE_CLASS = r"[\x20\x09-\x0D]"


def read_corpus(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the corpus tables (``documents``, ``labels``, ``benchmark``, ...)."""
    return spark.read.parquet(table_path(tables_dir, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    This cuts the lineage in a way that survives lost executors, and lets
    later joins plan with the real size of the table.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/corpus/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def lower_ascii(text: Column) -> Column:
    """Lower-case the letters A to Z only."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def held_out(id_column: str, parts: int, part: int) -> Column:
    """Whether a row belongs to the held-out part of ``parts`` parts, by the crc32 of its id.

    Rows without an id are never held out.
    """
    digest = F.crc32(F.col(id_column).cast("string").cast("binary"))
    return F.coalesce(digest % parts == part, F.lit(False))


def in_parts(batches: Iterable[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, for steps that hold much more than the rows themselves."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def bit_filter(ids: DataFrame, column: str, bits: int = 26) -> np.ndarray:
    """A one-hash Bloom filter of 64-bit ids: ``2 ** bits`` bits, whatever the number of ids.

    Spark sets the bits; only the filter itself, 8 MiB by default, reaches
    the driver.  Ids may pass that are not in the set, so a join has to follow.
    """
    words = (
        ids.select(F.shiftrightunsigned(column, 64 - bits).alias("place"))
        .groupBy(F.shiftright("place", 6).cast("int").alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits"))
        .toArrow()
    )
    found = np.zeros(1 << (bits - 6), dtype=np.uint64)
    found[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return found


def passes(found: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which of the unsigned 64-bit ``ids`` pass a ``bit_filter``."""
    place = ids >> np.uint64(64 - (len(found).bit_length() + 5))
    return (found[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1
