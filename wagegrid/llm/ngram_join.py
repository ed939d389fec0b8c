"""Jaccard self-join of documents on word n-grams, and the groups its links form.

Two documents link when their sets of distinct n-grams have a Jaccard
similarity of at least ``percent`` / 100.  The join is a prefix-filtered one:

* Each set is ordered rare n-grams first.  Two sets that link must share an
  n-gram within their *prefixes*, the first ``n - ceil(percent * n / 100) + 1``.
* The size of both sets and the place of the shared n-gram bound the overlap
  still possible (*length* and *positional* filter).
* Counts of the n-grams by hash range, a kilobyte a set, bound it again (*suffix*
  filter), so that whole sets travel only for pairs that are likely to link.
* What is left is verified on the whole sets, each pair once.

Equal sets are one node from the start.  Within a group of near copies all
pairs would be a number quadratic in its size, so pairs come in two steps: first
every set with the most widely shared set among its prefix partners; then, for the
exact rest, only sets that share a prefix n-gram and are not in one
component yet.  A pair left out can only join what is joined already.

The rare-first order comes from document frequencies counted over all texts in
a table of fixed size.  It decides how much work is saved, not what is found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagegrid.llm.common import bit_filter, passes, read_corpus, stored
from wagegrid.llm.components import components
from wagegrid.llm.shingles import set_id, shingle_sets
from wagegrid.session import ship_package

WORDS = 5
PERCENT = 75
_COUNT_BITS = 18
_RANGE_BITS = 10


def _ranges(s: np.ndarray) -> bytes:
    counts = np.bincount((s >> np.uint64(64 - _RANGE_BITS)).astype(np.int64), minlength=1 << _RANGE_BITS)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def _sets_and_counts(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows of ``(id, size, set_id, ranges)``, and per task one row of n-gram counts by hash.

    ``ranges`` holds how many n-grams of the set fall into each range of hashes, a byte each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << _COUNT_BITS, dtype=np.int64)
        names = ["id", "size", "set_id", "ranges", "counts"]
        kind = pa.list_(pa.int64())
        id_type = None
        for batch in batches:
            id_type = batch.column(0).type
            sizes, ids, ranges = [], [], []
            for s in shingle_sets(batch.column(1), words):
                sizes.append(len(s))
                ids.append(set_id(s))
                ranges.append(_ranges(s))
                np.add.at(counts, (s >> np.uint64(64 - _COUNT_BITS)).astype(np.int64), 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), pa.array(ranges, pa.binary()), pa.nulls(len(ids), kind)], names
            )
        if id_type is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(1, id_type), pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()), pa.array([counts], kind)], names
            )

    return run


def _prefixes(words: int, percent: int, frequency: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows of ``(gram, set_id, size, place)`` for the prefix of each text's set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams, ids, sizes, places = [], [], [], []
            for s in shingle_sets(batch.column(0), words):
                if not len(s):
                    continue
                keep = len(s) - -(-percent * len(s) // 100) + 1
                order = np.argsort(frequency[s >> np.uint64(64 - _COUNT_BITS)], kind="stable")[:keep]
                grams.append(s[order])
                ids.append(np.full(keep, set_id(s)))
                sizes.append(np.full(keep, len(s)))
                places.append(np.arange(keep))
            if grams:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(grams).view(np.int64))] + [pa.array(np.concatenate(x), t) for x, t in ((ids, pa.int64()), (sizes, pa.int32()), (places, pa.int32()))],
                    ["gram", "set_id", "size", "place"],
                )

    return run


def _whole_sets(words: int, wanted: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows of ``(set_id, size, grams)`` for the sets that pass the filter of wanted ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            found = []
            for s in shingle_sets(batch.column(0), words):
                if len(s) and (key := set_id(s)) not in seen and passes(wanted, np.array([key]).view(np.uint64))[0]:
                    seen.add(key)
                    found.append((key, s))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([k for k, _ in found], pa.int64()),
                    pa.array([len(s) for _, s in found], pa.int32()),
                    pa.array([s.view(np.int64) for _, s in found], pa.list_(pa.int64())),
                ],
                ["set_id", "size", "grams"],
            )

    return run


def _wanted(found: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows whose ``set_id``, the first column, passes the filter."""
    for batch in batches:
        yield batch.filter(pa.array(passes(found, batch.column(0).to_numpy().view(np.uint64))))


def _close_enough(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The pairs whose counts by hash range leave room for an overlap that links them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, 1 << _RANGE_BITS) for c in ("ranges_a", "ranges_b"))
            least = np.minimum(x, y)
            sizes = batch.column("size_a").to_numpy() + batch.column("size_b").to_numpy()
            # 255 stands for any larger count, which bounds nothing.
            may = (least.sum(axis=1, dtype=np.int64) * (100 + percent) >= percent * sizes) | (least.max(axis=1, initial=0) == 255)
            yield batch.select(["a", "b"]).filter(pa.array(may))

    return run


def _sides(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` of set ids ``(a, b)`` with the columns of both sets, named by side."""
    for side in "ab":
        own = sets.select(*(F.col(c).alias(side if c == "set_id" else f"{c}_{side}") for c in sets.columns))
        pairs = pairs.join(own, side)
    return pairs


def _verified(pairs: DataFrame, sets: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of set ids that link: those that pass the suffix filter, compared on their whole sets."""
    context = texts.sparkSession.sparkContext

    def ids_in(some: DataFrame):
        return context.broadcast(bit_filter(some.select(F.explode(F.array("a", "b")).alias("set_id")), "set_id"))

    near = ids_in(pairs)
    counted = sets.where("size > 0").select("set_id", "size", "ranges")
    counted = counted.mapInArrow(lambda batches: _wanted(near.value, batches), counted.schema).dropDuplicates(["set_id"])
    likely = stored(_sides(pairs, counted).mapInArrow(_close_enough(percent), "a long, b long"), "likely-pairs")

    wanted = ids_in(likely)
    whole = texts.mapInArrow(lambda batches: _whole_sets(words, wanted.value)(batches), "set_id long, size int, grams array<long>").dropDuplicates(["set_id"])
    both = F.size(F.array_intersect("grams_a", "grams_b"))
    return _sides(likely, whole).where(both * (100 + percent) >= F.lit(percent) * (F.col("size_a") + F.col("size_b"))).select("a", "b")


def _may_link(percent: int) -> str:
    """Length and positional filter for two prefix entries ``x`` and ``y`` of one n-gram."""
    return f"least(x.size - x.place, y.size - y.place) * {100 + percent} >= {percent} * (x.size + y.size)"


def _hub_pairs(shared: DataFrame, percent: int) -> DataFrame:
    """Each set with the most widely shared one under each of its prefix n-grams."""
    width = shared.groupBy("set_id").agg(F.count("*").alias("width"))
    hubs = (
        shared.join(width, "set_id")
        .groupBy("gram")
        .agg(F.max(F.struct("width", "set_id", "size", "place")).alias("y"))
    )
    return (
        shared.select("gram", F.struct("set_id", "size", "place").alias("x"))
        .join(hubs, "gram")
        .where("x.set_id <> y.set_id")
        .where(_may_link(percent))
        .select(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b"))
        .distinct()
    )


def _other_pairs(shared: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """All pairs with a prefix n-gram in common that are in different groups and may link.

    Entries of one n-gram with the same group, size and place are compared as one class,
    so a hot n-gram costs the square of its classes, not of its sets.
    """
    entries = shared.join(groups, F.col("set_id") == F.col("node"), "left").select(
        *shared.columns, F.coalesce("root", "set_id").alias("root")
    )
    mixed = entries.groupBy("gram").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    entries = stored(entries.join(mixed.select("gram"), "gram", "left_semi"), "prefix-entries")
    key = ["gram", "root", "size", "place"]
    classes = entries.select(key).distinct()
    x, y = (classes.select("gram", F.struct("root", "size", "place").alias(side)) for side in "xy")
    met = x.join(y, "gram").where("x.root < y.root").where(_may_link(percent))
    for side in "xy":
        own = entries.select("gram", *(F.col(c).alias(f"{c}_{side}") for c in (*key[1:], "set_id")))
        met = met.join(own, [met["gram"] == own["gram"], *(F.col(f"{side}.{c}") == F.col(f"{c}_{side}") for c in key[1:])]).drop(own["gram"])
    return met.select(F.least("set_id_x", "set_id_y").alias("a"), F.greatest("set_id_x", "set_id_y").alias("b")).distinct()


def ngram_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS, percent: int = PERCENT
) -> DataFrame:
    """One row per document: ``id_col``, ``n_shingles``, ``component_id``, ``set_id``.

    ``component_id`` is the smallest id that links lead to, the own one included.
    A document without words has no n-grams and links with nothing.  Rows
    that repeat an id or a whole row stay rows of their own; equal texts are in one component
    whatever their ids.  A null id stays null and never names a component.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    texts = rows.select("text")
    id_type = rows.schema["id"].dataType.simpleString()
    first = stored(rows.mapInArrow(_sets_and_counts(words), f"id {id_type}, size long, set_id long, ranges binary, counts array<long>"), "shingle-sets")
    sets = first.where("counts is null").drop("counts")

    counted = first.where("counts is not null").select(F.posexplode("counts").alias("at", "n")).groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(1 << _COUNT_BITS, dtype=np.int64)
    frequency[counted["at"].to_numpy()] = counted["n"].to_numpy()
    order = spark.sparkContext.broadcast(frequency)

    entries = texts.mapInArrow(lambda batches: _prefixes(words, percent, order.value)(batches), "gram long, set_id long, size int, place int")
    twice = stored(entries.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram"), "shared-grams")
    shared = stored(entries.join(twice, "gram").distinct(), "shared-prefixes")

    tried = stored(_hub_pairs(shared, percent), "hub-pairs")
    links = stored(_verified(tried, sets, texts, words, percent), "hub-links")
    rest = _other_pairs(shared, components(links), percent).join(tried, ["a", "b"], "left_anti")
    more = _verified(stored(rest, "other-pairs"), sets, texts, words, percent)
    groups = components(links.union(more))

    rooted = sets.drop("ranges").join(groups, F.col("set_id") == F.col("node"), "left").withColumn("root", F.coalesce("root", "set_id"))
    lowest = rooted.where("size > 0").groupBy("root").agg(F.min("id").alias("lowest"))
    return rooted.join(lowest, "root", "left").select(
        F.col("id").alias(id_col),
        F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("lowest")).otherwise(F.col("id")).alias("component_id"),
        "set_id",
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return ngram_groups(read_corpus(spark, tables_dir, "documents"))
