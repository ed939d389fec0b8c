"""A linear toxicity classifier on character n-grams scaled by naive Bayes log-count ratios.

An n-gram's ratio compares the share of toxic documents that hold it with the
share of others.  The n-grams whose ratios stand out most from chance become features; a
feature present in a text has its ratio as value, and a logistic regression weighs
the features.  Only the text counts, so copies of a text score the same.

The model is fitted on about ``TRAINING_ROWS`` labelled documents, chosen by a hash of their
ids.  Every document is scored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wagegrid.llm.common import held_out, in_parts, read_corpus, stored
from wagegrid.session import ship_package

N = 5
TRAINING_ROWS = 40_000
FEATURES = 2048
# Standard errors by which a ratio has to differ from 0.
_STANDS_OUT = 4.0
_PENALTY = 1e-4
_BITS = 19
_MASK = (1 << _BITS) - 1
_BLANKS = bytes(32 if 9 <= b <= 13 else b for b in range(256))


def _held(texts: pa.Array, wanted: np.ndarray | None = None) -> np.ndarray:
    """The n-gram buckets in each text once, as ``place of the text << _BITS | bucket``, ascending.

    N-grams are ``N`` bytes long and lie within a word and the blanks at its ends.
    """
    own = [t or b"" for t in texts.cast(pa.binary()).to_pylist()]
    joined = b" ".join([b"", *own, b""]).lower().translate(_BLANKS)
    chars = np.frombuffer(joined, np.uint8)
    if len(chars) < N:
        return np.empty(0, np.int64)
    blank = chars == 32
    inner = np.zeros(len(chars) - N + 1, dtype=bool)
    for k in range(1, N - 1):
        inner |= blank[k : k + len(inner)]
    starts = np.flatnonzero(~inner)
    code = np.zeros(len(starts), dtype=np.uint64)
    for k in range(N):
        code |= chars[starts + k].astype(np.uint64) << np.uint64(8 * k)
    buckets = (code * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _BITS)).astype(np.int64)
    text = np.repeat(np.arange(len(own)), [len(t) + 1 for t in own])[starts]
    if wanted is not None:
        text, buckets = text[wanted[buckets]], buckets[wanted[buckets]]
    return np.unique(text << _BITS | buckets)


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of either class that hold each bucket, summed over the task's rows."""
    counts = np.zeros((2, 1 << _BITS), dtype=np.int64)
    for batch in in_parts(batches):
        held, labels = _held(batch.column(1)), batch.column(0).to_numpy()
        for label in (0, 1):
            own = held[labels[held >> _BITS] == label] & _MASK
            counts[label] += np.bincount(own, minlength=1 << _BITS)
    at = np.flatnonzero(counts.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[0, at]), pa.array(counts[1, at])], ["bucket", "clean", "toxic"])


def _ratios(counts: pa.Table, clean: int, toxic: int) -> dict[int, float]:
    """The log-count ratios of the buckets that stand out most, measured in standard errors."""
    with_it = [counts[c].to_numpy() + 0.5 for c in ("clean", "toxic")]
    ratio = np.log(with_it[1] / (toxic + 1)) - np.log(with_it[0] / (clean + 1))
    strength = np.abs(ratio) / np.sqrt(1 / with_it[0] + 1 / with_it[1])
    buckets = counts["bucket"].to_numpy()
    top = np.lexsort((buckets, -strength))[:FEATURES]
    top = top[strength[top] >= _STANDS_OUT]
    return dict(zip(buckets[top].tolist(), ratio[top].tolist(), strict=True))


def _marked(buckets: Iterable[int]) -> np.ndarray:
    marks = np.zeros(1 << _BITS, dtype=bool)
    marks[list(buckets)] = True
    return marks


def _present(features: list[int]):
    """Rows of ``(label, held)``: the features in each text, as strings."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = _marked(features)
        for batch in in_parts(batches):
            held = _held(batch.column(1), wanted)
            borders = np.searchsorted(held >> _BITS, np.arange(batch.num_rows + 1)).astype(np.int32)
            names = pa.array(held & _MASK).cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(borders), names)], ["label", "held"])

    return run


def fit_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic") -> tuple[float, dict[int, float]]:
    """The bias and the weight of each n-gram bucket, learnt from texts with labels 0 and 1.

    Rows without a label are left out; a null text is an empty one.  If one
    of the labels is missing there are no weights, and the bias stands for the share of toxic texts.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.select(F.col(label_col).cast("int").alias("label"), F.col(text_col).alias("text")).where("label in (0, 1)")
    sizes = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.count("*").alias("n")).collect()}
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    bias = log((toxic + 0.5) / (clean + 1.5))
    if not (clean and toxic):
        return bias, {}
    counts = rows.mapInArrow(_count, "bucket long, clean long, toxic long").groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    ratios = _ratios(counts.toArrow(), clean, toxic)
    if not ratios:
        return bias, {}
    held = stored(rows.mapInArrow(_present(list(ratios)), "label int, held array<string>"), "toxicity-features")
    present = CountVectorizerModel.from_vocabulary([str(b) for b in ratios], "held", "present")
    scaled = ElementwiseProduct(scalingVec=Vectors.dense(list(ratios.values())), inputCol="present", outputCol="scaled")
    regression = LogisticRegression(featuresCol="scaled", labelCol="label", regParam=_PENALTY, standardization=False, maxIter=50)
    fitted = regression.fit(scaled.transform(present.setBinary(True).transform(held)))
    weights = zip(ratios.items(), fitted.coefficients.toArray().tolist(), strict=True)
    return float(fitted.intercept), {b: ratio * w for (b, ratio), w in weights}


def score_toxicity(docs: DataFrame, model: tuple[float, dict[int, float]], text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability that the text is toxic.

    A null or empty text has the score of the bias.  A column named ``score`` is replaced; all
    others and repeated rows stay as they are.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.drop("score")
    place = docs.columns.index(text_col)
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bias, weights = shared.value
        wanted, values = _marked(weights), np.zeros(1 << _BITS)
        values[list(weights)] = list(weights.values())
        for batch in in_parts(batches):
            held = _held(batch.column(place), wanted)
            odds = bias + np.bincount(held >> _BITS, weights=values[held & _MASK], minlength=batch.num_rows)
            scores = 1 / (1 + np.exp(-np.maximum(-700.0, odds)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, "score"])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())]))


def with_labels(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, id_col: str = "doc_id") -> DataFrame:
    """The documents of about ``rows`` of the labels, or of all if there are fewer.

    So few labels fit into every task, and no text has to be moved to meet its label.
    """
    share = rows / max(1, labels.count())
    chosen = labels.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < share * 1_000_000)
    return docs.join(F.broadcast(chosen), id_col)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learnt from labels of four fifths of them."""
    outside = held_out("doc_id", 5, 0)
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_corpus(spark, tables_dir, "labels").select("doc_id", "toxic").where(~outside & F.col("toxic").isNotNull())
    scored = score_toxicity(docs, fit_toxicity(with_labels(docs, labels)))
    return scored.select("doc_id", outside.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
