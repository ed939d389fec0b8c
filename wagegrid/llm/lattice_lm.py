"""A language model of subword pieces that sums over all ways to cut a text.

The pieces are those of an existing vocabulary.  Its scores, which rank the pieces, give
their first probabilities by Zipf's law; one round of expectation maximisation on
the training texts then fits them to the corpus.  A word's probability is the sum over
all segmentations, by a forward recursion in log space, and a text's the product over
its words and one end.

No piece spans two words, so the recursion runs once per distinct word.  The most
frequent words, a fixed number, go to all tasks; texts are joined with the
word table for the others only.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from math import exp, fsum, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagegrid.llm.common import held_out, read_corpus, stored
from wagegrid.llm.pieces import Pieces, load_pieces, tokenizer_path
from wagegrid.session import ship_package

FREQUENT_WORDS = 200_000
_COUNTED_AT_ONCE = 1_000_000
# Longer words are always joined, which bounds the size of the frequent words' table.
_LONGEST_FREQUENT = 64
_LN10 = log(10)
# The end of a text, which no word equals.
END = ""


class Lattice:
    """Log probabilities of pieces, and the sums over segmentations that follow from them."""

    def __init__(self, logs: dict[str, float], byte_logs: list[float]):
        self.byte_logs = byte_logs
        self.known = logs
        # Every prefix of a piece, so that a search can stop where no piece goes on.
        self.table: dict[str, float | None] = {p[:i]: None for p in logs for i in range(1, len(p))}
        self.table |= logs

    def forward(self, word: str, edges: list | None = None) -> list[float]:
        """By place, the log probability of all segmentations up to there.

        Characters without a piece count as their UTF-8 bytes.  ``edges``
        collects ``(begin, end, piece, log probability)`` of all pieces on the way.
        """
        table, size = self.table, len(word)
        terms: list[list[float]] = [[] for _ in range(size + 1)]
        terms[0].append(0.0)
        total = []
        for begin in range(size + 1):
            own = terms[begin]
            if len(own) == 1:
                here = own[0]
            elif own:
                top = max(own)
                here = top + log(sum([exp(t - top) for t in own]))
            else:
                here = float("-inf")
            total.append(here)
            if begin < size and word[begin] not in self.known:
                score = sum(self.byte_logs[b] for b in word[begin].encode())
                terms[begin + 1].append(here + score)
                if edges is not None:
                    edges.append((begin, begin + 1, None, score))
            for end in range(begin + 1, size + 1):
                piece = word[begin:end]
                score = table.get(piece, 1.0)
                if score is None:
                    continue
                if score > 0:
                    break
                terms[end].append(here + score)
                if edges is not None:
                    edges.append((begin, end, piece, score))
        return total

    def add_expected(self, word: str, times: int, counts: dict[str, float], byte_counts: list[float]) -> None:
        """Add how often each piece is expected in ``times`` occurrences of a word."""
        edges: list[tuple] = []
        ahead = self.forward(word, edges)
        behind = [0.0] * (len(word) + 1)  # relative to the whole, so that long words don't underflow
        behind[-1] = float(times)
        for begin, end, piece, score in reversed(edges):
            # The share of what arrives at ``end`` that comes by this piece.
            share = behind[end] * exp(ahead[begin] + score - ahead[end])
            behind[begin] += share
            if piece is None:
                for b in word[begin].encode():
                    byte_counts[b] += share
            else:
                counts[piece] += share


def first_lattice(pieces: Pieces) -> tuple[Lattice, float]:
    """Probabilities by Zipf's law on the ranks of the existing scores; a byte has the last rank's."""
    order = sorted(pieces.ids, key=lambda p: (-pieces.scores[p], pieces.ids[p]))
    weights = {p: 1 / (k + 2) for k, p in enumerate(order)}
    last = 1 / (len(order) + 2)
    total = sum(weights.values()) + 257 * last
    return Lattice({p: log(w / total) for p, w in weights.items()}, [log(last / total)] * 256), log(last / total)


def _counted_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Training counts of a task's words and ends; 0 for words of held-out texts only."""

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.binary()).cast(pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"]
        )

    counts: Counter[bytes] = Counter()
    for batch in batches:
        for out, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(), strict=True):
            words = text.lower().split() if text else []
            if out:
                for w in (*words, b""):
                    counts.setdefault(w, 0)
            else:
                counts.update(words)
                counts[b""] += 1
            if len(counts) > _COUNTED_AT_ONCE:
                yield rows()
                counts.clear()
    yield rows()


def _expected(lattice: Lattice):
    """Rows of ``(piece, byte, n)``: how often a task's words are expected to use each piece."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, float] = defaultdict(float)
        byte_counts = [0.0] * 256
        for batch in batches:
            for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if word != END:
                    lattice.add_expected(" " + word, n, counts, byte_counts)
        used = [b for b in range(256) if byte_counts[b]]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([*counts, *[None] * len(used)], pa.string()),
                pa.array([*[None] * len(counts), *used], pa.int32()),
                pa.array([*counts.values(), *(byte_counts[b] for b in used)], pa.float64()),
            ],
            ["piece", "byte", "n"],
        )

    return run


def fit_lattice(counted: DataFrame, pieces: Pieces, rounds: int = 1) -> tuple[Lattice, float]:
    """Piece probabilities after ``rounds`` of expectation maximisation, and that of the end.

    ``counted`` holds ``word`` and ``n``, its occurrences.  Each piece keeps one
    occurrence's worth of its probability before, so that none becomes impossible.
    """
    context = counted.sparkSession.sparkContext
    lattice, end = first_lattice(pieces)
    ends = counted.where(F.col("word") == END).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    for _ in range(rounds):
        shared = context.broadcast(lattice)
        used = (
            counted.where("n > 0")
            .mapInArrow(lambda batches, shared=shared: _expected(shared.value)(batches), "piece string, byte int, n double")
            .groupBy("piece", "byte")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        found = {(p, b): n for p, b, n in zip(*(c.to_pylist() for c in used.columns), strict=True)}
        prior = len(lattice.known) + 257
        total = sum(found.values()) + ends + prior
        known = {p: log((found.get((p, None), 0.0) + prior * exp(s)) / total) for p, s in lattice.known.items()}
        byte_logs = [log((found.get((None, b), 0.0) + prior * exp(s)) / total) for b, s in enumerate(lattice.byte_logs)]
        lattice, end = Lattice(known, byte_logs), log((ends + prior * exp(end)) / total)
    return lattice, end


def _word_scores(lattice: Lattice, end: float):
    """Rows of ``(word, n, score)``, the natural log probability of each word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [end if w == END else lattice.forward(" " + w)[-1] for w in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(scores, pa.float64())], ["word", "n", "score"])

    return run


def _frequent_sums(table: dict[bytes, tuple[int, float]], tokens: int, distinct: int):
    """Per text the sums over its frequent words and its end, and a list of all other words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = log(tokens + distinct + 1)
        known = {w: (n > 0, log(n + 1) - size, score) for w, (n, score) in table.items()}
        for batch in batches:
            out: list[list] = [[], [], [], [], []]
            for text in batch.column(1).cast(pa.binary()).to_pylist():
                words = [*text.lower().split(), b""] if text else [b""]
                own = [k for w in words if (k := known.get(w)) is not None]
                rest = [w for w in words if w not in known]
                sums = len(words), sum(k[0] for k in own), fsum(k[1] for k in own), fsum(k[2] for k in own), rest
                for column, value in zip(out, sums, strict=True):
                    column.append(value)
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(out, kinds, strict=False)), pa.array(out[4], pa.list_(pa.binary())).cast(pa.list_(pa.string()))],
                ["row", "n_tokens", "n_known", "base", "score", "rest"],
            )

    return run


def score_texts(docs: DataFrame, model_file: str, out_col: str = "held_out", text_col: str = "text", frequent: int = FREQUENT_WORDS) -> DataFrame:
    """``docs`` without its text, with ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``.

    The model learns from the rows where ``out_col`` is not true and scores all.  ``score`` is the log10 probability
    of the text in the lattice, ``base_score`` that of a word model with add-one smoothing.
    A null or empty text consists of its end alone.  Columns with the names of results
    are replaced; all others and repeated rows stay as they are.
    """
    spark = docs.sparkSession
    ship_package(spark)
    results = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    kept = [c for c in docs.columns if c not in (*results, text_col)]
    texts = docs.select(F.coalesce(F.col(out_col), F.lit(False)), F.col(text_col))
    counted = texts.mapInArrow(_counted_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counted = stored(counted, "word-counts")
    tokens, distinct = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()

    shared = spark.sparkContext.broadcast(fit_lattice(counted, load_pieces(model_file)))
    words = stored(counted.mapInArrow(lambda batches: _word_scores(*shared.value)(batches), "word string, n long, score double"), "word-scores")
    top = words.where(F.char_length("word") <= _LONGEST_FREQUENT).orderBy(F.desc("n"), "word").limit(frequent).toArrow()
    keys = top["word"].cast(pa.binary()).to_pylist()
    table = dict(zip(keys, zip(top["n"].to_pylist(), top["score"].to_pylist(), strict=True), strict=True))
    known = spark.sparkContext.broadcast(table)

    # The row numbers are fixed by writing them, so that both uses below agree on them.
    rows = docs.select(F.struct(F.monotonically_increasing_id().alias("at"), *kept).alias("row"), F.col(text_col).alias("text"))
    sums = "row {}, n_tokens long, n_known long, base double, score double, rest array<string>".format(rows.schema["row"].dataType.simpleString())
    parts = stored(rows.mapInArrow(lambda batches: _frequent_sums(known.value, tokens, distinct)(batches), sums), "frequent-sums")

    size = log(tokens + distinct + 1)
    rare = (
        parts.select(F.col("row.at").alias("at"), F.explode("rest").alias("word"))
        .join(words, "word")
        .groupBy("at")
        .agg(
            F.count_if(F.col("n") > 0).alias("known_rest"),
            F.sum(F.log(F.col("n") + 1) - size).alias("base_rest"),
            F.sum("score").alias("score_rest"),
        )
    )
    whole = parts.join(rare, F.col("row.at") == F.col("at"), "left")
    none = F.lit(0)
    return whole.select(
        *(F.col("row")[c].alias(c) for c in kept),
        "n_tokens",
        (F.col("n_known") + F.coalesce("known_rest", none)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        ((F.col("base") + F.coalesce("base_rest", none)) / _LN10).alias("base_score"),
        ((F.col("score") + F.coalesce("score_rest", none)) / _LN10).alias("score"),
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log10 probability of every document, learnt from six sevenths of them."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "text", held_out("doc_id", 7, 2).alias("held_out"))
    return score_texts(docs, tokenizer_path("piece_bpe_32k.model"))
