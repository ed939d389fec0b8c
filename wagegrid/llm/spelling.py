"""Spelling variants: words one letter apart, and the more common word that each probably stands for.

Comparing all words with each other is out of question, and so is looking up every string one edit
away in the full alphabet.  Here letters are first hashed to a few symbols.  Words one edit apart are then at most
one edit apart as reduced words too, and a reduced word has few neighbours: they are all
generated and joined with the reduced vocabulary.  The words behind each match are compared as they were.

The vocabulary grows with the texts and takes many times the size of its compressed files in memory.  So
the joins ask for a merge of sorted rows, which never gathers a whole table on the driver.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagegrid.llm.common import bit_filter, in_parts, passes, stored
from wagegrid.session import ship_package

FEWEST_LETTERS = 5
FEWEST_USES = 3
# How many times as often a word has to occur as its variant.
MORE_COMMON = 2
SYMBOLS = 8

# Letters are A to Z and U+00C0 to U+00FF; of these only A to Z are lower-cased.
_LETTERS = bytes(c if c >= 0xC0 or 97 <= c <= 122 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))
# Any odd numbers do.  The second one brings the first letters into the high bits of a code.
_BASE, _SPREAD = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
_LETTERS_AT_ONCE = 1 << 18
_COUNTED_AT_ONCE = 200_000


def letter_runs(text: str | None) -> list[str]:
    """The words of a text: its longest runs of letters, with A to Z in lower case."""
    return (text or "").encode("latin-1", "replace").translate(_LETTERS).decode("latin-1").split()


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word, n``: the words of at least five letters that occur three times or more in all texts."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in in_parts(batches):
            for text in batch.column(0).to_pylist():
                counts.update(letter_runs(text))
            if len(counts) > _COUNTED_AT_ONCE:
                yield _counted(counts)
                counts.clear()
        yield _counted(counts)

    counted = docs.select(text_col).mapInArrow(run, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= FEWEST_USES)


def _counted(counts: Counter[str]) -> pa.RecordBatch:
    words = [w for w in counts if len(w) >= FEWEST_LETTERS]
    return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([counts[w] for w in words], pa.int64())], ["word", "n"])


def _reduced(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of equal length together: their places in ``words``, and their symbols, 1 to SYMBOLS, one row a word."""
    by_length = defaultdict(list)
    for place, word in enumerate(words):
        by_length[len(word)].append(place)
    for length, places in by_length.items():
        step = max(1, _LETTERS_AT_ONCE // length)
        for start in range(0, len(places), step):
            some = places[start : start + step]
            letters = np.frombuffer("".join(words[p] for p in some).encode("utf-32-le"), np.uint32)
            yield np.array(some), (letters % SYMBOLS + 1).astype(np.uint64).reshape(len(some), length)


def _powers(size: int) -> np.ndarray:
    steps = np.full(size, _BASE, np.uint64)
    steps[0] = _SPREAD
    return np.cumprod(steps, dtype=np.uint64)


def reduced_codes(words: list[str]) -> np.ndarray:
    """One 64-bit code for each word, the same for words that are equal when reduced."""
    codes = np.zeros(len(words), np.uint64)
    for places, symbols in _reduced(words):
        codes[places] = (symbols * _powers(symbols.shape[1])).sum(axis=1, dtype=np.uint64)
    return codes


def neighbour_codes(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Codes of every reduced word within one edit of each of ``words``, in blocks of ``places, codes``.

    A code has a row for each letter, and the place in ``words`` of its column's word stands beside it.
    """
    for places, symbols in _reduced(words):
        count, length = symbols.shape
        powers = _powers(length + 1)
        # What the letters from each place on add to a code if they stay, or move by one place.
        edge = np.zeros((count, 1), np.uint64)
        total = lambda terms: np.hstack([np.cumsum(terms[:, ::-1], axis=1, dtype=np.uint64)[:, ::-1], edge])
        stay, right = total(symbols * powers[:-1]), total(symbols * powers[1:])
        left = total(symbols[:, 1:] * powers[:-2]) if length > 1 else edge
        before = stay[:, :1] - stay
        yield places, before[:, :-1] + left
        for symbol in range(1, SYMBOLS + 1):
            added = np.uint64(symbol) * powers
            yield places, before[:, :-1] + added[:-1] + stay[:, 1:]
            yield places, before + added + right


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word, near, near_n``: every pair of different words one edit apart, from both sides.

    ``vocabulary`` has distinct words as ``word`` and their counts as ``n``.
    """
    spark = vocabulary.sparkSession
    ship_package(spark)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = reduced_codes(batch.column(0).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes.view(np.int64))], ["near", "near_n", "code"])

    coded = vocabulary.select("word", "n").mapInArrow(code, "near string, near_n long, code long")
    coded = stored(coded, "reduced-vocabulary")
    # Of the generated neighbours, most are no reduced word at all and stay out of the join.
    found = spark.sparkContext.broadcast(bit_filter(coded, "code"))

    def generate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for places, codes in neighbour_codes(batch.column(0).to_pylist()):
                row, column = np.nonzero(passes(found.value, codes))
                kept.append(np.stack([places[row].astype(np.uint64), codes[row, column]]))
            if kept:
                # Several edits can lead to the same reduced word.
                places, codes = np.unique(np.hstack(kept), axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(places.astype(np.int64))), pa.array(codes.view(np.int64))], ["word", "code"]
                )

    neighbours = coded.select("near").mapInArrow(generate, "word string, code long")
    return neighbours.join(coded.hint("merge"), "code").where(F.levenshtein("word", "near", 1) == 1).select("word", "near", "near_n")


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for every word with a form: where following the forms ends.

    Each round doubles the steps taken.  Counts at least double with every step, so a
    handful of rounds reaches the end of any chain.
    """
    done, open_ = None, stored(forms.select("word", F.col("form").alias("at")), "word-forms")
    steps = open_
    while True:
        ahead = steps.select(F.col("word").alias("at"), F.col("at").alias("next"))
        moved = stored(open_.join(ahead.hint("merge"), "at", "left").select("word", F.coalesce("next", "at").alias("at"), F.col("next").isNull().alias("ended")), "word-roots")
        ended = moved.where("ended").select("word", F.col("at").alias("root"))
        done = ended if done is None else done.unionByName(ended)
        open_ = moved.where("not ended").select("word", "at")
        if open_.isEmpty():
            return done
        steps = open_.unionByName(done.select("word", F.col("root").alias("at")))


def group_variants(vocabulary: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of ``vocabulary`` (``word, n``).

    ``form`` is the most common of the words one edit away, the first in code-point order at a tie, if
    it occurs at least twice as often; else null, like its count ``form_n``.  ``root`` follows the forms to the last one and is the word itself without a
    form.  ``n_near`` counts the words one edit away.
    """
    vocabulary = stored(vocabulary.select("word", "n"), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form")))
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    form_n = -F.col("best.rank")
    common = form_n >= MORE_COMMON * F.col("n")
    words = vocabulary.join(near.hint("merge"), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, F.col("best.form")).alias("form"), F.when(common, form_n).alias("form_n"),
    )
    words = stored(words, "near-words")
    roots = _roots(words.where("form is not null"))
    return words.join(roots.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
