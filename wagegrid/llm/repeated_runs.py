"""Passages that repeat themselves with a fixed period, and texts with one period of each kept.

A run is a stretch of consecutive words in which every word equals the one ``period`` words before
it, at least three periods long.  The search goes through the words once and keeps the length of the match at
the lag where the word and those before it last occurred.  A lag that the next word breaks ends
its run, which is then complete.

Common words have many earlier occurrences, nearly all of no use.  So a word is looked up together
with the words before it, as a window.  Inside a run, the latest earlier occurrence of a window no
shorter than the period lies exactly one period back.  Windows of 8, 16, 32, ... words
therefore find the periods up to 8, from 9 to 16, from 17 to 32 and so on, each with one occurrence a word.  A
text where no window repeats is done after the first size.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from wagegrid.llm.common import in_parts
from wagegrid.session import ship_package

# A run has at least this many words, and three periods.
FEWEST_WORDS = 24
# The smallest window: a run of 24 words with a period of 8 or less holds it twice.
_FIRST_WINDOW = 8

Run = tuple[int, int, int]
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_RUN_TYPE = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
_ADDED = [
    T.StructField("runs", T.ArrayType(_RUN_TYPE)),
    T.StructField("strongest", _RUN_TYPE),
    T.StructField("collapsed", T.StringType()),
]


def _window_lags(words: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For windows of 8, 16, ... words: how far before each one its latest equal starts, 0 for none.

    ``words`` numbers equal words alike, below its own length.  Windows get such numbers
    too, from those of their halves.
    """
    size, names = 1, words
    while 3 * size < len(words):
        pairs = names[:-size] * len(words) + names[size:]
        size *= 2
        order = np.argsort(pairs, kind="stable")
        equal = pairs[order[1:]] == pairs[order[:-1]]
        if not equal.any():
            return
        names = np.empty_like(pairs)
        names[order] = np.concatenate(([0], np.cumsum(~equal)))
        if size >= _FIRST_WINDOW:
            lags = np.zeros_like(pairs)
            lags[order[1:][equal]] = np.diff(order)[equal]
            yield size, lags


def find_runs(words: list[bytes]) -> list[Run]:
    """``start, length, period`` of every run, by start, then period."""
    if len(words) < FEWEST_WORDS:
        return []
    numbers: dict[bytes, int] = {}
    numbered = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    runs = []
    for size, lags in _window_lags(numbered):
        shortest = 1 if size == _FIRST_WINDOW else size // 2 + 1
        places = np.flatnonzero((lags >= shortest) & (lags <= size))
        active, length, last = 0, 0, -1
        for place, lag in zip([*places.tolist(), -1], [*lags[places].tolist(), 0]):
            if lag == active and place == last + 1:
                length += 1
            else:
                if length >= max(FEWEST_WORDS, 3 * active):
                    runs.append((last + size - length, length, active))
                active, length = lag, lag + size
            last = place
    return sorted(runs, key=lambda run: (run[0], run[2]))


def without_repeats(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words outside of runs, and those of each run's first period that no other run repeats."""
    if not runs:
        return words
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return [words[i] for i in np.flatnonzero(kept)]


def _strength(run: Run) -> tuple[Fraction, int, int]:
    start, length, period = run
    return Fraction(length, period), -start, -period


def collapse_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``runs``, the ``strongest`` of them and the ``collapsed`` text.

    Words are what spaces and U+0009 to U+000D separate; ``start`` counts them from 0.  The strongest run
    has the most periods, at a tie the smallest start, then period; it is null without runs.  ``collapsed`` joins the
    words that are kept with single spaces; null, empty and blank texts give an empty one.
    Columns of ``docs`` with these three names are replaced; all others and repeated rows
    stay as they are.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop(*(field.name for field in _ADDED))
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            found, strongest, collapsed = [], [], []
            for text in batch.column(place).to_pylist():
                words = (text or "").encode().split()
                runs = find_runs(words)
                found.append([dict(zip(_RUN.names, r)) for r in runs])
                strongest.append(dict(zip(_RUN.names, max(runs, key=_strength))) if runs else None)
                collapsed.append(b" ".join(without_repeats(words, runs)).decode())
            added = [pa.array(found, pa.list_(_RUN)), pa.array(strongest, _RUN), pa.array(collapsed, pa.string())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, *(f.name for f in _ADDED)])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, *_ADDED]))
