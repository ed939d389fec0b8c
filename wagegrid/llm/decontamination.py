"""Finding and removing passages of benchmark items in documents.

The normalised items of a benchmark go into one generalised suffix automaton, whose
states stand for the word sequences that occur in them.  Each document's
words are streamed through it; the automaton then knows, at each word, the longest
sequence ending there that some item contains.  Where that is as long as a
window, the window's words are hit.

Benchmarks are small next to the documents, but nothing says how small: items
are dealt into blocks of a bounded number of words, each with an automaton of
its own, and documents pass one block after the other without being moved.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wagegrid.llm.common import read_corpus
from wagegrid.session import ship_package

WINDOW = 10
BLOCK_WORDS = 100_000
# A document with a larger share of its words hit is not worth cutting.
MOST_HIT = 0.5

# Byte by byte: letters lower-cased, digits and bytes above 127 kept, all others a space.
_NORMAL = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b > 0x7F else 0x20
    for b in range(256)
)
_WORD = re.compile(rb"[^ ]+")
_PAIR_BITS = 22


@dataclass
class Automaton:
    """A generalised suffix automaton over word numbers, with the windows of its items marked."""

    window: int
    words: dict[bytes, int] = field(default_factory=dict)
    step: list[dict[int, int]] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    length: list[int] = field(default_factory=lambda: [0])
    # By state: the window length and the items with a window that ends there.
    marks: dict[int, dict[int, set]] = field(default_factory=lambda: defaultdict(lambda: defaultdict(set)))
    shortest: int = 1 << 30

    def _state(self, length: int, step: dict[int, int], link: int) -> int:
        self.length.append(length)
        self.step.append(step)
        self.link.append(link)
        return len(self.length) - 1

    def _split(self, at: int, word: int, to: int) -> int:
        """The state for exactly the sequences one word longer than those of ``at``."""
        if self.length[to] == self.length[at] + 1:
            return to
        copy = self._state(self.length[at] + 1, dict(self.step[to]), self.link[to])
        self.link[to] = copy
        while at >= 0 and self.step[at].get(word) == to:
            self.step[at][word] = copy
            at = self.link[at]
        return copy

    def _append(self, last: int, word: int) -> int:
        if word in self.step[last]:
            return self._split(last, word, self.step[last][word])
        new = self._state(self.length[last] + 1, {}, 0)
        at = last
        while at >= 0 and word not in self.step[at]:
            self.step[at][word] = new
            at = self.link[at]
        if at >= 0:
            self.link[new] = self._split(at, word, self.step[at][word])
        return new

    def holder(self, state: int, length: int) -> int:
        """The state of the last ``length`` words of a sequence that ends in ``state``."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    @classmethod
    def of(cls, items: list[tuple[str | None, bytes]], window: int) -> Automaton:
        """The automaton of normalised items; one of fewer words than a window is a window itself."""
        made = cls(window)
        numbered = [(i, [made.words.setdefault(w, len(made.words)) for w in text.split()]) for i, text in items]
        for _, words in numbered:
            last = 0
            for w in words:
                last = made._append(last, w)
        for item, words in numbered:
            size, state = min(window, len(words)), 0
            for n, w in enumerate(words, 1):
                state = made.step[state][w]
                if n >= size:
                    made.marks[made.holder(state, size)][size].add(item)
                    made.shortest = min(made.shortest, size)
        made.marks = {k: dict(v) for k, v in made.marks.items()}
        return made

    def pairs(self) -> np.ndarray:
        """A bit for each hash of two words that follow each other in some item."""
        found = np.zeros(1 << _PAIR_BITS, dtype=bool)
        for first in self.step[0].items():
            after = np.fromiter(self.step[first[1]], dtype=np.int64)
            found[_pair(np.int64(first[0]), after)] = True
        return found

    def matches(self, words: np.ndarray) -> Iterator[tuple[int, int, set]]:
        """``(begin, end, items)`` of every window that occurs in ``words``."""
        state = matched = 0
        for end, w in enumerate(words.tolist(), 1):
            while state and w not in self.step[state]:
                state = self.link[state]
                matched = self.length[state]
            if w in self.step[state]:
                state = self.step[state][w]
                matched += 1
            if matched < self.shortest:
                continue
            at = state
            while at > 0:
                for size, items in self.marks.get(at, {}).items():
                    if size <= matched:
                        yield end - size, end, items
                at = self.link[at]


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first * 0x9E3779B1 + second * 0x85EBCA77) & ((1 << _PAIR_BITS) - 1)


def find_windows(words: list[bytes], automaton: Automaton, pairs: np.ndarray) -> tuple[list[list[int]], set]:
    """Merged word ranges of ``words`` that windows cover, and the items of these windows.

    Only stretches in which each two neighbours also follow each other in some item are streamed.
    """
    known = np.fromiter((automaton.words.get(w, -1) for w in words), dtype=np.int64, count=len(words))
    joined = (known[1:] >= 0) & (known[:-1] >= 0) & pairs[_pair(known[:-1], known[1:])]
    borders = np.flatnonzero(~joined) + 1
    begins, ends = np.append(0, borders), np.append(borders, len(known))
    long = (ends - begins >= automaton.shortest) & (known[begins] >= 0)
    spans, items = [], set()
    for begin, end in zip(begins[long].tolist(), ends[long].tolist(), strict=True):
        for first, last, found in automaton.matches(known[begin:end]):
            items |= found
            first, last = begin + first, begin + last
            while spans and spans[-1][1] >= first:
                first = min(first, spans.pop()[0])
            spans.append([first, last])
    return spans, items


def _without(text: bytes, spans: list[list[int]]) -> str:
    """``text`` without the words of ``spans`` and what stands between them."""
    places = [m.span() for m in _WORD.finditer(text.translate(_NORMAL))]
    kept, at = [], 0
    for first, last in spans:
        kept.append(text[at : places[first][0]])
        at = places[last - 1][1]
    return b"".join([*kept, text[at:]]).decode()


_FOUND = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("spans", T.ArrayType(T.ArrayType(T.IntegerType()))),
        T.StructField("items", T.ArrayType(T.StringType())),
        T.StructField("clean_text", T.StringType()),
    ]
)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """``docs`` with a struct ``found``: ``n_words``, ``spans``, ``items``, ``clean_text``.

    ``spans`` are the ranges of words hit, end exclusive, in order and apart; ``items`` the
    ids of the items found, distinct; ``clean_text`` the text without the spans.
    A null or empty text has no words; items without words match nothing; an item without an id
    is found but not listed.  A column named ``found`` is replaced; all others and repeated rows stay.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).cast("binary").alias("text")).where("text is not null")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = 1 + size // (2 * block_words)  # a word and its space take two bytes at least
    docs = docs.drop("found")
    place = docs.columns.index(text_col)
    added = T.StructType([*docs.schema.fields, T.StructField("found", _FOUND)])
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).toArrow()
        automaton = Automaton.of(
            [(i, t.translate(_NORMAL)) for i, t in zip(*(c.to_pylist() for c in rows.columns), strict=True)], window
        )
        shared = spark.sparkContext.broadcast((automaton, automaton.pairs()))
        docs = docs.mapInArrow(_search(shared, place, added), added)
    return docs


def _search(shared, place: int, schema: T.StructType):
    """One block's search; what earlier blocks found is in the column ``found``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        automaton, pairs = shared.value
        kind = to_arrow_type(schema["found"].dataType)
        for batch in batches:
            texts = batch.column(place).cast(pa.binary()).to_pylist()
            before = batch.column("found").to_pylist() if "found" in batch.schema.names else [None] * len(texts)
            found = []
            for text, old in zip(texts, before, strict=True):
                words = text.translate(_NORMAL).split() if text else []
                spans, items = find_windows(words, automaton, pairs) if words else ([], set())
                if old:
                    spans, items = _merged(spans + old["spans"]), items | set(old["items"])
                clean = _without(text, spans) if spans else text.decode() if text is not None else None
                found.append({"n_words": len(words), "spans": spans, "items": sorted(items - {None}), "clean_text": clean})
            columns = [c for c, n in zip(batch.columns, batch.schema.names, strict=True) if n != "found"]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(found, kind)], schema.names)

    return run


def _merged(spans: list[list[int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1][1] = max(out[-1][1], last)
        else:
            out.append([first, last])
    return out


def hit_words() -> Column:
    """The number of words that the column ``found`` has as hit."""
    return F.expr("aggregate(found.spans, 0L, (n, s) -> n + s[1] - s[0])")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and which items these are from."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontaminate(docs, read_corpus(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "found.n_words",
        hit_words().alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("found.items"), ","), 256).alias("items_sha256"),
        (F.size("found.spans") > 0).alias("contaminated"),
    )
