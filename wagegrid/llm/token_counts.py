"""Token counts of whole texts under a byte-pair SentencePiece vocabulary.

Merging is what costs time, and most words of a text need none: the merges
of many vocabulary strings end in that string itself.  That is proved once per vocabulary
by merging every string in it.  Words found among the proved strings count as one
token; only the others are merged, once per task for each distinct word.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagegrid.llm.common import read_corpus
from wagegrid.llm.pieces import MARK, MARKED_WORD, Pieces, load_pieces, tokenizer_path
from wagegrid.session import ship_package

TOKEN_LIMIT = 4096
# Words remembered by a task; beyond these it starts afresh.
_REMEMBERED = 400_000


def merged_length(word: str, pieces: Pieces) -> int:
    """Number of tokens after merging neighbours, best score first and leftmost among equals.

    A character outside the vocabulary counts as one token for each of its UTF-8 bytes.
    """
    scores = pieces.scores
    parts: list[str | None] = list(word)
    after = list(range(1, len(parts) + 1))
    before = list(range(-1, len(parts) - 1))
    queue = [
        (-scores[pair], i, pair)
        for i in range(len(parts) - 1)
        if (pair := word[i : i + 2]) in scores
    ]
    heapq.heapify(queue)
    while queue:
        _, i, pair = heapq.heappop(queue)
        j = after[i]
        if parts[i] is None or j >= len(parts) or parts[i] + parts[j] != pair:
            continue  # one of the two has merged since
        parts[i], parts[j] = pair, None
        after[i] = after[j]
        if after[i] < len(parts):
            before[after[i]] = i
        for left in (before[i], i):
            if left >= 0 and after[left] < len(parts):
                pair = parts[left] + parts[after[left]]
                if pair in scores:
                    heapq.heappush(queue, (-scores[pair], left, pair))
    return sum(1 if p in scores else len(p.encode()) for p in parts if p is not None)


def whole_tokens(pieces: Pieces) -> frozenset[str]:
    """The vocabulary strings whose own merges end in a single token."""
    return frozenset(p for p in pieces.ids if merged_length(p, pieces) == 1)


class _Lengths(dict):
    """Token counts of words: 1 for whole tokens, merged at first sight for the others."""

    def __init__(self, pieces: Pieces, whole: frozenset[str]):
        super().__init__(dict.fromkeys(whole, 1))
        self.pieces, self.whole = pieces, whole

    def __missing__(self, word: str) -> int:
        if len(self) > len(self.whole) + _REMEMBERED:
            self.clear()
            self.update(dict.fromkeys(self.whole, 1))
        self[word] = n = merged_length(word, self.pieces)
        return n


def count_tokens(
    docs: DataFrame,
    model_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    limit: int = TOKEN_LIMIT,
) -> DataFrame:
    """``id_col``, ``n_bytes``, ``n_tokens`` and ``over_limit`` for every row of ``docs``.

    A null text counts as empty: 0 bytes and 0 tokens.  Repeated rows stay; null ids
    stay null; other columns are ignored.  No begin or end tokens are counted, and strings that look
    like special tokens are ordinary text.
    """
    spark = docs.sparkSession
    ship_package(spark)
    pieces = load_pieces(model_file)
    shared = spark.sparkContext.broadcast((pieces, whole_tokens(pieces)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length = _Lengths(*shared.value)
        for batch in batches:
            counts = [
                sum(map(length.__getitem__, MARKED_WORD.findall(" " + text.replace(MARK, " "))))
                if text
                else 0
                for text in batch.column(2).to_pylist()
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts, pa.int64())],
                ["id", "n_bytes", "n_tokens"],
            )

    rows = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
        F.col(text_col).alias("text"),
    )
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {id_type}, n_bytes long, n_tokens long").select(
        F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document under the 32k byte-pair vocabulary."""
    docs = read_corpus(spark, tables_dir, "documents")
    return count_tokens(docs, tokenizer_path("piece_bpe_32k.model"))
