"""Encoding texts into vocabulary pieces by best total score, and decoding them again.

The best segmentation of a text is that of its marked words one after the
other.  A task collects the distinct marked words of a batch and sorts them: that is
the depth-first order of their trie.  Walking it, the forward scores of a
prefix that neighbouring words share are computed once and kept.  The last piece of a
prefix is sought from its end backwards, up to where no piece ends that way.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wagegrid.llm.common import in_parts, read_corpus
from wagegrid.llm.pieces import MARKED_WORD, Pieces, load_pieces, tokenizer_path
from wagegrid.session import ship_package

# What an unknown character scores below the worst piece.
_UNKNOWN_PENALTY = 10.0
_REMEMBERED = 200_000


def reversed_trie(pieces: Pieces) -> dict:
    """All pieces by their letters from the last to the first; the empty key of a node holds a piece's score."""
    trie: dict = {}
    for piece, score in pieces.scores.items():
        node = trie
        for letter in reversed(piece):
            node = node.setdefault(letter, {})
        node[""] = score
    return trie


def _shared_letters(a: str, b: str) -> int:
    shared = 0
    for x, y in zip(a, b):
        if x != y:
            break
        shared += 1
    return shared


def encode_words(words: Iterable[str], pieces: Pieces, trie: dict | None = None) -> dict[str, list[int]]:
    """The best-scoring piece ids of every distinct word; the longer last piece wins a tie.

    A character that no piece covers becomes its UTF-8 bytes.  Callers that encode several times pass
    the ``reversed_trie``.
    """
    ids, scores, trie = pieces.ids, pieces.scores, trie or reversed_trie(pieces)
    unknown = min(scores.values()) - _UNKNOWN_PENALTY
    best, start, found, last = [0.0], [0], {}, ""
    for word in sorted(words):
        kept = _shared_letters(last, word)
        del best[kept + 1 :], start[kept + 1 :]
        for end in range(kept + 1, len(word) + 1):
            top, at, node, begin = float("-inf"), end - 1, trie, end
            while begin:
                begin -= 1
                node = node.get(word[begin])
                if node is None:
                    break
                if "" in node:
                    score = node[""] + best[begin]
                    if score >= top:
                        top, at = score, begin
            if word[end - 1] not in scores and best[end - 1] + unknown > top:
                top, at = best[end - 1] + unknown, end - 1
            best.append(top)
            start.append(at)
        path, end = [], len(word)
        while end:
            piece = word[start[end] : end]
            if piece in ids:
                path.append(ids[piece])
            else:
                path.extend(pieces.byte_ids[b] for b in reversed(piece.encode()))
            end = start[end]
        found[word] = path[::-1]
        last = word
    return found


def decode(tokens: Iterable[int], strings: dict[int, bytes]) -> str:
    """The text behind piece ids; ``strings`` holds the bytes of every id."""
    return b"".join(map(strings.__getitem__, tokens)).decode(errors="replace")[1:]


def piece_bytes(pieces: Pieces) -> dict[int, bytes]:
    """The UTF-8 bytes of every piece id."""
    return {i: p.encode() for p, i in pieces.ids.items()} | {
        i: bytes([b]) for b, i in enumerate(pieces.byte_ids)
    }


def encode_texts(docs: DataFrame, model_file: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``tokens``, the piece ids of each text, and ``decoded``, their text again.

    ``decoded`` equals the text for every text.  A null or empty text has no
    tokens and decodes to an empty one.  Columns of ``docs`` named ``tokens`` or ``decoded`` are
    replaced; all others and repeated rows stay as they are.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(load_pieces(model_file))
    docs = docs.drop("tokens", "decoded")
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = shared.value
        strings, trie, known = piece_bytes(pieces), reversed_trie(pieces), {}
        for batch in in_parts(batches):
            split = [MARKED_WORD.findall(" " + t) if t else [] for t in batch.column(place).to_pylist()]
            if len(known) > _REMEMBERED:
                known = {}
            known |= encode_words({w for words in split for w in words if w not in known}, pieces, trie)
            tokens = [[t for w in words for t in known[w]] for words in split]
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns,
                    pa.array(tokens, pa.list_(pa.int32())),
                    pa.array([decode(t, strings) for t in tokens], pa.string()),
                ],
                [*batch.schema.names, "tokens", "decoded"],
            )

    added = [T.StructField("tokens", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())]
    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, *added]))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document, their number, and whether they decode to the same text."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "text")
    coded = encode_texts(docs, tokenizer_path("piece_bpe_32k.model"))
    return coded.select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"),
        "tokens",
    )
