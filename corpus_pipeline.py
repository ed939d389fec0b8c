"""Prepares the documents table for training, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it keeps, with the columns of
the documents table.  The last returns their token ids.  ``run`` writes every stage's result to
the session's shared checkpoint folder and hands it to the next, so a lost executor
repeats part of one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagegrid.llm.common import read_corpus, stored
from wagegrid.llm.decontamination import MOST_HIT, decontaminate, hit_words
from wagegrid.llm.disclosure import find_private, redacted
from wagegrid.llm.ngram_join import ngram_groups
from wagegrid.llm.pieces import tokenizer_path
from wagegrid.llm.piece_codec import encode_texts
from wagegrid.llm.quality_rules import judge, measure

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _with_text(docs: DataFrame, text: str) -> DataFrame:
    """The columns of the documents table with a new text and its length."""
    return docs.withColumn("text", F.col(text)).withColumn("n_chars", F.char_length("text").cast("long")).select(COLUMNS)


def _with_row_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with ``row_id``: the document's id, or a number below all ids for rows that share one or have none."""
    repeated = docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").select(F.col("doc_id").alias("repeated"))
    repeated = stored(repeated, "repeated-ids")
    same = F.col("doc_id").eqNullSafe(F.col("repeated"))
    lowest = min(docs.agg(F.min("doc_id")).first()[0] or 0, 0)
    others = docs.join(repeated, same, "left_semi").withColumn("row_id", F.lit(lowest - 1) - F.monotonically_increasing_id())
    # Stored, because these numbers could differ when a lost task is repeated.
    others = stored(others, "rows-without-own-id")
    return docs.join(repeated, same, "left_anti").withColumn("row_id", F.col("doc_id")).unionByName(others)


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules, and whose host does.

    Null and empty texts fail.  Documents without a source are judged by their text alone.  Repeated rows
    are judged alike; they all stay or all go.
    """
    measured = stored(measure(docs.select(COLUMNS)), "measured-documents")
    return judge(measured).where("kept").select(COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id if it has one of its own.

    Of rows that are repeated, or share an id or have none, exactly one stays as well if their texts are alike.
    Texts without words are like no other and stay.
    """
    numbered = _with_row_ids(docs.select(COLUMNS))
    groups = ngram_groups(numbered.select(F.col("row_id").alias("doc_id"), "text"))
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("row_id"))
    return numbered.join(first, "row_id", "left_semi").select(COLUMNS)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the benchmark passages in them; those made up mostly of such are dropped.

    Null and empty texts hold no passage and stay, repeated rows are treated alike.
    """
    found = decontaminate(docs.select(COLUMNS), read_corpus(spark, tables_dir, "benchmark"))
    mostly_hit = hit_words() > F.col("found.n_words") * MOST_HIT
    return _with_text(found.where(~mostly_hit), "found.clean_text")


def remove_private_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with tags in place of personal data, and without the words that give it away.

    All documents stay, also repeated rows; null texts stay null.
    """
    found = find_private(docs.select(COLUMNS))
    return _with_text(found.withColumn("clean_text", redacted(F.col("text"), F.col("private"))), "clean_text")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id``, ``lang``, ``source``, ``text`` and ``tokens``, the ids of the text's vocabulary pieces.

    All documents stay, also repeated rows; null and empty texts have no tokens.
    """
    coded = encode_texts(docs.select("doc_id", "lang", "source", "text"), tokenizer_path("piece_bpe_32k.model"))
    return coded.drop("decoded")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", remove_benchmarks),
    ("personal data", remove_private_data),
    ("vocabulary pieces", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_corpus(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
