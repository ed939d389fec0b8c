"""Removing personal data from texts, and the words that give it away.

Patterns find the protected values: e-mail addresses, IP addresses, payment cards and phone
numbers.  A word in the same documents as a protected value may reveal it as well, such as a rare
surname and an address.  How much it reveals is measured on the whole corpus, in bits: how
uncertain the value still is to somebody who knows the word, and how much the word has told about it.

Documents hold many rare words that have nothing to do with the value beside them.  So each
document's evidence is shared among its rare words that meet the value as often or more often.  A surname that
stands by an address in several documents keeps nearly all of it; ten rare words that met the address once
get a tenth each, and so do ten that were copied together.

Values become a tag of their kind; revealing words are removed wherever they stand, also from
documents without the value.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagegrid.llm.common import read_corpus, stored

# The uncertainty in bits that a word has to leave about every value: with two, one guess in four is right.
FEWEST_LEFT = 2
# A word that tells fewer bits than this reveals nothing.  A value in more than 1 of 16 documents is no secret.
FEWEST_TOLD = 4
# How many documents the assumption weighs that a word says nothing about a value.  It keeps a
# share measured on few documents from being taken at its face value.
DOUBT = 1
# Fixed numbers of hash classes and of copies of a small table: they bound what is broadcast, and spread hot texts.
_CLASSES = 1 << 20
_SPREAD = 16

_LOCAL = "[A-Za-z0-9._%+-]"
# Kinds in the order in which they stand at equal starts.  Possessive quantifiers match what
# greedy ones would here, in linear time and without recursion.  Of digit groups only those
# long enough for a card are matched.
PATTERNS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM = "term"
# A run of letters that is no part of an address or a number; text has to stand on both sides.
_WORD = r"(?<=[^\p{L}\p{N}@._%+-])\p{L}++(?=[^\p{L}\p{N}@._%+-]|\.[^\p{L}\p{N}])"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_SPAN = "array<struct<start:int,kind:int,end:int,value:string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    size = F.char_length(_digits(value))
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return size.between(12, 19) & F.call_function("luhn_check", _digits(value))
    return size.between(9, 15) if kind == "phone" else F.lit(True)


def _spans(text: Column, kind: int, pattern: str, valid: Callable[[Column], Column]) -> Column:
    """Places of the valid matches of ``pattern``, from the lengths of matches and gaps."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.zip_with(F.split(text, pattern, -1), matches, lambda gap, match: F.struct(F.char_length(gap).alias("gap"), match.alias("match")))

    def add(seen: Column, part: Column) -> Column:
        start, match = seen["at"] + part["gap"], part["match"]
        end = start + F.coalesce(F.char_length(match), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), match.alias("value"))
        found = F.when(match.isNotNull() & valid(match), F.array_append(seen["spans"], span)).otherwise(seen["spans"])
        return F.struct(end.alias("at"), found.alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans"))
    return F.aggregate(parts, start, add, lambda seen: seen["spans"])


def protected_spans(text: Column) -> Column:
    """Every protected value in ``text``: start, kind (its place in PATTERNS), end and value.

    Places are in characters, the end exclusive; null and empty texts have none.
    """
    none = F.array().cast(_SPAN)
    hints = {"email": "@", "phone": "+"}
    each = [
        F.when(
            F.contains(text, F.lit(hints[kind])) if kind in hints else text.rlike(pattern),
            _spans(text, k, pattern, partial(_valid, kind)),
        ).otherwise(none)
        for k, (kind, pattern) in enumerate(PATTERNS.items())
    ]
    return F.array_sort(F.concat(*each))


def _text_key(text: Column) -> Column:
    return F.struct(F.xxhash64(text).alias("hash"), F.char_length(text).alias("size"))


def _padded(text: Column) -> Column:
    return F.concat(F.lit(" "), text, F.lit(" "))


def _words(text: Column) -> Column:
    """Distinct words of a text in lower case."""
    return F.array_distinct(F.transform(F.regexp_extract_all(_padded(text), F.lit(_WORD), F.lit(0)), F.lower))


def _word_spans(text: Column, words: Column) -> Column:
    """Every place in ``text`` of one of the lower-case ``words``."""
    found = _spans(_padded(text), len(PATTERNS), _WORD, lambda word: F.array_contains(words, F.lower(word)))
    moved = lambda s: F.struct((s["start"] - 1).alias("start"), s["kind"].alias("kind"), (s["end"] - 1).alias("end"), s["value"].alias("value"))
    return F.transform(found, moved)


def revealing_words(docs: DataFrame, text_col: str = "text", fewest_left: float = FEWEST_LEFT) -> DataFrame:
    """``word``: the lower-case words that give a protected value away.

    All numbers count documents, copies included.  Values in the same documents have the same
    numbers with every word, and so have words; each such class is compared once.
    """
    text = F.col(text_col)
    values = F.array_distinct(F.transform(protected_spans(text), lambda s: F.xxhash64(F.lower(s["value"]))))
    holders = docs.select(_text_key(text).alias("key"), values.alias("values"), _words(text).alias("words")).where(F.size("values") > 0)
    holders = holders.groupBy("key").agg(F.first("values").alias("values"), F.first("words").alias("words"), F.count("*").alias("copies"))
    holders = stored(holders, "private-documents")
    same_documents = F.bit_xor("key.hash")

    total = F.broadcast(docs.agg(F.count("*").alias("total")))
    values = holders.select("key", "copies", F.explode("values").alias("value"))
    seen = values.groupBy("value").agg(F.sum("copies").alias("seen"), same_documents.alias("seen_in"))
    seen = stored(seen.crossJoin(total).where(F.col("seen") * 2**FEWEST_TOLD <= F.col("total")), "private-values")

    def rare(most_seen: str) -> Column:
        """Whether the word is in few enough documents to leave too little uncertainty."""
        return F.col("used") + DOUBT <= F.col(most_seen) * 2**fewest_left

    words = holders.select("key", F.explode("words").alias("word"))
    used = docs.select(F.explode(_words(text)).alias("word")).groupBy("word").agg(F.count("*").alias("used"))
    known = words.groupBy("word").agg(same_documents.alias("used_in")).join(used, "word")
    known = known.crossJoin(F.broadcast(seen.agg(F.max("seen").alias("most_seen"))))
    known = stored(known.where(rare("most_seen")).select("word", "used", "used_in"), "rare-words")

    value_classes = values.join(seen, "value").select("key", "copies", "total", "seen", "seen_in").distinct()
    word_classes = words.join(known, "word").groupBy("key", "used", "used_in").agg(F.count("*").alias("size"))
    meetings = stored(value_classes.join(word_classes, "key").where(rare("seen")), "meetings")
    classes = ["total", "seen", "seen_in", "used", "used_in"]
    met = meetings.groupBy(classes).agg(F.sum("copies").alias("met"))
    # Of one document and value: the words that meet the value as often as this one, or more often.
    rivals = F.sum("size").over(Window.partitionBy("key", "seen", "seen_in").orderBy(F.desc("met")))
    shared = meetings.join(met, classes).withColumn("evidence", F.col("copies") / rivals)
    given = F.sum("evidence") / (F.col("used") + DOUBT)
    shared = shared.groupBy(classes).agg(given.alias("given"))
    told = F.log2(F.col("given") * F.col("total") / F.col("seen"))
    revealing = shared.where((-F.log2("given") <= fewest_left) & (told >= FEWEST_TOLD)).select("used", "used_in").distinct()
    return known.join(revealing, ["used", "used_in"]).select("word")


def _hash_class(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(_CLASSES)).alias("class")


def find_private(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``private``, the places of protected values and revealing words, in order.

    Null and empty texts have none.  A column named ``private`` is replaced; all others and
    repeated rows stay as they are.

    Hash classes of the revealing words, and then of the texts that hold some, are broadcast: at most
    a million numbers each.  Only what falls into one of these classes is shuffled.
    """
    text = F.col("row")[text_col]
    rows = docs.drop("private").select(F.struct("*").alias("row"))
    revealing = stored(revealing_words(docs, text_col), "revealing-words")
    classes = F.broadcast(revealing.select(_hash_class("word")).distinct())
    # The key is taken before the words are spread, once for each text and not for each word.
    said = docs.select(_text_key(F.col(text_col)).alias("key"), F.explode(_words(F.col(text_col))).alias("word"))
    said = said.join(classes, _hash_class("word") == classes["class"], "left_semi").join(revealing, "word")
    terms = stored(said.groupBy("key").agg(F.collect_set("word").alias("terms")), "words-to-remove")

    keyed = rows.withColumn("key", _text_key(text))
    classes = F.broadcast(terms.select(_hash_class("key")).distinct())
    in_class = _hash_class("key") == classes["class"]
    # Copies of one text go to several tasks, each with a copy of its words.
    spread = terms.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(_SPREAD - 1))))
    searched = keyed.join(classes, in_class, "left_semi").withColumn("part", (F.monotonically_increasing_id() % _SPREAD).cast("int"))
    searched = searched.join(spread, ["key", "part"], "left")
    places = F.when(F.col("terms").isNotNull(), _word_spans(text, F.col("terms"))).otherwise(F.array().cast(_SPAN))
    searched = searched.select("row", F.array_sort(F.concat(protected_spans(text), places)).alias("private"))
    others = keyed.join(classes, in_class, "left_anti").select("row", protected_spans(text).alias("private"))
    return searched.unionByName(others).select("row.*", "private")


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with a tag such as ``[EMAIL]`` for each value; revealing words are left out.

    Of places that overlap, the first gives the tag for all.
    """
    tags = F.array(*(F.lit(f"[{kind.upper()}]") for kind in PATTERNS), F.lit(""))

    def cut(done: Column, span: Column) -> Column:
        gap = F.substr(text, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        tag = F.when(span["start"] >= done["at"], F.get(tags, span["kind"])).otherwise(F.lit(""))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.concat(done["out"], gap, tag).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.when(F.size(spans) == 0, text).otherwise(
        F.aggregate(spans, start, cut, lambda done: F.concat(done["out"], F.substr(text, done["at"] + 1, F.char_length(text))))
    )


def _listed(spans: Column) -> Column:
    names = F.array(*(F.lit(kind) for kind in (*PATTERNS, TERM)))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def _is_kind(kind: int) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind


def private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds personal data, and how much of each kind."""
    found = find_private(read_corpus(spark, tables_dir, "documents").select("doc_id", "text"))
    found = found.select("doc_id", "private")
    values = F.filter("private", lambda s: s["kind"] < len(PATTERNS))
    counts = [F.size(F.filter("private", _is_kind(k))).cast("long").alias(f"n_{kind}") for k, kind in enumerate(PATTERNS)]
    return found.select("doc_id", *counts, F.sha2(_listed(values), 256).alias("base_sha256"), _listed(F.col("private")).alias("spans"))
