"""Text quality rules, and a verdict on the hosts that documents come from.

A document fails by its own text if it is too short or repeats itself.  A host's
failure rate is shrunk towards the rate of all hosts with a beta prior fitted to
them, so a host with few documents needs more evidence than a large one.  Documents of
hosts whose shrunk rate is too high are dropped along with the failing ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagegrid.llm.common import SPACE, SPACE_CLASS, read_corpus, stored

FEWEST_WORDS = 50
MOST_REPEATED_PERCENT = 50
# The shrunk failure rate from which all documents of a host are dropped.
MOST_FAILING = 0.8

# Indices of the three-word windows that occur more than once, ascending.  ``runs`` holds
# (hash, index) in the order of the hashes, so equal windows are neighbours.
_REPEATED_WINDOWS = """
    sort_array(filter(
        zip_with(
            zip_with(runs, concat(array(cast(null as bigint)), runs.hash),
                     (run, before) -> struct(run.hash, run.at, run.hash <=> before as twin)),
            slice(runs.hash, 2, size(runs)),
            (run, after) -> if(run.twin or run.hash <=> after, run.at, null)),
        at -> at is not null))
"""
# Words that windows starting at these indices cover together.
_COVERED_WORDS = """
    aggregate(repeated, struct(0L as n, 0 as upto),
              (seen, at) -> struct(seen.n + at + 3 - greatest(at, seen.upto) as n, at + 3 as upto),
              seen -> seen.n)
"""


def _dup_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    return (F.size(lines) - F.size(F.array_distinct(lines))).cast("long")


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with a struct ``rules``: the counts that the rules need and ``base_failed``.

    A null or empty text has no words and fails.  A column named ``rules`` is replaced; all
    others and repeated rows stay as they are.
    """
    kept = [c for c in docs.columns if c != "rules"]
    source = F.coalesce(F.col(text_col), F.lit(""))
    trimmed = F.btrim(source, F.lit(SPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"{SPACE_CLASS}+", -1))
    rows = docs.select(F.struct(*kept).alias("row"), source.alias("source"), words.alias("words"))
    rows = rows.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    pairs = F.zip_with("hashes", F.slice("hashes", 2, F.size("hashes")), lambda a, b: F.xxhash64(a, b))
    windows = F.zip_with(pairs, F.slice("hashes", 3, F.size("hashes")), lambda ab, c: F.xxhash64(ab, c))
    rows = rows.withColumn("windows", F.slice(windows, 1, F.greatest(F.size("hashes") - 2, F.lit(0))))
    runs = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    rows = rows.withColumn("runs", F.when(repeats, runs))
    rows = rows.withColumn("repeated", F.expr(_REPEATED_WINDOWS))
    rows = rows.select(
        "row",
        F.struct(
            F.size("words").cast("long").alias("n_words"),
            F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.regexp_count("source", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            _dup_lines(F.col("source")).alias("n_dup_lines"),
            F.coalesce(F.expr(_COVERED_WORDS), F.lit(0)).cast("long").alias("n_repeat_words"),
        ).alias("rules"),
    )
    short = F.col("rules.n_words") < FEWEST_WORDS
    repetitive = F.col("rules.n_repeat_words") * 100 > F.col("rules.n_words") * MOST_REPEATED_PERCENT
    return rows.select(*(F.col("row")[c].alias(c) for c in kept), F.col("rules").withField("base_failed", short | repetitive).alias("rules"))


def failing_hosts(measured: DataFrame, host_col: str = "source", most_failing: float = MOST_FAILING) -> DataFrame:
    """``host``, ``n_docs``, ``n_failed`` and ``rate`` of the hosts to drop.

    ``rate`` is the mean of the host's beta posterior.  The prior has the mean and the spread
    that the failure rates of all hosts show.  Rows without a host count for none.
    """
    hosts = (
        measured.where(F.col(host_col).isNotNull())
        .groupBy(F.col(host_col).alias("host"))
        .agg(F.count("*").alias("n_docs"), F.count_if("rules.base_failed").alias("n_failed"))
    )
    share = F.col("n_failed") / F.col("n_docs")
    # Method of moments: a + b = mean (1 - mean) / variance - 1.
    prior = hosts.agg(F.avg(share).alias("mean"), F.coalesce(F.var_samp(share), F.lit(0.0)).alias("variance")).select(
        "mean",
        F.greatest(F.lit(1.0), F.try_divide(F.col("mean") * (1 - F.col("mean")), F.greatest("variance", F.lit(1e-6))) - 1).alias("weight"),
    )
    rate = (F.col("n_failed") + F.col("mean") * F.col("weight")) / (F.col("n_docs") + F.col("weight"))
    return hosts.crossJoin(F.broadcast(prior)).select("host", "n_docs", "n_failed", rate.alias("rate")).where(F.col("rate") >= most_failing)


def judge(measured: DataFrame, host_col: str = "source", most_failing: float = MOST_FAILING) -> DataFrame:
    """``measured`` rows with ``kept``: false if the text or the host fails.

    A document without a host is judged by its text alone.
    """
    dropped = stored(failing_hosts(measured, host_col, most_failing).select(F.col("host").alias("dropped_host")), "failing-hosts")
    # Addressed through its table, so that a column of the caller's may have the same name.
    host = dropped["dropped_host"]
    joined = measured.join(dropped, measured[host_col] == host, "left")
    return joined.withColumn("kept", ~F.col("rules.base_failed") & host.isNull()).drop(host)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule counts of every document and whether it is kept."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "source", "text")
    measured = stored(measure(docs).select("doc_id", "source", "rules"), "quality-rules")
    return judge(measured).select("doc_id", "rules.*", "kept")
