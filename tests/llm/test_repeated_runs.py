"""Repeated passages against a search of every lag, on made-up words."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import documents, empty_documents
from wagegrid.llm.repeated_runs import collapse_runs, find_runs, without_repeats


def every_run(words):
    """All runs, by comparing the words at every lag and testing every smaller period."""
    found = []
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            run = words[start:end]
            smaller = any(run[p:] == run[:-p] for p in range(1, period))
            if len(run) >= max(24, 3 * period) and not smaller:
                found.append((start, len(run), period))
            start = end - period + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("letters", [1, 2, 3, 6])
def test_runs_equal_a_search_of_every_lag(letters):
    draw = random.Random(letters)
    for _ in range(1500):
        words = [b"%d" % draw.randrange(letters) for _ in range(draw.randint(0, 140))]
        for _ in range(draw.randint(0, 3)):
            start, period = draw.randint(0, len(words)), draw.randint(1, 40)
            for i in range(start + period, draw.randint(start, len(words))):
                words[i] = words[i - period]
        assert find_runs(words) == every_run(words)


def test_a_very_long_run():
    assert find_runs([b"a", b"b", b"c"] * 100_000) == [(0, 300_000, 3)]


def test_one_period_of_each_run_is_kept():
    words = [b"start", *[b"x", b"y"] * 15, b"end"]
    assert without_repeats(words, find_runs(words)) == [b"start", b"x", b"y", b"end"]


def test_collapsed_documents(spark):
    docs = documents(spark).withColumn("runs", F.lit("replaced"))
    found = collapse_runs(docs).collect()
    assert len(found) == docs.count()
    for row in found:
        words = (row["text"] or "").encode().split()
        runs = every_run(words) if len(words) < 1000 else find_runs(words)
        assert [tuple(run) for run in row["runs"]] == runs
        assert row["collapsed"].encode() == b" ".join(without_repeats(words, runs))
        assert (row["strongest"] is None) == (not runs)
    la = next(row for row in found if (row["text"] or "").startswith("la la"))
    assert (la["collapsed"], tuple(la["strongest"])) == ("la", (0, 300, 1))


def test_no_documents(spark):
    assert collapse_runs(empty_documents(spark)).count() == 0
