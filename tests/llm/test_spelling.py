"""Spelling variants against a comparison of all words, on made-up words."""

from __future__ import annotations

import random
from collections import Counter

from tests.llm.samples import documents, empty_documents
from wagegrid.llm.spelling import count_words, group_variants, letter_runs, near_words


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same + 1 :] == b[same + 1 :] if len(a) == len(b) else a[same:] == b[same + 1 :])


def variants(counts):
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in counts if near[w]}
    form = {w: v for w, v in best.items() if counts[v] >= 2 * counts[w]}
    rows = set()
    for word in counts:
        root = word
        while root in form:
            root = form[root]
        rows.add((word, form.get(word), root, counts[word], len(near[word]), counts.get(form.get(word))))
    return rows


def test_variants_equal_a_comparison_of_all_words(spark):
    draw = random.Random(7)
    words = {"".join(draw.choices("aeinéÿz", k=draw.randint(1, 7))) for _ in range(700)}
    counts = {word: draw.choice([3, 3, 5, 9, 20, 41, 100]) for word in words | {"q" * 3000, "q" * 2999, "q" * 3001}}
    found = group_variants(spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)).collect()
    assert len(found) == len(counts)
    assert set(map(tuple, found)) == variants(counts)


def test_chains_of_forms_lead_to_the_last(spark):
    chain = ["aaaaaaaaa"[:i] + "bbbbbbbbb"[i:] for i in range(10)]
    rows = [(word, 3 * 2**i) for i, word in enumerate(chain)]
    found = group_variants(spark.createDataFrame(rows, "word string, n long")).collect()
    assert {row["root"] for row in found} == {chain[-1]}


def test_counted_words(spark):
    docs = documents(spark)
    counts = Counter(word for row in docs.collect() for word in letter_runs(row["text"]))
    expected = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    assert {row["word"]: row["n"] for row in count_words(docs).collect()} == expected
    assert letter_runs("Don't STOP naïve ÄB1x") == ["don", "t", "stop", "naïve", "Äb", "x"]


def test_no_words(spark):
    assert group_variants(count_words(empty_documents(spark))).count() == 0


def test_the_vocabulary_is_never_broadcast(spark):
    vocabulary = spark.createDataFrame([("house", 9), ("mouse", 3)], "word string, n long")
    for rows in (near_words(vocabulary), group_variants(vocabulary)):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
