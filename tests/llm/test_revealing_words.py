"""Words that give protected values away, in made-up letters with made-up names and addresses."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import log2

from pyspark.sql import functions as F

from tests.llm.references import private_spans
from wagegrid.llm.disclosure import find_private, redacted, revealing_words

PROSE = "the letter was sent to all of the staff and they wrote back "


def cleaned(spark, texts):
    """Each text after redaction, among 3000 others without personal data."""
    rows = [*enumerate(texts), *((None, PROSE) for _ in range(3000))]
    found = find_private(spark.createDataFrame(rows, "id int, text string").repartition(4))
    found = found.select("id", redacted(F.col("text"), F.col("private")).alias("clean")).where("id is not null or clean <> text").collect()
    return [r["clean"] for r in sorted(found, key=lambda r: r["id"])]


def test_a_revealing_word_is_removed_wherever_it_stands(spark):
    address = "q.quill@mail.example.org"
    near = [f"{PROSE * n}Quillfeather {address} {PROSE * 3}and QUILLFEATHER back" for n in range(1, 5)]
    expected = [f"{PROSE * n} [EMAIL] {PROSE * 3}and  back" for n in range(1, 5)]
    assert cleaned(spark, [*near, f"{PROSE}Quillfeather"]) == [*expected, f"{PROSE}"]


def test_copies_do_not_hide_a_revealing_word(spark):
    texts = [f"{PROSE * n}Quillfeather q.quill@mail.example.org" for n in range(1, 4) for _ in range(20)]
    assert cleaned(spark, texts) == [t.replace("Quillfeather q.quill@mail.example.org", " [EMAIL]") for t in texts]


def test_a_value_that_occurs_once_is_protected_too(spark):
    found = cleaned(spark, [f"{PROSE}Quillfeather q.quill@mail.example.org", f"{PROSE}Inkwell"])
    assert found == [f"{PROSE} [EMAIL]", f"{PROSE}Inkwell"]


def test_a_chance_meeting_reveals_nothing(spark):
    rare = "amber birch cedar dahlia elder fennel ginger hazel"
    text = f"{PROSE}{rare} q.quill@mail.example.org"
    assert cleaned(spark, [text, f"{PROSE}{rare} alone"])[0] == text.replace("q.quill@mail.example.org", "[EMAIL]")


def test_copied_words_reveal_nothing(spark):
    rare = "amber birch cedar dahlia elder fennel ginger hazel"
    texts = [f"{PROSE * n}{rare} q.quill@mail.example.org" for n in range(1, 9) for _ in range(n)]
    assert cleaned(spark, texts) == [t.replace("q.quill@mail.example.org", "[EMAIL]") for t in texts]


def words_that_reveal(texts):
    """The same measure over every pair of a word and a value, without classes or joins."""
    words = [set(re.findall(r"[a-z]+", re.sub(r"\S+@\S+", " ", text))) for text in texts]
    values = [{text[start:end] for start, _, end in private_spans(text)} for text in texts]
    used, seen = Counter(w for own in words for w in own), Counter(v for own in values for v in own)
    met = Counter((w, v) for i in range(len(texts)) for w in words[i] for v in values[i])
    rare = lambda w, v: used[w] + 1 <= 4 * seen[v] and 16 * seen[v] <= len(texts)
    found = set()
    for word, value in met:
        if not rare(word, value):
            continue
        evidence = 0
        for own, held in zip(words, values):
            if word in own and value in held:
                evidence += 1 / sum(rare(w, value) and met[w, value] >= met[word, value] for w in own)
        given = evidence / (used[word] + 1)
        if -log2(given) <= 2 and log2(given * len(texts) / seen[value]) >= 4:
            found.add(word)
    return found


def test_revealing_words_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(3)
    people = {f"person{chr(97 + i)}": f"p{i}@mail.example.org" for i in range(12)}
    texts = []
    for _ in range(900):
        own = [f"w{''.join(draw.choices('abc', k=draw.randint(1, 6)))}" for _ in range(draw.randint(2, 12))]
        if draw.random() < 0.1:
            name, address = draw.choice(list(people.items()))
            own += [name] if draw.random() < 0.8 else []
            own += [address, *draw.sample(list(people.values()), draw.randint(0, 1))]
        texts.append(" ".join(own))
    texts += texts[:40]
    found = revealing_words(spark.createDataFrame([(t,) for t in texts], "text string").repartition(4)).collect()
    expected = words_that_reveal(texts)
    assert sorted(row["word"] for row in found) == sorted(expected)
    assert len(expected) > 5


def test_columns_named_like_the_search_own(spark):
    names = ["terms", "key", "class", "part", "row", "private"]
    docs = spark.createDataFrame([(PROSE, *names)], ["text", *names])
    found = find_private(docs)
    assert found.columns == ["text", *names]
    assert found.first()["row"] == "row"
