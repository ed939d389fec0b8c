"""Small document tables with odd rows, made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row int, id string"


def _prose(seed: int, size: int) -> str:
    draw = random.Random(seed)
    letters = "aeioulnrstdm"
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 7))) for _ in range(size))


def _changed(text: str, seed: int, times: int) -> str:
    draw, own = random.Random(seed), text.split(" ")
    for _ in range(times):
        own[draw.randrange(len(own))] = "changed"
    return " ".join(own)


def odd_texts() -> list[str | None]:
    """Null, empty, blank, tiny, repetitive and long texts, copies and near copies."""
    base, other = _prose(1, 200), _prose(2, 120)
    return [
        None, "", " \t\n", "one", "One", "two words", "a b c d e", "A B C D E", "a b c d e f",
        base, base, base.upper(), base + " tail", *(_changed(base, s, s % 9) for s in range(40)),
        other, *(_changed(other, s, 2) for s in range(12)),
        "same line\nsame line\n\n \n \nother line\nsame line", "la " * 300, _prose(3, 20_000), "x" * 30_000,
        "é ü\u00a0ß\u2003end \U0001f600 naïve", "tab\tand\x0bvertical\x0cfeed\rreturn", "<s> </s> <unk> ▁ <0x41>",
        "write to a.b@c-d.example.org, a@b@c.dd or x@y", "at 10.0.0.1 or 300.1.1.1 or 1.2.3.4.5.6.7.8",
        "card 4111 1111 1111 1111, not 4111 1111 1111 1112", "call +49 (30) 1234-5678 or +1 2",
        "# $ % & | < > * symbols", "  leading and   wide   gaps  ",
    ]


def documents(spark):
    """The odd texts as documents: repeated rows, a null id, and columns named like an operator's own."""
    texts = odd_texts()
    rows = [(i, t, "en", None if i % 7 == 0 else f"src{i % 3}", None, i, "x") for i, t in enumerate(texts)]
    rows += [rows[9], rows[9], rows[0], (None, texts[9], None, None, None, 0, None), (None, None, None, None, None, 0, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def empty_documents(spark):
    return spark.createDataFrame([], SCHEMA)
