"""What the corpus operators should return, computed plainly in Python on small tables."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from itertools import combinations
from math import log10
from zlib import crc32

WORD = re.compile(r"[^\x20\x09-\x0D]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(UPPER))


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def near_duplicates(rows: list[tuple]) -> list[tuple]:
    """``(id, size of the shingle set, smallest id reachable)`` by comparing all pairs."""
    sets = []
    for _, text in rows:
        w = words(text)
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(rows)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in combinations(range(len(rows)), 2):
        a, b = sets[i], sets[j]
        if a and b and 3 * max(len(a), len(b)) <= 4 * min(len(a), len(b)):
            both = len(a & b)
            if 100 * both >= 75 * (len(a) + len(b) - both):
                root[top(j)] = top(i)
    lowest = {}
    for i, (key, _) in enumerate(rows):
        if key is not None:
            lowest[top(i)] = min(key, lowest.get(top(i), key))
    return [(key, len(s), lowest.get(top(i)) if s else key) for i, ((key, _), s) in enumerate(zip(rows, sets, strict=True))]


def quality(text: str | None) -> tuple:
    """Words, characters in words, symbols, repeated lines, repeated words, and whether the text fails."""
    own = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    windows = [tuple(own[i : i + 3]) for i in range(len(own) - 2)]
    times = Counter(windows)
    repeated = {k for i, w in enumerate(windows) if times[w] > 1 for k in range(i, i + 3)}
    failed = len(own) < 50 or 100 * len(repeated) > 50 * len(own)
    return (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed)


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def private_spans(text: str | None) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of e-mail addresses, IP addresses, cards and phone numbers, in order."""
    kinds = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and _luhn(d)),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
    ]
    return sorted((m.start(), k, m.end()) for k, (p, valid) in enumerate(kinds) for m in re.finditer(p, text or "") if valid(m[0]))


def benchmark_hits(text: str | None, items: list[tuple]) -> tuple[int, int, list[str]]:
    """Words, words hit, and the ids of the items found."""
    normal = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    own = normal.findall((text or "").translate(UPPER))
    hit, found = set(), set()
    places: dict[tuple, list[int]] = {}
    lengths = set()
    split = [(i, normal.findall((t or "").translate(UPPER))) for i, t in items]
    lengths = {min(10, len(w)) for _, w in split if w}
    for n in lengths:
        for k in range(len(own) - n + 1):
            places.setdefault(tuple(own[k : k + n]), []).append(k)
    for item, w in split:
        n = min(10, len(w))
        for k in range(len(w) - n + 1 if n else 0):
            for at in places.get(tuple(w[k : k + n]), ()):
                hit.update(range(at, at + n))
                found.add(item)
    return len(own), len(hit), sorted(str(i) for i in found if i is not None)


def held_out(key, parts: int, part: int) -> bool:
    return key is not None and crc32(str(key).encode()) % parts == part


def word_model(rows: list[tuple]) -> list[tuple]:
    """``(id, tokens, known tokens, training tokens, log10 probability)`` of add-one smoothed words."""
    texts = [(key, [*words(text), None]) for key, text in rows]
    counts = Counter(w for key, own in texts if not held_out(key, 7, 2) for w in own)
    total, distinct = sum(counts.values()), len(counts)
    return [
        (key, len(own), sum(w in counts for w in own), total, sum(log10((counts[w] + 1) / (total + distinct + 1)) for w in own))
        for key, own in texts
    ]
