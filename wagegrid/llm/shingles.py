"""Word-shingle sets of texts as sorted arrays of 64-bit hashes."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

# Odd constants that weigh a word's hash by its place in the shingle.
_PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD], dtype=np.uint64)


# Texts whose words are held in memory at a time.
_AT_ONCE = 500


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, ascending; an empty array without words or text.

    Words are runs of characters other than the space and U+0009 to U+000D, with
    A to Z lower-cased.  A text of fewer than ``words`` words is one shingle.
    """
    for start in range(0, len(texts), _AT_ONCE):
        yield from _sets(texts.slice(start, _AT_ONCE), words)


def _sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    split = [t.lower().split() if t else [] for t in texts.cast(pa.binary()).to_pylist()]
    ends = np.cumsum([len(w) for w in split], dtype=np.int64)
    flat = np.empty(int(ends[-1]) if len(ends) else 0, dtype=object)
    flat[:] = [w for one in split for w in one]
    hashes = pd.util.hash_array(flat, categorize=False) if len(flat) else np.empty(0, np.uint64)
    weights = np.resize(_PLACES, words) + np.arange(words, dtype=np.uint64) * np.uint64(2)
    rolled = np.zeros(max(0, len(hashes) - words + 1), dtype=np.uint64)
    for k in range(words):
        rolled += hashes[k : k + len(rolled)] * weights[k]
    rolled = _mixed(rolled)
    for end, own in zip(ends.tolist(), split, strict=True):
        n = len(own)
        if n >= words:
            yield np.unique(rolled[end - n : end - words + 1])
        elif n:
            yield _mixed(np.array([np.sum(hashes[end - n : end] * weights[:n]) + np.uint64(n)]))
        else:
            yield np.empty(0, np.uint64)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def set_id(shingles: np.ndarray) -> int:
    """A signed 64-bit id of a whole set: equal sets, equal ids."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)
