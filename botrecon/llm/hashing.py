"""Vectorised 64-bit hashes of byte ranges, words and word shingles."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 1
SHINGLE_WORDS = 5

# A-Z in lower case; space and the control characters from tab to carriage return part words.
WORD_BYTES = bytes(32 if c in (32, *range(9, 14)) else c for c in range(256))


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    ahead = np.full(size, BASE, np.uint64)
    back = np.full(size, pow(BASE, -1, 1 << 64), np.uint64)
    ahead[0] = back[0] = 1
    return np.cumprod(ahead, dtype=np.uint64), np.cumprod(back, dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))


class ByteRanges:
    """Hashes of any ranges of one string of bytes or code points, after one pass over it."""

    def __init__(self, data: np.ndarray):
        size = 1 << max(16, int(len(data)).bit_length())
        ahead, self.back = _powers(size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        values = BYTE_VALUES[data] if data.dtype == np.uint8 else mixed(data + np.uint64(1))
        np.cumsum(values * ahead[: len(data)], out=self.sums[1:])

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.back[start] + (end - start).astype(np.uint64))


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts in order, and the number of words of each text."""
    rows = [(t or "").encode("utf-8", "surrogatepass").lower().translate(WORD_BYTES) for t in texts]
    data = np.frombuffer(b" ".join(rows) + b" ", np.uint8)
    ends_of_rows = np.cumsum([len(r) + 1 for r in rows])
    inside = np.concatenate([[False], data != 32])
    starts = np.flatnonzero(inside[1:] & ~inside[:-1])
    ends = np.flatnonzero(~inside[1:] & inside[:-1])
    words = ByteRanges(data).hashes(starts, ends)
    return words, np.diff(np.searchsorted(starts, np.concatenate([[0], ends_of_rows])))


def shingle_sets(texts: list[str | None], size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, text by text, and the number of each; a text of fewer words is one shingle."""
    words, counts = word_hashes(texts)
    n = np.where(counts > 0, np.maximum(1, counts - size + 1), 0)
    doc = np.repeat(np.arange(len(texts)), n)
    first = (np.cumsum(counts) - counts)[doc] + np.arange(len(doc)) - (np.cumsum(n) - n)[doc]
    length = np.minimum(size, counts[doc])
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    value = length.astype(np.uint64)
    for k in range(size):
        value = mixed(value * np.uint64(BASE)) + np.where(k < length, padded[first + k], np.uint64(0))
    value = mixed(value)
    order = np.lexsort((value, doc))
    value, doc = value[order], doc[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (doc[1:] != doc[:-1])
    return value[new], np.bincount(doc[new], minlength=len(texts))


def text_groups(texts, group_bytes: int = 250_000):
    """Split a column of texts into lists of bounded size, each with its position.

    Arrays over a group take many times its size, and processes keep much of that memory for later work.
    """
    held, size, at = [], 0, 0
    for text in texts:
        held.append(text.as_py())
        size += len(held[-1] or "")
        if size > group_bytes:
            yield at, held
            at, held, size = at + len(held), [], 0
    if held:
        yield at, held
