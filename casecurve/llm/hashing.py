"""Word hashes of whole texts, computed for many texts at once.

Texts are joined into one byte buffer. A word's hash comes from a running
polynomial sum over the buffer, so the cost per byte is a few array operations,
whatever the number or length of the words. Capital letters A-Z count as small ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U(27))
    x = x * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class Words(NamedTuple):
    """The words of a batch of texts, in order."""

    hashes: np.ndarray
    #: How many words each text has.
    counts: np.ndarray
    #: Where each word starts and ends in the texts joined by single spaces.
    first: np.ndarray
    last: np.ndarray
    #: Hashes of the words' beginnings, by the lengths asked for.
    prefixes: list[np.ndarray]


class WordHasher:
    """Finds words and their hashes in batches of texts.

    ``separators`` are the bytes that end a word, the space among them. ASCII bytes never occur inside a
    multi-byte character of UTF-8, so splitting bytes splits characters rightly.
    """

    def __init__(self, separators: bytes = WHITE_SPACE):
        values = mix(np.arange(1, 257, dtype=np.uint64))
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
        self.values = values
        self.ends = np.zeros(256, dtype=bool)
        self.ends[list(separators)] = True
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def words(self, texts: list[bytes], prefixes: tuple[int, ...] = ()) -> Words:
        """The words of all texts.

        ``prefixes`` asks for the hashes of each word's first so many bytes (of the
        whole word where it is shorter), one array for each length.
        """
        joined = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
        n = len(joined)
        if n > len(self.up):
            self.up, self.down = _powers(_BASE, n + n // 4), _powers(_INVERSE, n + n // 4)
        end = self.ends[joined]
        edge = np.flatnonzero(end[1:] != end[:-1]) + 1
        if not end[0]:
            edge = np.concatenate(([0], edge))
        first, last = edge[0::2], edge[1::2]
        first = first[: len(last)]
        sums = np.zeros(n + 1, dtype=np.uint64)
        # In place, since each of these arrays takes eight times the room of the texts.
        np.take(self.values, joined, out=sums[1:], mode="clip")
        sums[1:] *= self.up[:n]
        np.cumsum(sums[1:], out=sums[1:])
        lengths = np.array([len(t) + 1 for t in texts], dtype=np.int64)
        counts = np.diff(np.searchsorted(first, np.concatenate(([0], np.cumsum(lengths)))))
        hashed = lambda stop: mix((sums[stop] - sums[first]) * self.down[first])
        return Words(hashed(last), counts, first, last, [hashed(np.minimum(first + k, last)) for k in prefixes])


def in_chunks(texts: list[bytes], most: int = 1 << 20) -> Iterator[slice]:
    """Slices of ``texts`` of about ``most`` bytes each (a longer text stands alone)."""
    start = size = 0
    for i, t in enumerate(texts):
        if i > start and size + len(t) > most:
            yield slice(start, i)
            start, size = i, 0
        size += len(t) + 1
    if start < len(texts):
        yield slice(start, len(texts))


def as_bytes(column) -> list[bytes]:
    """The texts of an Arrow string column in UTF-8; null becomes empty."""
    import pyarrow as pa

    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]
