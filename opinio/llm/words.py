"""Word spans and hashes of whole text columns, computed on Arrow buffers with NumPy.

Texts are never decoded or copied one by one: the UTF-8 buffer of an Arrow
string column is cut at separator bytes, and every word gets a 64-bit hash from
one running polynomial sum. All separators are ASCII, so cutting bytes equals
cutting characters. Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer single text is handled alone.
CHUNK_BYTES = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_powers = {m: np.ones(1, np.uint64) for m in (_MULTIPLIER, _INVERSE)}

#: Separators of the class [\x20\x09-\x0D]: words are everything between white space.
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
#: Separators of everything in ASCII but letters and digits, after lower-casing.
NOT_ALPHANUMERIC = np.ones(256, bool)
NOT_ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))


def _power(multiplier: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``multiplier`` modulo 2**64."""
    known = _powers[multiplier]
    while len(known) < n:
        step = np.uint64(pow(multiplier, len(known), 1 << 64))
        known = np.concatenate([known, known * step])
    _powers[multiplier] = known
    return known[:n]


class Words(NamedTuple):
    """Words of several texts in order; ``first[i]:first[i + 1]`` are those of text i."""

    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    data: np.ndarray
    offsets: np.ndarray
    sums: np.ndarray

    def stems(self, size: int) -> np.ndarray:
        """Hash the first ``size`` bytes of every word, or all of a shorter one."""
        return self.spans(self.start, np.minimum(self.end, self.start + size))

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash the bytes from each start to its end."""
        return _span_hashes(self.sums, start, end)


def text_slices(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of a text column that hold about ``limit`` bytes each, whole texts always."""
    if not len(texts):
        return
    ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(texts), 0), np.int64))
    at = 0
    while at < len(ends):
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + limit, "right")))
        yield at, to
        at = to


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column end to end, and where each text starts (one more for the end)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def _span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mix((sums[end] - sums[start]) * _power(_INVERSE, len(sums))[start] + (end - start).astype(np.uint64))


def split_words(texts: pa.Array, separators: np.ndarray = SPACES, lower: bool = True) -> Words:
    """Cut each text at ``separators`` and hash its words, lower-casing A-Z first if asked."""
    data, offsets = text_bytes(texts)
    if lower:
        data = LOWER[data]
    inside = ~separators[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _power(_MULTIPLIER, len(data)), out=sums[1:])
    return Words(np.searchsorted(start, offsets), start, end, _span_hashes(sums, start, end), data, offsets, sums)


def windows(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash every run of ``n`` consecutive words; element i covers words i to i + n - 1."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(count, n, np.uint64)
    for i in range(n):
        total = total * np.uint64(_MULTIPLIER) + hashes[i:i + count]
    return mix(total)


def shingle_sets(texts: pa.Array, n: int = 5) -> list[np.ndarray]:
    """Each text's distinct ``n``-word shingles as sorted hashes.

    A text of fewer words, but at least one, has its whole word sequence as its
    only shingle; a text without words has none.
    """
    words = split_words(texts)
    hashes = windows(words.hashes, n)
    out = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= n:
            found = np.sort(hashes[a:b - n + 1])
            out.append(found[np.concatenate([[True], found[1:] != found[:-1]])])
        else:
            out.append(windows(words.hashes[a:b], b - a) if b > a else np.zeros(0, np.uint64))
    return out
