"""Whole texts as numpy arrays: words, word hashes and shingles of many documents at once.

Inside a Spark task a batch of texts arrives as one Arrow column, that is one buffer of UTF-8
bytes with offsets.  The functions here work on that buffer directly, so no Python object is made
per word.  Words are the runs of bytes between ASCII white space (``[^\\x20\\x09-\\x0D]+``), which
is the same on bytes as on characters.  Nulls count as empty texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

U64 = np.uint64
BASE = U64(0x9E3779B97F4A7C15 | 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a bijection)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def powers(n: int) -> np.ndarray:
    """BASE ** 0 .. BASE ** (n - 1) modulo 2 ** 64."""
    out = np.full(max(n, 1), BASE, U64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = powers(1024)


@dataclass
class Texts:
    """Consecutive texts: text i is ``data[offsets[i]:offsets[i + 1]]``; ``first`` is its row in the batch."""

    data: np.ndarray
    offsets: np.ndarray
    first: int

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_slices(column: pa.Array, max_bytes: int = 1 << 21) -> Iterator[Texts]:
    """Cut a text column into runs of whole texts of about ``max_bytes`` (a longer text stands alone)."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    i = 0
    while i < n:
        j = max(i + 1, int(np.searchsorted(ends, ends[i] + max_bytes, "right")) - 1)
        yield Texts(data[ends[i]:ends[j]], ends[i:j + 1] - ends[i], i)
        i = j


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A copy with A-Z in lower case."""
    return data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 32) | ((data - np.uint8(9)) < 5)


@dataclass
class Words:
    """Words as byte ranges; the words of text i are ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def texts(self) -> np.ndarray:
        """The text number of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def runs(texts: Texts, kinds: np.ndarray) -> Words:
    """Maximal runs of one non-zero kind of byte; texts always end a run."""
    n = len(kinds)
    change = np.ones(n + 1, bool)
    np.not_equal(kinds[1:], kinds[:-1], out=change[1:n])
    change[texts.offsets] = True
    edges = np.flatnonzero(change)
    starts, ends = edges[:-1], edges[1:]
    inside = kinds[starts] != 0 if n else np.zeros(0, bool)
    starts, ends = starts[inside], ends[inside]
    return Words(starts, ends, np.searchsorted(starts, texts.offsets))


def words(texts: Texts) -> Words:
    """The words of every text."""
    return runs(texts, (~is_space(texts.data)).view(np.uint8))


def _inverse(x: int) -> int:
    return pow(x, -1, 1 << 64)


_BLOCK = len(_POWERS)
_INVERSES = np.array([_inverse(int(x)) for x in _POWERS], U64)
_BLOCK_POWER = int(_POWERS[-1]) * int(BASE) % (1 << 64)


def _geometric(factor: int, n: int) -> np.ndarray:
    out = np.full(n, factor, U64)
    out[0] = 1
    return np.multiply.accumulate(out)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range, equal for equal bytes wherever they stand.

    ``starts`` and ``ends`` are ordered, do not overlap and are not empty.
    """
    if not len(starts):
        return np.zeros(0, U64)
    # Every byte is weighed by its place in ``data``; a range's sum is then divided by the weight of its start.
    origin, n = int(starts[0]), int(ends[-1] - starts[0])
    blocks = -(-n // _BLOCK)
    values = np.zeros((blocks, _BLOCK), U64)
    flat = values.reshape(-1)
    np.add(data[origin:origin + n], U64(1), out=flat[:n], dtype=U64)
    values *= _POWERS
    values *= _geometric(_BLOCK_POWER, blocks)[:, None]
    edges = np.empty(2 * len(starts), np.int64)
    edges[::2], edges[1::2] = starts, ends
    edges -= origin
    sums = np.add.reduceat(flat[:n], edges[:-1])[::2]  # the last range ends with the bytes
    first = edges[::2]
    sums = sums * _INVERSES[first % _BLOCK] * _geometric(_inverse(_BLOCK_POWER), blocks)[first // _BLOCK]
    return mix(sums + (ends - starts).astype(U64) * U64(0xD6E8FEB86659FD93))


def window_hashes(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``size`` consecutive words and the bounds of each text's windows.

    A text with fewer words has no window here.
    """
    n = len(hashes) - size + 1
    counts = np.maximum(np.diff(bounds) - size + 1, 0)
    out_bounds = np.concatenate([[0], np.cumsum(counts)])
    if n <= 0 or not out_bounds[-1]:
        return np.zeros(0, U64), out_bounds
    rolled = np.zeros(n, U64)
    for k, p in enumerate(powers(size + 1)[1:]):
        rolled += hashes[k:k + n] * p
    first = np.repeat(bounds[:-1] - out_bounds[:-1], counts) + np.arange(int(out_bounds[-1]))
    return mix(rolled[first]), out_bounds


def sum_by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of the values of each text (0 for a text without any)."""
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return total[bounds[1:]] - total[bounds[:-1]]
