"""Words of whole texts as NumPy arrays, cut and hashed without a Python loop per word.

A word is a run of UTF-8 bytes other than blank, tab, line feed, vertical tab, form feed and carriage
return. Texts come as Arrow string columns; NULL counts as an empty text. Hashes are 64-bit and the same in
every process. They propose and group; where a result has to be exact, callers compare the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
_BASE = 0x9E3779B97F4A7C15 | 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, extended when a longer input comes."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            size = max(n, 1 << 16)

            def row(b):
                x = np.full(size, b, np.uint64)
                x[0] = 1
                return np.multiply.accumulate(x)

            self.up, self.down = row(self.base), row(self.inverse)
        return self.up[:n], self.down[:n]


_BYTES_AT, _WORDS_AT = _Powers(_BASE), _Powers(0xD6E8FEB86659FD93)


def _running(values: np.ndarray, powers: _Powers) -> tuple[np.ndarray, np.ndarray]:
    """Running sums whose difference, times the returned factor at its start, hashes any stretch of values."""
    up, down = powers.upto(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=total[1:])
    return total, down


class Words(NamedTuple):
    """data: all bytes; start, end: each word's place in them; first: each text's first word, and the word count."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def text_of(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def slices(column: pa.Array, size: int = 1 << 21) -> Iterator[tuple[int, int]]:
    """Row ranges with about ``size`` bytes of text each, so that arrays made from them stay small."""
    lengths = column.fill_null("").cast(pa.large_string())
    ends = np.frombuffer(lengths.buffers()[1], np.int64)[lengths.offset:lengths.offset + len(lengths) + 1]
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + size, "right")) - 1)
        yield at, min(to, len(column))
        at = to


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes end to end, and where each text starts, with the length of all."""
    column = column.fill_null("").cast(pa.large_string())
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    body = column.buffers()[2]
    data = np.frombuffer(body, np.uint8)[ends[0]:ends[-1]] if body is not None else np.zeros(0, np.uint8)
    return data, ends - ends[0]


def cut(column: pa.Array, lower: bool = False) -> Words:
    """The words of each text; with ``lower``, A-Z become a-z and other letters stay."""
    data, bounds = text_bytes(column)
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return Words(data, start, end, np.searchsorted(start, bounds))


def word_hashes(w: Words) -> np.ndarray:
    total, down = _running(_BYTE[w.data], _BYTES_AT)
    return mix((total[w.end] - total[w.start]) * down[w.start])


def run_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` neighbouring words, by the run's first word; runs may cross texts."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    total, down = _running(hashes, _WORDS_AT)
    return mix((total[n:] - total[:-n]) * down[:len(hashes) - n + 1])


def whole_runs(w: Words, n: int) -> np.ndarray:
    """Whether each run of ``n`` neighbouring words lies within one text."""
    text = w.text_of()
    return text[n - 1:] == text[:max(0, len(text) - n + 1)]
