"""Reading the bytes of Arrow text columns with numpy.

Tasks work on the UTF-8 bytes of many documents at once instead of on one
Python string per document.  Long documents are handed out in parts, so the
memory of a task does not depend on the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACES = np.frombuffer(b"\t\n\v\f\r ", np.uint8)
_WORD = np.ones(256, bool)
_WORD[:128] = False
for _c in b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ":
    _WORD[_c] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Odd multiplier of the polynomial hashes below.
_BASE = 0x9E3779B97F4A7C15 | 1
_MIX = np.uint64(0xFF51AFD7ED558CCD)


class Part(NamedTuple):
    """Bytes of whole documents ``first .. first + len(bounds) - 2``, or a
    part of document ``first`` that starts at byte ``begin`` of it."""

    first: int
    bounds: np.ndarray
    data: np.ndarray
    begin: int
    last: bool


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the bounds of its rows; a null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data, bounds


def parts(column: pa.Array, size: int = 1 << 18, overlap: int = 0, at_space: bool = False) -> Iterator[Part]:
    """Parts of about ``size`` bytes.  Parts of one long document share
    ``overlap`` bytes; with ``at_space`` they end behind a blank if one is near."""
    data, bounds = utf8(column)
    n, i = len(bounds) - 1, 0
    while i < n:
        j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + size, "right")) - 1)
        start, stop = int(bounds[i]), int(bounds[j])
        if stop - start <= size:
            yield Part(i, bounds[i : j + 1] - start, data[start:stop], 0, True)
        else:
            at = start
            while at < stop:
                end = min(at + size, stop)
                if at_space and end < stop:
                    blank = np.flatnonzero(np.isin(data[max(at, end - 4096) : end], _SPACES))
                    end = max(at, end - 4096) + int(blank[-1]) + 1 if len(blank) else end
                upto = min(end + overlap, stop)
                yield Part(i, np.array([0, upto - at]), data[at:upto], at - start, end == stop)
                at = end
        i = j


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        p = np.full(n, base, np.uint64)
        p[:1] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


class Hasher:
    """Hashes of any substrings of a buffer, from one pass of prefix sums."""

    def __init__(self) -> None:
        self._up, self._down = powers(1 << 12)

    def read(self, data: np.ndarray) -> None:
        if len(data) >= len(self._up):
            self._up, self._down = powers(len(data) + (len(data) >> 2) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        terms = self._sums[1:]
        np.add(data, np.uint64(1), out=terms)
        terms *= self._up[: len(data)]
        np.cumsum(terms, out=terms)

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Hash of each ``data[start:stop]``; equal bytes have equal hashes."""
        return mixed((self._sums[stop] - self._sums[start]) * self._down[start])


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of a hash over all of its bits."""
    h = (h ^ (h >> np.uint64(33))) * _MIX
    return h ^ (h >> np.uint64(29))


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and stops of the runs of letters and digits (any byte outside
    ASCII counts as a letter), and the row of each."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _WORD[data]
    step = np.flatnonzero(inside[1:] != inside[:-1])
    start, stop = step[::2], step[1::2]
    # A word that runs over the end of a row is cut there.
    inner = bounds[1:-1]
    if len(inner) and len(data):
        inner = np.unique(inner[(inner > 0) & (inner < len(data))])
        split = inner[_WORD[data[inner]] & _WORD[data[inner - 1]]]
        if len(split):
            start, stop = np.sort(np.concatenate([start, split])), np.sort(np.concatenate([stop, split]))
    return start, stop, np.searchsorted(bounds, start, "right") - 1
