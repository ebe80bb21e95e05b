"""Whole texts of an Arrow column as flat byte arrays.

Operators that look at every byte or word of a corpus work on these arrays, so
that a task handles millions of bytes with a few NumPy calls and creates no
Python object per word.  A column is cut into slices of half a megabyte (never inside
a text), since the arrays that describe a slice take many times its size.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19

#: Bytes that part words: ASCII white space, or every ASCII byte but letters and digits.
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)


def give_back_memory() -> None:
    """Return freed memory to the system.  Spark reuses its Python workers, and without this
    each keeps the most that any earlier task took."""
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


class Texts(NamedTuple):
    """Consecutive texts: ``data[starts[i]:ends[i]]`` are the UTF-8 bytes of
    text ``first + i`` of the column; a null text has no bytes."""

    first: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class Words(NamedTuple):
    """Words of some texts: byte range, and the text each one belongs to."""

    starts: np.ndarray
    ends: np.ndarray
    owner: np.ndarray


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts of a string column, in slices of about ``limit`` bytes."""
    filled = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(filled)
    if not n:
        return
    _, offsets, data = filled.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[filled.offset : filled.offset + n + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
        own = offsets[at : to + 1] - offsets[at]
        yield Texts(at, data[offsets[at] : offsets[to]], own[:-1], own[1:])
        at = to
    give_back_memory()


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return _LOWER[data]


def split_words(texts: Texts, between: np.ndarray = SPACE) -> Words:
    """Maximal runs of bytes that do not stand ``between`` words, text by text."""
    if not len(texts.data):
        none = np.zeros(0, np.int64)
        return Words(none, none, none)
    word = ~between[texts.data]
    some = texts.starts < texts.ends
    before = np.empty_like(word)
    before[0], before[1:] = False, word[:-1]
    before[texts.starts[some]] = False
    after = np.empty_like(word)
    after[-1], after[:-1] = False, word[1:]
    after[texts.ends[some] - 1] = False
    starts = np.flatnonzero(word & ~before)
    ends = np.flatnonzero(word & ~after) + 1
    return Words(starts, ends, np.searchsorted(texts.ends, starts, side="right"))


def _power(base: int, n: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64: ``n`` of them.  Those for a slice are kept."""
    if n > SLICE_BYTES + 1 or base not in _powers:
        out = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        out[0] = 1
        np.multiply.accumulate(out, out=out)
        if n > SLICE_BYTES + 1:
            return out[:n]
        _powers[base] = out
    return _powers[base][:n]


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread 64-bit codes evenly (a bijection)."""
    x = codes ^ (codes >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def running_sums(codes: np.ndarray) -> np.ndarray:
    """Prefix sums from which :func:`span_hashes` reads the hash of any span of
    64-bit codes."""
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * _power(_BASE, len(codes)), out=sums[1:])
    return sums


def rolling_sums(data: np.ndarray) -> np.ndarray:
    """:func:`running_sums` of bytes."""
    return running_sums(_BYTE_CODES[data])


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of spans; they depend on what is in the span alone."""
    shift = _power(pow(_BASE, -1, 1 << 64), len(sums))
    return mix((sums[ends] - sums[starts]) * shift[starts])


def word_hashes(data: np.ndarray, words: Words) -> np.ndarray:
    return span_hashes(rolling_sums(data), words.starts, words.ends)
