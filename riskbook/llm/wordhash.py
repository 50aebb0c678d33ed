"""Hashed words, and shingles of words or characters, of whole Arrow columns, vectorised with numpy.

A text is split into words by a byte table: every byte maps to its normal
form, or to 0 when it separates words. UTF-8 bytes of non-ASCII letters are
0x80 or more, so a table over bytes states any class of ASCII separators
exactly. Words and shingles are compared by 64-bit hash. Working memory is
about 50 bytes per byte of the texts handled at once: ``BLOCK`` bytes, or the
longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK = 2_000_000
_BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _byte_table(separates) -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32  # A-Z to lower case
    table[[b for b in range(128) if separates(chr(b))]] = 0
    return table


#: Words are runs of anything but ASCII white space.
SPACED = _byte_table(lambda c: c in " \t\n\x0b\x0c\r")
#: Words are runs of ASCII letters and digits and of all non-ASCII characters.
ALPHANUMERIC = _byte_table(lambda c: not c.isalnum())


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of the hashes over the whole word."""
    h = (h ^ (h >> _HALF)) * _MIX
    h = (h ^ (h >> _HALF)) * _MIX
    return h ^ (h >> _HALF)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) <= n:
        size = max(BLOCK, n) + 1
        inverse = np.uint64(pow(int(_BASE), -1, 2**64))
        for name, base in (("up", _BASE), ("down", inverse)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"], _powers["down"]


def text_blocks(column: pa.Array, size: int = BLOCK) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, offsets)`` of consecutive rows with about ``size`` bytes each."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def hashed_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and where each text's words begin and end in that array."""
    form = table[data]
    inside = form != 0
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cut = offsets[1:-1]
    cut = cut[(cut > 0) & (cut < len(data))]
    begins[cut] = inside[cut]
    ends[cut - 1] = inside[cut - 1]
    start, stop = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    up, down = _power_tables(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[form] * up[:len(data)], out=total[1:])
    return mix((total[stop] - total[start]) * down[start]), np.searchsorted(start, offsets)


def character_runs(data: np.ndarray, offsets: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``k`` characters within a text, and the text that it belongs to."""
    start = np.flatnonzero((data & 0xC0) != 0x80)
    bounds = np.searchsorted(start, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    first = np.flatnonzero(np.arange(k, len(start) + k) <= bounds[text + 1])
    up, down = _power_tables(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:len(data)], out=total[1:])
    begin, end = start[first], np.append(start, len(data))[first + k]
    return mix((total[end] - total[begin]) * down[begin]), text[first]


def joined(words: np.ndarray, k: int) -> np.ndarray:
    """Hash of each run of ``k`` consecutive words, by the run's first word."""
    n = len(words) - k + 1
    if n <= 0 or k == 0:
        return np.zeros(0, np.uint64)
    h = np.full(n, k, np.uint64)
    for j in range(k):
        h = mix(h * _BASE + words[j:j + n])
    return h


def shingle_sets(column: pa.Array, table: np.ndarray, k: int) -> Iterator[np.ndarray]:
    """Sorted distinct ``k``-word shingles of each text.

    A text of fewer words, but not none, has its whole sequence as the only one.
    """
    for _, data, offsets in text_blocks(column):
        words, bounds = hashed_words(data, offsets, table)
        runs = joined(words, k)
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            yield np.unique(runs[a:b - k + 1]) if b - a >= k else joined(words[a:b], int(b - a))[:1]
