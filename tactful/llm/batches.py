"""Vectorised text primitives over Arrow columns, used inside tasks.

A word is a maximal run of characters other than white space (space and
U+0009 to U+000D).  All offsets are bytes of UTF-8; the separators are ASCII, so
splitting bytes and splitting characters give the same words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text handled at once; the work arrays take about forty times as much memory.
SLICE_BYTES = 1 << 20
SHINGLE_WORDS = 5

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Everything in ASCII but letters and digits.
IS_BREAK = np.array([c < 0x80 and not chr(c).isalnum() for c in range(256)])

_random = np.random.default_rng(20240229)
_BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64)
_PLACE_CODES = _random.integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[ord("A"):ord("Z") + 1] = _BYTE_CODES[ord("a"):ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """(first row, texts) for runs of rows of about ``max_bytes``; a longer text comes alone, null as empty."""
    texts = pc.fill_null(column.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    first, done = 0, 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, done + max_bytes, "right")))
        yield first, texts.slice(first, last - first)
        first, done = last, ends[last - 1]


@dataclass
class Words:
    """The words of some texts: ``data`` holds the texts, each between its lead and a newline."""

    data: np.ndarray
    text_starts: np.ndarray  # one more than there are texts
    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray  # the text of each word
    first: np.ndarray  # each text's first word; one more than there are texts


def words(texts: pa.Array, lead: str = "", apart: np.ndarray = IS_SPACE) -> Words:
    """``lead``: white space put before each text, for windows that reach back over its start.
    ``apart``: which bytes stand between words."""
    joined = pc.binary_join_element_wise(*(pa.scalar(x, pa.large_string()) if isinstance(x, str) else x for x in (lead, texts, "\n", "")))
    offsets = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset:joined.offset + len(joined) + 1]
    data = np.frombuffer(joined.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    text_starts = offsets - offsets[0] + len(lead)
    space = apart[data]
    edges = np.flatnonzero(np.diff(space, prepend=True))
    starts, ends = edges[0::2], edges[1::2]
    first = np.searchsorted(starts, text_starts)
    return Words(data, text_starts, starts, ends, np.repeat(np.arange(len(texts)), np.diff(first)), first)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n - 1) modulo 2**64; the table of a usual slice is kept."""
    if len(_powers.get(base, ())) >= n:
        return _powers[base][:n]
    table = np.ones(max(n, SLICE_BYTES + (1 << 16)), np.uint64)
    table[1:] = base
    np.multiply.accumulate(table, out=table)
    if len(table) <= 2 * SLICE_BYTES:
        _powers[base] = table
    return table[:n]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each byte span, equal for equal spans; ``lower`` takes A-Z as a-z."""
    n = len(data)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((_LOWER_CODES if lower else _BYTE_CODES)[data] * _power_table(_BASE, n), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, n + 1)[starts])


def shingles(found: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first word, hash) of every window of five words within a text; a shorter text is one window."""
    n = len(hashes)
    place = np.arange(n) - found.first[found.row]
    left = np.diff(found.first)[found.row] - place
    begin = np.flatnonzero((left >= SHINGLE_WORDS) | (place == 0))
    total = np.zeros(len(begin), np.uint64)
    for k, code in enumerate(_PLACE_CODES):
        inside = left[begin] > k
        total += np.where(inside, hashes[np.minimum(begin + k, n - 1)], np.uint64(0)) * code
    return begin, mix(total)


def runs(found: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(first word, hash) of every ``size`` words in a row within a text, five at most."""
    begin = np.flatnonzero(found.first[found.row + 1] - np.arange(len(hashes)) >= size)
    total = np.full(len(begin), size, np.uint64)
    for k in range(size):
        total += hashes[begin + k] * _PLACE_CODES[k]
    return begin, mix(total)
