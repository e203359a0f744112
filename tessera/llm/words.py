"""Word hashes of whole Arrow text columns, computed on their byte buffers with numpy.

A word is a run of bytes outside a set of ASCII separators, lower-cased A-Z. All bytes of
a UTF-8 letter above ASCII are at least 0x80, so working on bytes splits no letter. A word's
64-bit hash depends on its bytes only: it is the same in every task and on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLANKS = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum() or chr(b).isupper())

_BASE = 0x9E3779B97F4A7C15          # odd, so it has an inverse modulo 2**64
_PIECE = 1 << 21                    # bytes hashed at once; numpy needs about 50 bytes for each


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LETTERS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LETTERS[65:91] = _LETTERS[97:123]
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, _PIECE + 1), base, np.uint64)
        have[0] = 1
        _POWERS[base] = have = np.multiply.accumulate(have)
    return have[:n]


def separator_table(separators: bytes) -> np.ndarray:
    """For each byte value, whether it separates words. Upper-case letters never do."""
    table = np.zeros(256, bool)
    table[list(separators)] = True
    table[65:91] = table[97:123]
    return table


def _hash_piece(data: np.ndarray, breaks: np.ndarray, separates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, hash) of each word in ``data``; a word also ends at every offset in ``breaks``."""
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(separates[data], out=inside[:-1])
    start = inside[:-1].copy()
    start[1:] &= ~inside[:-2]
    cut = breaks[(breaks > 0) & (breaks < len(data))]
    start[cut] |= inside[cut]
    end = inside[:-1] & ~inside[1:]
    end[cut - 1] |= inside[cut - 1]
    first, last = np.flatnonzero(start), np.flatnonzero(end) + 1
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LETTERS[data] * _powers(_BASE, len(data)), out=total[1:])
    inverse = _powers(pow(_BASE, -1, 1 << 64), len(data))
    return first, mix((total[last] - total[first]) * inverse[first])


def _next_break(data: np.ndarray, at: int, separates: np.ndarray) -> int:
    while at < len(data):
        found = np.flatnonzero(separates[data[at:at + 65536]])
        if len(found):
            return at + int(found[0])
        at += 65536
    return len(data)


def hash_words(texts: pa.Array, separates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, bounds): the hashes of all words of all rows in order, and for row i the
    range ``bounds[i]:bounds[i + 1]`` of its words. Null and empty texts have no words.

    Texts of any length are hashed in pieces that end between words, so memory stays at a few
    times the size of the column.
    """
    column = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if len(column) == 0 or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint64), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    breaks = offsets - offsets[0]
    starts, hashes, at = [], [], 0
    while at < len(data):
        end = at + _PIECE
        if end < len(data):
            row_end = breaks[np.searchsorted(breaks, end, "right") - 1]
            end = int(row_end) if row_end > at else _next_break(data, end, separates)
        end = min(end, len(data))
        own = breaks[np.searchsorted(breaks, at):np.searchsorted(breaks, end)] - at
        first, h = _hash_piece(data[at:end], own, separates)
        starts.append(first + at)
        hashes.append(h)
        at = end
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), breaks)
