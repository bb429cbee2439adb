"""Words of whole Arrow string columns as numpy arrays, without a loop over words.

Arrow hands a task the UTF-8 bytes of a column in one buffer.  Word separators are
ASCII, so words are found on the bytes, and every word gets a 64-bit hash from
differences of one running sum.  Upper-case A-Z hash like a-z; nothing else is folded.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Rows are taken together until their text reaches this size; a longer text is a block alone.
BLOCK_BYTES = 1 << 20
BLOCK_ROWS = 1 << 12

_rng = np.random.default_rng(20240229)
_BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE_CODES[65:91] = _BYTE_CODES[97:123]
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def byte_mask(separators: bytes) -> np.ndarray:
    """Which byte values belong to words."""
    mask = np.ones(256, bool)
    mask[list(separators)] = False
    return mask


# Words between white space, and words made of letters, digits and all non-ASCII text.
SPACED = byte_mask(b" \t\n\x0b\x0c\r")
ALNUM = byte_mask(bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))
ALNUM[65:91] = True


class Words(NamedTuple):
    """Words of a block of rows; ``first[r]:first[r + 1]`` are those of row ``r``."""

    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    code: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a one-to-one map)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def string_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and row offsets; a null row counts as empty text."""
    column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of rows as (first row, their bytes, row offsets within these bytes)."""
    data, offsets = string_buffers(column)
    row = 0
    while row < len(column):
        upto = int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1
        upto = min(max(upto, row + 1), row + BLOCK_ROWS, len(column))
        own = offsets[row : upto + 1]
        yield row, data[own[0] : own[-1]], own - own[0]
        row = upto


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < size:
        for name, base in (("_powers", _BASE), ("_inverses", pow(_BASE, -1, 2**64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            globals()[name] = np.cumprod(table, dtype=np.uint64)
    return _powers, _inverses


def find_words(data: np.ndarray, offsets: np.ndarray, mask: np.ndarray) -> Words:
    """Positions and hashes of the words of every row of a block."""
    n = len(data)
    inside = mask[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < n)]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    powers, inverses = _power_tables(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers[:n], out=sums[1:])
    return Words(np.searchsorted(start, offsets), start, end, mix((sums[end] - sums[start]) * inverses[start]))


def shingles(words: Words, size: int, whole_if_short: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words inside a row: (row, first word, hash).

    With ``whole_if_short``, a row of fewer words, but not none, gives one run of them all.
    """
    count = np.diff(words.first)
    rows = np.repeat(np.arange(len(count)), count)
    at = np.arange(len(rows))
    left = words.first[1:][rows] - at
    full = left >= size
    at, rows = at[full], rows[full]
    code = np.full(len(at), size, np.uint64)
    for k in range(size):
        code = code * np.uint64(0xD6E8FEB86659FD93) + words.code[at + k]
    code = mix(code)
    if whole_if_short and (short := np.flatnonzero((count > 0) & (count < size))).size:
        own = np.zeros(len(short), np.uint64) + count[short].astype(np.uint64)
        for k in range(size - 1):
            more = count[short] > k
            own[more] = own[more] * np.uint64(0xD6E8FEB86659FD93) + words.code[words.first[short[more]] + k]
        rows, at, code = np.append(rows, short), np.append(at, words.first[short]), np.append(code, mix(own))
        order = np.argsort(rows, kind="stable")
        rows, at, code = rows[order], at[order], code[order]
    return rows, at, code
