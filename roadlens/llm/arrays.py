"""Vectorised word arithmetic on Arrow text columns, shared by operators that run Python on executors."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes taken at a time; a single longer text is taken whole.
PIECE_BYTES = 2 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_ODD), -1, 1 << 64))
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values (the finaliser of the SplitMix generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
_LOWER = _BYTE.copy()
_LOWER[65:91] = _BYTE[97:123]


class Texts(NamedTuple):
    """UTF-8 bytes of successive rows: row r spans ``offsets[r]:offsets[r + 1]``."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of successive rows: row r has words ``offsets[r]:offsets[r + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def text_pieces(column: pa.Array, piece_bytes: int = PIECE_BYTES) -> Iterator[Texts]:
    """Splits a string column into runs of whole rows of about ``piece_bytes``; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + piece_bytes, "right")) - 1)
        yield Texts(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2 to the 64."""
    powers = np.full(n, base)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def words_of(texts: Texts, lower: bool = False) -> Words:
    """Finds every word (a run of bytes other than blanks and ASCII breaks) and hashes it to 64 bits.

    A word's hash is a polynomial in an odd base over its bytes, read off running
    sums, so the cost does not depend on word lengths. ``lower`` hashes A-Z as a-z.
    """
    data, offsets = texts.data, texts.offsets
    n = len(data)
    inside = np.zeros(n + 2, bool)
    np.logical_not(_SPACE[data], out=inside[1:-1])
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((_LOWER if lower else _BYTE)[data] * _powers(_ODD, n), out=total[1:])
    # Dividing by the power at its start makes a word's sum the same wherever it stands.
    sums = (total[ends] - total[starts]) * _powers(_INVERSE, n)[starts]
    hashes = mix(sums + (ends - starts).astype(np.uint64))
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def line_hashes(texts: Texts, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row number of every line that has a word; lines end at line feeds and row ends."""
    data, offsets = texts.data, texts.offsets
    breaks = np.flatnonzero(data == 0x0A)
    starts = np.union1d(breaks + 1, offsets[:-1])
    ends = np.append(starts[1:], len(data))
    ends -= (ends > starts) & (np.append(data, 0)[ends - 1] == 0x0A)
    used = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[used], ends[used]
    total = np.append(np.uint64(0), np.cumsum(_BYTE[data] * _powers(_ODD, len(data)), dtype=np.uint64))
    sums = (total[ends] - total[starts]) * _powers(_INVERSE, len(data))[starts]
    return mix(sums + (ends - starts).astype(np.uint64)), np.searchsorted(offsets, starts, "right") - 1


def join_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the ``n`` consecutive values starting at each place."""
    joined = hashes[: max(0, len(hashes) - n + 1)]
    for i in range(1, n):
        joined = mix(joined * _ODD + hashes[i : len(hashes) - n + 1 + i])
    return joined


def rows_of(offsets: np.ndarray) -> np.ndarray:
    """The row number of every item."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_keys(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Hashes that differ between rows."""
    return mix(hashes + rows.astype(np.uint64) * _ODD)


def distinct_counts(hashes: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
    """Number of different values in each row."""
    keys = row_keys(hashes, rows)
    order = np.argsort(keys)
    keys = keys[order]
    first = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
    return np.bincount(rows[order][first], minlength=n_rows)
