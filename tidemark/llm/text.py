"""Vectorised word scanning over Arrow string columns.

The helpers work on the UTF-8 bytes of a whole batch at once, so that a task
spends no Python step per word.  Every separator used here is an ASCII byte,
which never occurs inside a longer UTF-8 sequence, so bytes and characters
give the same words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Bytes of text that are scanned at once; bounds a task's working memory.
SLICE_BYTES = 1 << 20

# Lower-cases A-Z and leaves every other byte alone.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table that is True for bytes outside all the given inclusive ranges."""
    table = np.ones(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = False
    return table


# Words between white space.
SPACED = byte_class((0x20, 0x20), (0x09, 0x0D))
# Runs of digits, letters and non-ASCII characters.
ALPHANUMERIC = byte_class((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))


class Words(NamedTuple):
    """Words of a column: the row, the byte span in ``data`` and a 64-bit code of each."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    code: np.ndarray


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of a batch with about ``limit`` bytes of text each."""
    offsets, _ = string_bytes(batch.column(column))
    cuts = np.searchsorted(offsets, np.arange(limit, offsets[-1] + limit, limit), side="left")
    first = 0
    for cut in np.unique(np.append(cuts, batch.num_rows)):
        cut = min(int(cut), batch.num_rows)
        if cut > first:
            yield batch.slice(first, cut - first)
            first = cut


def string_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row offsets (one more than rows) into the column's UTF-8 bytes; nulls are empty."""
    if column.null_count:
        column = column.fill_null("")
    if len(column) == 0:
        return np.zeros(1, dtype=np.int64), np.zeros(0, dtype=np.uint8)
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, index, data = column.buffers()
    offsets = np.frombuffer(index, dtype=width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    return offsets - offsets[0], raw[offsets[0] : offsets[-1]]


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread 64-bit codes evenly (a bijection, so distinct codes stay distinct)."""
    codes = codes ^ (codes >> np.uint64(31))
    codes *= np.uint64(0x9E3779B97F4A7C15)
    codes ^= codes >> np.uint64(29)
    codes *= np.uint64(0xBF58476D1CE4E5B9)
    codes ^= codes >> np.uint64(32)
    return codes


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    base = 0x5851F42D4C957F2D  # odd, so that it has an inverse modulo 2^64
    up = np.full(size + 1, base, dtype=np.uint64)
    down = np.full(size + 1, pow(base, -1, 1 << 64), dtype=np.uint64)
    up[0] = down[0] = 1
    values = mix(np.arange(1, 257, dtype=np.uint64))
    return np.multiply.accumulate(up), np.multiply.accumulate(down), values


def _codes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit code of each byte span, from running sums of one polynomial."""
    codes = np.empty(len(start), dtype=np.uint64)
    first = 0
    while first < len(start):
        last = max(first + 1, int(np.searchsorted(end, start[first] + SLICE_BYTES, side="right")))
        low, high = start[first], end[last - 1]
        size = max(SLICE_BYTES, int(high - low))
        up, down, values = _powers(size)
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(values[data[low:high]] * up[: high - low], out=sums[1:])
        s, e = start[first:last] - low, end[first:last] - low
        codes[first:last] = (sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64)
        first = last
    return mix(codes)


def words(column: pa.Array, word_bytes: np.ndarray) -> Words:
    """All words of a column, with A-Z lower-cased in their codes."""
    offsets, raw = string_bytes(column)
    data = FOLD[raw]
    inside = word_bytes[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    rows = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[rows] = inside[rows]
    lasts = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    ends[lasts] = inside[lasts]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    row = np.searchsorted(offsets, start, side="right") - 1
    return Words(row, start, end, _codes(data, start, end))


def shingles(found: Words, rows: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of ``size`` consecutive words of each row, as 64-bit codes.

    Returns row offsets into the codes; the codes of a row ascend.  A row with
    fewer words, but not none, has its whole word sequence as its only run.
    """
    counts = np.bincount(found.row, minlength=rows)
    first = np.concatenate(([0], np.cumsum(counts)))
    length = np.minimum(counts, size)
    runs = np.where(counts > 0, counts - length + 1, 0)
    row = np.repeat(np.arange(rows), runs)
    at = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs) + first[:-1][row]
    codes = np.full(len(at), 0x27D4EB2F165667C5, dtype=np.uint64) + length[row].astype(np.uint64)
    for step in range(size):
        inside = length[row] > step
        part = found.code[np.where(inside, at + step, 0)] if len(found.code) else codes
        codes = np.where(inside, mix(codes * np.uint64(0xD6E8FEB86659FD93) + part), codes)
    order = np.lexsort((codes, row))
    codes, row = codes[order], row[order]
    fresh = np.ones(len(codes), dtype=bool)
    fresh[1:] = (codes[1:] != codes[:-1]) | (row[1:] != row[:-1])
    codes, row = codes[fresh], row[fresh]
    return np.searchsorted(row, np.arange(rows + 1)), codes
