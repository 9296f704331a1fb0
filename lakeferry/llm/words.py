"""Word and phrase hashes of whole text columns, computed with numpy.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  Equal words have equal hashes in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_SEGMENT = 1 << 19
#: An odd base and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


class Words(NamedTuple):
    """The words of a text column: byte spans in `data`, hashes, and each row's first word."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, _SEGMENT), _powers(_INVERSE, _SEGMENT)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that any of their bits can serve as a hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, lookup: np.ndarray | None) -> np.ndarray:
    """A polynomial hash of values[start:end] for sorted spans, a bounded segment at a time."""
    out = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        origin = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, origin + _SEGMENT, side="right")))
        part = values[origin : ends[last - 1]]
        up, down = (_UP, _DOWN) if len(part) <= _SEGMENT else (_powers(_BASE, len(part)), _powers(_INVERSE, len(part)))
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum((part if lookup is None else lookup[part]) * up[: len(part)], out=sums[1:])
        a, b = starts[first:last] - origin, ends[first:last] - origin
        out[first:last] = (sums[b] - sums[a]) * down[a]
        first = last
    return mix(out)


def text_buffers(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the byte offset of each row; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def split_words(column: pa.Array | pa.ChunkedArray, hashes: bool = True, between: np.ndarray = _SPACE) -> Words:
    """Find the words of every row of a text column; `between` tells for each byte value whether it separates words."""
    data, rows = text_buffers(column)
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(between[data], out=inside[1:-1])
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[rows] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    found = _span_hashes(data, starts, ends, _BYTE_VALUES) if hashes else np.zeros(0, np.uint64)
    return Words(data, starts, ends, found, np.searchsorted(starts, rows))


def phrase_hashes(words: Words, size: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of `size` words inside one row, and the index of each run's first word."""
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    whole = np.ones(len(words.hashes), dtype=bool)
    for back in range(1, size):
        last = words.offsets[1:] - back
        whole[last[last >= words.offsets[:-1]]] = False
    first = np.flatnonzero(whole)
    values = words.hashes if not seed else mix(words.hashes + np.uint64(seed))
    return _span_hashes(values, first, first + size, None), first


def row_runs(offsets: np.ndarray, most: int = 1 << 18, rows: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Cut texts at these byte offsets into runs of at most `rows` texts and about `most` bytes, one text at least.

    Work on bytes and words takes many times the memory of its text, in each Python process of an executor.
    """
    at = 0
    while at < len(offsets) - 1:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, side="right")) - 1)
        to = min(to, at + rows)
        yield at, to
        at = to


def row_slices(batch: pa.RecordBatch, text: int, most: int = 1 << 18, rows: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into the runs that row_runs finds for a text column."""
    if not batch.num_rows:
        return
    _, offsets = text_buffers(batch.column(text))
    for at, to in row_runs(offsets, most, rows):
        yield batch.slice(at, to - at)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """What byte_hashes gives for the texts data[start:end], for sorted spans."""
    return mix(_span_hashes(data, starts, ends, _BYTE_VALUES) + (ends - starts).astype(np.uint64))


def byte_hashes(column: pa.Array) -> np.ndarray:
    """A hash of each value of a text column as a whole."""
    data, offsets = text_buffers(column)
    return span_hashes(data, offsets[:-1], offsets[1:])
