"""Vectorised word splitting and hashing over Arrow string columns.

A word is a maximal run of bytes other than space and ``\\t \\n \\v \\f \\r``.  Every word
gets a 64-bit hash that depends on its bytes alone, computed with prefix sums over the
batch's own byte buffer, so no Python string is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
SLICE_BYTES = 4 << 20
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Words(NamedTuple):
    """Words of a batch in order: row index, byte range in the batch buffer, hash."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """Finalise 64-bit hashes so that every input bit reaches every output bit."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=1)
def _tables(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    values = mix(np.arange(1, 257, dtype=np.uint64) * _MULTIPLIER)
    inverse = np.uint64(pow(int(_MULTIPLIER), -1, 1 << 64))
    up = np.full(size + 1, _MULTIPLIER, dtype=np.uint64)
    down = np.full(size + 1, inverse, dtype=np.uint64)
    up[0] = down[0] = 1
    return values, np.multiply.accumulate(up), np.multiply.accumulate(down)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string column; a null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(column.buffers()[1], dtype=width)[column.offset:column.offset + len(column) + 1]
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    data = column.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets.astype(np.int64) - int(offsets[0])


def text_slices(batches: Iterator[pa.RecordBatch], column: str,
                slice_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``slice_bytes`` of text, to bound a task's memory."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        _, offsets = text_buffer(batch.column(batch.schema.get_field_index(column)))
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(offsets, offsets[first] + slice_bytes, side="right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            yield batch.slice(first, last - first)
            first = last


def row_lists(batches: Iterator[tuple[pa.Array, ...]], rows: int = 64) -> Iterator[tuple[list, ...]]:
    """The values of columns, ``rows`` at a time, so that few of a batch are Python objects at once."""
    for columns in batches:
        for first in range(0, len(columns[0]), rows):
            yield tuple(column.slice(first, rows).to_pylist() for column in columns)


def text_lists(batches: Iterator[pa.Array]) -> Iterator[list[str | None]]:
    """``row_lists`` of a single column of texts."""
    return (texts for texts, in row_lists((column,) for column in batches))


def split_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """Words of the texts ``data[offsets[i]:offsets[i + 1]]``; ``lower`` folds A-Z."""
    n = len(data)
    if n == 0:
        empty = np.zeros(0, np.int64)
        return Words(empty, empty, empty, np.zeros(0, np.uint64))
    inside = (data != 32) & ((data < 9) | (data > 13))
    edge = np.zeros(n + 1, dtype=bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside[:-1])) & ~edge[:-1]
    start = np.flatnonzero(inside & ~before)
    after = np.concatenate((inside[1:], [False])) & ~edge[1:]
    end = np.flatnonzero(inside & ~after) + 1
    row = np.searchsorted(offsets, start, side="right") - 1
    return Words(row, start, end, _range_hashes(data, start, end, lower))


def _range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool) -> np.ndarray:
    """Hash of each byte range; ranges are in order and don't overlap."""
    out = np.empty(len(start), dtype=np.uint64)
    done = 0
    while done < len(start):
        at = start[done]
        upto = max(done + 1, int(np.searchsorted(end, at + BLOCK_BYTES, side="right")))
        block = data[at:end[upto - 1]]
        size = max(BLOCK_BYTES, 1 << int(len(block) - 1).bit_length())
        values, up, down = _tables(size)
        if lower:
            block = _LOWER[block]
        sums = np.zeros(len(block) + 1, dtype=np.uint64)
        np.cumsum(values[block] * up[:len(block)], out=sums[1:])
        s, e = start[done:upto] - at, end[done:upto] - at
        out[done:upto] = mix((sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64))
        done = upto
    return out


def gram_hashes(hashes: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """Hash of every run of ``size`` consecutive word hashes (runs may cross rows)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.full(n, seed, dtype=np.uint64)
    for k in range(size):
        out *= _MULTIPLIER
        out += hashes[k:k + n]
    return mix(out)
