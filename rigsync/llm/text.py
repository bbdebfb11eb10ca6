"""Words of whole Arrow text columns as 64-bit codes, without a Python object per word.

A text column arrives as one UTF-8 buffer with row offsets. Words are runs of bytes that
are not a space or one of the five ASCII control separators, so they can be found and
hashed with array operations on that buffer. Rows are handled in chunks of about half a
megabyte to keep the arrays small whatever the batch size; a longer row is its own chunk.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

CHUNK_BYTES = 1 << 19

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[32, 9, 10, 11, 12, 13]] = True
_BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers: dict[str, np.ndarray] = {}


def bound_batches(spark: SparkSession) -> None:
    """Bound the batches that Python workers get by size, since a row can be a long text."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "32MB")


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit codes (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """_BASE ** i and its inverse modulo 2**64, for i below n."""
    if "up" not in _powers or len(_powers["up"]) < n:
        size = max(2 * CHUNK_BYTES, 1 << (n - 1).bit_length())
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


@dataclass
class Words:
    """The words of rows ``first`` to ``last`` (exclusive) of a batch."""

    first: int
    last: int
    data: np.ndarray  # the chunk's bytes
    start: np.ndarray  # first byte of each word in data
    end: np.ndarray  # byte after each word
    code: np.ndarray  # uint64 hash of each word's bytes
    row: np.ndarray  # offsets: words of row first + i are row[i] to row[i + 1]

    def bytes_of(self, i: int) -> bytes:
        return self.data[self.start[i]:self.end[i]].tobytes()


def text_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and row offsets of a string column; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    offset = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), offset


def word_chunks(column: pa.Array | pa.ChunkedArray, fold: np.ndarray | None = None) -> Iterator[Words]:
    """Hash every word of a text column, chunk by chunk in row order.

    ``fold`` names the byte that each of the 256 bytes is read as, for example to lower case.
    """
    data, offset = text_buffer(column)
    first, rows = 0, len(offset) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offset, offset[first] + CHUNK_BYTES, side="right")) - 1)
        part = data[offset[first]:offset[last]]
        yield _hash_words(part if fold is None else fold[part], offset[first:last + 1] - offset[first], first, last)
        first = last


def _hash_words(data: np.ndarray, offset: np.ndarray, first: int, last: int) -> Words:
    size = len(data)
    if not size:
        none = np.zeros(0, np.int64)
        return Words(first, last, data, none, none, np.zeros(0, np.uint64), np.zeros(last - first + 1, np.int64))
    inside = ~_SEPARATOR[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offset[:-1][offset[:-1] < size]
    begins[edges] = inside[edges]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    lasts = offset[1:][offset[1:] > 0] - 1
    stops[lasts] = inside[lasts]
    start, end = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    up, down = _power_tables(size + 1)
    total = np.empty(size + 1, np.uint64)
    total[0] = 0
    np.cumsum(_BYTE_CODES[data] * up[:size], out=total[1:])
    code = mix((total[end] - total[start]) * down[start])
    return Words(first, last, data, start, end, code, np.searchsorted(start, offset))


def shingles(code: np.ndarray, size: int) -> np.ndarray:
    """64-bit codes of every run of ``size`` consecutive words; runs may cross row borders."""
    n = len(code) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = out * np.uint64(_BASE) + code[i:i + n]
    return mix(out)


def row_shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of every run of ``size`` words within a row, and the rows' offsets in them.

    A row with fewer words has one run of all its words; a row without words has none.
    """
    n = np.diff(words.row)
    count = np.where(n > 0, np.maximum(1, n - size + 1), 0)
    offset = np.concatenate([[0], np.cumsum(count)])
    place = np.arange(offset[-1]) + np.repeat(words.row[:-1] - offset[:-1], count)
    code = shingles(words.code, size)
    out = code[np.minimum(place, max(0, len(code) - 1))] if len(code) else np.zeros(len(place), np.uint64)
    for i in np.flatnonzero((n > 0) & (n < size)):
        own = words.code[words.row[i]:words.row[i + 1]]
        out[offset[i]] = shingles(own, len(own))[0]
    return out, offset
