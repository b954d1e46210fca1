"""Array views of Arrow text columns: bytes, words and their hashes.

All functions work on whole batches at once. A batch is walked in slices of a
few megabytes, so that memory follows the slice (or the longest single text),
not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21
SLICE_ROWS = 256

# space, tab, newline, vertical tab, form feed, carriage return
GAPS = b" \t\n\x0b\x0c\r"

_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def text_slices(column: pa.Array, most_bytes: int = SLICE_BYTES, most_rows: int = SLICE_ROWS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(bytes, bounds) per slice; text ``i`` is ``bytes[bounds[i]:bounds[i + 1]]``. Nulls are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + most_bytes, "right")) - 1
        last = min(max(last, first + 1), first + most_rows, len(column))
        yield data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


@dataclass
class Words:
    """Words of a slice: byte ranges, the text each is in, and a 64-bit hash of each."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray


def _powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def word_edges(data: np.ndarray, bounds: np.ndarray, word_byte: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all maximal runs of bytes for which ``word_byte`` holds, never across texts."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = word_byte[data]
    opens = inside[:-1].copy()
    opens[1:] &= ~inside[:-2]
    edges = bounds[:-1][bounds[:-1] < len(data)]
    opens[edges] |= inside[edges]
    closes = inside[:-1] & ~inside[1:]
    lasts = bounds[1:][bounds[1:] > 0] - 1
    closes[lasts] |= inside[lasts]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def word_values(data: np.ndarray, start: np.ndarray, end: np.ndarray, kind: pa.DataType) -> pa.Array:
    """The words themselves as an Arrow array, for exact comparison; they must not overlap."""
    inside = np.zeros(len(data) + 1, np.int8)
    inside[start] += 1
    inside[end] -= 1
    offsets = np.concatenate(([0], np.cumsum(end - start))).astype(np.int32)
    letters = data[np.cumsum(inside[:-1], dtype=np.int8).view(bool)]
    return pa.Array.from_buffers(kind, len(start), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])


def find_words(data: np.ndarray, bounds: np.ndarray, word_byte: np.ndarray) -> Words:
    """Words as of ``word_edges``, with a hash of each."""
    start, end = word_edges(data, bounds, word_byte)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_ODD, len(data)), out=sums[1:])
    code = (sums[end] - sums[start]) * _powers(_ODD_INVERSE, len(data) + 1)[start]
    code ^= code >> np.uint64(32)
    code *= np.uint64(0xD6E8FEB86659FD93)
    return Words(start, end, np.searchsorted(bounds, start, "right") - 1, code ^ (code >> np.uint64(32)))


def byte_set(members: bytes) -> np.ndarray:
    """A 256-entry membership table."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table
