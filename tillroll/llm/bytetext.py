"""Whole batches of texts as byte arrays: word spans and span hashes in numpy.

Texts arrive as Arrow columns.  Their bytes are read in place, in slices of a
few megabytes, so memory depends on the slice (or on one text, if that is
longer) and never on the partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tillroll.llm.worker import kept

SLICE_BYTES = 2 << 20
USUAL_SLICE = 1 << 21

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1


def binary_column(batch: pa.RecordBatch, name: str) -> pa.Array:
    """The named text column as bytes; a null text is empty."""
    column = batch.column(batch.schema.get_field_index(name))
    return column.cast(pa.large_binary()).fill_null(b"")


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) for runs of texts of about ``limit`` bytes."""
    if not len(column):
        return
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None and data_buffer.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def lower_ascii() -> np.ndarray:
    """Byte table that lower-cases A-Z only."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def word_spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of maximal runs of ``inside`` bytes that stay in one text.

    The third array holds, for text i, its words as [first[i], first[i + 1]).
    """
    n = len(inside)
    before, after = np.zeros(n, bool), np.zeros(n, bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[offsets[offsets < n]] = False
    after[offsets[offsets > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_values() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse; those for a usual slice are kept, longer ones made anew."""
    return kept(("powers", size), lambda: _new_powers(size)) if size <= USUAL_SLICE else _new_powers(size)


def _new_powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _MULTIPLIER, np.uint64), np.full(size, pow(_MULTIPLIER, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


class SpanHashes:
    """64-bit hashes of any byte spans, from one pass of prefix sums.

    Equal bytes have equal hashes wherever they stand, in every process.
    """

    def __init__(self, data: np.ndarray) -> None:
        size = max(USUAL_SLICE, 1 << (len(data) - 1).bit_length())
        self._up, self._down = _powers(size)
        self._prefix = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_byte_values()[data] * self._up[:len(data)], out=self._prefix[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._prefix[ends] - self._prefix[starts]) * self._down[starts] + (ends - starts).astype(np.uint64))

    def grams(self, length: int) -> np.ndarray:
        """Hash of the ``length`` bytes at every position that has them."""
        count = len(self._prefix) - length
        if count <= 0:
            return np.zeros(0, np.uint64)
        return mix((self._prefix[length:] - self._prefix[:count]) * self._down[:count] + np.uint64(length))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values."""
    if len(values) < width:
        return values[:0]
    out, size = values, 1
    while size * 2 <= width:
        out, size = np.minimum(out[:-size], out[size:]), size * 2
    rest = width - size
    return np.minimum(out[:-rest], out[rest:]) if rest else out


def spans_as_binary(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """An Arrow column of the (possibly overlapping) spans of ``data``."""
    sizes = ends - starts
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    index = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data[index]))])


def lists_of(counts: np.ndarray, columns: dict[str, pa.Array]) -> pa.Array:
    """A list column with ``counts[i]`` structs in row i."""
    offsets = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(list(columns.values()), names=list(columns)))
