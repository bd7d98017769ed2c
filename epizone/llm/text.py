"""Vectorised text helpers that run inside tasks on Arrow columns."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text handled at once inside a task, so that memory doesn't follow the batch size.
SLICE_BYTES = 1 << 20

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[ord("A"):ord("Z") + 1] += 32


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and where each text starts and ends (null: empty)."""
    column = pc.fill_null(texts, "").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:][:len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of text (a longer text stands alone).

    ``column`` may also hold lists, whose numbers count four bytes each.
    """
    for batch in batches:
        values = batch.column(column)
        sizes = (pc.multiply(pc.list_value_length(values), 4) if pa.types.is_list(values.type)
                 else pc.binary_length(values))
        sizes = pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False).astype(np.int64)
        ends = np.cumsum(sizes)
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


@dataclass
class Words:
    """Words of several texts: their bytes end to end, each word's bounds, each text's words."""

    values: np.ndarray
    offsets: np.ndarray
    texts: np.ndarray

    def encoded(self) -> tuple[np.ndarray, list[bytes]]:
        """Each word as an index into the distinct words, and those."""
        codes, distinct = self.encoded_column()
        return codes, distinct.to_pylist()

    def encoded_column(self) -> tuple[np.ndarray, pa.Array]:
        """The same, with the distinct words as a column of bytes."""
        column = pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1,
            [None, pa.py_buffer(self.offsets), pa.py_buffer(self.values)]).dictionary_encode()
        return column.indices.to_numpy(), column.dictionary

    def joined(self) -> tuple[bytes, np.ndarray, np.ndarray]:
        """The words with one space between, and where each starts and ends there."""
        n = len(self.offsets) - 1
        lengths = np.diff(self.offsets)
        starts = self.offsets[:-1] + np.arange(n)
        out = np.full(len(self.values) + n, 0x20, np.uint8)
        out[np.arange(len(self.values)) + np.repeat(np.arange(n), lengths)] = self.values
        return out.tobytes(), starts, starts + lengths


def words(texts: pa.Array, lower: bool = True, space: np.ndarray = IS_SPACE) -> Words:
    """Split texts at bytes marked in ``space``, ASCII white space; ``lower`` turns A-Z into a-z."""
    raw, bounds = utf8(texts)
    space = space[raw]
    edge = np.zeros(len(raw) + 1, bool)
    edge[bounds] = True
    opens, closes = edge[:-1].copy(), edge[1:].copy()
    opens[1:] |= space[:-1]
    closes[:-1] |= space[1:]
    starts = np.flatnonzero(opens & ~space)
    ends = np.flatnonzero(closes & ~space) + 1
    values = raw[~space]
    offsets = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(ends - starts, out=offsets[1:])
    return Words(ASCII_LOWER[values] if lower else values, offsets,
                 np.searchsorted(starts, bounds))


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive ``bounds``; 0 where a text has none."""
    total = np.zeros((len(values) + 1, *values.shape[1:]), values.dtype)
    np.cumsum(values, axis=0, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]
