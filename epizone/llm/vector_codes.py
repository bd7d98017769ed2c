"""Compressing vectors to short codes, with nearest entries looked up by memoised grid cells.

A vector is cut into equal parts, and each part is replaced by the index of the nearest entry
of its position's codebook.  Comparing every part with every entry is mostly wasted: parts are
first placed in a coarse grid.  For each cell that occurs, the entries that could be nearest
to some point of it are remembered: those whose least distance to the cell's box isn't above
the smallest of all greatest distances.  Only they are compared exactly.

Components become whole numbers, so results don't depend on the order of additions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epizone.llm.runtime import read_table, stored

PARTS, ENTRIES, ROUNDS = 16, 64, 2
#: A component of 1.0 becomes this number.
UNIT = 256
#: Edge of a grid cell.
CELL = 32
#: Largest whole number a component may have, so that no sum of squares leaves 64 bits.
LARGEST = 1 << 26
#: Cells a worker remembers for one position; beyond it the memory starts afresh.
REMEMBERED = 1 << 14
#: Vectors compared at once inside a task.
BLOCK = 4096


class Cells:
    """One position's codebook with the entries that matter in each cell seen so far."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.forget()

    def forget(self) -> None:
        self.slots: dict[bytes, int] = {}
        self.near = np.empty((0, len(self.entries)), bool)

    def learn(self, cells: np.ndarray) -> np.ndarray:
        """The slot of each of these distinct cells, judging the entries for new ones."""
        if len(self.slots) + len(cells) > REMEMBERED:
            self.forget()
        keys = [cell.tobytes() for cell in cells]
        new = [k for k, key in enumerate(keys) if key not in self.slots]
        for at in range(0, len(new), BLOCK):
            own = new[at:at + BLOCK]
            low = cells[own, None, :] * CELL
            below, above = low - self.entries, self.entries - (low + CELL - 1)
            least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=2)
            greatest = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(axis=2)
            self.slots.update(zip((keys[k] for k in own),
                                  range(len(self.slots), len(self.slots) + len(own))))
            self.near = np.concatenate(
                [self.near, least <= greatest.min(axis=1, keepdims=True)])
        return np.fromiter(map(self.slots.__getitem__, keys), np.int64, len(keys))

    def nearest(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row of ``values`` the nearest entry (ties: the lowest) and its distance."""
        cells, which = np.unique(values // CELL, axis=0, return_inverse=True)
        slots = self.learn(cells)[which.reshape(-1)]
        row, entry = np.nonzero(self.near[slots])
        distance = ((values[row] - self.entries[entry]) ** 2).sum(axis=1)
        # Every cell keeps at least one entry, so every row has a run of its own.
        begins = np.searchsorted(row, np.arange(len(values)))
        least = np.minimum.reduceat(distance, begins)
        hits = np.flatnonzero(distance == least[row])
        return entry[hits[np.searchsorted(row[hits], np.arange(len(values)))]], least


def whole_vectors(vectors: DataFrame, unit: int = UNIT) -> DataFrame:
    """``vec_id, label, whole``: components times ``unit``, rounded down, as long numbers.

    Vectors that are null or empty, or hold null or non-finite components, have no row.
    """
    components = F.transform("embedding", lambda x: F.floor(x.cast("double") * unit))
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                    & (F.abs(x.cast("double")) < float("inf")))
    return vectors.where(fine & (F.size("embedding") > 0)).select(
        "vec_id", "label", components.alias("whole"))


def _arrays(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches of bounded length, each with its vectors as a matrix."""
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            own = batch.slice(at, BLOCK)
            column = own.column("whole")
            if pc.any(pc.not_equal(pc.list_value_length(column), size)).as_py():
                raise ValueError("vectors differ in length")
            values = column.flatten().to_numpy().reshape(-1, size)
            if np.abs(values).max() > LARGEST:
                raise ValueError("a component is too large to compare exactly")
            yield own, values


def train(whole: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
          rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks, an array of (part, entry, component), from all rows of :func:`whole_vectors`.

    They start as the parts of the vectors with the smallest ids.  Each round assigns every
    part to its nearest entry and moves each entry to its parts' mean, rounded down; entries
    without parts stay.  Only sums for each entry leave the tasks.
    """
    first = whole.orderBy(F.col("vec_id").asc_nulls_last(), "whole").limit(entries).collect()
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    size = len(first[0].whole)
    if size % parts:
        raise ValueError(f"vectors of {size} components can't be cut into {parts} equal parts")
    books = np.array([r.whole for r in first], np.int64).reshape(len(first), parts, -1)
    books = np.ascontiguousarray(books.transpose(1, 0, 2))
    context = whole.sparkSession.sparkContext
    for _ in range(rounds):
        shared = context.broadcast(books)

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = [Cells(book) for book in shared.value]
            sums, counts = np.zeros_like(shared.value), np.zeros(shared.value.shape[:2], np.int64)
            for _, values in _arrays(batches, size):
                for k, part in enumerate(np.split(values, parts, axis=1)):
                    entry = own[k].nearest(part)[0]
                    np.add.at(sums[k], entry, part)
                    counts[k] += np.bincount(entry, minlength=len(counts[k]))
            part, entry = np.nonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(part), pa.array(entry), pa.array(counts[part, entry]),
                 pa.array(list(sums[part, entry]), pa.list_(pa.int64()))],
                ["part", "entry", "n", "sums"])

        added = whole.select("whole").mapInArrow(
            add_up, "part long, entry long, n long, sums array<long>").groupBy("part", "entry").agg(
            F.sum("n").alias("n"),
            F.array(*[F.sum(F.col("sums")[k]) for k in range(books.shape[2])]).alias("sums"))
        books = books.copy()
        for row in added.collect():
            books[row.part, row.entry] = np.array(row.sums) // row.n
    return books


def encode(whole: DataFrame, books: np.ndarray) -> DataFrame:
    """``vec_id, label, code, error``: each part's nearest entry, and the squared distances' sum.

    ``code`` has two hexadecimal digits for each part.
    """
    shared = whole.sparkSession.sparkContext.broadcast(books)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = [Cells(book) for book in shared.value]
        for batch, values in _arrays(batches, shared.value.shape[0] * shared.value.shape[2]):
            found = [cells.nearest(part) for cells, part in
                     zip(own, np.split(values, len(own), axis=1))]
            codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"),
                 pa.array([code.tobytes().hex() for code in codes]),
                 pa.array(sum(distance for _, distance in found))],
                ["vec_id", "label", "code", "error"])

    types = dict(whole.dtypes)
    return whole.mapInArrow(
        assign, f"vec_id {types['vec_id']}, label {types['label']}, code string, error long")


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all entries' components in decimal, by part, entry and place."""
    return hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()


def coded_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all vectors: ``vec_id, code, error, label_error, codebooks_sha256``.

    ``label_error`` is the error of all vectors with the same label, null labels together.
    """
    whole = stored(whole_vectors(read_table(spark, tables_dir, "embeddings")), "whole-vectors")
    books = train(whole)
    codes = stored(encode(whole, books), "vector-codes")
    totals = codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    return codes.join(totals, codes["label"].eqNullSafe(totals["label"])).select(
        "vec_id", "code", "error", "label_error",
        F.lit(codebooks_digest(books)).alias("codebooks_sha256"))
