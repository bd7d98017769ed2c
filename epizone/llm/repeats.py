"""Removing long passages that repeat anywhere in a corpus, by a difference cover of suffixes.

A suffix array of the whole corpus would find every repeated string, but holds many times
the corpus' own size.  A difference cover needs only a few of the suffixes.  Positions are
sampled at residues chosen so that any two positions reach sampled ones by one common short
step; two equal strings therefore hold equal sampled prefixes.

1. The sampled suffixes' prefixes are named by hash values, sorted, and neighbours compared.
2. Around prefixes that repeat, all suffixes remain.  Stretches of them are named whole, and
   sorted; a stretch that an earlier document also has is settled.
3. The suffixes still open are named by their first ``length`` bytes, merged in sorted order
   and compared with their neighbours; all but the earliest of equals are repeats.

Names travel in packed, sorted blocks, one for each chunk of documents and range of names.
Only answers of one bit for each name come back to the chunks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epizone.llm import text
from epizone.llm.chunks import each, gathered, with_answers
from epizone.llm.runtime import read_table, renamed_apart, stored

REPEAT_BYTES = 100
#: Residues whose differences hit every step of the period once.
COVER, PERIOD = (1, 2, 4, 8, 16, 32, 37, 55, 64), 73
#: One in so many positions ends a stretch, chosen by content.
STRETCH = 32

_TERMS = np.random.default_rng(1).integers(0, 1 << 64, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
#: Text in one chunk; where most of it repeats, a worker needs some 80 bytes for each of these.
CHUNK_BYTES = 2 << 20
#: Strings named at once, so that the steps between need little memory.
NAMED = 1 << 16
#: Powers are put together from those below this and the multiples of it.
_STEP = 1 << 12


def _powers(base: int, factor: int, count: int) -> np.ndarray:
    """``base`` to the power of 0, ``factor``, 2 ``factor``, ... (``count`` numbers)."""
    steps = np.full(max(count, 1), pow(base, factor, 1 << 64), np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def _mixed(names: np.ndarray) -> np.ndarray:
    names = (names ^ (names >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return names ^ (names >> np.uint64(29))


class Chunk:
    """The texts of one chunk as bytes, with what names any string in them.

    It keeps nine bytes of memory for each byte of text.
    """

    def __init__(self, texts: pa.Array, length: int):
        self.length = length
        self.raw, self.bounds = text.utf8(texts)
        n = len(self.raw)
        self.sums = np.zeros(n + 1, np.uint64)
        np.take(_TERMS, self.raw, out=self.sums[1:])
        low, high = _powers(_BASE, 1, _STEP), _powers(_BASE, _STEP, n // _STEP + 1)
        for k, factor in enumerate(high):
            part = self.sums[1 + k * _STEP:1 + (k + 1) * _STEP]
            part *= low[:len(part)] * factor
        np.cumsum(self.sums, out=self.sums)
        inverse = pow(_BASE, -1, 1 << 64)
        self.low, self.high = _powers(inverse, 1, _STEP), _powers(inverse, _STEP, n // _STEP + 1)

    def names(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit names of the strings between ``starts`` and ``ends``."""
        found = np.empty(len(starts), np.uint64)
        for k in range(0, len(starts), NAMED):
            a, b = starts[k:k + NAMED], ends[k:k + NAMED]
            found[k:k + NAMED] = _mixed((self.sums[b] - self.sums[a]) * self.low[a % _STEP]
                                        * self.high[a // _STEP])
        return found

    def ends(self, at: np.ndarray) -> np.ndarray:
        """Where the texts around these positions end."""
        return self.bounds[np.searchsorted(self.bounds, at, "right")]

    def sampled(self) -> tuple[np.ndarray, np.ndarray]:
        """Sampled positions and the names of their prefixes."""
        prefix = self.length - PERIOD + 1
        whole, rest = np.divmod(np.diff(self.bounds) - prefix, PERIOD)
        counts = np.maximum(whole * len(COVER) + np.searchsorted(COVER, rest, "right"), 0)
        own = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        turn, step = np.divmod(own, len(COVER))
        at = np.repeat(self.bounds[:-1], counts) + turn * PERIOD + np.array(COVER)[step]
        return at, self.names(at, at + prefix)

    def near(self, sampled: np.ndarray) -> np.ndarray:
        """Positions that reach one of ``sampled`` and have ``length`` bytes before their end."""
        change = np.zeros(len(self.raw) + 1, np.int32)
        np.add.at(change, np.maximum(sampled - PERIOD + 1, 0), 1)
        np.add.at(change, sampled + 1, -1)
        at = np.flatnonzero(np.cumsum(change[:-1], dtype=np.int32) > 0)
        return at[at + self.length <= self.ends(at)]

    def stretches(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First index in ``at`` of each stretch of neighbouring positions, and its name."""
        if not len(at):
            return np.zeros(1, np.int64), np.empty(0, np.uint64)
        own = self.names(at, at + self.length)
        new = own % np.uint64(STRETCH) == 0
        new[0] = True
        new[1:] |= (np.diff(at) != 1) | (np.diff(self.ends(at)) != 0)
        first = np.r_[np.flatnonzero(new), len(at)]
        return first, self.names(at[first[:-1]], at[first[1:] - 1] + self.length)


def _packed(names: np.ndarray, ranges: int, kind: str) -> Iterator[tuple[int, bytes]]:
    """Distinct names in sorted blocks, one for each range of names."""
    distinct = np.unique(names)
    shift = np.uint64(64 - ranges.bit_length() + 1)
    edges = np.searchsorted(distinct >> shift, np.arange(ranges + 1))
    if kind == "<u4":
        distinct = distinct >> (shift - np.uint64(32))
    for k in range(ranges):
        if edges[k] < edges[k + 1]:
            yield k, distinct[edges[k]:edges[k + 1]].astype(kind).tobytes()


def _answered(names: np.ndarray, answers) -> np.ndarray:
    """For each name the bit that came back for it."""
    distinct, which = np.unique(names, return_inverse=True)
    bits = [np.unpackbits(np.frombuffer(a["bits"], np.uint8), count=a["n"])
            for a in sorted(answers or [], key=lambda a: a["range"])]
    return np.concatenate([*bits, np.empty(0, np.uint8)]).astype(bool)[which]


def _later(names: np.ndarray) -> np.ndarray:
    """Whether an equal name stands before, in the same chunk."""
    found = np.ones(len(names), bool)
    found[np.unique(names, return_index=True)[1]] = False
    return found


def _sorted_answers(questions: DataFrame, kind: str, earliest: bool) -> DataFrame:
    """Bits for each chunk's names: is the name in another chunk (``earliest``: an earlier one)?"""
    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by("chunk")
        blocks = [np.frombuffer(x.as_buffer(), kind) for c in group.column("names").chunks for x in c]
        counts = np.array([len(b) for b in blocks])
        names = np.concatenate(blocks)
        order = np.argsort(names, kind="stable")
        same = names[order[1:]] == names[order[:-1]]
        found = np.zeros(len(names), bool)
        found[order[1:]] = same
        if not earliest:
            found[order[:-1]] |= same
        return pa.table({
            "chunk": group.column("chunk"), "range": group.column("range"),
            "n": pa.array(counts, pa.int32()),
            "bits": pa.array([np.packbits(x).tobytes()
                              for x in np.split(found, np.cumsum(counts)[:-1])], pa.binary())})

    return stored(questions.groupBy("range").applyInArrow(
        compare, "chunk long, range int, n int, bits binary"), "answers")


def _settled(row: dict, table: pa.Table, length: int, steps: int) -> tuple[Chunk, np.ndarray]:
    """Replay the first ``steps`` steps on a chunk from its answers: the names to ask for next.

    After the last step these are the positions where repeated strings start.
    """
    chunk = Chunk(table.column("text").combine_chunks(), length)
    at, names = chunk.sampled()
    if steps == 0:
        return chunk, names
    repeated = _answered(names, row["sampled"]) | np.isin(names, names[_later(names)])
    at = chunk.near(at[repeated])
    first, names = chunk.stretches(at)
    if steps == 1:
        return chunk, names
    known = np.repeat(_answered(names, row["stretches"]) | _later(names), np.diff(first))
    left = at[~known]
    names = chunk.names(left, left + length)
    if steps == 2:
        return chunk, names
    return chunk, np.r_[at[known], left[_answered(names, row["suffixes"]) | _later(names)]]


def mark_repeats(documents: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """Every row of ``documents`` with ``spans`` and ``kept``.

    A byte is removed when a string of ``length`` bytes covers it that also starts earlier: in
    a document with a smaller ``doc_id``, or before in the same one.  Strings don't cross
    documents and are judged on the input.  ``spans`` are the removed runs of bytes (start,
    end); ``kept`` is the rest, which may begin or end inside a character.  A null text counts
    as empty and keeps all it has; a null ``doc_id`` comes after all others; rows that repeat a
    ``doc_id`` count one after another.
    """
    if length <= PERIOD:
        raise ValueError(f"length must be over {PERIOD}")
    columns = [c for c in documents.columns if c not in ("spans", "kept")]
    documents = documents.select(*columns)

    order = F.col("doc_id").asc_nulls_last()
    chunks = gathered(documents.repartitionByRange(order).sortWithinPartitions(order, "text"),
                      CHUNK_BYTES)
    ranges = 1 << min(12, max(4, (chunks.count() // 8).bit_length()))

    def ask(known: DataFrame, steps: int, kind: str) -> DataFrame:
        def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row, table in each(batches):
                blocks = list(_packed(_settled(row, table, length, steps)[1], ranges, kind))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["chunk"]] * len(blocks), pa.int64()),
                     pa.array([k for k, _ in blocks], pa.int32()),
                     pa.array([b for _, b in blocks], pa.binary())], ["chunk", "range", "names"])

        return known.mapInArrow(names, "chunk long, range int, names binary")

    known = chunks
    for steps, (name, kind) in enumerate(
            (("sampled", "<u4"), ("stretches", "<u8"), ("suffixes", "<u8"))):
        answers = _sorted_answers(ask(known, steps, kind), kind, earliest=steps > 0)
        known = with_answers(known, answers, "bits", name)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, table in each(batches):
            chunk, starts = _settled(row, table, length, 3)
            change = np.zeros(len(chunk.raw) + 1, np.int32)
            np.add.at(change, starts, 1)
            np.add.at(change, starts + length, -1)
            gone = np.cumsum(change[:-1], dtype=np.int32) > 0
            spans, kept = [], []
            for a, b in zip(chunk.bounds, chunk.bounds[1:]):
                edges = np.flatnonzero(np.diff(gone[a:b].astype(np.int8), prepend=0, append=0))
                spans.append([{"start": s, "end": e} for s, e in edges.reshape(-1, 2).tolist()])
                kept.append(chunk.raw[a:b][~gone[a:b]].tobytes())
            kinds = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            for batch in table.append_column("spans", pa.array(spans, kinds)).append_column(
                    "kept", pa.array(kept, pa.binary())).to_batches():
                yield batch

    types = dict(documents.dtypes)
    fields = ", ".join(f"`{c}` {types[c]}" for c in columns)
    return known.mapInArrow(
        finish, f"{fields}, spans array<struct<start: long, end: long>>, kept binary")


def without_repeats(documents: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """``documents`` with repeated passages cut out of ``text``; characters cut in two go too.

    Null texts stay null.  Other columns come back as they were, whatever their names.
    """
    plain, restored = renamed_apart(documents, "doc_id", "text")
    columns = plain.columns

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text.slices(batches):
            texts = [None if old is None else new.decode("utf-8", "ignore") for old, new in
                     zip(batch.column("text").to_pylist(), batch.column("kept").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, pa.string()) if c == "text" else batch.column(c)
                 for c in columns], columns)

    return mark_repeats(plain, length).mapInArrow(whole, plain.schema).select(*restored)


def repeat_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What repeats in all documents: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``."""
    marked = mark_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return marked.select(
        "doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
