"""Documents gathered in chunks that later steps read again, each with answers of its own."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epizone.llm import text
from epizone.llm.runtime import stored

#: Text that one chunk holds.
CHUNK_BYTES = 4 << 20
#: Answers up to this size travel to the chunks; beyond it the chunks travel to them.
BROADCAST_BYTES = 64 << 20


def gathered(documents: DataFrame, limit: int = CHUNK_BYTES) -> DataFrame:
    """``chunk, rows``: the documents as they lie in their partitions, up to ``limit`` bytes a row."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressed = pa.ipc.IpcWriteOptions(compression="zstd")
        for part, batch in enumerate(text.slices(batches, limit=limit)):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=compressed) as writer:
                writer.write_batch(batch)
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int64()), pa.array([sink.getvalue().to_pybytes()])],
                ["part", "rows"])

    return stored(documents.mapInArrow(gather, "part long, rows binary").select(
        (F.shiftleft(F.spark_partition_id().cast("long"), 32) + F.col("part")).alias("chunk"),
        "rows"), "chunks")


def each(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, pa.Table]]:
    """Every chunk of a task as a dict of its columns, with its documents."""
    for batch in batches:
        for k in range(batch.num_rows):
            row = batch.slice(k, 1).to_pylist()[0]
            yield row, pa.ipc.open_stream(row.pop("rows")).read_all().combine_chunks()


def packed(values: np.ndarray) -> bytes:
    """Numbers in compressed form: all their first bytes, then all their second ones, and so on."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(planes))


def unpacked(data: bytes, form: str) -> np.ndarray:
    """The numbers of :func:`packed`, of the type they had."""
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    size = np.dtype(form).itemsize
    return np.ascontiguousarray(planes.reshape(size, -1).T).reshape(-1).view(form)


def packed_rising(values: np.ndarray) -> bytes:
    """Sorted unsigned 64-bit numbers, compressed by the steps between them."""
    return packed(np.diff(values, prepend=np.uint64(0)))


def unpacked_rising(data: bytes) -> np.ndarray:
    """The numbers of :func:`packed_rising`."""
    return np.cumsum(unpacked(data, "<u8"), dtype=np.uint64)


def with_answers(chunks: DataFrame, answers: DataFrame, size: str, name: str) -> DataFrame:
    """Chunks with the ``answers`` structs that came back for each; the smaller side travels.

    ``size`` names the binary field that makes up an answer's size.
    """
    every = answers.agg(F.sum(F.length(size) + 16)).first()[0] or 0
    side = answers.groupBy("chunk").agg(F.collect_list(F.struct(
        *[c for c in answers.columns if c != "chunk"])).alias(name))
    return chunks.join(F.broadcast(side) if every <= BROADCAST_BYTES else side, "chunk", "left")
