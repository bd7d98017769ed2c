"""Packing documents into sequences of fixed length in a controlled mixture of sources.

Every source is a queue of its documents' segments.  In each round a queue earns credit for
as many tokens as its share of a sequence, and releases the segments that its credit
covers; what is left stays as its deficit for later rounds.  The round in which a segment is
released follows from its place in its queue alone, so no task has to play the rounds one
after another: deficits carry across sequences and partitions by themselves.  The released
segments, end to end, are cut into sequences.

All but the last sequence are full.  The last tokens form sequences whose lengths are falling
powers of two, which need no padding.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epizone.llm.runtime import read_table, stored, with_running_total
from epizone.llm.tokens import id_type, read_tokenizer, tokenized

SEQUENCE_TOKENS = 4096
#: Longest stretch of one document that a source releases at once.
SEGMENT_TOKENS = 1024


def release_order(lengths: DataFrame, mixture: Mapping[str, float] | None = None,
                  sequence: int = SEQUENCE_TOKENS, segment: int = SEGMENT_TOKENS) -> DataFrame:
    """Segments of ``row, source, n_tokens`` with the round that releases each.

    ``mixture`` gives sources their weights; without it each source has the share of its
    tokens, so that all queues end together.  Sources missing from it have weight 1.
    """
    queued = with_running_total(lengths, "n_tokens", "queued", ["row"], by="source")
    totals = lengths.groupBy("source").agg(F.sum("n_tokens").cast("double").alias("weight"))
    if mixture is not None:
        known = F.create_map(*[F.lit(x) for pair in mixture.items() for x in pair])
        totals = totals.withColumn("weight", F.coalesce(known[F.col("source")], F.lit(1.0)))
    every = totals.agg(F.sum("weight")).first()[0] or 1.0
    credit = totals.select(F.col("source").alias("_source"),
                           (F.col("weight") * sequence / F.lit(every)).alias("credit"))
    joined = queued.join(credit, F.col("source").eqNullSafe(F.col("_source")))
    cut = joined.withColumn("start", F.explode(F.expr(f"sequence(0L, n_tokens - 1, {segment}L)")))
    return cut.select(
        "row", "source", "start",
        F.least(F.lit(segment).cast("long"), F.col("n_tokens") - F.col("start")).alias("length"),
        "queued", "credit").withColumn(
        "round", F.ceil((F.col("queued") + F.col("start") + F.col("length")) / F.col("credit"))
    ).drop("queued", "credit")


def tail_sequences(total: int, sequence: int = SEQUENCE_TOKENS) -> list[tuple[int, int]]:
    """Bounds of the sequences after the last full one: falling powers of two."""
    at, found = total - total % sequence, []
    while at < total:
        size = 1 << ((total - at).bit_length() - 1)
        found.append((at, at + size))
        at += size
    return found


def cut_pieces(segments: DataFrame, total: int, sequence: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut segments with their place ``at`` in the whole order where sequences end."""
    full = total // sequence
    end = F.col("at") + F.col("length")
    pieces = segments.withColumn("k", F.explode(F.sequence(
        F.floor(F.col("at") / sequence), F.floor((end - 1) / sequence)))).withColumn(
        "bounds", F.struct((F.col("k") * sequence).alias("a"),
                           ((F.col("k") + 1) * sequence).alias("b"), F.col("k").alias("id")))
    tail = F.array(*[F.struct(F.lit(a).cast("long").alias("a"), F.lit(b).cast("long").alias("b"),
                              F.lit(full + i).cast("long").alias("id"))
                     for i, (a, b) in enumerate(tail_sequences(total, sequence))])
    if total % sequence:
        touched = F.filter(tail, lambda x: (x["a"] < end) & (x["b"] > F.col("at")))
        pieces = pieces.withColumn("bounds", F.explode(
            F.when(F.col("k") < full, F.array("bounds")).otherwise(touched)))
    first = F.greatest(F.col("at"), F.col("bounds.a"))
    return pieces.select(
        "row", (F.col("start") + first - F.col("at")).alias("start"),
        (F.least(end, F.col("bounds.b")) - first).alias("length"),
        F.col("bounds.id").alias("sequence_id"), (first - F.col("bounds.a")).alias("offset"))


def pack(documents: DataFrame, tokenizer_path: str, end_id: int,
         mixture: Mapping[str, float] | None = None, sequence: int = SEQUENCE_TOKENS,
         segment: int = SEGMENT_TOKENS) -> DataFrame:
    """Pieces of tokenised documents in sequences of at most ``sequence`` tokens.

    ``documents`` has ``doc_id, text`` and ``source``.  Returns ``doc_id, start, length,
    doc_tokens, sequence_id, offset, ids``: ``start`` is the piece's place in its document,
    ``offset`` its place in its sequence, ``ids`` its ids' bytes in the tokenizer's
    :func:`~epizone.llm.tokens.id_type`.  A null or empty text is the end id alone; rows that
    repeat a ``doc_id`` are packed each; null is a source like any other.
    """
    spark = documents.sparkSession
    width = int(id_type(read_tokenizer(tokenizer_path))[-1])
    ids = stored(tokenized(documents, spark, tokenizer_path, end_id, ["doc_id", "source"])
                 .withColumn("row", F.monotonically_increasing_id()), "token-ids")
    segments = release_order(ids.select("row", "source", "n_tokens"), mixture, sequence, segment)
    placed = with_running_total(segments, "length", "at", ["round", "source", "row", "start"])
    total = ids.agg(F.sum("n_tokens")).first()[0] or 0
    pieces = cut_pieces(placed, total, sequence)
    return pieces.join(ids, "row").select(
        "doc_id", "start", "length", F.col("n_tokens").alias("doc_tokens"), "sequence_id", "offset",
        F.expr(f"substring(ids, int(start * {width}) + 1, int(length * {width}))").alias("ids"))


def with_ids_crc32(pieces: DataFrame, kind: str) -> DataFrame:
    """Replace ``ids`` by the CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [zlib.crc32(np.frombuffer(x.as_buffer(), kind).astype("<u4").tobytes())
                     for x in batch.column("ids")]
            names = [c for c in batch.schema.names if c != "ids"]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in names], pa.array(found, pa.int64())],
                [*names, "ids_crc32"])

    kept = ", ".join(f"{c} {t}" for c, t in pieces.dtypes if c != "ids")
    return pieces.mapInArrow(checksums, f"{kept}, ids_crc32 long")


def packed_documents(spark: SparkSession, tables_dir: str,
                     tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens, mixed as the corpus is."""
    return pack_summary(read_table(spark, tables_dir, "documents"), tokenizer_dir)


def pack_summary(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The pieces of :func:`pack` with word-level BPE ids and end id 2, by their checksums."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return with_ids_crc32(pack(documents, path, end_id=2), id_type(read_tokenizer(path)))
