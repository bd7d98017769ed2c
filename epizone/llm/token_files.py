"""Token ids in compressed files that give back single documents quickly.

A folder holds two Parquet tables.  ``dictionary`` has one row: a zstandard dictionary
trained on the id arrays of a bounded sample of documents, its SHA-256 and the ids' type.
``shards`` has one row for each run of documents in ascending id order: their ids, token
counts, the offset of each document's frame, the frames end to end, and the SHA-256 of the
dictionary they need.  Each document is a frame of its own, so reading one decompresses
only that one.

Null and empty texts are documents that hold only the end id.  Rows that repeat an id are
kept, in the order of their texts.  An empty table gives an empty folder of shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epizone.llm import text
from epizone.llm.runtime import read_table
from epizone.llm.tokens import encoder, id_type, read_tokenizer, tokenized
from epizone.session import fresh_dir

#: Documents whose id arrays the dictionary is trained on, and its size in bytes.
SAMPLE_DOCUMENTS = 500
DICTIONARY_BYTES = 64 << 10
#: Most bytes of one sampled document that the training looks at.
SAMPLE_BYTES = 64 << 10

SHARD_SCHEMA = ("first_doc_id long, part int, n_tokens long, doc_ids array<long>, "
                "token_counts array<long>, offsets array<long>, frames binary, "
                "dictionary_sha256 string")
#: Text whose ids share one row of a file.
SHARD_BYTES = 4 << 20


def train_dictionary(documents: DataFrame, tokenizer_path: str, end_id: int) -> bytes:
    """A shared dictionary from a sample of documents; empty when they are too few to train on."""
    sample = documents.orderBy(F.xxhash64("doc_id")).limit(SAMPLE_DOCUMENTS)
    rows = tokenized(sample, documents.sparkSession, tokenizer_path, end_id, ["doc_id"]).select(
        F.expr(f"substring(ids, 1, {SAMPLE_BYTES})").alias("ids")).collect()
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [bytes(r.ids) for r in rows]).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_token_files(documents: DataFrame, path: str, tokenizer_path: str, end_id: int) -> str:
    """Write the ids of every ``text``, each followed by ``end_id``, to files under ``path``."""
    spark = documents.sparkSession
    definition = read_tokenizer(tokenizer_path)
    kind = id_type(definition)
    documents = documents.select("doc_id", "text")
    trained = train_dictionary(documents, tokenizer_path, end_id)
    digest = hashlib.sha256(trained).hexdigest()
    spark.createDataFrame([(digest, trained, kind)], "sha256 string, dictionary binary, type string"
                          ).write.parquet(f"{path}/dictionary")
    shared = spark.sparkContext.broadcast((definition, trained))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(shared.value[0])
        packer = zstandard.ZstdCompressor(
            level=1, dict_data=zstandard.ZstdCompressionDict(shared.value[1]))
        for part, batch in enumerate(text.slices(batches, limit=SHARD_BYTES)):
            ids, bounds = own.encode(batch.column("text"), end_id)
            data = memoryview(ids.astype(kind).tobytes())
            at = (bounds * int(kind[-1])).tolist()
            frames = [packer.compress(data[a:b]) for a, b in zip(at, at[1:])]
            doc_ids = batch.column("doc_id").to_pylist()
            yield pa.RecordBatch.from_pylist([{
                "first_doc_id": doc_ids[0], "part": part, "n_tokens": len(ids),
                "doc_ids": doc_ids, "token_counts": np.diff(bounds),
                "offsets": np.cumsum([0, *map(len, frames)]), "frames": b"".join(frames),
                "dictionary_sha256": digest}], schema=SHARDS)

    ordered = documents.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(compress, SHARD_SCHEMA).withColumn(
        "range", F.spark_partition_id()).write.parquet(f"{path}/shards")
    return path


SHARDS = pa.schema([
    ("first_doc_id", pa.int64()), ("part", pa.int32()), ("n_tokens", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("token_counts", pa.list_(pa.int64())),
    ("offsets", pa.list_(pa.int64())), ("frames", pa.binary()),
    ("dictionary_sha256", pa.string())])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian unsigned
    32-bit integers.  A shard written with another dictionary is an error.
    """
    digest, trained, kind = spark.read.parquet(f"{path}/dictionary").first()
    shards = spark.read.parquet(f"{path}/shards")
    before = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("range", "part", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))
                           .alias("shard_start"))
    shared = spark.sparkContext.broadcast(bytes(trained))

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor(
            dict_data=zstandard.ZstdCompressionDict(shared.value))
        for batch in batches:
            for shard in batch.to_pylist():
                if shard["dictionary_sha256"] != digest:
                    raise ValueError("shard needs dictionary " + shard["dictionary_sha256"])
                data, at = memoryview(shard["frames"]), shard["offsets"]
                found = [np.frombuffer(unpacker.decompress(data[a:b]), kind).astype("<u4").tobytes()
                         for a, b in zip(at, at[1:])]
                counts = np.array(shard["token_counts"], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard["doc_ids"], pa.int64()),
                     pa.array(shard["shard_start"] + np.cumsum(counts) - counts),
                     pa.array(counts), pa.array(found, pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    return shards.join(starts, ["range", "part"]).select(
        "shard_start", "doc_ids", "token_counts", "offsets", "frames", "dictionary_sha256"
    ).mapInArrow(expand, "doc_id long, start long, n_tokens long, ids binary")


def read_one(spark: SparkSession, path: str, doc_id: int) -> list[int]:
    """Ids of one document, decompressing only its own frame; the first when its id repeats."""
    digest, trained, kind = spark.read.parquet(f"{path}/dictionary").first()
    shards = spark.read.parquet(f"{path}/shards").where(F.array_contains("doc_ids", doc_id))
    row = (shards.withColumn("k", F.array_position("doc_ids", doc_id).cast("int"))
           .orderBy("range", "part")
           .selectExpr("substring(frames, int(offsets[k - 1]) + 1, int(offsets[k] - offsets[k - 1]))"
                       " AS frame", "dictionary_sha256").first())
    if row is None:
        raise KeyError(doc_id)
    if row.dictionary_sha256 != digest:
        raise ValueError("shard needs dictionary " + row.dictionary_sha256)
    unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(bytes(trained)))
    return np.frombuffer(unpacker.decompress(bytes(row.frame)), kind).tolist()


def token_file_digests(spark: SparkSession, tables_dir: str,
                       tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as byte-level BPE ids, read the files back, and sum up each document.

    Returns ``doc_id, start, n_tokens, ids_crc32``.
    """
    import os

    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    path = write_token_files(read_table(spark, tables_dir, "documents"),
                             fresh_dir(spark, "token-files"),
                             os.path.join(folder, "byte_bpe_50k.json"), end_id=0)
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
