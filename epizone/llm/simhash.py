"""Near-duplicate texts by SimHash fingerprints and a covering code of anchors.

Comparing every pair of fingerprints is out of reach, so they meet at anchors: the words of
a linear code that covers the space of 64-bit fingerprints.  Each fingerprint lives at its
nearest anchor and visits every anchor at most the allowed distance farther away than that.
Of two fingerprints within the allowed distance, the one farther from its own anchor always
visits the other's, by the triangle inequality.  So no link is lost, whatever the code's
covering radius; a finer code only makes the groups smaller.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epizone.llm import text
from epizone.llm.components import connected_components
from epizone.llm.runtime import read_table, renamed_apart, stored

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
#: Shingles hashed at once inside a task, so that long texts need no more memory for it.
HASHED = 1 << 16
#: Fingerprints compared at once inside a task.
BLOCK = 1024


def fingerprints(documents: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint``: the SimHash of each text's word shingles, repeats included.

    Texts are cut at ASCII white space after turning A-Z into a-z.  A text with fewer words
    than a shingle is one shingle; a null text or one without words has fingerprint 0.
    """
    def simhash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text.slices(batches):
            found = text.words(batch.column("text"))
            joined, starts, ends = found.joined()
            n_words = np.diff(found.texts)
            counts = np.where(n_words > 0, np.maximum(n_words - words + 1, 1), 0)
            bounds = np.r_[0, np.cumsum(counts)]
            ones = np.zeros((batch.num_rows, 64), np.int64)
            view, digest = memoryview(joined), xxhash.xxh64_intdigest
            for at in range(0, int(bounds[-1]), HASHED):
                shingles = np.arange(at, min(at + HASHED, int(bounds[-1])))
                owner = np.searchsorted(bounds, shingles, "right") - 1
                first = found.texts[owner] + shingles - bounds[owner]
                last = np.minimum(first + words, found.texts[owner + 1]) - 1
                hashes = np.fromiter(
                    (digest(view[a:b], HASH_SEED)
                     for a, b in zip(starts[first].tolist(), ends[last].tolist())),
                    "<u8", len(first))
                bits = np.unpackbits(
                    hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                own, begins = np.unique(owner, return_index=True)
                ones[own] += np.add.reduceat(bits, begins, axis=0, dtype=np.int64)
            majority = 2 * ones > counts[:, None]
            packed = np.packbits(majority, axis=1, bitorder="little").reshape(-1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(packed.view("<i8"))], ["doc_id", "fingerprint"])

    return documents.select("doc_id", "text").mapInArrow(
        simhash, f"doc_id {dict(documents.dtypes)['doc_id']}, fingerprint long")


def anchors(count: int) -> np.ndarray:
    """At least ``count`` words of a linear code of length 64, spread over the whole space."""
    words = np.zeros(1, np.uint64)
    basis = np.random.default_rng(64).integers(0, 1 << 64, 64, np.uint64)
    for vector in basis:
        if len(words) >= count:
            break
        words = np.concatenate([words, words ^ vector])
    return words


def fingerprint_links(distinct: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a, b`` that join all distinct ``fingerprint`` values within ``max_distance`` bits.

    Within an anchor's group each fingerprint is linked to one representative of those it
    reaches there, so a group of close fingerprints gives as many links as it has members.
    """
    n = distinct.count()
    # Each group then has about as many members as there are groups.
    code = anchors(max(16, int(4 * n ** 0.5)))
    session = distinct.sparkSession
    shared = session.sparkContext.broadcast(code)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared.value
        rows = max(1, (4 << 20) // len(words))
        for batch in batches:
            every = batch.column(0).to_numpy().view(np.uint64)
            for at in range(0, len(every), rows):
                own = every[at:at + rows]
                distance = np.bitwise_count(own[:, None] ^ words[None, :])
                home = distance.argmin(axis=1)
                near = distance[np.arange(len(own)), home]
                who, where = np.nonzero(distance <= near[:, None] + max_distance)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(where.astype(np.int32)), pa.array(own[who].view(np.int64)),
                     pa.array(home[who] == where)], ["anchor", "fingerprint", "home"])

    def compare(group: pa.Table) -> pa.Table:
        own = group.column("fingerprint").to_numpy().view(np.uint64)
        home = np.flatnonzero(group.column("home").to_numpy())
        label, changed = np.arange(len(own)), True
        while changed:
            before = label.copy()
            for at in range(0, len(home), BLOCK):
                mine = home[at:at + BLOCK]
                for other in range(0, len(own), BLOCK):
                    close = np.bitwise_count(
                        own[mine, None] ^ own[None, other:other + BLOCK]) <= max_distance
                    a, b = np.nonzero(close)
                    a, b = mine[a], b + other
                    least = np.minimum(label[a], label[b])
                    np.minimum.at(label, a, least)
                    np.minimum.at(label, b, least)
            label = label[label]
            changed = not np.array_equal(label, before)
        linked = label != np.arange(len(own))
        return pa.table({"a": own[linked].view(np.int64), "b": own[label[linked]].view(np.int64)})

    visits = distinct.select("fingerprint").mapInArrow(
        visit, "anchor int, fingerprint long, home boolean")
    return visits.groupBy("anchor").applyInArrow(compare, "a long, b long")


def near_duplicates(documents: DataFrame, words: int = SHINGLE_WORDS,
                    max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Every row's ``doc_id, fingerprint, component_id``.

    Fingerprints are linked when at most ``max_distance`` bits differ; a component is named
    by its smallest ``doc_id``.  Texts without words share fingerprint 0 and are linked like
    any other.  Rows that repeat a ``doc_id`` stay; other columns are ignored.
    """
    marked = stored(fingerprints(documents, words), "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")),
                      "distinct-fingerprints")
    groups = connected_components(fingerprint_links(distinct, max_distance))
    placed = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    names = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    named = placed.join(names, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each_group(documents: DataFrame, words: int = SHINGLE_WORDS,
                      max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``documents`` with one row of each near-duplicate group: the one with the smallest ``doc_id``.

    A row is known by its id and a digest of its text, so repeated and null ids keep no other
    row of a group.  Null ids come last; rows that repeat both id and text are one document.
    Other columns come back as they were, whatever their names.
    """
    plain, restored = renamed_apart(documents, "doc_id", "text")
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id",
                   F.unhex(F.md5("text")).alias("digest"))
    groups = near_duplicates(plain.select(key.alias("doc_id"), "text"), words, max_distance)
    kept = groups.where(F.col("doc_id") == F.col("component_id")).groupBy(
        F.col("doc_id").alias("kept")).agg(F.count(F.lit(1)).alias("rows"))
    found = plain.withColumn("key", key).join(kept, F.col("key") == F.col("kept"))
    single = found.where("rows = 1").select(*plain.columns)
    repeated = found.where("rows > 1").select(*plain.columns)
    return single.union(repeated.dropDuplicates(["doc_id", "text"])).select(*restored)


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, with fingerprints in hexadecimal."""
    return near_duplicates(read_table(spark, tables_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")
