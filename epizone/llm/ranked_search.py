"""The best-matching documents for each of a set of texts, by branch and bound on a prefix tree.

Of every document only the terms that the searched texts have matter.  Written from the most
to the least frequent, these restricted term vectors share their beginnings, so the documents
of a task form a prefix tree.  Each of its nodes knows, for every term below it, the largest
number of occurrences, and the smallest length factor.  A document's score grows with the
one and falls with the other, so a node's own score bounds those of all its documents.  Each
text's search goes depth-first to the most promising child, and skips what cannot reach its
best documents so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epizone.llm import text
from epizone.llm.runtime import read_table, stored

BEST = 10
#: Searched texts that go over the documents together.
ITEMS = 1000
#: Documents in one tree, and the most that a leaf holds where terms still tell them apart.
TREE, LEAF = 8192, 64
#: Terms of a vector that shape the tree; documents equal so far share a leaf.
DEPTH = 48

#: Bytes between terms: ASCII characters that are neither letters nor digits.
SEPARATOR = np.ones(256, bool)
SEPARATOR[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


class Collection(NamedTuple):
    """What scores need to know about all documents."""

    documents: int
    terms: int


def restricted_terms(documents: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """``doc_id, n, terms, counts`` of every text: its length and its terms in ``vocabulary``.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z as a-z.  A null
    text has none.  ``terms`` are places in ``vocabulary``, in rising order.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def restrict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in text.slices(batches):
            found = text.words(batch.column("text"), space=SEPARATOR)
            codes, distinct = found.encoded_column()
            place = pc.fill_null(pc.index_in(distinct, value_set=known), -1).to_numpy()[codes]
            owner = np.repeat(np.arange(batch.num_rows), np.diff(found.texts))
            matched = place >= 0
            keys, counts = np.unique(owner[matched] * len(known) + place[matched],
                                     return_counts=True)
            offsets = np.searchsorted(
                keys, np.arange(batch.num_rows + 1) * len(known)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(found.texts)),
                 pa.ListArray.from_arrays(offsets, pa.array((keys % len(known)).astype(np.int32))),
                 pa.ListArray.from_arrays(offsets, pa.array(counts))],
                ["doc_id", "n", "terms", "counts"])

    return documents.select("doc_id", "text").mapInArrow(
        restrict, f"doc_id {dict(documents.dtypes)['doc_id']}, n long, terms array<int>, "
                  "counts array<long>")


def length_factors(lengths: np.ndarray, collection: Collection) -> np.ndarray:
    """How much a document's length lowers its scores; 100 at the mean length."""
    # Python's own integers: the product may leave 64 bits in a large collection.
    found = 10 + 90 * lengths.astype(object) * collection.documents // collection.terms
    return found.astype(np.int64)


def scores(weights: np.ndarray, counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """What terms with these weights, counts and length factors add to a score."""
    return weights * (1_000_000_000 * counts // (1000 * counts + 8 * factors))


class Vectors(NamedTuple):
    """Sparse rows: row k's terms and counts are those between offsets k and k + 1."""

    offsets: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    factors: np.ndarray

    def scored(self, first: int, last: int, weights: np.ndarray) -> np.ndarray:
        """Scores of the rows from ``first`` to before ``last`` for one text's term weights."""
        a, b = self.offsets[first], self.offsets[last]
        own = weights[self.terms[a:b]]
        used = np.flatnonzero(own)
        row = np.searchsorted(self.offsets[first:last + 1] - a, used, "right") - 1
        found = np.zeros(last - first, np.int64)
        np.add.at(found, row, scores(own[used], self.counts[a:b][used], self.factors[first + row]))
        return found


class Tree:
    """A prefix tree of documents; every node is a range of them and has its children in a row."""

    def __init__(self, vectors: Vectors, doc_ids: np.ndarray, leaf: int):
        sizes = np.diff(vectors.offsets)
        row = np.repeat(np.arange(len(sizes)), sizes)
        step = np.arange(len(row)) - vectors.offsets[row]
        shape = np.full((len(sizes), DEPTH), -1, np.int32)
        near = step < DEPTH
        shape[row[near], step[near]] = vectors.terms[near]
        order = np.lexsort(shape.T[::-1])
        shape = shape[order]
        self.doc_ids = doc_ids[order]
        # Rows in the tree's order.
        offsets = np.r_[0, np.cumsum(sizes[order])]
        taken = np.repeat(vectors.offsets[order] - offsets[:-1], sizes[order]) + np.arange(len(row))
        self.rows = Vectors(offsets, vectors.terms[taken], vectors.counts[taken],
                            vectors.factors[order])
        # Nodes level by level: first and last document, first and last child.
        self.spans = [(0, len(order))]
        self.children: list[tuple[int, int]] = []
        depths = [0]
        for at, (a, b) in enumerate(self.spans):
            depth = depths[at]
            first = len(self.spans)
            if b - a > leaf and depth < DEPTH:
                edges = [a, *(a + 1 + np.flatnonzero(np.diff(shape[a:b, depth]))).tolist(), b]
                start = a
                for low, high in zip(edges[1:], edges[2:] + [None]):
                    # Neighbouring small branches make one leaf.
                    if high is None or high - start > leaf:
                        self.spans.append((start, low))
                        depths.append(depth + 1)
                        start = low
            self.children.append((first, len(self.spans)))
        self.nodes = self._bounds()

    def _bounds(self) -> Vectors:
        """Per node its terms with the largest counts below it, and the smallest factor."""
        own: list = [None] * len(self.spans)
        for at in range(len(self.spans) - 1, -1, -1):
            first, last = self.children[at]
            if first == last:
                a, b = self.rows.offsets[list(self.spans[at])]
                terms, counts = self.rows.terms[a:b], self.rows.counts[a:b]
            else:
                terms, counts = (np.concatenate(x) for x in zip(*own[first:last]))
            order = np.argsort(terms, kind="stable")
            distinct, begins = np.unique(terms[order], return_index=True)
            own[at] = distinct, (np.maximum.reduceat(counts[order], begins) if len(begins) else counts)
        terms, counts = (np.concatenate(x) for x in zip(*own))
        return Vectors(np.cumsum([0, *(len(t) for t, _ in own)]), terms, counts,
                       np.array([self.rows.factors[a:b].min() for a, b in self.spans]))

    def search(self, weights: np.ndarray, best: list[tuple[int, int]], limit: int) -> list:
        """Merge this tree's documents into the ``best`` (minus score, id) of one text."""
        open_nodes = [(None, 0)]
        while open_nodes:
            bound, at = open_nodes.pop()
            if bound is not None and len(best) == limit and bound < -best[-1][0]:
                continue
            first, last = self.children[at]
            if first < last:
                bounds = self.nodes.scored(first, last, weights)
                rising = np.argsort(bounds, kind="stable")
                least = -best[-1][0] if len(best) == limit else 1
                open_nodes += [(int(bounds[k]), first + int(k)) for k in rising if bounds[k] >= least]
                continue
            a, b = self.spans[at]
            found = self.rows.scored(a, b, weights)
            least = -best[-1][0] if len(best) == limit else 1
            hits = np.flatnonzero(found >= least)
            if len(hits):
                hits = hits[np.lexsort((self.doc_ids[a + hits], -found[hits]))[:limit]]
                best = sorted(best + [(-int(found[k]), int(self.doc_ids[a + k])) for k in hits])[:limit]
        return best


def _search_block(documents: DataFrame, items: list, limit: int) -> DataFrame:
    """:func:`search` for texts few enough to travel to every task."""
    spark = documents.sparkSession
    found = text.words(pa.array([r.text for r in items], pa.string()), space=SEPARATOR)
    codes, distinct = found.encoded_column()
    owned = [np.unique(codes[a:b]) for a, b in zip(found.texts, found.texts[1:])]
    vectors = stored(restricted_terms(documents, distinct), "restricted-terms")
    total = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    collection = Collection(*total)
    frequency = np.zeros(len(distinct), np.int64)
    for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        frequency[term] = n
    weight = np.array([math.floor(1000 * math.log((2 * collection.documents + 2) / (2 * n + 1)))
                       for n in frequency.tolist()], np.int64)
    # Terms get new numbers from the most to the least frequent.
    rank = np.empty(len(distinct), np.int64)
    rank[np.lexsort((np.arange(len(distinct)), -frequency))] = np.arange(len(distinct))
    shared = spark.sparkContext.broadcast((rank, weight, owned))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank, weight, owned = shared.value
        best: list[list] = [[] for _ in owned]
        for batch in batches:
            for at in range(0, batch.num_rows, TREE):
                own = batch.slice(at, TREE)
                sizes = pc.list_value_length(own.column("terms")).to_numpy()
                terms = rank[own.column("terms").flatten().to_numpy()]
                row = np.repeat(np.arange(len(sizes)), sizes)
                order = np.lexsort((terms, row))
                tree = Tree(Vectors(np.r_[0, np.cumsum(sizes)], terms[order],
                                    own.column("counts").flatten().to_numpy()[order],
                                    length_factors(own.column("n").to_numpy(), collection)),
                            own.column("doc_id").to_numpy(), LEAF)
                weights = np.zeros(len(rank), np.int64)
                for k, mine in enumerate(owned):
                    weights[rank[mine]] = weight[mine]
                    best[k] = tree.search(weights, best[k], limit)
                    weights[rank[mine]] = 0
        rows = [(k, i, -s) for k, own in enumerate(best) for s, i in own]
        item, doc_id, score = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(item, pa.int32()), pa.array(doc_id, pa.int64()), pa.array(score, pa.int64())],
            ["item", "doc_id", "score"])

    searched = vectors.where("size(terms) > 0 and doc_id is not null").mapInArrow(
        find, "item int, doc_id long, score long")
    first = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    names = spark.createDataFrame([(k, r.item_id) for k, r in enumerate(items)],
                                  f"item int, item_id {items[0].kind}")
    return searched.withColumn("rank", F.row_number().over(first)).where(
        F.col("rank") <= limit).join(names, "item").select("item_id", "rank", "doc_id", "score")


def search(documents: DataFrame, items: DataFrame, limit: int = BEST,
           together: int = ITEMS) -> DataFrame:
    """``item_id, rank, doc_id, score``: the documents that match each item's text best.

    A text's score for a document adds up its distinct terms' weights, which fall with the
    number of documents that have them, times how often the document has them, dampened and
    set against its length.  Only scores above 0 count; equal ones are ordered by ``doc_id``.

    Every row of ``items`` gets its own ranks, but rows that repeat both id and text count once.
    Null and empty texts match nothing; documents without an id count in the statistics, but
    aren't found.  Large sets of items go over the documents in blocks.
    """
    kind = dict(items.dtypes)["item_id"]
    own = items.select("item_id", "text", F.lit(kind).alias("kind")).where(
        "text is not null").distinct()
    blocks = -(-own.count() // together)
    parts = [_search_block(documents, block, limit) for block in (
        own.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        for k in range(blocks)) if block]
    if not parts:
        return documents.sparkSession.createDataFrame(
            [], f"item_id {kind}, rank int, doc_id long, score long")
    return reduce(DataFrame.union, parts)


def matched_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
