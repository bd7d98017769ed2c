"""A quality classifier: logistic regression on hashed word n-grams, trained online.

A text's features are its words and pairs of words, and the same for the words' shapes, in
which every run of letters of one case becomes one letter (``Ab,`` is ``Aa,``).  Shapes let
the model judge words it has never seen; a word next to itself has a shape of its own.  Each feature is hashed to a slot; its value is its
share of the text's n-grams, scaled.  Follow-the-regularised-leader updates keep the weights
of uninformative slots at exactly zero, and a text's score is a sparse dot product.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epizone.llm import text
from epizone.llm.runtime import read_table

#: Labelled documents to learn from; a larger labelled set is sampled by a hash of the ids.
TRAINING_DOCUMENTS = 12_000
SLOTS = 1 << 20
THRESHOLD = 0.3
EPOCHS = 3
#: Learning rate, its smoothing, and the L1 and L2 penalties.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.002, 0.001
#: Value of a feature that is a text's only n-gram.
SCALE = 20.0

_CASES = bytes.maketrans(bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256)),
                         b"A" * 26 + b"a" * 26 + b"a" * 128)
_RUNS = re.compile(rb"(.)\1+", re.DOTALL)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _hashed(values: np.ndarray, salt: int) -> np.ndarray:
    mixed = (values.astype(np.uint64) + np.uint64(salt)) * _MIX
    return ((mixed ^ (mixed >> np.uint64(29))) * _MIX) >> np.uint64(44)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all n-grams of the texts, in order of text, and each text's bounds."""
    found = text.words(texts, lower=False)
    codes, distinct = found.encoded()
    own = np.fromiter(map(zlib.crc32, distinct), np.uint64, len(distinct))[codes]
    shapes = np.fromiter((zlib.crc32(_RUNS.sub(rb"\1", w.translate(_CASES))) for w in distinct),
                         np.uint64, len(distinct))[codes]
    n, k = len(codes), np.repeat(np.arange(len(texts)), np.diff(found.texts))
    paired = k[1:] == k[:-1]
    grams, owner = [], []
    for salt, terms in ((1, own), (2, shapes)):
        pairs = terms[:-1] * np.uint64(31) + (terms[1:] << np.uint64(7))
        if terms is shapes:
            pairs[own[:-1] == own[1:]] = 0
        pairs = pairs[paired]
        grams += [_hashed(terms, salt), _hashed(pairs, salt + 2)]
        owner += [k, k[:-1][paired]] if n else [k, k]
    owner = np.concatenate(owner)
    order = np.argsort(owner, kind="stable")
    return (np.concatenate(grams)[order].astype(np.int32),
            np.searchsorted(owner[order], np.arange(len(texts) + 1)))


def fit(examples: DataFrame, epochs: int = EPOCHS) -> np.ndarray:
    """Weights of all slots, and the intercept last, from ``text, label`` rows.

    One task plays the updates one after another, which is what makes them online; the caller
    bounds the number of examples.  Without examples every weight is 0.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text.slices(batches):
            slots, bounds = features(batch.column("text"))
            rows = [np.unique(slots[a:b], return_counts=True) for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), batch.column("place"),
                 pa.array([s for s, _ in rows], pa.list_(pa.int32())),
                 pa.array([(c * (SCALE / max(c.sum(), 1))).astype(np.float32) for _, c in rows],
                          pa.list_(pa.float32()))], ["label", "place", "slots", "shares"])

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(np.append(s.values.to_numpy(), SLOTS), np.append(v.values.to_numpy(), 1.0), y)
                for batch in batches
                for s, v, y in zip(batch.column("slots"), batch.column("shares"),
                                   batch.column("label").to_pylist())]
        z, n = np.zeros(SLOTS + 1), np.zeros(SLOTS + 1)

        def weights(i):
            return np.where(np.abs(z[i]) <= L1, 0.0, (np.sign(z[i]) * L1 - z[i])
                            / ((BETA + np.sqrt(n[i])) / ALPHA + L2))

        for _ in range(epochs):
            for slots, values, label in rows:
                w = weights(slots)
                slope = (1 / (1 + np.exp(-np.clip(w @ values, -35, 35))) - label) * values
                grown = n[slots] + slope * slope
                z[slots] += slope - (np.sqrt(grown) - np.sqrt(n[slots])) / ALPHA * w
                n[slots] = grown
        yield pa.RecordBatch.from_arrays(
            [pa.array([weights(slice(None)).astype("<f4").tobytes()])], ["weights"])

    prepared = examples.mapInArrow(
        extract, "label int, place long, slots array<int>, shares array<float>")
    model = prepared.repartition(1).sortWithinPartitions("place").mapInArrow(
        train, "weights binary").first()
    return np.frombuffer(model.weights, "<f4") if model else np.zeros(SLOTS + 1, np.float32)


def score(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """Every row of ``documents`` with ``score``, the probability that its text is good.

    Null and empty texts have no n-grams; the intercept alone scores them.
    """
    shared = documents.sparkSession.sparkContext.broadcast(weights)
    names = [c for c in documents.columns if c != "score"]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in text.slices(batches):
            slots, bounds = features(batch.column("text"))
            size = np.maximum(np.diff(bounds), 1)
            margin = text.sums(own[slots].astype(np.float64), bounds) * SCALE / size + own[-1]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in names], pa.array(1 / (1 + np.exp(-margin)))],
                [*names, "score"])

    types = dict(documents.dtypes)
    fields = ", ".join(f"`{c}` {types[c]}" for c in names)
    return documents.select(*names).mapInArrow(apply, f"{fields}, score double")


def held_out(doc_id: str = "doc_id", folds: int = 5):
    """Whether a document is kept from training: the CRC-32 of its id, as text, says so."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == 0, F.lit(False))


def train_on_labels(documents: DataFrame, labels: DataFrame,
                    limit: int = TRAINING_DOCUMENTS) -> np.ndarray:
    """Fit on the labelled documents that aren't held out, or on ``limit`` of them.

    A null label doesn't count; of labels that contradict each other the lowest does.
    """
    known = labels.where(F.col("quality").isNotNull() & ~held_out()).groupBy("doc_id").agg(
        F.min("quality").cast("int").alias("label"))
    chosen = known.withColumn("place", F.xxhash64("doc_id")).orderBy("place", "doc_id").limit(limit)
    return fit(documents.select("doc_id", "text").join(chosen, "doc_id").select(
        "text", "label", "place"))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents: ``doc_id, held_out, score, predicted``."""
    documents = read_table(spark, tables_dir, "documents")
    weights = train_on_labels(documents, read_table(spark, tables_dir, "labels"))
    return score(documents.select("doc_id", "text"), weights).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
