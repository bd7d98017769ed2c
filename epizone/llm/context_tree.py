"""Language-model scores by context-tree weighting.

A byte is eight binary decisions, and each decision is predicted from the bytes before it.  For
every context, from none up to ``depth`` bytes, the corpus gives a Krichevsky-Trofimov estimate
of each decision.  Context-tree weighting mixes the estimates of all depths: a context's
weight is the evidence that its longer contexts tell no more than it does.  A context that the
training texts lack has no estimate, and leaves its weight to the longest that they have.

The counts live in ranges of contexts, not on one machine.  Each chunk of documents asks the
ranges for its own distinct contexts and gets their code lengths back.  Only the estimates of
contexts of up to one byte, whose number is fixed, are sent to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epizone.llm import text
from epizone.llm.chunks import each, gathered, packed, packed_rising, unpacked, unpacked_rising
from epizone.llm.quality import held_out
from epizone.llm.runtime import read_table, stored

DEPTH = 5
#: Text in a chunk: the larger, the fewer distinct contexts it asks for.
CHUNK_BYTES = 16 << 20
#: Text whose contexts are spelled out at once.
SLICE_BYTES = 1 << 20
#: Stands for the end of a text; no byte of UTF-8 has this value.
END = 0xFF


def contexts(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """A key for each byte of the texts and their ends, and each text's bounds.

    A key has the bytes before, the nearest first, then the byte itself; zeros stand before
    the start.
    """
    raw, bounds = text.utf8(texts)
    raw = text.ASCII_LOWER[raw]
    n = len(texts)
    spread = np.zeros(len(raw) + n * (depth + 1), np.uint64)
    owner = np.repeat(np.arange(n), np.diff(bounds))
    spread[np.arange(len(raw)) + owner * (depth + 1) + depth] = raw
    ends = bounds[1:] + np.arange(1, n + 1) * (depth + 1) - 1
    spread[ends] = END
    at = np.ones(len(spread), bool)
    for k in range(depth):
        at[bounds[:-1] + np.arange(n) * (depth + 1) + k] = False
    at = np.flatnonzero(at)
    keys = spread[at]
    for k in range(1, depth + 1):
        keys = keys | (spread[at - k] << np.uint64(8 * (depth + 1 - k)))
    return keys, bounds + np.arange(n + 1)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x >= 0.5."""
    shifted = np.ones_like(x)
    for k in range(7):
        shifted *= x + k
    y = x + 7
    return ((y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y)
            - 1 / (360 * y ** 3) + 1 / (1260 * y ** 5) - np.log(shifted))


def _estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log-probability that Krichevsky-Trofimov estimates give a run of decisions."""
    return (_log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0)
            - np.log(np.pi))


class Tree:
    """Contexts of ``shortest`` to ``depth`` bytes, from sorted distinct keys and their counts."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, depth: int, shortest: int):
        # For each length, the longest first: keys, counts, and where the keys of the length
        # before and those of the longest are in it.
        same = np.arange(len(keys))
        self.levels = [(keys, counts, same, same)]
        for _ in range(depth - shortest):
            keys, to = np.unique((keys >> np.uint64(16) << np.uint64(8)) | (keys & np.uint64(255)),
                                 return_inverse=True)
            counts = np.bincount(to, counts, len(keys))
            self.levels.append((keys, counts, to, to[self.levels[-1][3]]))

    def decide(self, bit: int) -> tuple[np.ndarray, np.ndarray, tuple[np.ndarray, np.ndarray]]:
        """One of the eight decisions of each of the longest keys.

        Returns its probability, whether its shortest context was seen, and the shortest
        contexts' nodes (a key's bits up to the decision) with their evidence.
        """
        chance = seen = starts = evidence = None
        layers = []
        for keys, counts, to, up in self.levels:
            prefix = keys >> np.uint64(8 - bit)
            new = np.r_[True, prefix[1:] != prefix[:-1]][:len(keys)]
            node = np.cumsum(new) - 1
            one = (keys >> np.uint64(7 - bit)) & np.uint64(1) == 1
            nodes = int(new.sum())
            ones, every = np.bincount(node, counts * one, nodes), np.bincount(node, counts, nodes)
            own = total = _estimate(every - ones, ones)
            if starts is not None:
                longer = np.bincount(node[to[starts]], evidence, nodes)
                total = np.logaddexp(own, longer) - np.log(2)
                own = own - np.log(2)
            starts, evidence = np.flatnonzero(new), total
            estimate = (np.where(one, ones[node], (every - ones)[node]) + 0.5) / (every[node] + 1)
            layers.append((estimate[up], np.exp(own - total)[node][up], every[node][up] > 0))
        for estimate, stay, known in layers:
            chance = estimate if chance is None else np.where(
                seen, stay * estimate + (1 - stay) * chance, estimate)
            seen = known
        return chance, seen, (prefix[starts], evidence)


def _blocks(keys: np.ndarray, counts: np.ndarray, ranges: np.ndarray, kind: int,
            chunk: int) -> pa.RecordBatch:
    """Sorted keys and their counts, in one block for each range."""
    order = np.argsort(ranges, kind="stable")
    own, starts = np.unique(ranges[order], return_index=True)
    parts = list(zip(starts, np.r_[starts[1:], len(keys)]))
    keys, counts = keys[order], counts[order].astype("<u4")
    return pa.RecordBatch.from_arrays(
        [pa.array([chunk] * len(own), pa.int64()), pa.array([kind] * len(own), pa.int32()),
         pa.array(own, pa.int32()), pa.array([packed_rising(keys[a:b]) for a, b in parts], pa.binary()),
         pa.array([packed(counts[a:b]) for a, b in parts], pa.binary())],
        ["chunk", "kind", "range", "keys", "counts"])


def _range_of(keys: np.ndarray, kind: int, depth: int, ranges: int) -> np.ndarray:
    """Contexts that end in the same two bytes lie together; words lie by their hash."""
    part = keys >> np.uint64(8 * (depth - 1)) if kind == 0 else keys
    return (part * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)) % np.uint64(ranges)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of the texts, with 0 for each text's end, and each text's bounds."""
    found = text.words(texts)
    codes, distinct = found.encoded()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, distinct), np.uint64, len(distinct))
    return (np.insert(hashes[codes] if len(codes) else hashes, found.texts[1:], 0),
            found.texts + np.arange(len(found.texts)))


def _distinct(table: pa.Table, kind: int, depth: int
              ) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """The distinct keys of a chunk; for each slice of it, its keys as places there, and bounds."""
    found = []
    for part in text.slices(table.to_batches(), limit=SLICE_BYTES):
        keys, bounds = (contexts(part.column("text"), depth) if kind == 0
                        else _tokens(part.column("text")))
        own = pa.array(keys).dictionary_encode()
        found.append((own.dictionary.to_numpy(), own.indices.to_numpy(), bounds))
    distinct = np.unique(np.concatenate([own for own, _, _ in found]))
    return distinct, [(np.searchsorted(distinct, own).astype(np.int32)[place], bounds)
                      for own, place, bounds in found]


def _per_text(values: np.ndarray, parts: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The sum over each text's keys of their values."""
    return np.concatenate([text.sums(values[place], bounds) for place, bounds in parts])


def _merged(group: pa.Table) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """All blocks of a range: each one's keys, the distinct keys, their counts, and places."""
    blocks = [unpacked_rising(x.as_buffer()) for x in group.column("keys")]
    counts = np.concatenate([unpacked(x.as_buffer(), "<u4") for x in group.column("counts")])
    distinct, place = np.unique(np.concatenate(blocks), return_inverse=True)
    return blocks, distinct, np.bincount(place, counts, len(distinct)), place


def score_texts(documents: DataFrame, depth: int = DEPTH, smoothing: float = 0.1) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte``.

    ``documents`` has ``doc_id, text, held_out``; the model and the base learn from the rows
    that aren't held out.  A-Z count as a-z.  ``score`` is the log10 probability of the text's
    bytes and its end, ``bits_per_byte`` the code length that follows.  The base takes words as
    independent: each has its smoothed share of the training tokens, of which every text's end
    is one.  A null text counts as empty.
    """
    if not 2 <= depth <= 7:
        raise ValueError("depth must be from 2 to 7")
    chunks = gathered(documents.select("doc_id", "held_out", "text"), CHUNK_BYTES)
    ranges = min(1024, max(16, chunks.count() * 2))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, table in each(batches):
            learns = ~table.column("held_out").to_numpy()
            for kind in (0, 1):
                distinct, parts = _distinct(table, kind, depth)
                counts, at = np.zeros(len(distinct)), 0
                for place, bounds in parts:
                    own = learns[at:at + len(bounds) - 1]
                    counts += np.bincount(place, np.repeat(own, np.diff(bounds)), len(distinct))
                    at += len(own)
                yield _blocks(distinct, counts, _range_of(distinct, kind, depth, ranges), kind,
                              row["chunk"])

    asked = stored(chunks.mapInArrow(
        ask, "chunk long, kind int, range int, keys binary, counts binary"), "contexts")

    def gather_top(group: pa.Table) -> pa.Table:
        """Evidence of all contexts of two bytes, and counts of those of one, to be added up."""
        _, keys, counts, _ = _merged(group)
        tree = Tree(keys, counts, depth, 2)
        top, total = np.zeros((8, 1 << 16)), np.zeros(1 << 16)
        for bit in range(8):
            prefix, evidence = tree.decide(bit)[2]
            # The node's first byte of context, and its decisions so far after a leading 1.
            first = (prefix >> np.uint64(8 + bit)).astype(np.int64)
            node = (prefix & np.uint64((1 << bit) - 1)).astype(np.int64) | (1 << bit)
            np.add.at(top[bit], first * 256 + node, evidence)
        keys, counts = tree.levels[-1][:2]
        np.add.at(total, ((keys >> np.uint64(16) << np.uint64(8)) | (keys & np.uint64(255))
                          ).astype(np.int64), counts)
        both = np.r_[top.sum(axis=0), total]
        some = np.flatnonzero(both)
        return pa.table({"place": some, "value": both[some]})

    contexts_asked, words_asked = asked.where("kind = 0"), asked.where("kind = 1")
    sums = np.zeros(1 << 17)
    # At most 131,072 numbers, whatever the corpus.
    for place, value in contexts_asked.groupBy("range").applyInArrow(
            gather_top, "place long, value double").groupBy("place").agg(F.sum("value")).collect():
        sums[place] = value
    evidence, counts = sums[:1 << 16], sums[1 << 16:]
    shared = documents.sparkSession.sparkContext.broadcast(_top_of_tree(evidence, counts))

    def answer_contexts(group: pa.Table) -> pa.Table:
        blocks, keys, counts, place = _merged(group)
        tree = Tree(keys, counts, depth, 2)
        near = (keys >> np.uint64(8 * depth)).astype(np.int64)
        byte = (keys & np.uint64(255)).astype(np.int64)
        scores = np.zeros(len(keys))
        for bit in range(8):
            chance, seen, _ = tree.decide(bit)
            node = near * 256 + ((byte >> (8 - bit)) | (1 << bit))
            mixed, alone, rest = (t[node, (byte >> (7 - bit)) & 1] for t in shared.value)
            scores += np.log10(np.where(seen, mixed + rest * chance, alone))
        return _replies(group, blocks, scores[place].astype("<f4"))

    def answer_words(group: pa.Table) -> pa.Table:
        blocks, _, counts, place = _merged(group)
        return _replies(group, blocks, counts[place].astype("<u4"))

    def sizes(group: pa.Table) -> pa.Table:
        _, _, counts, _ = _merged(group)
        return pa.table({"tokens": [int(counts.sum())], "distinct": [int((counts > 0).sum())]})

    n, v = words_asked.groupBy("range").applyInArrow(sizes, "tokens long, distinct long").agg(
        F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()
    schema = "chunk long, kind int, range int, answers binary"
    answers = contexts_asked.groupBy("range").applyInArrow(answer_contexts, schema).union(
        words_asked.groupBy("range").applyInArrow(answer_words, schema))
    # The answers grow with the texts, so both sides are dealt out by chunk.
    known = chunks.join(answers.groupBy("chunk").agg(
        F.collect_list(F.struct("kind", "range", "answers")).alias("answers")), "chunk")

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, table in each(batches):
            found = []
            for kind, form in ((0, "<f4"), (1, "<u4")):
                distinct, parts = _distinct(table, kind, depth)
                order = np.argsort(_range_of(distinct, kind, depth, ranges), kind="stable")
                values = np.empty(len(distinct))
                values[order] = np.concatenate([unpacked(a["answers"], form) for a in sorted(
                    (a for a in row["answers"] if a["kind"] == kind), key=lambda a: a["range"])])
                found.append((values, parts, np.concatenate([np.diff(b) for _, b in parts])))
            (scores, contexts_at, n_bytes), (counts, words_at, n_tokens) = found
            score = _per_text(scores, contexts_at)
            base = _per_text(np.log10((counts + smoothing) / (n + smoothing * (v + 1))), words_at)
            yield pa.RecordBatch.from_arrays(
                [table.column("doc_id").combine_chunks(), table.column("held_out").combine_chunks(),
                 pa.array(n_tokens), pa.array(_per_text((counts > 0).astype(np.int64), words_at)),
                 pa.array(np.full(len(score), n, np.int64)), pa.array(base), pa.array(score),
                 pa.array(-score / np.log10(2) / n_bytes)],
                ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score",
                 "bits_per_byte"])

    return known.mapInArrow(finish, (
        f"doc_id {dict(documents.dtypes)['doc_id']}, held_out boolean, n_tokens long, n_known long, "
        "train_tokens long, base_score double, score double, bits_per_byte double"))


def _replies(group: pa.Table, blocks: list[np.ndarray], values: np.ndarray) -> pa.Table:
    """Values for all blocks of a range, cut up again by chunk."""
    ends = np.cumsum([len(b) for b in blocks])[:-1]
    return pa.table({"chunk": group.column("chunk"), "kind": group.column("kind"),
                     "range": group.column("range"), "answers": pa.array(
                         [packed(x) for x in np.split(values, ends)], pa.binary())})


def _top_of_tree(evidence: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Estimates of contexts of no and one byte, mixed, by (byte before and decision, outcome).

    First the part they have beside longer contexts, then their estimate where longer ones are
    missing, then what is left for longer ones.
    """
    zeros, ones = np.zeros((256, 256)), np.zeros((256, 256))
    table = counts.reshape(256, 256)
    byte = np.arange(256)
    for bit in range(8):
        node, one = (byte >> (8 - bit)) | (1 << bit), (byte >> (7 - bit)) & 1
        for value, into in ((0, zeros), (1, ones)):
            np.add.at(into, (slice(None), node[one == value]), table[:, one == value])
    own = _estimate(zeros, ones)
    total = np.logaddexp(own, evidence.reshape(256, 256)) - np.log(2)
    stay = np.exp(own - np.log(2) - total)
    root_zeros, root_ones = zeros.sum(axis=0), ones.sum(axis=0)
    root = _estimate(root_zeros, root_ones)
    root_stay = np.exp(root - np.logaddexp(root, total.sum(axis=0)))
    chance = np.stack([zeros, ones], axis=-1) + 0.5
    chance /= chance.sum(axis=-1, keepdims=True)
    root_chance = np.stack([root_zeros, root_ones], axis=-1) + 0.5
    root_chance /= root_chance.sum(axis=-1, keepdims=True)
    seen = (zeros + ones > 0)[..., None]
    kept = root_stay[None, :, None]
    mixed = kept * root_chance[None] + (1 - kept) * stay[..., None] * chance
    alone = np.where(seen, kept * root_chance[None] + (1 - kept) * chance, root_chance[None])
    rest = np.broadcast_to((1 - kept) * (1 - stay[..., None]), mixed.shape)
    return tuple(np.ascontiguousarray(t).reshape(-1, 2) for t in (mixed, alone, rest))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents with a model of nine tenths of them."""
    documents = read_table(spark, tables_dir, "documents")
    return score_texts(documents.select("doc_id", "text", held_out(folds=10).alias("held_out")))
