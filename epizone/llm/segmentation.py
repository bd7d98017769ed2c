"""The n best ways to segment a text into the pieces of a SentencePiece vocabulary.

A text's lattice has an edge for every piece that matches at a position.  A forward pass
gives each position its best score from the start (Viterbi).  These scores are exact
estimates for a search from the end backwards (A*), which therefore meets the complete
segmentations in falling order of score and stops after the n-th.

Texts are cut between bytes that no piece has next to each other, as between a word and the
comma after it.  The forward pass runs over many distinct parts at once and also tells how
much each part's second best segmentation loses; only the parts of a text that lose least can
differ in its n best segmentations, so only they are searched backwards.
"""

from __future__ import annotations

import heapq
import math
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epizone.llm import text
from epizone.llm.runtime import read_table

BEST = 3
#: Memory for the parts that a worker remembers; beyond it the memory starts afresh.
REMEMBERED_BYTES = 48 << 20
#: What a remembered part takes beside its own bytes and piece ids.
PART_BYTES = 180
#: Bytes of parts in one forward pass (a longer part stands alone).
PASS_BYTES = 1 << 17
#: Piece ids put out at once.
BATCH_IDS = 1 << 20
#: Scores are multiples of this, so that sums are exact and equal scores tie.
SCORE_STEP = 2.0 ** -24
SPACE = "▁"

#: How many bytes the UTF-8 character has that starts with a byte; 0 inside a character.
CHARACTER = np.repeat(np.array([1, 0, 2, 3, 4], np.uint8), [0x80, 0x40, 0x20, 0x10, 0x10])

_SEGMENTERS: dict = {}


class Edges(NamedTuple):
    """Lattice edges of several parts, by end node; part k's byte i is node i + k."""

    start: np.ndarray
    end: np.ndarray
    score: np.ndarray
    #: Piece id, or -1 where a character is spelled in bytes.
    piece: np.ndarray


class Segmenter:
    """The vocabulary's pieces with their scores, and the parts of texts seen so far.

    A piece's score is its log-probability by Zipf's law, from its rank in the vocabulary.  A
    character that no piece has is spelled in bytes, each scored below every piece.
    """

    def __init__(self, model: bytes, best: int):
        import sentencepiece

        own = sentencepiece.SentencePieceProcessor(model_proto=model)
        plain = [i for i in range(own.get_piece_size())
                 if not (own.is_control(i) or own.is_unknown(i) or own.is_byte(i))]
        ranks = sorted(plain, key=lambda i: (-own.get_score(i), i))
        total = math.log(sum(1 / k for k in range(1, len(ranks) + 1)))
        self.byte_score = self.rounded(-math.log(len(ranks) + 1) - total)
        self.byte_ids = np.array([own.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        # The pieces as a tree: a node per prefix, numbered by length, then by its bytes, so that
        # the steps (node, next byte) are in rising order and lead to nodes 1, 2, 3, ...
        pieces = {own.id_to_piece(i).replace(SPACE, " ").encode(): (i, k)
                  for k, i in enumerate(ranks, 1)}
        prefixes = sorted({p[:k] for p in pieces for k in range(1, len(p) + 1)},
                          key=lambda p: (len(p), p))
        node = {b"": 0} | {p: k for k, p in enumerate(prefixes, 1)}
        self.steps = np.array([node[p[:-1]] << 8 | p[-1] for p in prefixes] + [1 << 62])
        self.pieces = np.full(len(node), -1, np.int32)
        self.scores = np.zeros(len(node))
        self.joined = np.zeros((256, 256), bool)
        for piece, (i, k) in pieces.items():
            self.pieces[node[piece]] = i
            self.scores[node[piece]] = self.rounded(-math.log(k) - total)
            own_bytes = np.frombuffer(piece, np.uint8)
            self.joined[own_bytes[:-1], own_bytes[1:]] = True
        self.best = best
        self.forget()

    @staticmethod
    def rounded(score: float) -> float:
        return round(score / SCORE_STEP) * SCORE_STEP

    def forget(self) -> None:
        self.slots: dict[bytes, int] = {}
        self.size = 0
        self.best_scores, self.losses = np.empty(0), np.empty(0)
        self.starts, self.ids = np.zeros(1, np.int64), np.empty(0, np.int32)

    def edges(self, raw: np.ndarray, bounds: np.ndarray) -> Edges:
        """All lattice edges of the parts of ``raw`` between consecutive ``bounds``."""
        part = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        stop = bounds[part + 1]
        start, node, size = np.arange(len(raw)), np.zeros(len(raw), np.int64), 0
        spelled = CHARACTER[raw]
        found = []
        while len(start):
            step = node << 8 | raw[start + size]
            at = np.searchsorted(self.steps, step)
            fits = self.steps[at] == step
            start, node, size = start[fits], at[fits] + 1, size + 1
            whole = self.pieces[node] >= 0
            ends = start[whole]
            found.append((ends, np.full(len(ends), size), self.scores[node[whole]],
                          self.pieces[node[whole]]))
            spelled[ends[spelled[ends] == size]] = 0
            longer = start + size < stop[start]
            start, node = start[longer], node[longer]
        start = np.flatnonzero(spelled)
        sizes = spelled[start].astype(np.int64)
        found.append((start, sizes, self.byte_score * sizes, np.full(len(start), -1, np.int32)))
        start, sizes, score, piece = map(np.concatenate, zip(*found))
        start = start + part[start]
        order = np.argsort(start + sizes, kind="stable")
        return Edges(start[order], (start + sizes)[order], score[order], piece[order])

    def forward(self, edges: Edges, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per node: the best score up to it, the second best, and the best one's last edge."""
        first_node = bounds[:-1] + np.arange(len(bounds) - 1)
        nodes = int(bounds[-1]) + len(bounds) - 1
        ahead, second = np.full(nodes, -np.inf), np.full(nodes, -np.inf)
        last = np.full(nodes, -1)
        ahead[first_node] = 0.0
        # All nodes equally far from their part's start are settled together.
        depth = edges.end - np.repeat(first_node, np.diff(bounds) + 1)[edges.end]
        order = np.argsort(depth, kind="stable")
        levels = np.r_[0, np.cumsum(np.bincount(depth, minlength=1))]
        for low, high in zip(levels.tolist(), levels[1:].tolist()):
            if low == high:
                continue
            own = order[low:high]
            ends, begins = np.unique(edges.end[own], return_index=True)
            reached = ahead[edges.start[own]] + edges.score[own]
            most = np.maximum.reduceat(reached, begins)
            top = np.flatnonzero(reached == np.repeat(most, np.diff(np.r_[begins, len(own)])))
            top = top[np.searchsorted(top, begins)]
            reached[top] = second[edges.start[own[top]]] + edges.score[own[top]]
            ahead[ends], last[ends] = most, own[top]
            second[ends] = np.maximum.reduceat(reached, begins)
        return ahead, second, last

    def learn(self, parts: list[bytes]) -> np.ndarray:
        """The slot of each of the distinct ``parts``, scoring those not seen before."""
        if self.size > REMEMBERED_BYTES:
            self.forget()
        new = [p for p in parts if p not in self.slots]
        total = np.cumsum([len(p) for p in new])
        at = 0
        while at < len(new):
            done = total[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(total, done + PASS_BYTES, "right")))
            self._add(new[at:stop])
            at = stop
        return np.fromiter(map(self.slots.__getitem__, parts), np.int64, len(parts))

    def _add(self, new: list[bytes]) -> None:
        raw = np.frombuffer(b"".join(new), np.uint8)
        bounds = np.cumsum([0, *map(len, new)])
        edges = self.edges(raw, bounds)
        ahead, second, last = self.forward(edges, bounds)
        ends = bounds[1:] + np.arange(len(new))
        path, node = [], ends
        while len(node):
            path.append(last[node])
            node = edges.start[path[-1]]
            node = node[last[node] >= 0]
        path = np.sort(np.concatenate(path))
        # Bytes and ids of each edge on the best paths: one id, or one for each byte spelled.
        size, piece = (edges.end - edges.start)[path], edges.piece[path]
        count = np.where(piece < 0, size, 1)
        ids = np.repeat(piece, count)
        places = np.repeat(np.cumsum(size) - size - (np.cumsum(count) - count), count) \
            + np.arange(len(ids))
        ids = np.where(ids < 0, self.byte_ids[raw[places]], ids)
        lengths = np.diff(np.r_[0, np.cumsum(count)][np.searchsorted(
            np.cumsum(size), bounds, "right")])
        self.slots.update(zip(new, range(len(self.slots), len(self.slots) + len(new))))
        self.best_scores = np.append(self.best_scores, ahead[ends])
        self.losses = np.append(self.losses, ahead[ends] - second[ends])
        self.starts = np.append(self.starts, self.starts[-1] + np.cumsum(lengths))
        self.ids = np.append(self.ids, ids)
        self.size += len(raw) + ids.nbytes + PART_BYTES * len(new)

    def search(self, parts: list[bytes]) -> list[list[tuple[float, list[int]]]]:
        """For each part, scores and piece ids of its best segmentations, best first."""
        raw = np.frombuffer(b"".join(parts), np.uint8)
        bounds = np.cumsum([0, *map(len, parts)])
        edges = self.edges(raw, bounds)
        ahead = self.forward(edges, bounds)[0].tolist()
        into = np.searchsorted(edges.end, np.arange(len(ahead) + 1)).tolist()
        start, score, piece = (x.tolist() for x in (edges.start, edges.score, edges.piece))
        return [self._backward(part, int(bounds[k]) + k, into, start, score, piece, ahead)
                for k, part in enumerate(parts)]

    def _backward(self, part: bytes, first: int, into: list[int], start: list[int],
                  score: list[float], piece: list[int], ahead: list[float]) -> list:
        """Search one part from its end to its ``first`` node.

        Of partial segmentations that promise the same score, the one nearest to the part's
        start goes on first, so ties don't widen the search.
        """
        end = first + len(part)
        heap, found, made = [(-ahead[end], end, 0, 0.0, ())], [], 0
        while heap and len(found) < self.best:
            _, at, _, behind, path = heapq.heappop(heap)
            if at == first:
                ids = []
                while path:
                    (edge, stop), path = path
                    ids.extend([piece[edge]] if piece[edge] >= 0 else self.byte_ids[
                        list(part[start[edge] - first:stop - first])].tolist())
                found.append((behind, ids))
                continue
            for edge in range(into[at], into[at + 1]):
                made += 1
                reached = behind + score[edge]
                heapq.heappush(heap, (-(ahead[start[edge]] + reached), start[edge], made, reached,
                                      ((edge, at), path)))
        return found

    def best_ids(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best ids of all these parts end to end, and each part's bounds among them."""
        first = self.starts[slots]
        lengths = self.starts[slots + 1] - first
        ends = np.r_[0, np.cumsum(lengths)]
        return self.ids[np.repeat(first - ends[:-1], lengths) + np.arange(ends[-1])], ends


def combined(words: list[list[tuple[float, list[int]]]], best: int) -> list[dict[int, int]]:
    """The best joint choices among several parts' segmentations: {part: choice} where not 0."""
    seen, heap, found = {()}, [(0.0, ())], []
    while heap and len(found) < best:
        loss, chosen = heapq.heappop(heap)
        now = dict(chosen)
        found.append(now)
        for k, options in enumerate(words):
            step = now.get(k, 0)
            if step + 1 < len(options):
                after = tuple(sorted({**now, k: step + 1}.items()))
                if after not in seen:
                    seen.add(after)
                    heapq.heappush(heap, (loss + options[step][0] - options[step + 1][0], after))
    return found


def segmentations(documents: DataFrame, model_path: str, best: int = BEST) -> DataFrame:
    """``doc_id, rank, score, ids`` of the ``best`` segmentations of every ``text``.

    ``rank`` 0 is the best; a text with fewer segmentations has fewer rows.  Equal scores are
    ordered as the search meets them.  A null or empty text is the leading space alone.  Rows
    that repeat come out as often as they go in; other columns are ignored.
    """
    with open(model_path, "rb") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if best not in _SEGMENTERS:
            _SEGMENTERS[best] = Segmenter(shared.value, best)
        own = _SEGMENTERS[best]
        for batch in text.slices(batches):
            raw, bounds = text.utf8(batch.column("text"))
            raw = np.insert(raw, bounds[:-1], 0x20)
            bounds = bounds + np.arange(len(bounds))
            cut = np.zeros(len(raw) + 1, bool)
            # Characters stay whole: bytes from 0x80 to 0xBF continue one.
            cut[1:-1] = ~own.joined[raw[:-1], raw[1:]] & (raw[1:] & 0xC0 != 0x80)
            cut[bounds] = True
            places = np.flatnonzero(cut)
            column = pa.Array.from_buffers(
                pa.large_binary(), len(places) - 1,
                [None, pa.py_buffer(places), pa.py_buffer(raw)]).dictionary_encode()
            codes, parts = column.indices.to_numpy(), column.dictionary.to_pylist()
            slots = own.learn(parts)[codes]
            ids, ends = own.best_ids(slots)
            edges = np.searchsorted(places, bounds).tolist()
            # Only the parts that lose least can take part in a text's other segmentations.
            open_parts = [a + np.sort(np.argsort(own.losses[slots[a:b]], kind="stable")[:best - 1])
                          for a, b in zip(edges, edges[1:])]
            searched = np.unique(codes[np.concatenate(open_parts)])
            options = dict(zip(searched.tolist(), own.search([parts[c] for c in searched])))
            rows, size = [], 0
            for k, (a, b, chosen) in enumerate(zip(edges, edges[1:], open_parts)):
                found = [options[c] for c in codes[chosen].tolist()]
                rest = own.best_scores[slots[a:b]].sum() - own.best_scores[slots[chosen]].sum()
                for rank, choice in enumerate(combined(found, best)):
                    picked = [x[choice.get(i, 0)] for i, x in enumerate(found)]
                    runs, at = [], ends[a]
                    for part, (_, other) in zip(chosen, picked):
                        runs += [ids[at:ends[part]], np.array(other, np.int32)]
                        at = ends[part + 1]
                    runs.append(ids[at:ends[b]])
                    rows.append((k, rank, rest + sum(score for score, _ in picked),
                                 np.concatenate(runs)))
                    size += len(rows[-1][3])
                if size > BATCH_IDS:
                    yield _batch(batch.column("doc_id"), rows)
                    rows, size = [], 0
            if rows:
                yield _batch(batch.column("doc_id"), rows)

    return documents.select("doc_id", "text").mapInArrow(
        segment, f"doc_id {dict(documents.dtypes)['doc_id']}, rank int, score double, ids array<int>")


def _batch(doc_ids: pa.Array, rows: list[tuple[int, int, float, np.ndarray]]) -> pa.RecordBatch:
    which, ranks, scores, ids = zip(*rows)
    return pa.RecordBatch.from_arrays(
        [doc_ids.take(pa.array(which)), pa.array(ranks, pa.int32()), pa.array(scores),
         pa.ListArray.from_arrays(np.cumsum([0, *map(len, ids)], dtype=np.int32),
                                  np.concatenate(ids))], ["doc_id", "rank", "score", "ids"])


def _text(raw: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The texts between ``bounds``; bytes that aren't UTF-8 become U+FFFD."""
    column = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1,
                                   [None, pa.py_buffer(bounds), pa.py_buffer(raw)])
    try:
        return column.cast(pa.large_string()).cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([x.decode("utf-8", "replace") for x in column.to_pylist()], pa.string())


def decoded(segmented: DataFrame, model_path: str) -> DataFrame:
    """Every row with ``text``, put together from its ``ids``; ``ids`` are dropped.

    Null or empty ``ids`` give an empty text; null ids inside a list aren't allowed.
    """
    with open(model_path, "rb") as file:
        shared = segmented.sparkSession.sparkContext.broadcast(file.read())
    names = [c for c in segmented.columns if c not in ("ids", "text")]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        own = sentencepiece.SentencePieceProcessor(model_proto=shared.value)
        spelled = [bytes([int(own.id_to_piece(i)[3:5], 16)]) if own.is_byte(i)
                   else own.id_to_piece(i).replace(SPACE, " ").encode()
                   for i in range(own.get_piece_size())]
        starts = np.cumsum([0, *map(len, spelled)])
        letters = np.frombuffer(b"".join(spelled), np.uint8)
        for batch in text.slices(batches, "ids"):
            ids = batch.column("ids").flatten().to_numpy()
            lengths = starts[ids + 1] - starts[ids]
            ends = np.r_[0, np.cumsum(lengths)]
            raw = letters[np.repeat(starts[ids] - ends[:-1], lengths) + np.arange(ends[-1])]
            counts = pc.fill_null(pc.list_value_length(batch.column("ids")), 0).to_numpy()
            bounds = ends[np.r_[0, np.cumsum(counts)]]
            # A text begins behind the space that its first piece brings along.
            kept = np.ones(len(raw), bool)
            kept[bounds[:-1][counts > 0]] = False
            texts = _text(raw[kept], np.r_[0, np.cumsum(np.diff(bounds) - (counts > 0))])
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in names], texts],
                [*names, "text"])

    types = dict(segmented.dtypes)
    fields = ", ".join(f"`{c}` {types[c]}" for c in names)
    return segmented.select(*names, "ids").mapInArrow(decode, f"{fields}, text string")


def segmented_documents(spark: SparkSession, tables_dir: str,
                        tokenizer_dir: str | None = None) -> DataFrame:
    """The three best segmentations of all documents, each decoded again.

    Returns ``doc_id, rank, score, n_pieces, ids_sha256, text_sha256``; the last is that of the
    text put together from the pieces.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = segmentations(read_table(spark, tables_dir, "documents"), path).select(
        "*", F.size("ids").alias("n_pieces"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"))
    return decoded(found, path).select(
        "doc_id", "rank", "score", "n_pieces", "ids_sha256",
        F.sha2("text", 256).alias("text_sha256"))
