"""Token ids of whole texts, tokenising each distinct chunk of text once per worker.

Texts are cut where a new word always begins for tokenizers that first split text into runs
of letters, of signs and of white space, with a space at most before a run.  So the ids of the
chunks, put together, are the ids of the whole text.
"""

from __future__ import annotations

import os
import string
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from epizone.llm import text

#: Memory for the chunks a worker remembers; beyond it the memory starts afresh.
REMEMBERED_BYTES = 112 << 20
#: What a remembered chunk takes beside its own bytes and ids.
CHUNK_BYTES = 160

# Bytes after which a cut before the space is safe: neither ASCII white space nor the first
# byte of a character that Unicode counts as white space.
_SAFE = ~text.IS_SPACE
_SAFE[[0x1C, 0x1D, 0x1E, 0x1F, 0xC2, 0xE1, 0xE2, 0xE3]] = False

_LETTER = np.zeros(256, bool)
_LETTER[list(string.ascii_letters.encode())] = True
_SIGN = np.zeros(256, bool)
_SIGN[list(b".,;:!?")] = True
_BREAK = text.IS_SPACE.copy()
_BREAK[0x20] = False

_ENCODERS: dict = {}


def word_starts(raw: np.ndarray) -> np.ndarray:
    """Whether a text in UTF-8 can be cut before each byte, and at its end.

    Cuts are before a space with a word behind it, between a Latin letter and a sign, and
    around a single line break or tab.
    """
    cut = np.zeros(len(raw) + 1, bool)
    if len(raw) < 2:
        return cut
    cut[:-2] = (raw[:-1] == 0x20) & _SAFE[raw[1:]]
    # Letters from U+00C0 to U+00FF follow the byte C3, but so do the signs × and ÷.
    solid = _LETTER[raw]
    solid[1:] |= (raw[:-1] == 0xC3) & (raw[1:] != 0x97) & (raw[1:] != 0xB7)
    cut[1:-1] |= solid[:-1] & _SIGN[raw[1:]]
    solid |= _SIGN[raw]
    opens = solid[:-1] & _BREAK[raw[1:]]
    cut[1:-1] |= opens
    cut[2:-1] |= opens[:-1] & _LETTER[raw[2:]]
    return cut


class Encoder:
    """A tokenizer with the ids of the chunks it has seen."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        upper, lower = (self.tokenizer.encode(f" {x}", add_special_tokens=False).ids
                        for x in (string.ascii_uppercase, string.ascii_lowercase))
        self.ignores_case = upper == lower
        self.forget()

    def forget(self) -> None:
        self.slots: dict[bytes, int] = {}
        self.size = 0
        self.starts = np.zeros(1, np.int64)
        self.ids = np.empty(0, np.uint32)

    def learn(self, chunks: list[bytes]) -> np.ndarray:
        """The slot of each of the distinct ``chunks``, tokenising those not seen before."""
        if self.size > REMEMBERED_BYTES:
            self.forget()
        new = [c for c in chunks if c not in self.slots]
        if new:
            found = [e.ids for e in self.tokenizer.encode_batch_fast(
                [c.decode("utf-8", "replace") for c in new], add_special_tokens=False)]
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            flat = np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum()))
            self.slots.update(zip(new, range(len(self.slots), len(self.slots) + len(new))))
            self.starts = np.concatenate(
                [self.starts, self.starts[-1] + np.cumsum(lengths)])
            self.ids = np.concatenate([self.ids, flat])
            self.size += sum(map(len, new)) + flat.nbytes + CHUNK_BYTES * len(new)
        return np.fromiter(map(self.slots.__getitem__, chunks), np.int64, len(chunks))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, each text followed by ``end_id``, and each one's bounds."""
        raw, bounds = text.utf8(texts)
        if self.ignores_case:
            raw = text.ASCII_LOWER[raw]
        cut = word_starts(raw)
        cut[bounds] = True
        places = np.flatnonzero(cut)
        column = pa.Array.from_buffers(
            pa.large_binary(), len(places) - 1,
            [None, pa.py_buffer(places), pa.py_buffer(raw)]).dictionary_encode()
        slots = self.learn(column.dictionary.to_pylist())[column.indices.to_numpy()]
        first = self.starts[slots]
        lengths = self.starts[slots + 1] - first
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        ids = self.ids[np.repeat(first - (ends - lengths), lengths)
                       + np.arange(total)]
        text_ends = np.r_[0, ends][np.searchsorted(places, bounds[1:])]
        ids = np.insert(ids, text_ends, end_id)
        return ids, np.r_[0, text_ends + np.arange(1, len(text_ends) + 1)]


def read_tokenizer(path: str) -> str:
    """Definition of a tokenizer, read where the job is submitted."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encoder(definition) -> Encoder:
    """This worker's encoder for a broadcast definition; it lives on between tasks."""
    if definition not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[definition] = Encoder(definition)
    return _ENCODERS[definition]


def id_type(definition: str) -> str:
    """Smallest little-endian unsigned type that holds every id."""
    import json

    model = json.loads(definition)
    largest = max([*model["model"]["vocab"].values(),
                   *(t["id"] for t in model.get("added_tokens") or [])])
    return "<u2" if largest < 1 << 16 else "<u4"


def tokenized(documents: DataFrame, spark: SparkSession, tokenizer_path: str, end_id: int,
              keep: list[str]) -> DataFrame:
    """``keep`` columns, ``n_tokens`` and ``ids`` (the ids' bytes, see :func:`id_type`)."""
    definition = read_tokenizer(tokenizer_path)
    kind = id_type(definition)
    shared = spark.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(shared.value)
        for batch in text.slices(batches):
            ids, bounds = own.encode(batch.column("text"), end_id)
            data = ids.astype(kind)
            blob = pa.Array.from_buffers(
                pa.large_binary(), batch.num_rows,
                [None, pa.py_buffer(bounds * data.itemsize), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in keep], pa.array(np.diff(bounds)),
                 blob.cast(pa.binary())], [*keep, "n_tokens", "ids"])

    types = dict(documents.dtypes)
    fields = ", ".join(f"`{c}` {types[c]}" for c in keep)
    return documents.select(*keep, "text").mapInArrow(
        encode, f"{fields}, n_tokens long, ids binary")
