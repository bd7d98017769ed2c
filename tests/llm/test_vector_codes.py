"""Vector codes against a plain loop in Python's own integers."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from epizone.llm import vector_codes


def plain(rows, parts, entries, rounds):
    kept = [(i, [math.floor(256 * float(x)) for x in v]) for i, v in rows
            if v and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    size = len(kept[0][1]) // parts
    cut = [[v[k * size:(k + 1) * size] for k in range(parts)] for _, v in kept]
    books = [[list(v[k]) for v in cut[:entries]] for k in range(parts)]

    def nearest(k, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), j) for j, e in enumerate(books[k]))

    for _ in range(rounds):
        places = [[nearest(k, v[k])[1] for k in range(parts)] for v in cut]
        for k in range(parts):
            for j in range(len(books[k])):
                own = [v[k] for v, p in zip(cut, places) if p[k] == j]
                if own:
                    books[k][j] = [sum(x) // len(own) for x in zip(*own)]
    found = [[nearest(k, v[k]) for k in range(parts)] for v in cut]
    flat = ",".join(str(x) for book in books for e in book for x in e)
    return (sorted((str(i), "".join(f"{j:02x}" for _, j in f), sum(d for d, _ in f))
                   for (i, _), f in zip(kept, found)), hashlib.sha256(flat.encode()).hexdigest())


@pytest.mark.parametrize("spread", [0.1, 3.0])
def test_codes_are_those_of_a_plain_loop(spark, spread):
    random = np.random.default_rng(2)
    # Made-up vectors: spread out, repeated, tied, and some that can't be coded.
    vectors = (random.normal(size=(300, 8)) * spread).astype(np.float32).tolist()
    rows = [(k, v) for k, v in enumerate(vectors)]
    rows += [(5, vectors[5]), (900, vectors[7]), (None, vectors[8]), (901, [0.0] * 8), (902, None),
             (903, []), (904, [None] + [0.5] * 7), (905, [math.nan] * 8), (906, [math.inf] * 8)]
    frame = spark.createDataFrame([(i, v, (i or 0) % 3, "x") for i, v in rows],
                                  "vec_id long, embedding array<float>, label int, whole string")
    whole = vector_codes.whole_vectors(frame.repartition(3))
    books = vector_codes.train(whole, parts=4, entries=10)
    found = vector_codes.encode(whole, books).collect()
    expected, digest = plain(rows, 4, 10, 2)
    assert sorted((str(r.vec_id), r.code, r.error) for r in found) == expected
    assert vector_codes.codebooks_digest(books) == digest


def test_no_vectors_give_no_codes(spark, tmp_path):
    spark.createDataFrame([(1, None, 2)], "vec_id long, embedding array<float>, label int").write.parquet(
        str(tmp_path / "embeddings.parquet"))
    assert vector_codes.coded_vectors(spark, str(tmp_path)).collect() == []
