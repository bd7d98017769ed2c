"""The training-data operators against brute force, on small made-up rows with odd cases."""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from epizone.llm import (
    packing, quality, repeats, segmentation, simhash, token_files, tokens, tool_calls,
    vector_graph, weighted_sampling)
from epizone.llm.runtime import ship_package

LONG = " ".join(f"word{k % 97} number{k}" for k in range(400))
# Made-up texts: null, empty, white space, copies, near copies, a repeated id, other alphabets.
TEXTS = [(1, LONG), (2, LONG), (3, LONG.replace("number7 ", "other ")), (4, None), (5, ""),
         (6, " \n\t  x"), (7, "Été  à\n la plage 日本 <|endoftext|> 's"), (8, "short text"),
         (8, "short text"), (9, "a" * 300), (None, "no id"), (10, "under▁score, ▁ x")]
FOLDER = os.environ.get("TOKENIZER_DIR", "")


@pytest.fixture(scope="module")
def documents(spark):
    ship_package(spark)
    return spark.createDataFrame(TEXTS, "doc_id long, text string").withColumn(
        "source", F.when(F.col("doc_id") % 3 != 0, "web")).repartition(3)


def whole_ids(name, end):
    from tokenizers import Tokenizer

    own = Tokenizer.from_file(f"{FOLDER}/{name}")
    own.encode_special_tokens = True
    return sorted((str(i), own.encode(t or "", add_special_tokens=False).ids + [end])
                  for i, t in TEXTS)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_of_chunks_are_those_of_whole_texts(name):
    own = tokens.Encoder(tokens.read_tokenizer(f"{FOLDER}/{name}"))
    random = np.random.default_rng(5)
    # Made-up texts of everything that may decide where a word ends.
    signs = [" ", " ", "\n", "\t", "\r\n", "\u00a0", "\u2003", "a", "No", "é", "×", "÷", "ß", "İ", "Σ",
             "7", ".", ",", "!", "'s", "'", "\u0301", "日", "…", "_", "\x1c", "\x85", "👍"]
    texts = ["".join(random.choice(signs, random.integers(0, 12))) for _ in range(20_000)]
    ids, bounds = own.encode(pa.array(texts), 1)
    for k, t in enumerate(texts):
        whole = own.tokenizer.encode(t, add_special_tokens=False).ids
        assert ids[bounds[k]:bounds[k + 1]].tolist() == [*whole, 1], repr(t)


def test_token_files_give_back_the_ids_of_whole_texts(spark, documents, tmp_path):
    path = token_files.write_token_files(
        documents, str(tmp_path / "ids"), f"{FOLDER}/byte_bpe_50k.json", 0)
    rows = token_files.read_token_files(spark, path).orderBy("start").collect()
    expected = whole_ids("byte_bpe_50k.json", 0)
    assert sorted((str(r.doc_id), np.frombuffer(r.ids, "<u4").tolist()) for r in rows) == expected
    assert [r.start for r in rows] == np.cumsum([0, *[r.n_tokens for r in rows]])[:-1].tolist()
    assert token_files.read_one(spark, path, 7) == dict(expected)["7"]


def test_packing_places_every_id_once(documents):
    rows = packing.pack(documents, f"{FOLDER}/word_bpe_49k.json", 2, sequence=64, segment=32).collect()
    expected = whole_ids("word_bpe_49k.json", 2)
    assert sum(r.length for r in rows) == sum(len(ids) for _, ids in expected)
    known = {}
    for i, ids in expected:
        known.setdefault(i, ids)
    sizes = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sizes.get(r.sequence_id, 0)
        sizes[r.sequence_id] = r.offset + r.length
        assert np.frombuffer(r.ids, "<u2").tolist() == known[str(r.doc_id)][r.start:r.start + r.length]
    full = [n for n in sizes.values() if n != 64]
    assert all(n & (n - 1) == 0 for n in full) and len(set(full)) == len(full)


def test_repeats_are_those_of_a_plain_scan(documents):
    found = sorted((str(r.doc_id), bytes(r.kept)) for r in repeats.mark_repeats(documents).collect())
    seen, expected = set(), []
    for i, t in sorted(TEXTS, key=lambda x: (x[0] is None, x[0])):
        raw = (t or "").encode()
        gone = np.zeros(len(raw), bool)
        for k in range(len(raw) - 99):
            if raw[k:k + 100] in seen:
                gone[k:k + 100] = True
            seen.add(raw[k:k + 100])
        expected.append((str(i), np.frombuffer(raw, np.uint8)[~gone].tobytes()))
    assert found == sorted(expected)


def test_simhash_groups_are_those_of_all_pairs(documents):
    def fingerprint(t):
        words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(
            rb"[A-Z]", lambda m: m[0].lower(), (t or "").encode()))
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[k:k + 4]), 42)
                  for k in range(max(1, len(words) - 3))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(t) for _, t in TEXTS]
    group = list(range(len(TEXTS)))
    for _ in TEXTS:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4)
                 for p in prints]
    names = {g: min((TEXTS[j][0] for j in range(len(TEXTS)) if group[j] == g and TEXTS[j][0]
                     is not None), default=None) for g in group}
    rows = simhash.near_duplicates(documents).collect()
    assert sorted((str(r.doc_id), r.fingerprint % (1 << 64), str(r.component_id)) for r in rows) == \
        sorted((str(i), p, str(names[g])) for (i, _), p, g in zip(TEXTS, prints, group))


def test_vector_links_are_those_of_all_pairs(spark, documents):
    random = np.random.default_rng(3)
    base = random.normal(size=(40, 16))
    vectors = np.concatenate([base, base[:9] + random.normal(size=(9, 16)) * 0.05, base[:3]])
    rows = [(k, v.tolist()) for k, v in enumerate(vectors.astype(np.float32))]
    odd = [(100, None), (101, [0.0] * 16), (102, [float("nan")] * 16), (103, [None] * 16), (104, [])]
    found = {r.vec_id: (r.n_links, r.component_id) for r in vector_graph.near_duplicate_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")).collect()}
    unit = np.array([v for _, v in rows]) / np.linalg.norm([v for _, v in rows], axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    assert found == {k: (int(near[k].sum()) - 1, int(near[k].argmax())) for k in range(len(rows))} | {
        k: (0, k) for k, _ in odd}


def test_one_row_of_each_group_stays_whatever_the_ids(spark, documents):
    # Made-up near copies of two texts, with repeated and null ids, and a text of its own.
    other = " ".join(f"thing{k % 89} item{k}" for k in range(400))
    rows = [(3, LONG), (7, LONG.replace("number399", "seven")), (7, other), (7, other),
            (8, other.replace("item399", "nine")), (None, LONG.replace("number399", "eight")),
            (None, "a text of its own"), (None, "a text of its own"), (None, None), (None, "")]
    kept = simhash.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.text or "") for r in kept) == sorted(
        [("3", LONG), ("7", other), ("None", "a text of its own"), ("None", "")])


def linked_rows(found):
    """Links of each row and the smallest row of its component."""
    rows = found.collect()
    counts, group = {}, {}
    for r in rows:
        counts[r.row] = counts.get(r.row, 0) + r.n_links
        group.setdefault(r.row, r.row), group.setdefault(r.near, r.near)
    changed = True
    while changed:
        changed = False
        for r in rows:
            least = min(group[r.row], group[r.near])
            changed |= group[r.row] != least or group[r.near] != least
            group[r.row] = group[r.near] = least
    return counts, group


@pytest.mark.parametrize("piece, large", [(4096, 4), (150, 4), (150, 0)])
def test_links_between_tight_groups_are_found(spark, documents, monkeypatch, piece, large):
    monkeypatch.setattr(vector_graph, "PIECE", piece)
    monkeypatch.setattr(vector_graph, "LARGE", large)
    random = np.random.default_rng(5)
    far = random.normal(size=(700, 64))
    # Six groups of 60 and six of 20, each tight, near the other groups of their size.
    tight = [centre + random.normal(size=(6, 1, 64)) * 0.2 + random.normal(size=(6, size, 64)) * 0.02
             for centre, size in ((random.normal(size=64), 60), (random.normal(size=64), 20))]
    vectors = np.concatenate([far, *(t.reshape(-1, 64) for t in tight)]).astype(np.float32)
    unit = vectors.astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    near = (unit @ unit.T >= 0.95) & ~np.eye(len(unit), dtype=bool)
    own = spark.createDataFrame([(k, 1, v.tolist()) for k, v in enumerate(vectors)],
                                "row long, copies long, embedding array<float>")
    for found in (vector_graph.graph_links(own), vector_graph.all_links(own)):
        counts, group = linked_rows(found)
        assert [counts.get(k, 0) for k in range(len(unit))] == near.sum(axis=1).tolist()
        assert {group[k] for k in range(700, 1060)} == {700}
        assert {group[k] for k in range(1060, 1180)} == {1060}


def test_a_link_found_only_in_a_later_shard_counts(spark, documents, monkeypatch):
    def blind_in_the_first(vectors, starts, edges, least, queries):
        a, b = np.nonzero(vectors[queries] @ vectors.T >= (least if len(vectors) == 2 else 2))
        return queries[a], b

    monkeypatch.setattr(vector_graph, "_expand", blind_in_the_first)
    monkeypatch.setattr(vector_graph, "_shards", lambda own, overlap: own.withColumn(
        "shards", F.array(F.lit(0), F.when(F.col("row") < 2, 1).otherwise(2)).cast("array<long>")))
    own = spark.createDataFrame([(0, 1, [1.0, 0.0]), (1, 5, [1.0, 0.1]), (2, 1, [0.0, 1.0])],
                                "row long, copies long, embedding array<float>")
    counts, _ = linked_rows(vector_graph.graph_links(own))
    assert counts == {0: 5, 1: 1}


def test_all_vectors_are_compared_when_the_audit_fails(spark, documents, monkeypatch):
    monkeypatch.setattr(vector_graph, "graph_links", lambda own, least, overlap: own.select(
        "row", F.lit(0).cast("long").alias("n_links"), F.col("row").alias("near")))
    rows = [(k, [1.0, k / 100]) for k in range(5)]
    found = vector_graph.near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert {(r.n_links, r.component_id) for r in found} == {(4, 0)}


def test_segmentations_are_the_best_of_all(spark, documents):
    path = f"{FOLDER}/piece_bpe_32k.model"
    rows = segmentation.segmentations(documents, path, best=3)
    texts = segmentation.decoded(rows, path).where("rank = 0").collect()
    assert sorted((str(r.doc_id), r.text) for r in texts) == sorted((str(i), t or "") for i, t in TEXTS)
    import sentencepiece

    own = sentencepiece.SentencePieceProcessor(model_file=path)
    plain = [i for i in range(own.get_piece_size())
             if not (own.is_control(i) or own.is_unknown(i) or own.is_byte(i))]
    ranks = {own.id_to_piece(i).replace("\u2581", " "): (i, k) for k, i in enumerate(
        sorted(plain, key=lambda i: (-own.get_score(i), i)), 1)}
    total = np.log(sum(1 / k for k in range(1, len(ranks) + 1)))

    def every(part):
        if not part:
            return [(0.0, ())]
        found = [(-np.log(ranks[part[:k]][1]) - total, (ranks[part[:k]][0],), part[k:])
                 for k in range(1, len(part) + 1) if part[:k] in ranks]
        if part[0] not in ranks:
            spelled = tuple(own.piece_to_id(f"<0x{b:02X}>") for b in part[0].encode())
            found.append((len(spelled) * (-np.log(len(ranks) + 1) - total), spelled, part[1:]))
        return [(s + rest, ids + after) for s, ids, left in found for rest, after in every(left)]

    # Made-up texts short enough to list all their segmentations.
    odd = ["thinking, so", "aaaaaa", "a\u65e5b", "x", "", "So. A? b", "\U0001f44d", "it's  ok", "(a)b;c"]
    found = segmentation.segmentations(
        spark.createDataFrame(list(enumerate(odd)), "doc_id int, text string"), path, best=3).collect()
    for k, own in enumerate(odd):
        expected = dict((ids, score) for score, ids in every(" " + own))
        mine = sorted((r.rank, r.score, tuple(r.ids)) for r in found if r.doc_id == k)
        assert [s for _, s, _ in mine] == pytest.approx(sorted(expected.values())[::-1][:3], abs=1e-5)
        assert all(expected[ids] == pytest.approx(s, abs=1e-5) for _, s, ids in mine)
        assert len({ids for _, _, ids in mine}) == len(mine)


def test_columns_that_share_names_with_steps_come_back(documents):
    odd = {c: F.col("doc_id") * k for k, c in enumerate(
        ("kept", "spans", "key", "rows", "_key", "a.b", "component_id", "fingerprint"), 2)}
    own = documents.where("doc_id is not null").withColumns({f"{c}": x for c, x in odd.items()})
    for operator in (repeats.without_repeats, simhash.one_of_each_group):
        rows = operator(own).collect()
        assert rows and all(r[c] == r.doc_id * k for r in rows for k, c in enumerate(odd, 2))
        assert list(rows[0].asDict()) == own.columns


def test_many_equal_segmentations_do_not_widen_the_search(spark):
    long = "a" * 5000
    rows = segmentation.segmentations(
        spark.createDataFrame([(1, long)], "doc_id long, text string"), f"{FOLDER}/piece_bpe_32k.model")
    assert [r.rank for r in rows.collect()] == [0, 1, 2]


def test_long_texts_are_hashed_in_steps(spark, documents, monkeypatch):
    whole = {(r.doc_id, r.fingerprint) for r in simhash.fingerprints(documents).collect()}
    text = " ".join(t or "" for _, t in TEXTS)
    rows = spark.createDataFrame([(1, text * 400), (2, ""), (3, text)], "doc_id long, text string")
    own = simhash.fingerprints(rows).collect()
    assert own[1].fingerprint == 0 and len(whole) == len({i for i, _ in TEXTS})
    monkeypatch.setattr(simhash, "HASHED", 7)
    assert {(r.doc_id, r.fingerprint) for r in simhash.fingerprints(documents).collect()} == whole


def test_equal_texts_have_equal_samples(documents):
    rows = weighted_sampling.weighted_samples(
        documents.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]), ["doc_id"]).collect()
    own = {r.doc_id: r.samples for r in rows}
    assert own[1] == own[2] and own[4] == own[5] and own[1] != own[8]
    assert sum(a == b for a, b in zip(own[1], own[3])) > 24


def test_quality_learns_what_labels_mean(spark, documents):
    # Made-up good and shouting texts.
    rows = [(k, f"some calm words {k} here" if k % 2 else f"LOUD!! WORDS!! {k}!! HERE!!", k % 2, k)
            for k in range(200)]
    weights = quality.fit(spark.createDataFrame(rows, "id long, text string, label int, place long"))
    fresh = spark.createDataFrame([(1, "other calm things"), (0, "NEW!! NOISE!!"), (2, None), (2, "")],
                                  "doc_id long, text string")
    scores = {r.doc_id: r.score for r in quality.score(fresh, weights).collect()}
    assert scores[1] > 0.5 > scores[0] and 0 <= scores[2] <= 1


def test_tool_calls_are_linked_ordered_and_checked(spark, documents):
    # Made-up calls: b needs a, c and d need each other, e has bad arguments.
    calls = spark.createDataFrame(
        [(1, "b", 1, "f", '{"y": 2, "x": "1"}', ["a"]), (1, "a", 2, "f", '{"x": "é"}', []),
         (1, "c", 3, "f", '{"x": 1}', ["d"]), (1, "d", 4, "g", "{}", ["c"]),
         (1, "e", 5, "f", "{x", None), (1, "a", 9, "f", "{}", []), (None, "z", 1, "f", "{}", [])],
        "conv_id long, call_id string, turn long, name string, arguments string, needs array<string>")
    results = spark.createDataFrame([(1, "a", 3, "done")],
                                    "conv_id long, call_id string, turn long, content string")
    schemas = spark.createDataFrame([("f", '{"properties": {"x": {"type": "string"}}, "required": ["x"]}')],
                                    "name string, schema string")
    rows = tool_calls.linked_calls(calls, results, schemas).orderBy("position").collect()
    assert [(r.position, r.call_id, r.level, r.errors) for r in rows] == [
        (0, "a", 0, []), (1, "e", 0, ["not an object"]), (2, "b", 1, ["unknown: y"]),
        (3, "c", None, ["type: x"]), (4, "d", None, ["unknown tool"])]
    assert rows[0].record == '{"arguments":{"x":"é"},"call_id":"a","name":"f","result":"done"}'
    assert '{"x":"1","y":2}' in rows[2].record
