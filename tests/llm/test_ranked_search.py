"""Ranked search against scores of all documents in Python's own integers."""

from __future__ import annotations

import math
import re

import numpy as np
import pytest

from epizone.llm import ranked_search


def terms(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def plain(documents, items, limit):
    own = [(i, terms(t)) for i, t in documents]
    n_all, length = sum(1 for _, t in own if t), sum(len(t) for _, t in own)
    found = []
    for item, text in items:
        ranked = []
        for i, words in own:
            score = 0
            for term in set(terms(text)):
                df = sum(term in w for _, w in own)
                w = math.floor(1000 * math.log((2 * n_all + 2) / (2 * df + 1)))
                tf, m = words.count(term), 10 + 90 * len(words) * n_all // length
                score += w * (1_000_000_000 * tf // (1000 * tf + 8 * m))
            if score > 0 and i is not None:
                ranked.append((-score, i))
        found += [(str(item), k, i, -s) for k, (s, i) in enumerate(sorted(ranked)[:limit], 1)]
    return sorted(found)


@pytest.mark.parametrize(("tree", "leaf", "together"), [(8192, 64, 1000), (40, 3, 4)])
def test_ranks_are_those_of_all_scores(spark, monkeypatch, tree, leaf, together):
    for name, value in (("TREE", tree), ("LEAF", leaf)):
        monkeypatch.setattr(ranked_search, name, value)
    random = np.random.default_rng(4)
    words = [f"w{k}" for k in range(60)] + ["É", "日本", "A", "a"]
    draw = lambda n: " ".join(random.choice(words, n, p=np.arange(64, 0, -1) / 2080))
    # Made-up texts: copies, near copies, null, empty, only signs, and one very long.
    documents = [(k, draw(random.integers(1, 60))) for k in range(150)]
    documents += [(200 + k, documents[3][1]) for k in range(90)] + [
        (300, None), (301, ""), (302, "?! --"), (303, draw(5000)), (None, "w1 w2"), (3, "w1")]
    items = [(k, draw(6)) for k in range(9)] + [(9, None), (10, ""), (11, "unseen"), (1, "w2"), (None, "w3 w4"),
                                                (0, "w60")]
    items += items[:1]
    found = ranked_search.search(
        spark.createDataFrame(documents, "doc_id long, text string").repartition(3),
        spark.createDataFrame(items, "item_id long, text string"), 10, together).collect()
    assert sorted((str(r.item_id), r.rank, r.doc_id, r.score) for r in found) == plain(
        documents, list(dict.fromkeys(items)), 10)


def test_no_items_and_no_documents_give_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "x")], "item_id long, text string")
    assert ranked_search.search(none, items).collect() == []
    assert ranked_search.search(none, items.limit(0)).collect() == []
