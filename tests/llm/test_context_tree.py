"""Context-tree scores against a plain recursive tree over the same texts."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest

from epizone.llm.context_tree import END, score_texts
from epizone.llm.runtime import ship_package

# Made-up texts with odd cases: null, empty, white space only, repeats and other alphabets.
ROWS = [(1, "The cat sat on the mat. The cat sat.", False), (2, None, False), (3, "", True),
        (4, " \t\n ", False), (5, "the cat AND the hat", True), (6, "Été à la plage", False),
        (7, "zq zq", True), (7, "zq zq", True), (None, "the mat", False)]


def raw(text):
    return re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode())


class PlainTree:
    def __init__(self, texts, depth):
        self.depth, self.counts = depth, defaultdict(lambda: [0, 0])
        self.children = defaultdict(set)
        for text in texts:
            for context, byte in self.steps(text):
                for bit in range(8):
                    decided = (bit, byte >> (8 - bit))
                    for d in range(depth + 1):
                        self.counts[context[:d], decided][byte >> (7 - bit) & 1] += 1
                        if d:
                            self.children[context[:d - 1], decided].add(context[:d])

    def steps(self, text):
        padded = bytes(self.depth) + text + bytes([END])
        for i in range(self.depth, len(padded)):
            yield padded[i - self.depth:i][::-1], padded[i]

    def own(self, node):
        a, b = self.counts[node]
        return math.lgamma(a + .5) + math.lgamma(b + .5) - math.lgamma(a + b + 1) - math.log(math.pi)

    def evidence(self, context, decided):
        own = self.own((context, decided))
        if len(context) == self.depth:
            return own
        below = sum(self.evidence(c, decided) for c in self.children[context, decided])
        return math.log(math.exp(own) / 2 + math.exp(below) / 2)

    def chance(self, context, decided, bit, d=0):
        node = (context[:d], decided)
        counts = self.counts[node]
        estimate = (counts[bit] + .5) / (sum(counts) + 1)
        if d == self.depth or not sum(self.counts[context[:d + 1], decided]):
            return estimate
        stay = math.exp(self.own(node) - math.log(2) - self.evidence(*node))
        return stay * estimate + (1 - stay) * self.chance(context, decided, bit, d + 1)

    def score(self, text):
        return sum(math.log10(self.chance(c, (k, b >> (8 - k)), b >> (7 - k) & 1))
                   for c, b in self.steps(text) for k in range(8))


@pytest.mark.parametrize("depth", [2, 4])
def test_scores_equal_a_plain_tree(spark, depth):
    ship_package(spark)
    rows = spark.createDataFrame(ROWS, "doc_id long, text string, held_out boolean")
    found = sorted((str(r.doc_id), round(r.score, 4), round(r.base_score, 5), r.n_tokens, r.n_known)
                   for r in score_texts(rows.repartition(3), depth).collect())
    tree = PlainTree([raw(t) for _, t, held_out in ROWS if not held_out], depth)
    tokens = [re.findall(rb"[^\x20\x09-\x0D]+", raw(t)) + [None] for _, t, _ in ROWS]
    known = Counter(w for words, row in zip(tokens, ROWS) if not row[2] for w in words)
    n = sum(known.values())
    base = [sum(math.log10((known[w] + .1) / (n + .1 * (len(known) + 1))) for w in words)
            for words in tokens]
    assert found == sorted(
        (str(i), round(tree.score(raw(t)), 4), round(b, 5), len(w), sum(x in known for x in w))
        for (i, t, _), b, w in zip(ROWS, base, tokens))


def test_empty_table(spark):
    ship_package(spark)
    rows = spark.createDataFrame([], "doc_id long, text string, held_out boolean")
    assert score_texts(rows).count() == 0
