"""The language model against the textbook formulas computed pair by pair."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from marketlake.llm import language_model as lm

TEXTS = [(1, "the cat sat on the mat"), (2, "The cat ate"), (3, None), (4, ""), (5, " \t\n"), (6, "the dog sat on the cat\nthe end"),
         (7, "the cat sat on the mat"), (8, "é x the"), (9, "zebra " * 3000), (10, "a b c d e f g a b c a b a")]


def by_hand(train: list, texts: list) -> dict:
    """Interpolated modified Kneser-Ney over word pairs, straight from the definition."""
    split = lambda t: [*(t or "").lower().replace("\t", " ").replace("\n", " ").split(" "), "</s>"]
    tokens = lambda t: [x for x in split(t) if x]
    pairs = Counter(p for _, t in train for p in zip(["<s>", *tokens(t)], tokens(t)))
    count, before = Counter(), Counter()
    after = defaultdict(list)
    for (u, v), n in pairs.items():
        count[v] += n
        before[v] += 1
        after[u].append(n)
    spectrum = lambda values: lm.discounts(*(sum(x == k for x in values) for k in (1, 2, 3, 4)))
    d, e = spectrum(pairs.values()), spectrum(before.values())
    total, vocabulary = sum(count.values()), len(count)
    left = sum(e[min(n, 3)] for n in before.values()) / len(pairs)

    def chance(u, v):
        single = max(before[v] - e[min(before[v], 3)], 0) / len(pairs) + left / (vocabulary + 1)
        if u not in after:
            return single
        n = sum(after[u])
        return max(pairs[u, v] - d[min(pairs[u, v], 3)], 0) / n + sum(d[min(x, 3)] for x in after[u]) / n * single

    out = {}
    for i, t in texts:
        x = tokens(t)
        out[i] = (len(x), sum(count[v] > 0 for v in x), sum(math.log10((count[v] + 1) / (total + vocabulary + 1)) for v in x),
                  sum(math.log10(chance(u, v)) for u, v in zip(["<s>", *x], x)))
    return out, total


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "clash") for i, t in TEXTS], "doc_id long, text string, score string").repartition(3)


def test_scores_equal_the_definition(spark, docs):
    seen = docs.where("doc_id % 2 = 0 or doc_id = 1")
    model = lm.train(seen)
    want, total = by_hand([x for x in TEXTS if x[0] % 2 == 0 or x[0] == 1], TEXTS)
    assert model.tokens == total
    got = {r.doc_id: (r.n_tokens, r.n_known, r.base_score, r.score) for r in lm.score(docs, model, "doc_id").collect()}
    assert got.keys() == want.keys()
    for i in want:
        assert got[i] == pytest.approx(want[i], rel=1e-9), i


def test_no_training_text(spark, docs):
    model = lm.train(docs.limit(0))
    rows = lm.score(docs, model, "doc_id").collect()
    assert len(rows) == len(TEXTS) and all(r.n_known == 0 and r.score == pytest.approx(0) for r in rows)
    assert lm.score(docs.limit(0), model, "doc_id").count() == 0
