"""Search results against scores computed for every pair of query and document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from marketlake.llm import lexical_search
from marketlake.llm.lexical_search import build_index, search
from marketlake.session import work_root

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms_of(text):
    return TERM.findall((text or "").translate(CAPITALS))


def by_hand(docs, items, k):
    held = [(i, Counter(terms_of(t))) for i, t in docs if terms_of(t)]
    n_docs, total = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        rows = []
        for doc, count in held:
            m = 50 + 50 * sum(count.values()) * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * count[t] // (1000 * count[t] + 20 * m))
                        for t in set(terms_of(text)) if count[t])
            if score > 0:
                rows.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(rows)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize(("seed", "size", "k"), [(0, 1 << 24, 5), (1, 3000, 7), (2, 500, 50)])
def test_equals_scores_of_all_pairs(spark, seed, size, k):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(60)] + ["Été", "ÉTÉ", "été", "汉字", "x1y"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    text = lambda n: "".join(w + rng.choice([" ", ", ", "\n", "_", "-"]) for w in rng.choices(vocabulary, weights, k=n))
    docs = [(i, text(rng.choice([0, 1, 5, 20, 60]))) for i in range(900)]
    docs += [(1000, None), (1001, ""), (1002, " .,"), (1003, docs[7][1]), (1004, docs[7][1].upper()), (1005, "w0 " * 700 + "w59"), (-3, docs[7][1])]
    items = [(i, text(12)) for i in range(20)] + [(90, None), (91, "??"), (92, "unheard of"), (93, "W0 w0 w59")]
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, terms string, score int").repartition(3)
    folder = work_root(spark, "lexical_test")
    build_index(frame, folder, "doc_id", segment_bytes=size)
    got = search(spark.read.parquet(folder), spark.createDataFrame(items, "item_id long, text string"), "item_id", k=k)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == by_hand(docs, items, k)


def test_few_queries_a_pass_and_rows_without_ids(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "ITEMS", 2)
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (2, "b c c")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a"), (2, "c"), (3, "b"), (4, "a c"), (4, "b"), (None, "a")], "item_id long, text string")
    folder = work_root(spark, "lexical_test")
    build_index(docs, folder, "doc_id")
    rows = search(spark.read.parquet(folder), items, "item_id").collect()
    assert sorted((r.item_id, r.rank, r.doc_id) for r in rows) == [(1, 1, 1), (1, 2, 1), (2, 1, 2), (3, 1, 1), (3, 2, 1), (3, 3, 2), (4, 1, 2), (4, 2, 1), (4, 3, 1)]


def test_no_documents_or_queries(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    for rows, items in ((docs.limit(0), docs), (docs, docs.limit(0))):
        folder = work_root(spark, "lexical_test")
        build_index(rows, folder, "doc_id")
        assert search(spark.read.parquet(folder), items, "doc_id").count() == 0
