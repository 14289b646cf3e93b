"""Groups of similar texts against all pairs compared one by one."""

from __future__ import annotations

import random

import numpy as np
import pytest

from marketlake.llm import similar_texts as st


def by_hand(docs: dict, k: int, part: int, whole: int) -> dict:
    def shingles(text):
        w = (text or "").lower().split()
        return {tuple(w[i:i + k]) for i in range(max(1, len(w) - k + 1))} if w else set()

    sets, group = {i: shingles(t) for i, t in docs.items()}, {i: i for i in docs}
    for i in docs:
        for j in docs:
            if i < j and sets[i] and whole * len(sets[i] & sets[j]) >= part * len(sets[i] | sets[j]) and group[i] != group[j]:
                a, b = sorted((group[i], group[j]))
                group = {x: a if g == b else g for x, g in group.items()}
    return group


def texts(seed: int) -> dict:
    """Invented texts: families of copies with a few changed words, a shared passage, short and odd ones."""
    rng = random.Random(seed)
    word = lambda: rng.choice(["the", "of", "and"]) if rng.random() < 0.4 else f"w{rng.randrange(3000)}"
    passage, docs = " ".join(word() for _ in range(40)), []
    for _ in range(25):
        base = [word() for _ in range(rng.choice([1, 2, 3, 4, 5, 9, 12, 30, 80, 300]))]
        for _ in range(rng.choice([1, 1, 2, 8])):
            own = list(base)
            for _ in range(rng.randrange(0, 1 + max(1, len(base) // 40))):
                own[rng.randrange(len(own))] = word()
            docs.append(" ".join(own) + (f" {passage}" if rng.random() < 0.3 else ""))
    docs += [None, "", " \n", "One", "one", docs[3], docs[3].upper(), "the of and " * 3000]
    return dict(enumerate(docs, 100))


@pytest.mark.parametrize(("seed", "k", "part", "whole", "limit"), [(1, 3, 9, 10, 8_000_000), (2, 5, 4, 5, 8_000_000), (3, 3, 4, 5, 400), (4, 5, 4, 5, 60)])
def test_equals_all_pairs(spark, seed, k, part, whole, limit):
    docs = texts(seed)
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in docs.items()], "doc_id long, text string, region string, key int").repartition(4)
    got = {r.doc_id: r.component_id for r in st.similar_groups(df, "doc_id", shingle=k, part=part, whole=whole, limit=limit).collect()}
    want = by_hand(docs, k, part, whole)
    assert {i: got.get(i, i) for i in docs} == want
    assert len(set(want.values())) < len(docs) - 10


def test_shared_phrases_make_no_candidates(spark):
    """Invented texts of a hundred sayings each share many of them without being similar; each has one near copy."""
    rng = random.Random(5)
    sayings = [" ".join(f"w{rng.randrange(900)}" for _ in range(6)) for _ in range(3000)]
    docs = []
    for i in range(200):
        own = rng.sample(sayings, 100)
        docs += [(2 * i, " ".join(own)), (2 * i + 1, " ".join(own[:-2]))]
    df = spark.createDataFrame(docs, "id long, text string").repartition(4)
    links = {(min(r), max(r)) for r in st.candidates(df, 5, 4, 5).collect()}
    assert links == {(2 * i, 2 * i + 1) for i in range(200)}


def test_counters_never_rule_out_a_near_set():
    rng = np.random.default_rng(1)
    for n in (1, 5, 250, 260, 2100, 5000):
        own = np.sort(rng.integers(0, 1 << 62, n, dtype=np.uint64))
        other = own[: -(-n * 4 // 5)]  # exactly at the threshold, where n allows it
        apart = np.sort(rng.integers(0, 1 << 62, n, dtype=np.uint64))
        sets = [own, apart, other]
        size = np.array([len(s) for s in sets])
        counts = st.counters(np.concatenate(sets), np.append(0, np.cumsum(size)))
        assert list(st.may_be_near(size, counts, 4, 5)) == [0, 1, 0]


def test_nothing_to_join(spark):
    df = spark.createDataFrame([(None, "a b c"), (1, None)], "doc_id long, text string")
    assert st.similar_groups(df, "doc_id").count() == 0
    assert st.similar_groups(df.limit(0), "doc_id").count() == 0


@pytest.mark.parametrize("shared", [0, 60])
def test_large_region_is_split_around_pivots(spark, shared):
    """Twelve large groups of near copies, with or without a passage they all share: every pair within the threshold is
    linked through a pivot or meets again, without comparing each block with every other."""
    rng = np.random.default_rng(shared)
    draw = lambda n: rng.integers(0, 1 << 62, n, dtype=np.uint64)
    passage, sets = draw(shared), []
    for _ in range(12):
        base = draw(100)
        sets += [np.sort(np.concatenate([base[rng.permutation(100)[:rng.integers(88, 101)]], passage, draw(int(rng.integers(0, 4)))])) for _ in range(60)]
    order = rng.permutation(len(sets))
    rows = [(7, int(i), len(sets[i]), bytearray(sets[i].tobytes())) for i in order]
    df = spark.createDataFrame(rows, "region long, doc long, size long, shingles binary").repartition(6)
    total = sum(map(len, sets))
    links, rest = st.split_regions(df, 4, 5, total // 20)
    near = {(r.doc, r.key) for r in links.collect()}
    regions, work = {}, 0
    for r in rest.collect():
        regions.setdefault(r.region, []).append(r.doc)
        work += len(r.shingles) // 8
    for own in regions.values():
        first = st.join_region([sets[i] for i in own], 4, 5)
        near |= {(i, own[f]) for i, f in zip(own, first, strict=True)}
    find = {i: i for i in range(len(sets))}

    def top(i):
        while find[i] != i:
            i = find[i]
        return i

    for i, j in near:
        a, b = sorted((top(i), top(j)))
        find[b] = a
    within = lambda a, b: 5 * (both := len(np.intersect1d(a, b))) >= 4 * (len(a) + len(b) - both)
    assert all(within(sets[i], sets[j]) for i, j in links.select("doc", "key").distinct().collect())
    assert all(top(i) == top(j) for i in range(len(sets)) for j in range(i // 60 * 60, i) if within(sets[i], sets[j]))
    assert len({top(i) for i in range(len(sets))}) == 12
    assert work < 8 * total  # forty blocks compared with each other would take forty copies
