"""Deleted lines against a search over all pairs of line runs."""

from __future__ import annotations

import random

import pytest

from marketlake.llm.repeated_lines import drop_repeated_lines


def by_hand(docs: dict, min_words: int) -> dict:
    """Deletes every line in a run of min_words words that also starts at an earlier (document, line)."""
    lines = {i: [x for x in (t or "").split("\n") if x.strip()] for i, t in docs.items()}
    words = {i: [x.lower().split() for x in own] for i, own in lines.items()}
    places = sorted((i, k) for i, own in words.items() for k in range(len(own)))
    gone = set()
    for n, (i, k) in enumerate(places):
        for j, m in places[:n]:
            run = 0
            while k + run < len(words[i]) and m + run < len(words[j]) and words[i][k + run] == words[j][m + run]:
                run += 1
            if sum(map(len, words[i][k:k + run])) >= min_words:
                gone |= {(i, k + x) for x in range(run)}
    out = {}
    for i, t in docs.items():
        kept, k = [], 0
        for x in (t or "").split("\n"):
            if not x.strip() or (i, k) not in gone:
                kept.append(x)
            k += bool(x.strip())
        out[i] = None if t is None else "\n".join(kept)
    return out


@pytest.mark.parametrize("seed", range(3))
def test_equals_search_over_all_pairs(spark, seed):
    rng = random.Random(seed)
    pool = [" ".join(rng.choices("abcdefg", k=rng.choice([1, 1, 2, 3, 9]))) for _ in range(6)]
    docs = {i: "\n".join(rng.choice([*pool, "", f"only here {i} {rng.random()}"]) for _ in range(rng.randint(0, 14))) for i in range(40)}
    docs |= {50: None, 51: "", 52: "\n\n", 53: docs[3], 54: docs[3].upper(), 55: "x y\n" * 3000, 56: "u v\n" * 30}
    df = spark.createDataFrame([(i, t, "clash", i) for i, t in docs.items()], "doc_id long, text string, runs string, doc int").repartition(5)
    got = drop_repeated_lines(df, "doc_id", min_words=6, removed="removed")
    assert got.columns == ["doc_id", "text", "runs", "doc", "removed"]
    rows = {r.doc_id: r for r in got.collect()}
    short = {i: t for i, t in docs.items() if i != 55}
    want = by_hand(short, 6)
    for i in short:
        assert rows[i].text == want[i], i
    assert rows[56].text == want[56] == "u v\n"  # a run may overlap its own copy
    assert rows[55].text == "x y\n" and rows[55].removed == 2999


def test_odd_rows(spark):
    df = spark.createDataFrame([(None, "a b c\n" * 3), (1, "a b c\n" * 3), (1, "a b c\n" * 3)], "doc_id long, text string")
    texts = sorted(r.text for r in drop_repeated_lines(df, "doc_id", min_words=3).where("doc_id is null").collect())
    assert texts == ["a b c\n" * 3]
    assert drop_repeated_lines(df.limit(0), "doc_id").count() == 0


def test_repeated_rows_keep_their_text(spark):
    run = "one two three four"
    rows = [(1, run), (1, run), (2, f"own words here\n{run}"), (3, f"{run}\nfirst"), (3, f"second\n{run}"), (4, f"{run}\n{run}"), (4, f"{run}\n{run}")]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = sorted((r.doc_id, r.text) for r in drop_repeated_lines(df, "doc_id", min_words=4).collect())
    assert got == [(1, run), (1, run), (2, "own words here"), (3, "first"), (3, "second"), (4, ""), (4, "")]
