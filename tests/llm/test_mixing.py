"""Sampling weights against the marginals they must meet."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from marketlake.llm import mixing


def docs(spark):
    rows = [(i, "a b c d " * (1 + i % 5) + ("All rights reserved" if i % 4 == 0 else ""), "hot" if i % 3 else f"s{i % 7}", "de" if i % 5 == 0 else "en", 1.0)
            for i in range(4000)]
    rows += [(4001, None, None, None, 1.0), (4002, "", "hot", None, 1.0), (None, "x y", "hot", "en", 1.0)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, probability double").repartition(4)


def test_token_shares_meet_the_targets(spark):
    want = {"lang": {"en": 0.5, "de": 0.499}, "topic": {"legal": 0.4}}
    # German has a fifteenth of all tokens, so half of a twentieth can be met without a probability above 1
    rows = mixing.probabilities(docs(spark), targets=want, part=0.05).select(
        "row.*", "_topic", F.col("probability").alias("p")).drop("probability").collect()
    assert len(rows) == 4003
    mass = {k: Counter() for k in ("lang", "_topic", "source")}
    tokens = 0
    for r in rows:
        n = len((r.text or "").split())
        tokens += n
        for k, sums in mass.items():
            sums[r[k]] += n * r.p
    total = mass["lang"].total()
    assert total == pytest.approx(0.05 * tokens, rel=1e-3) and max(r.p for r in rows) <= 1
    assert mass["lang"]["de"] / total == pytest.approx(0.499, abs=0.01) and mass["_topic"]["legal"] / total == pytest.approx(0.4, abs=0.01)
    assert mass["source"]["hot"] / total < 2 / 3


def test_sample_keeps_rows_as_they_are(spark):
    df = docs(spark)
    kept = mixing.sample_documents(df, "doc_id", part=0.5)
    assert kept.columns == df.columns and kept.subtract(df).count() == 0
    assert 0.4 < kept.count() / 4003 < 0.65
    assert kept.exceptAll(mixing.sample_documents(df.repartition(7), "doc_id", part=0.5)).count() == 0
    assert mixing.sample_documents(df.limit(0), "doc_id").count() == 0
    assert mixing.sample_documents(df, "doc_id", part=1.0).count() == 4003


@pytest.mark.parametrize("part", [0.6, 0.8])
def test_shares_hold_when_rare_values_are_kept_whole(spark, part):
    rows = mixing.probabilities(docs(spark), part=part).select("row.text", "row.source", "row.lang", "_topic", F.col("probability").alias("p")).collect()
    tokens = [len((r.text or "").split()) for r in rows]
    assert sum(n * r.p for n, r in zip(tokens, rows, strict=True)) == pytest.approx(part * sum(tokens), rel=1e-3)
    for k in ("source", "lang", "_topic"):
        own, mass = Counter(), Counter()
        for n, r in zip(tokens, rows, strict=True):
            own[r[k]] += n
            mass[r[k]] += n * r.p
        rates = {v: mass[v] / n**0.7 for v, n in own.items() if n}
        most = max(rates.values())  # each value has its share by this rate, or all its tokens
        assert all(rate == pytest.approx(most, rel=5e-3) or mass[v] == pytest.approx(own[v], rel=5e-3) for v, rate in rates.items())


@pytest.mark.parametrize("part", [0.05, 0.7])
def test_both_ways_to_fit_agree(spark, monkeypatch, part):
    options = {"part": part, "targets": {"lang": {"en": 0.5}, "topic": {"legal": 0.2}}}
    read = lambda: {r.doc_id: r.p for r in mixing.probabilities(docs(spark), **options).select("row.doc_id", F.col("probability").alias("p")).collect()}
    in_one_row = read()
    monkeypatch.setattr(mixing, "SMALL", -1)
    assert read() == pytest.approx(in_one_row, rel=5e-3)
