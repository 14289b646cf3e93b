"""The quality classifier on held-out labels, and the shrinking of site shares."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketlake.llm import site_quality as sq
from tests.conftest import data_dir


def test_held_out_documents(spark):
    root = data_dir("sf0.1")
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    model = sq.fit(docs, labels.where("doc_id % 3 != 0"), "doc_id", good)
    found = sq.with_quality(docs, model, "source", "lang").select("row.doc_id", F.col("quality").alias("p")).join(
        labels.where("doc_id % 3 = 0"), "doc_id").groupBy(good.alias("good")).agg(F.avg((F.col("p") >= 0.5).cast("int"))).collect()
    kept = dict(found)
    assert kept[True] > 0.98 and kept[False] < 0.1


def test_sparse_sites_shrink_towards_their_parents(spark):
    rows = [("big", "a", 0.0)] * 200 + [("fine", "a", 1.0)] * 200 + [("fine", "b", 0.0)] + [("new", None, 0.0)] + [(None, "x", 1.0)] * 3
    shares, overall = sq.site_shares(spark.createDataFrame(rows, "host string, path string, p double"))
    got = {(r.host, r.path): r.path_share for r in shares.collect()}
    assert overall == pytest.approx(203 / 405)
    assert got["big", "a"] < 0.05 and got["fine", "a"] > 0.95
    assert 0.05 < got["new", None] < overall and got["fine", "b"] > got["new", None] and got[None, "x"] > overall


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None, "x"), (2, "", "s", None), (None, "a " * 50000, "s", "x")], "doc_id long, text string, host string, p string")
    model = sq.fit(docs, docs.select("doc_id"), "doc_id", F.lit(True))
    rows = sq.with_quality(docs, model, "host", "p").collect()
    assert len(rows) == 3 and all(r.quality > 0.5 for r in rows)
    assert sq.with_quality(docs.limit(0), model, "host", "p").count() == 0


def test_each_document_by_hand(spark, monkeypatch):
    """Posteriors against the formulas written out, with shares sent to every task and dealt by hash, texts kept or not."""
    rows = [(i, "Fine words here. " * (1 + i % 9) if i % 3 else "$$$ WIN WIN " * (1 + i % 5), "hot" if i % 3 else None, f"p{i % 4}" if i % 5 else None) for i in range(300)]
    docs = spark.createDataFrame(rows + rows[:7], "doc_id long, text string, host string, p string").repartition(5)
    model = sq.fit(docs, docs.select("doc_id").distinct(), "doc_id", F.col("doc_id") % 3 != 0)
    runs = []
    for limit, columns in [(100_000, None), (0, None), (100_000, ["doc_id", "host", "p"]), (0, ["doc_id", "host", "p"])]:
        monkeypatch.setattr(sq, "BROADCAST_SITES", limit)
        found = sq.with_quality(docs, model, "host", "p", columns=columns).select("row.doc_id", "row.host", "row.p", "evidence", "path_share", "quality").collect()
        runs.append(sorted(found, key=lambda r: (r.doc_id, r.evidence)))
    assert len(runs[0]) == 307
    overall = sum(r.evidence for r in runs[0]) / 307
    odds = lambda x: x / (1 - x)
    for r in runs[0]:
        both = odds(r.evidence) * odds(r.path_share) / odds(overall)
        assert r.quality == pytest.approx(both / (1 + both), rel=1e-6)
    for other in runs[1:]:
        assert [(r.doc_id, r.host, r.p) for r in other] == [(r.doc_id, r.host, r.p) for r in runs[0]]
        assert [r.quality for r in other] == pytest.approx([r.quality for r in runs[0]], rel=1e-9)
