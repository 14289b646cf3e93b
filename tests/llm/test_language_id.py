"""Language labels on held-out documents and on text that switches language."""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketlake.llm import language_id as li
from marketlake.llm.words import words
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def docs(spark):
    return spark.read.parquet(f"{data_dir('sf0.1')}/documents.parquet")


@pytest.fixture(scope="module")
def model(docs):
    return li.fit(docs.where("doc_id % 2 = 0"), "doc_id")


def test_held_out_documents(docs, model):
    found = docs.where("doc_id % 2 = 1").select("lang", li.languages_of(F.col("text"), model).alias("p"))
    assert found.agg(F.avg((F.col("lang") == F.col("p.lang")).cast("int"))).first()[0] > 0.97


def test_words_of_switched_text(docs, model):
    part = {r.lang: r.text.split()[:40] for r in docs.where("doc_id % 2 = 1 and n_chars > 3000").orderBy("doc_id").limit(200).collect()
            if r.text[:2000].isascii() == (r.lang == "en") and "!!" not in r.text and "%%" not in r.text}
    w = next(words(pa.array([" ".join(part["en"] + part["de"])])))
    found = [model.languages[i] for i in li.word_languages(w, model).argmax(1)]
    assert np.mean([a == b for a, b in zip(found, ["en"] * 40 + ["de"] * 40, strict=True)]) > 0.85


def test_forward_backward_equals_enumeration():
    rng = np.random.default_rng(0)
    score, moves, inside = rng.normal(size=(2, 4, 3)), rng.normal(size=(3, 3)), np.array([[True] * 4, [True, True, False, False]])
    score[~inside] = 0
    both, expected = li.forward_backward(score, moves, inside)
    want = np.zeros((3, 3))
    for s, n in ((0, 4), (1, 2)):
        total, single, pairs = 0.0, np.zeros((n, 3)), np.zeros((3, 3))
        for path in product(range(3), repeat=n):
            p = np.exp(sum(score[s, t, y] for t, y in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:], strict=False)))
            total += p
            for t, y in enumerate(path):
                single[t, y] += p
            for a, b in zip(path, path[1:], strict=False):
                pairs[a, b] += p
        np.testing.assert_allclose(both[s, :n], single / total)
        want += pairs / total
    np.testing.assert_allclose(expected, want)


def test_odd_rows(spark, model):
    texts = [None, "", "123 !!", "É", "the " * 30000]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    rows = [r.p for r in df.orderBy("id").select(li.languages_of(F.col("text"), model).alias("p")).collect()]
    assert [r.lang for r in rows[:3]] == ["und"] * 3 and rows[4].lang == "en" and all(0 <= r.score <= 1 for r in rows)
    none = li.fit(df.withColumn("lang", F.lit(None).cast("string")), "id")
    assert df.select(li.languages_of(F.col("text"), none).alias("p")).where("p.lang != 'und'").count() == 0


def test_whole_of_a_long_word_counts(spark, docs, model):
    """Words joined by no-break spaces are one word; so is a paragraph in a script without spaces."""
    part = {r.lang: r.text.split()[:60] for r in docs.where("doc_id % 2 = 1 and n_chars > 3000 and lang in ('en', 'de')").orderBy("doc_id").limit(50).collect()}
    texts = ["\u00a0".join(part[a][:n] + part[b] + part[a][:n]) for a, b, n in (("en", "de", 6), ("de", "en", 6))]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    assert [r.p.lang for r in df.orderBy("id").select(li.languages_of(F.col("text"), model).alias("p")).collect()] == ["de", "en"]


def test_pieces_of_long_words():
    texts = ["kurz", "語" * 40 + "é" * 41 + " b", None, "x" * 48, "語" * 40]
    w = next(words(pa.array(texts)))
    cut = li.pieces_of(w)
    found = [bytes(cut.data[a:b]).decode() for a, b in zip(cut.starts, cut.ends, strict=True)]
    assert ["".join(found[a:b]) for a, b in zip(cut.bounds[:-1], cut.bounds[1:], strict=True)] == [(t or "").replace(" ", "") for t in texts]
    assert max(len(x.encode()) for x in found) <= li.PIECE + 3 and found.count("語" * 16) == 4
    assert len(set(cut.hashes)) == len(set(found))
