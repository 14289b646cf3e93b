"""Every stage of the corpus pipeline on documents with nulls, repeated rows, copies and shared passages."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_dir

PASSAGE = " ".join(f"shared{i}" for i in range(60))


@pytest.fixture(scope="module")
def docs(spark):
    own = lambda n: " ".join(f"word{n}x{i}" for i in range(80))
    texts = [(1, own(1)), (1, own(1)), (2, own(1)), (3, own(3)), (4, f"{own(4)}\n{PASSAGE}"), (5, f"{own(5)}\n{PASSAGE}"), (6, None), (7, ""),
             (8, own(3) + " end"), (9, "short"), (10, own(10) * 40)]
    rows = [(i, "one" if i % 2 else None, None if i == 3 else "en", None if t is None else len(t), t) for i, t in texts]
    like = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").schema
    made = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    return made.select(*(F.col(f.name).cast(f.dataType) for f in like)).repartition(3)


def test_stages(spark, docs):
    root, texts = data_dir("sf0.001"), lambda df: sorted((r.doc_id, r.text) for r in df.collect())
    good = corpus_pipeline.keep_good_documents(spark, docs, root)
    assert good.schema.names == docs.columns and not good.exceptAll(docs).count()
    cut = corpus_pipeline.delete_repeated_lines(spark, docs, root)
    assert cut.schema.names == docs.columns
    kept = dict(texts(cut))
    assert PASSAGE in kept[4] and PASSAGE not in kept[5] and kept[5].startswith("word5x0")
    assert not {2, 6, 7} & set(kept) and {1, 3, 9, 10} <= set(kept)
    assert all(r.n_chars == len(r.text) for r in cut.collect())
    single = corpus_pipeline.keep_one_of_similar(spark, docs.where("text is not null"), root)
    assert single.schema.names == docs.columns
    assert [i for i, _ in texts(single)] == [1, 3, 4, 5, 7, 9, 10]
    mixed = corpus_pipeline.balance_sources(spark, docs, root)
    assert mixed.schema.names == docs.columns and not mixed.exceptAll(docs).count()
    packed = corpus_pipeline.pack_sequences(spark, docs, root)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(range(1, 11))


def test_no_documents(spark, docs):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), data_dir("sf0.001")).count() == 0


def test_stages_follow_each_other(spark):
    root = data_dir("odd")
    packed = corpus_pipeline.run(spark, root)
    before = spark.read.parquet(f"{root}/documents.parquet")
    ids = packed.select("doc_id").distinct()
    assert ids.join(before, "doc_id", "left_anti").count() == 0
    assert 0.3 * before.select("doc_id").distinct().count() < ids.count() < before.count()
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0
