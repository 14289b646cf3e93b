"""From raw documents to packed training sequences.

Each stage takes (spark, docs, root) and returns a DataFrame; all but the last return the columns
of ``documents``. Results are meant to be written and read again between stages, as ``run`` does:

1. documents that the quality classifier and their site's record speak against go;
2. later copies of repeated line runs are deleted; documents left without words go;
3. of each group of similar documents the one with the smallest id stays, and of rows that share an id one;
4. documents are sampled towards balanced sources, languages and topics;
5. the rest is tokenized and packed into sequences of 2048 ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import mixing, packing, repeated_lines, similar_texts, site_quality
from marketlake.llm.common import sent_if_few, table
from marketlake.session import work_root


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    model = site_quality.fit_documents(spark, root)
    return site_quality.with_quality(docs, model, "source", "lang").where("quality >= 0.5").select("row.*")


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    cut = repeated_lines.drop_repeated_lines(docs, "doc_id").where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    groups = similar_texts.similar_groups(docs, "doc_id").where("doc_id != component_id").select("doc_id")
    kept = docs.join(sent_if_few(groups), "doc_id", "left_anti").select(docs.columns)
    repeated = docs.groupBy("doc_id").count().where("count > 1").limit(1).count()
    return kept.dropDuplicates(["doc_id"]) if repeated else kept


def balance_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return mixing.sample_documents(docs, "doc_id", part=0.8)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "doc_id")


STAGES = [
    ("quality", keep_good_documents),
    ("repeated lines", delete_repeated_lines),
    ("similar documents", keep_one_of_similar),
    ("mixing", balance_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    docs, folder = table(spark, root, "documents"), work_root(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}.parquet")
        docs = spark.read.parquet(f"{folder}/{number}.parquet")
    return docs
