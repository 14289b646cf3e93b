"""Exact top-k inner products of a query set with all vectors.

Vectors are sorted by descending length and cut into blocks. The longest ones give each query
k scores to beat. By Cauchy-Schwarz a block whose longest vector times the query stays below
that mark is skipped, and with it all later, shorter ones. In the blocks that remain, vectors
are rotated onto principal directions (by singular value decomposition of a bounded sample):
the partial product over the leading ones, plus the product of the lengths of the rests, bounds
the score. Only pairs whose bound reaches the mark are computed in full.

Components are scaled and floored to integers first, so scores are exact. Rows without an id and
null or non-finite vectors take no part. Shorter vectors count as padded with zeros. Of equal
ids, each row counts; a query's own id is no candidate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.common import partitions, saved, table
from marketlake.llm.vectors import blocks, clean, directions, matrix, paired, size_of, unblocked

HEAD = 1024  # longest vectors that give every query its first mark
LEADING = 16  # principal directions of the partial product


def products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Integer products of rows of x and y: in floating point where that is exact."""
    if np.abs(x).max(initial=0) * np.abs(y).max(initial=0) * x.shape[1] < 2**53:
        return (x @ y.T).astype(np.int64)
    return x.astype(np.int64) @ y.astype(np.int64).T


def best(k: int, query: np.ndarray, score: np.ndarray, vec: np.ndarray) -> np.ndarray:
    """Positions of each query's k highest scores, ties to the smaller id."""
    order = np.lexsort((vec, -score, query))
    heads = np.flatnonzero(np.diff(query[order], prepend=-1))
    rank = np.arange(len(order)) - np.repeat(heads, np.diff(np.append(heads, len(order))))
    return order[rank < k]


def _search(k: int, axes: np.ndarray):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                (ids, marks, x), (others, _, y) = unblocked(row), unblocked(row, "other_")
                a, b = x @ axes, y @ axes
                rest = lambda v: np.linalg.norm(v[:, LEADING:], axis=1)
                bound = a[:, :LEADING] @ b[:, :LEADING].T + rest(a)[:, None] * rest(b)
                slack = 1 + 1e-9 * np.linalg.norm(a, axis=1)[:, None] * np.linalg.norm(b, axis=1)
                query, vec = np.nonzero((bound + slack >= marks[:, None]) & (ids[:, None] != others))
                score = np.zeros(len(query), np.int64)
                for i in range(0, len(query), 1 << 16):
                    own = slice(i, i + (1 << 16))
                    score[own] = np.einsum("ij,ij->i", x[query[own]].astype(np.int64), y[vec[own]].astype(np.int64))
                top = best(k, query, score, others[vec])
                yield pa.RecordBatch.from_pydict({"query_id": ids[query[top]], "vec_id": others[vec[top]], "score": score[top]})

    return work


def _marks(k: int, dim: int, head_ids: np.ndarray, head: np.ndarray):
    """Each query's k-th best score among the longest vectors, as its weight."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, x = batch["id"].to_numpy(), matrix(batch["vec"], dim)
            mark = np.full(len(ids), np.iinfo(np.int64).min // 2)
            for i in range(0, len(ids), 1024):
                own = slice(i, i + 1024)
                score = np.where(ids[own, None] == head_ids, np.iinfo(np.int64).min // 2, products(x[own], head))
                if len(head) >= k:
                    mark[own] = np.partition(score, len(head) - k, axis=1)[:, len(head) - k]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["vec"], pa.array(np.zeros(len(ids), np.int64)), pa.array(mark)], ["id", "vec", "part_of", "weight"])

    return work


def top_products(df: DataFrame, id_col: str, vector: str, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """(query_id, rank, vec_id, score): the k best of all other vectors for each query."""
    rows = clean(df, id_col, vector, F.coalesce(is_query, F.lit(False)).alias("is_query")).withColumn(
        "vec", F.transform("vec", lambda x: F.floor(x * scale).cast("double")))
    length = F.sqrt(F.aggregate("vec", F.lit(0.0), lambda s, x: s + x * x))
    rows = saved(rows.withColumn("length", length))
    (n, dim), parts = size_of(rows), partitions(df.sparkSession)
    axes = directions(rows, dim)
    longest = rows.orderBy(F.desc("length"), "id").limit(HEAD).select("id", "vec").toArrow().combine_chunks()
    head_ids = longest["id"].to_numpy()
    head = matrix(longest["vec"].combine_chunks(), dim) if n else np.zeros((0, dim))
    order = [F.desc("length"), F.col("id")]
    by_length = rows.repartitionByRange(parts, *order).sortWithinPartitions(*order).select("id", "vec", F.lit(0).cast("long").alias("part_of"), F.lit(1).cast("long").alias("weight"))
    most = lambda vecs, weights: (weights.min(keepdims=True).astype(float), np.linalg.norm(vecs, axis=1).max(keepdims=True))
    stored = saved(blocks(by_length, dim, n, most))
    marked = rows.where("is_query").select("id", "vec", "length").repartitionByRange(parts, *order).sortWithinPartitions(*order).select("id", "vec").mapInArrow(
        _marks(k, dim, head_ids, head), "id bigint, vec array<double>, part_of bigint, weight bigint")
    asked = saved(blocks(marked, dim, n, most))
    listed = stored.select("block", F.col("high")[0].alias("length")).toArrow()  # at most about BLOCKS rows
    numbers, lengths = listed["block"].to_numpy(), listed["length"].to_numpy()

    def partners(_block: int, _part: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return numbers[high[0] * lengths * (1 + 1e-9) + 1 >= low[0]]

    found = paired(asked, stored, partners).mapInArrow(_search(k, axes), "query_id bigint, vec_id bigint, score bigint")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five highest integer inner products of every fiftieth embedding with all others."""
    return top_products(table(spark, root, "embeddings"), "vec_id", "embedding", F.col("vec_id") % 50 == 0)
