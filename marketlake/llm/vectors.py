"""Vectors in blocks: sorted by a key, cut into blocks of bounded number, joined block by block."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


SAMPLE = 4096  # vectors that principal directions are fitted on
BLOCK = 2048  # least number of vectors a full block holds
BLOCKS = 1 << 15  # blocks grow beyond BLOCK rather than be many more than this


def clean(df: DataFrame, id_col: str, vector: str, *more: Column) -> DataFrame:
    """(id, vec, ...) of the rows with an id and finite components only."""
    vec = F.col(vector).cast("array<double>")
    finite = F.forall(vec, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return df.where(F.col(id_col).isNotNull() & (F.size(vec) > 0) & finite).select(F.col(id_col).cast("long").alias("id"), vec.alias("vec"), *more)


def matrix(column: pa.Array, dim: int) -> np.ndarray:
    """One row per vector; shorter ones are padded with zeros."""
    length = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), dim))
    out[np.arange(dim) < length[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def size_of(rows: DataFrame) -> tuple[int, int]:
    """Number of vectors and their greatest length."""
    found = rows.agg(F.count("*").alias("n"), F.max(F.size("vec")).alias("dim")).first()
    return found.n, found.dim or 1


def directions(rows: DataFrame, dim: int) -> np.ndarray:
    """Orthonormal columns, the principal directions of a bounded sample first."""
    sample = rows.select("id", "vec").orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toArrow()["vec"].combine_chunks()
    x = matrix(sample, dim) if len(sample) else np.zeros((0, dim))
    return np.linalg.eigh(x.T @ x)[1][:, ::-1].copy()


def blocks(rows: DataFrame, dim: int, n: int, box: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Cuts sorted partitions of (id, vec, part_of, weight) where ``part_of`` changes or a block is full.

    ``box(vectors, weights)`` gives the bounds that a block is later chosen or skipped by."""
    most = max(BLOCK, -(-n // BLOCKS))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            vecs, ids = matrix(batch["vec"], dim), batch["id"].to_numpy()
            group, weight = batch["part_of"].to_numpy(), batch["weight"].to_numpy()
            edges = np.flatnonzero(np.diff(group)) + 1
            for a, b in zip([0, *edges], [*edges, len(ids)], strict=True):
                for i in range(a, b, most):
                    own = slice(i, min(i + most, b))
                    low, high = box(vecs[own], weight[own])
                    yield pa.RecordBatch.from_pydict({
                        "block": [number], "part_of": [int(group[i])], "low": [low.tolist()], "high": [high.tolist()],
                        "ids": [ids[own].tobytes()], "weights": [weight[own].tobytes()], "vecs": [vecs[own].tobytes()]})
                    number += 1

    return rows.select("id", "vec", "part_of", "weight").mapInArrow(
        work, "block bigint, part_of bigint, low array<double>, high array<double>, ids binary, weights binary, vecs binary")


def paired(left: DataFrame, right: DataFrame, partners: Callable[[int, int, np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """Joins each left block with the right blocks whose numbers ``partners(block, part_of, low, high)`` returns."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                found = partners(r["block"], r["part_of"], np.array(r["low"]), np.array(r["high"]))
                yield pa.RecordBatch.from_pydict({"block": np.full(len(found), r["block"]), "other": found})
    pairs = left.select("block", "part_of", "low", "high").mapInArrow(work, "block bigint, other bigint")
    other = right.select(F.col("block").alias("other"), *(F.col(c).alias(f"other_{c}") for c in ("ids", "weights", "vecs")))
    return pairs.join(left.select("block", "ids", "weights", "vecs"), "block").join(other, "other")


def unblocked(row: dict, prefix: str = "") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids = np.frombuffer(row[f"{prefix}ids"], np.int64)
    return ids, np.frombuffer(row[f"{prefix}weights"], np.int64), np.frombuffer(row[f"{prefix}vecs"]).reshape(len(ids), -1)
