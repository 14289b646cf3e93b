"""Vectors of one label within a cosine threshold, by an epsilon grid order join.

Unit vectors at cosine c lie at most eps = sqrt(2 - 2c) apart. They are sorted by label and by
the cells, eps wide, that they fall into along the leading principal directions. The sorted
sequence is cut into blocks with bounding boxes. A block searches the sequence by recursive
halving and skips every stretch whose boxes lie further than eps away. Only the remaining pairs
of blocks are compared, with the original components in double precision.

Equal vectors are joined once, weighted by their number. Rows without an id are dropped. Null,
zero or non-finite vectors and those without a label link with nothing. Shorter vectors count as
padded with zeros.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import partitions, saved, table
from marketlake.llm.vectors import blocks, clean, directions, paired, size_of, unblocked
from marketlake.operators.graph import connected_components

AXES = 6  # principal directions that the grid has


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row, also where ``use`` takes it for every component."""
    return F.transform(F.array(value), use)[0]


def power_below(x: Column) -> Column:
    """The power of two at or below a positive number; dividing by it is exact and keeps squares from vanishing."""
    return F.pow(F.lit(2.0), F.greatest(F.floor(F.log2(x)), F.lit(-1000)).cast("double"))


class Sequence:
    """Boxes of all blocks in grid order, halved recursively."""

    def __init__(self, label: np.ndarray, block: np.ndarray, low: np.ndarray, high: np.ndarray, eps: float) -> None:
        order = np.lexsort((block, label))
        self.label, self.block, self.low, self.high, self.eps = label[order], block[order], low[order], high[order], eps
        self.bounds: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}

    def partners(self, block: int, label: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Blocks of the label, from this one on, that may hold a vector within eps."""
        a, b = np.searchsorted(self.label, [label, label + 1])
        todo, found = [(a + int(np.searchsorted(self.block[a:b], block)), int(b))], []
        while todo:
            a, b = todo.pop()
            if (a, b) not in self.bounds:
                self.bounds[a, b] = self.low[a:b].min(0), self.high[a:b].max(0)
            least, most = self.bounds[a, b]
            if np.linalg.norm(np.maximum(0, np.maximum(least - high, low - most))) > self.eps:
                continue
            if b - a == 1:
                found.append(self.block[a])
            else:
                todo += [(a, (a + b) // 2), ((a + b) // 2, b)]
        return np.array(found, np.int64)


def _links(least: float):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                (ids, weights, x), (others, other_weights, y) = unblocked(row), unblocked(row, "other_")
                near = x @ y.T >= least * np.linalg.norm(x, axis=1)[:, None] * np.linalg.norm(y, axis=1)
                same = row["block"] == row["other"]
                if same:
                    np.fill_diagonal(near, False)
                first, second = ids.copy(), others.copy()
                while True:  # the smallest id that each vector reaches inside this pair of blocks
                    new = np.minimum(second, np.where(near, first[:, None], np.iinfo(np.int64).max).min(0))
                    back = np.minimum(first, np.where(near, new, np.iinfo(np.int64).max).min(1))
                    if same:
                        new = back = np.minimum(new, back)
                    if (new == second).all() and (back == first).all():
                        break
                    first, second = back, new
                sides = [(ids, near @ other_weights, first)] + ([] if same else [(others, weights @ near, second)])
                for own, links, key in sides:
                    some = links > 0
                    yield pa.RecordBatch.from_pydict({"id": own[some], "links": links[some], "key": key[some]})

    return work


def near_vectors(df: DataFrame, id_col: str, vector: str, label: str, least: float = 0.93) -> DataFrame:
    """(id, n_links, component_id) for every row with an id: how many others lie within the threshold, and the smallest id
    reachable by such links."""
    rows = clean(df, id_col, vector, F.col(label).cast("long").alias("part_of")).where("part_of is not null").where(F.exists("vec", lambda x: x != 0))
    rows = rows.withColumn("vec", once(power_below(F.array_max(F.transform("vec", F.abs))), lambda top: F.transform("vec", lambda x: x / top)))
    distinct = saved(rows.groupBy("part_of", "vec").agg(F.min("id").alias("id"), F.count("*").alias("weight")))
    n, dim = size_of(distinct)
    unit = once(F.sqrt(F.aggregate("vec", F.lit(0.0), lambda s, y: s + y * y)), lambda length: F.transform("vec", lambda x: x / length))
    axes = directions(distinct.withColumn("vec", unit), dim)[:, :AXES]
    eps = float(np.sqrt(2 - 2 * least)) + 1e-6
    cell = lambda i: F.floor(F.aggregate(F.zip_with(unit, F.lit([float(v) for v in axes[:, i]]), lambda a, b: F.coalesce(a * b, F.lit(0.0))),
                                         F.lit(0.0), lambda s, y: s + y) / eps)
    order = ["part_of", *(f"cell{i}" for i in range(axes.shape[1])), "id"]
    grid = distinct.withColumns({f"cell{i}": cell(i) for i in range(axes.shape[1])})
    ordered = grid.repartitionByRange(partitions(df.sparkSession), *order).sortWithinPartitions(*order)

    def box(vecs: np.ndarray, _weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = vecs / np.linalg.norm(vecs, axis=1)[:, None] @ axes
        return at.min(0), at.max(0)

    cut = saved(blocks(ordered, dim, n, box))
    boxes = cut.select("part_of", "block", "low", "high").toArrow()
    column = lambda c: np.array(boxes[c].to_pylist()).reshape(len(boxes), -1)
    sequence = Sequence(column("part_of").ravel(), column("block").ravel(), column("low"), column("high"), eps) if len(boxes) else None
    found = saved(paired(cut, cut, lambda *block: sequence.partners(*block)).mapInArrow(_links(least), "id bigint, links bigint, key bigint"))
    joined = connected_components(found.select("id"), found.select("id", "key").union(found.select(F.col("key").alias("id"), "key")), "id", "key")
    linked = distinct.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(joined, "id", "left").select(
        "part_of", "vec", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("group_id", "id").alias("component_id"))
    known = rows.join(linked, ["part_of", "vec"]).select("id", "n_links", "component_id").distinct()
    every = df.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"))
    return every.join(known, "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))


def deduplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of all embeddings of one label at a cosine of 0.93; the first of each group is kept."""
    found = near_vectors(table(spark, root, "embeddings"), "vec_id", "embedding", "label")
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
