"""Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Every row is a leaf: the SHA-256 of its fields. Rows form one tree per group, ordered by id; in a tree,
every ``WIDTH`` consecutive nodes become the digest of their digests, until one is left. The roots of the
groups, ordered by group, form the last tree in the same way. Digests are joined as lower-case hex text.

Builders take aligned runs of ``SPAN`` nodes each, so no tree is one task's work however many rows a group
has. A builder appends its nodes to a log in the order in which they are completed (postorder). Where a node
lies then follows from the sizes of the subtrees before it alone (:func:`position`), so the siblings that
prove a row are read from the log by address. Builders of the next round take the roots of the last one's.

Null groups come first, then groups by their UTF-8 bytes; null ids come first as well. Rows that share group
and id are ordered by their digest. A null field counts as such, unlike an empty one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import remainder, saved, table
from marketlake.operators.ids import assign_ids
from marketlake.operators.joins import join_hot

WIDTH = 8
HEIGHT = 4
SPAN = WIDTH**HEIGHT  # nodes a builder takes
_CAPITALS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def digest(nodes: bytes) -> bytes:
    """Digest of nodes given as 32 bytes each."""
    return hashlib.sha256(nodes.hex().encode()).digest()


def leaf(fields: Sequence[bytes | None]) -> bytes:
    h = hashlib.sha256()
    for x in fields:
        if x is None:
            h.update(b"-")
        else:
            h.update(b"%d:" % len(x))
            h.update(x)
    return h.digest()


def leaves(docs: DataFrame, fields: Sequence[str], group: str, id_col: str, changed: str | None = None) -> DataFrame:
    """(group, id, leaf, claim) of every row.

    ``claim`` is the digest to verify. It is the leaf itself, but where the boolean column ``changed`` is
    true it is that of the row with A-Z of its last field lower-cased, as after tampering."""
    last = len(fields) - 1

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, claims = [], []
            columns = [batch[f"f{i}"] for i in range(len(fields))]
            for row in range(len(batch)):
                values = [None if not c[row].is_valid else c[row].as_buffer().to_pybytes() for c in columns]
                own.append(leaf(values))
                if batch["changed"][row].as_py() and values[last] is not None:
                    values[last] = values[last].translate(_CAPITALS)
                    claims.append(leaf(values))
                else:
                    claims.append(own[-1])
            yield pa.RecordBatch.from_pydict({"group": batch["group"], "id": batch["id"], "leaf": pa.array(own, pa.binary()), "claim": pa.array(claims, pa.binary())})

    flag = F.coalesce(F.col(changed), F.lit(False)) if changed else F.lit(False)
    rows = docs.select(F.col(group).cast("string").alias("group"), F.col(id_col).cast("long").alias("id"), flag.alias("changed"),
                       *(F.col(c).cast("string").cast("binary").alias(f"f{i}") for i, c in enumerate(fields)))
    return rows.mapInArrow(work, "group string, id bigint, leaf binary, claim binary")


def height_of(n: int, alone: bool) -> int:
    """Levels a builder adds to ``n`` nodes: up to the root of the tree if they are all of it."""
    if not alone:
        return HEIGHT
    height = 0
    while n > 1:
        n, height = -(-n // WIDTH), height + 1
    return height


def position(level: int, i: np.ndarray, n: int, height: int) -> np.ndarray:
    """Places in the log of nodes ``i`` of a level, when ``n`` leaves were built up to ``height``.

    Completed up to a node are all nodes below that cover no later leaf, and above it those that end before it."""
    start = i * WIDTH**level
    end = np.minimum(start + WIDTH**level, n)
    done = sum(-(-end // WIDTH**k) for k in range(level + 1)) + sum(start // WIDTH**k for k in range(level + 1, height + 1))
    return done - 1


def build_log(nodes: bytes, height: int) -> bytes:
    """All nodes of a tree over ``nodes`` in postorder, 32 bytes each; the last one is its root."""
    n, levels = len(nodes) // 32, [nodes]
    for _ in range(height):
        below = levels[-1]
        levels.append(b"".join(digest(below[i:i + 32 * WIDTH]) for i in range(0, len(below), 32 * WIDTH)))
    log = np.empty((sum(map(len, levels)) // 32, 32), np.uint8)
    for level, x in enumerate(levels):
        own = np.frombuffer(x, np.uint8).reshape(-1, 32)
        log[position(level, np.arange(len(own)), n, height)] = own
    return log.tobytes()


class Path(NamedTuple):
    """Siblings of a node up to the root: their digests, and per level how many lie before and after."""
    siblings: bytes
    shape: bytes

    def fold(self, node: bytes) -> bytes:
        at = 0
        for before, after in zip(self.shape[::2], self.shape[1::2], strict=True):
            middle, end = at + 32 * before, at + 32 * (before + after)
            node = digest(self.siblings[at:middle] + node + self.siblings[middle:end])
            at = end
        return node


def paths(log: bytes, n: int, height: int, above: Path) -> Iterator[Path]:
    """The path of each of a builder's nodes, read from its log by address."""
    higher: dict[int, list[bytes]] = {}
    for i in range(n):
        siblings, shape = [], bytearray()
        for level in range(height):
            own = i // WIDTH**level
            run = own - own % WIDTH
            if (level, run) not in higher:
                count = min(WIDTH, -(-n // WIDTH**level) - run)
                at = position(level, np.arange(run, run + count), n, height)
                higher[level, run] = [log[32 * a:32 * a + 32] for a in at.tolist()]
            nodes = higher[level, run]
            siblings += nodes[:own - run] + nodes[own - run + 1:]
            shape += bytes((own - run, len(nodes) - 1 - (own - run)))
        yield Path(b"".join(siblings) + above.siblings, bytes(shape) + above.shape)


_BUILT = "tree bigint, block bigint, of bigint, n bigint, height int, ids binary, known binary, claims binary, log binary, root binary"


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for r in range(len(batch)):
            own = batch["nodes"][r].values
            own = own.take(pa.array(np.argsort(own.field("place").to_numpy())))
            height, ids = height_of(len(own), batch["of"][r].as_py() <= SPAN), own.field("id")
            log = build_log(b"".join(own.field("node").to_pylist()), height)
            yield pa.RecordBatch.from_pydict({
                **{name: batch[name].slice(r, 1) for name in ("tree", "block", "of")}, "n": [len(own)], "height": pa.array([height], pa.int32()),
                "ids": [ids.fill_null(0).to_numpy().tobytes()], "known": [ids.is_valid().to_numpy(zero_copy_only=False).tobytes()],
                "claims": [b"".join(own.field("claim").drop_null().to_pylist())], "log": [log], "root": [log[-32:]]})


class Manifest(NamedTuple):
    """A built manifest. ``logs`` has a table per round of builders, lowest first, with a row per builder: its tree,
    its block of ``SPAN`` nodes there, and the log of their n nodes. The first ``rounds`` are of the groups' trees,
    the others of the tree of groups."""
    logs: list[DataFrame]
    rounds: int
    groups: DataFrame  # group, tree, n
    root: str | None  # digest of everything; None without rows


def _rounds(nodes: DataFrame, most: int) -> list[DataFrame]:
    """Builds all trees of nodes (tree, place, of, node, id, claim); ``most`` is the size of the largest tree."""
    logs = []
    while True:
        rows = nodes.groupBy("tree", F.expr(f"place div {SPAN}").alias("block"), "of").agg(
            F.collect_list(F.struct("place", "node", "id", "claim")).alias("nodes"))
        logs.append(saved(rows.mapInArrow(_build, _BUILT)))
        if most <= SPAN:
            return logs
        most = -(-most // SPAN)
        nodes = _roots(logs[-1], F.col("tree"), F.col("block"), F.expr(f"(of + {SPAN - 1}) div {SPAN}"))


def _roots(log: DataFrame, tree: Column, place: Column, of: Column) -> DataFrame:
    return log.select(tree.alias("tree"), place.alias("place"), of.alias("of"), F.col("root").alias("node"),
                      F.lit(None).cast("long").alias("id"), F.lit(None).cast("binary").alias("claim"))


def build(rows: DataFrame) -> Manifest:
    """The manifest of rows (group, id, leaf, claim), as :func:`leaves` gives them."""
    rows = saved(rows.withColumn("row", F.monotonically_increasing_id()))
    key = F.coalesce(F.concat(F.lit("="), "group"), F.lit("")).alias("key")
    placed = assign_ids(rows, ["group", "id", "leaf", "row"], "at", -1)
    groups = saved(assign_ids(placed.groupBy("group").agg(F.min("at").alias("start"), F.count("*").alias("of")), ["group"], "tree", -1))
    size = groups.agg(F.count("*").alias("groups"), F.max("of").alias("most")).first()
    named = join_hot(placed.select("*", key), groups.select(key, "tree", "start", "of"), "key", ["row"])
    logs = _rounds(named.select("tree", (F.col("at") - F.col("start")).alias("place"), "of", F.col("leaf").alias("node"), "id", "claim"), size.most or 0)
    top = _rounds(_roots(logs[-1], F.lit(0).cast("long"), F.col("tree"), F.lit(size.groups).cast("long")), size.groups)
    root = top[-1].first()
    return Manifest(logs + top, len(logs), groups.select("group", "tree", F.col("of").alias("n")), root and root.root.hex())


def _descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for r in batch.to_pylist():
            nodes = position(0, np.arange(r["n"]), r["n"], r["height"]).tolist()
            found = list(paths(r["log"], r["n"], r["height"], Path(r["siblings"], r["shape"])))
            yield pa.RecordBatch.from_pydict({
                "tree": pa.array([r["tree"]] * len(found), pa.int64()), "block": pa.array(range(r["block"] * SPAN, r["block"] * SPAN + len(found)), pa.int64()),
                "siblings": [p.siblings for p in found], "shape": [p.shape for p in found],
                "subroot": pa.array([r["subroot"]] * len(found), pa.binary()), "node": [r["log"][32 * a:32 * a + 32] for a in nodes]})


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for r in batch.to_pylist():
            rows, n = [], r["n"]
            ids, known = np.frombuffer(r["ids"], np.int64).tolist(), np.frombuffer(r["known"], bool)
            nodes = position(0, np.arange(n), n, r["height"]).tolist()
            for i, path in enumerate(paths(r["log"], n, r["height"], Path(r["siblings"], r["shape"]))):
                node, claim = r["log"][32 * nodes[i]:32 * nodes[i] + 32], r["claims"][32 * i:32 * i + 32]
                rows.append((ids[i] if known[i] else None, node.hex(), digest(path.siblings).hex(), path.fold(claim).hex()))
            columns = [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), [pa.int64(), *[pa.string()] * 3], strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array([r["tree"]] * n, pa.int64()), pa.array([r["subroot"].hex()] * n), *columns],
                                             ["tree", "subroot", "id", "leaf", "proof", "folded_root"])


def verify(manifest: Manifest) -> DataFrame:
    """Folds every row's claim with its proof: tree, id, leaf, subroot, root, proof (digest of the siblings), folded_root and verified."""
    spark = manifest.groups.sparkSession
    above = spark.createDataFrame([(0, 0, b"", b"", None)], "tree long, block long, siblings binary, shape binary, subroot binary")
    for level in range(len(manifest.logs) - 1, 0, -1):
        found = manifest.logs[level].join(above, ["tree", "block"]).mapInArrow(
            _descend, "tree bigint, block bigint, siblings binary, shape binary, subroot binary, node binary")
        if level == manifest.rounds:  # from the tree of groups to the groups' trees
            found = found.select(F.col("block").alias("tree"), F.lit(0).cast("long").alias("block"), "siblings", "shape", F.col("node").alias("subroot"))
        above = found.drop("node")
    rows = manifest.logs[0].join(above, ["tree", "block"]).mapInArrow(
        _verify, "tree bigint, subroot string, id bigint, leaf string, proof string, folded_root string")
    root = F.lit(manifest.root).cast("string")
    return rows.select("tree", "id", "leaf", "subroot", root.alias("root"), "proof", "folded_root", (F.col("folded_root") == root).alias("verified"))


def verify_documents(spark: SparkSession, root: str) -> DataFrame:
    """A manifest of all documents, checked against a copy in which a third of them had their text lower-cased."""
    docs = table(spark, root, "documents").withColumn("_changed", remainder("doc_id", 3) == 0)
    rows = leaves(docs, ["doc_id", "source", "lang", "n_chars", "text"], "lang", "doc_id", "_changed")
    return verify(build(rows)).select(F.col("id").alias("doc_id"), "leaf", "subroot", "root", F.col("proof").alias("proof_sha256"), "folded_root", "verified")
