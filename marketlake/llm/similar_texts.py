"""Exact Jaccard join of documents on word shingles, as a join in a metric space.

Jaccard distance obeys the triangle inequality, which lets documents be dealt into regions
that are joined on their own:

1. Any two sets within the threshold differ in at most D elements, with D known from their
   size class. Each document's shingles are dealt into more than D cells by hash, so two such
   sets agree on a cell. Documents that share a cell's content meet. In large tables most of them
   share no more than a phrase, so their shingles are also counted by hash: sets differ in at least
   as many shingles as these counters do. Documents that may be within the threshold by that are
   candidates; candidates of candidates form one *region*. No pair within the threshold lies in two regions.
2. Inside a region, documents serve as pivots in turn. A pivot is compared with all documents
   not known to be in its group; distances to the first pivots give triangle-inequality
   windows that spare later comparisons. A region of copies is done after one pivot.
3. A region above ``limit`` shingles is split first, recursively. Several pivots create Voronoi
   cells, and triangle-inequality windows copy documents near a boundary into the cell across it.
   Documents within the threshold of a pivot are one group already; of them only those stay that
   may reach another document. A cell still above the limit is split again around new pivots. If
   pivots do not tell its documents apart, it is joined block by block with itself.

Cells that hold only frequent shingles (or nothing) would join unrelated documents. They take
part only for documents that have more of them than the number of cells allows for, which
keeps the join exact. The list of frequent shingles comes from a bounded sample; it decides
speed, never the result.

Texts without words have an empty set and link with nothing. Equal ids count as one document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import by_part, packed_rows, part_of, partitions, saved, sent_if_few, table, unpacked
from marketlake.llm.words import Words, mix, pair, words
from marketlake.operators.graph import connected_components

FLUSH = 1_500_000  # cells a task holds before it hands them on
SAMPLE = 10_000  # documents sampled for frequent shingles
OFTEN = 10  # sampled documents that make a shingle frequent
MEETING = 2_000  # documents with a signature in common that are compared by their counters; beyond, all are candidates
LIMIT = 8_000_000  # shingles of a region that one task joins
PIVOTS = 8  # pivots that split a large region
HOME = 0.5  # largest distance between a document and the pivot whose cell is its home
SHRINK = 0.9  # a cell with more of its region's shingles than this is not split further


def shingle_sets(w: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of each text, and where each text's begin; fewer than k words are one shingle."""
    n, level = np.diff(w.bounds), w.hashes
    text = np.repeat(np.arange(len(n)), n)
    found, owner = [], []
    for length in range(1, k + 1):
        if length > 1:
            level = pair(level[:-1], w.hashes[length - 1:]) if len(level) > 1 else level[:0]
        if length < k:
            own = np.flatnonzero(n == length)
            found.append(level[w.bounds[own]])
            owner.append(own)
    whole = np.flatnonzero(text[:len(level)] == text[k - 1:]) if len(level) else np.zeros(0, np.int64)
    found, owner = np.concatenate([*found, level[whole]]), np.concatenate([*owner, text[whole]])
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return found[new], np.searchsorted(owner[new], np.arange(len(n) + 1))


class Cells:
    """How many cells each size class needs."""

    def __init__(self, part: int, whole: int) -> None:
        self.part, self.whole, self.low, self.cells, self.spare = part, whole, [1], [], []

    def reach(self, n: int) -> None:
        """Extends the classes to sets of n shingles. A set and any within the threshold lie in one class or in neighbours."""
        high = lambda i: self.low[i] * self.whole // self.part
        while len(self.cells) < 2 or self.low[-2] <= n:
            self.low.append(high(-1) + 1)
            i = len(self.cells)
            most = (high(i) + min(high(i) * self.whole // self.part, high(i + 1))) * (self.whole - self.part) // (self.whole + self.part)
            spare = 0
            for _ in range(20):
                cells = most + 1 + spare
                bare = cells * (1 - 1 / cells) ** self.low[i]
                spare = max(spare, math.ceil(bare + 4 * math.sqrt(bare)) if cells > 1 else 0)
            self.cells.append(most + 1 + spare)
            self.spare.append(spare)

    def signatures(self, flat: np.ndarray, bounds: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(signature, text) of the cells that take part."""
        size = np.diff(bounds)
        self.reach(int(size.max(initial=1)))
        own, signs, texts = np.searchsorted(self.low, size, "right") - 1, [], []
        rare = np.ones(len(flat), bool)
        if len(frequent):
            rare = frequent[np.minimum(np.searchsorted(frequent, flat), len(frequent) - 1)] != flat
        text = np.repeat(np.arange(len(size)), size)
        for kind in (own, own - 1):
            used = (size > 0) & (kind >= 0)
            cells = np.where(used, np.array(self.cells)[kind], 0)
            base = np.cumsum(cells) - cells
            inside = used[text]
            at = (base[text] + ((flat >> np.uint64(20)) % np.maximum(cells, 1)[text].astype(np.uint64)).astype(np.int64))[inside]
            content, strong = np.zeros(int(cells.sum()), np.uint64), np.zeros(int(cells.sum()), bool)
            np.add.at(content, at, mix(flat[inside]))
            strong[at[rare[inside]]] = True
            owner = np.repeat(np.arange(len(size)), cells)
            weak = np.bincount(owner[~strong], minlength=len(size))
            put = np.flatnonzero(strong | (weak > np.array(self.spare)[kind])[owner])
            place = (put - base[owner[put]]).astype(np.uint64) + (kind[owner[put]].astype(np.uint64) << np.uint64(40))
            signs.append(pair(content[put], place))
            texts.append(owner[put])
        return np.concatenate(signs), np.concatenate(texts)


def _frequent(rows: DataFrame, k: int, parts: int) -> np.ndarray:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w in words(batch["text"]):
                value, count = np.unique(shingle_sets(w, k)[0], return_counts=True)
                yield from packed_rows(part_of(value, parts), value=value, count=count)

    def often(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = unpacked(batches, value=np.uint64, count=np.int64)
        value, at = np.unique(got["value"], return_inverse=True)
        yield pa.RecordBatch.from_pydict({"value": [value[np.bincount(at, got["count"], len(value)) >= OFTEN].tobytes()]})

    sample = rows.sample(min(1.0, SAMPLE / max(rows.count(), 1)), seed=1)
    found = by_part(sample.mapInArrow(sets, "part int, value binary, count binary"), parts, often, "value binary").collect()
    return np.sort(np.frombuffer(b"".join(r.value for r in found), np.uint64))


def _signed(k: int, part: int, whole: int, parts: int, frequent: np.ndarray):
    """Signatures of texts with their documents."""
    def flush(held: list) -> Iterator[pa.RecordBatch]:
        sign, doc = (np.concatenate(x) for x in zip(*held, strict=True))
        order = np.argsort(sign)
        yield from packed_rows(part_of(sign[order], parts), sign=sign[order], doc=doc[order])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, held, n = Cells(part, whole), [], 0
        for batch in batches:
            docs = batch["id"].to_numpy()
            for w in words(batch["text"]):
                sign, text = cells.signatures(*shingle_sets(w, k), frequent)
                held.append((sign, docs[w.first + text]))
                n += len(sign)
                if n > FLUSH:
                    yield from flush(held)
                    held, n = [], 0
        if n:
            yield from flush(held)

    return work


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents that share a signature, once for each set of them; in a set above ``MEETING``, each with its ``first``."""
    got = unpacked(batches, sign=np.uint64, doc=np.int64)
    order = np.lexsort((got["doc"], got["sign"]))
    sign, doc = got["sign"][order], got["doc"][order]
    new = np.append(True, (sign[1:] != sign[:-1]) | (doc[1:] != doc[:-1]))[:len(sign)]
    sign, doc = sign[new], doc[new]
    heads = np.flatnonzero(np.append(True, sign[1:] != sign[:-1])[:len(sign)])
    size = np.diff(np.append(heads, len(sign)))
    key = np.add.reduceat(mix(doc.astype(np.uint64)), heads) if len(heads) else np.zeros(0, np.uint64)
    several = np.flatnonzero(size > 1)
    own = several[np.unique(key[several], return_index=True)[1]]
    n = size[own]
    at = np.repeat(heads[own] - (np.cumsum(n) - n), n) + np.arange(n.sum())
    yield pa.RecordBatch.from_pydict({"meeting": np.repeat(key[own], n).astype(np.int64), "doc": doc[at],
                                      "first": pa.array(np.repeat(doc[heads[own]], n), mask=np.repeat(n <= MEETING, n))})


def counters(flat: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """How many shingles of each set fall to each of its counters by hash: eight on average, at most."""
    size = np.diff(bounds)
    width = 1 << np.ceil(np.log2(np.maximum(size / 8, 32))).astype(np.int64)
    text, start = np.repeat(np.arange(len(size)), size), np.append(0, np.cumsum(width))
    at = start[text] + (flat & (width[text] - 1).astype(np.uint64)).astype(np.int64)
    counts = np.minimum(np.bincount(at, minlength=start[-1]), 255).astype(np.uint8)
    return [counts[a:b].tobytes() for a, b in zip(start[:-1], start[1:], strict=True)]


def may_be_near(size: np.ndarray, counts: list[bytes], part: int, whole: int) -> np.ndarray:
    """For each set, the first set of its group: sets linked by chains of pairs that may be within the threshold.

    Two sets differ in at least as many shingles as their counters differ by."""
    width = min(map(len, counts))
    held = np.stack([np.frombuffer(c, np.uint8).reshape(-1, width).sum(0, np.int32) for c in counts])
    group = np.arange(len(size))
    for i in range(len(size) - 1):
        other = np.flatnonzero(group[i + 1:] != group[i]) + i + 1
        near = np.abs(held[other] - held[i]).sum(1) * (whole + part) <= (size[other] + size[i]) * (whole - part)
        for g in np.unique(group[other[near]]):
            a, b = sorted((g, group[i]))
            group[group == b] = a
    return group


def _counted(k: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w in words(batch["text"]):
                flat, bounds = shingle_sets(w, k)
                yield pa.RecordBatch.from_pydict({"doc": batch["id"].slice(w.first, len(bounds) - 1), "size": np.diff(bounds),
                                                  "counts": pa.array(counters(flat, bounds), pa.binary())})

    return work


def _likely(part: int, whole: int):
    """Links within each meeting; rows come sorted by meeting."""
    def one(rows: list) -> tuple[np.ndarray, np.ndarray]:
        docs, size, counts = zip(*rows, strict=True)
        return np.array(docs), np.array(docs)[may_be_near(np.array(size), counts, part, whole)]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        meeting, rows, found = None, [], []
        for batch in batches:
            for m, *row in zip(*(batch[c].to_pylist() for c in ("meeting", "doc", "size", "counts")), strict=True):
                if m != meeting and rows:
                    found.append(one(rows))
                    rows = []
                meeting = m
                rows.append(row)
            if found:
                doc, key = (np.concatenate(x) for x in zip(*found, strict=True))
                yield pa.RecordBatch.from_pydict({"doc": doc[doc != key], "key": key[doc != key]})
                found = []
        if rows:
            doc, key = one(rows)
            yield pa.RecordBatch.from_pydict({"doc": doc[doc != key], "key": key[doc != key]})

    return work


def candidates(rows: DataFrame, k: int, part: int, whole: int) -> DataFrame:
    """(doc, key) links that join any two documents within the threshold by a chain; ``rows``: (id, text)."""
    parts = partitions(rows.sparkSession)
    signed = rows.mapInArrow(_signed(k, part, whole, parts, _frequent(rows, k, parts)), "part int, sign binary, doc binary")
    met = saved(by_part(signed, parts, _meetings, "meeting bigint, doc bigint, first bigint"))
    few = met.where("first is null").select("meeting", "doc").distinct()
    counted = rows.mapInArrow(_counted(k), "doc bigint, size bigint, counts binary")
    likely = (few.join(counted, "doc").repartition(parts, "meeting").sortWithinPartitions("meeting")
              .mapInArrow(_likely(part, whole), "doc bigint, key bigint"))
    return saved(likely.union(met.where("doc != first").select("doc", "first")).distinct())


def join_region(sets: list[np.ndarray], part: int, whole: int) -> np.ndarray:
    """For each set, the first set of its group: sets linked by chains of pairs within the threshold."""
    n, size = len(sets), np.array([len(s) for s in sets])
    group, open_ = np.arange(n), np.ones(n, bool)
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    bounds = np.append(0, np.cumsum(size))
    mark, windows, eps = np.zeros(int(flat.max()) + 1, bool), [], 1 - part / whole + 1e-9
    while True:
        left = np.flatnonzero(open_)
        kinds, count = np.unique(group[left], return_counts=True)
        if len(kinds) < 2:
            return group
        pivot = left[np.argmax(group[left] != kinds[np.argmax(count)])]
        open_[pivot] = False
        near = open_ & (group != group[pivot]) & (size * whole >= size[pivot] * part) & (size * part <= size[pivot] * whole)
        for distance in windows:
            near &= ~(np.abs(distance - distance[pivot]) > eps)
        full = len(windows) < 4  # the first pivots measure all, for windows
        other = np.arange(n) if full else np.flatnonzero(near)
        if not len(other):
            continue
        own = flat[bounds[pivot]:bounds[pivot + 1]]
        mark[own] = True
        if full:
            both = np.add.reduceat(mark[flat].astype(np.int64), bounds[:-1])
        else:
            both = np.array([np.count_nonzero(mark[flat[bounds[o]:bounds[o + 1]]]) for o in other])
        mark[own] = False
        either = size[other] + size[pivot] - both
        if full:
            windows.append(1 - both / either)
        for g in np.unique(group[other[near[other] & (whole * both >= part * either)]]):
            a, b = sorted((g, group[pivot]))
            group[group == b] = a


def _join(part: int, whole: int):
    """Joins region after region; rows come sorted by region."""
    def one(docs: list, sets: list) -> pa.RecordBatch:
        docs, first = np.array(docs), join_region([np.frombuffer(s, np.uint64) for s in sets], part, whole)
        return pa.RecordBatch.from_pydict({"doc": docs, "key": docs[first]})

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        region, docs, sets = None, [], []
        for batch in batches:
            for r, doc, own in zip(batch["region"].to_pylist(), batch["doc"].to_pylist(), batch["shingles"].to_pylist(), strict=True):
                if r != region and docs:
                    yield one(docs, sets)
                    docs, sets = [], []
                region = r
                docs.append(doc)
                sets.append(own)
        if docs:
            yield one(docs, sets)

    return work


def _sets(k: int):
    """Shingle sets of texts; of equal sets in a batch's region, the first stands for all (``same``)."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, regions, seen = batch["id"].to_pylist(), batch["region"].to_pylist(), {}
            for w in words(batch["text"]):
                flat, bounds = shingle_sets(w, k)
                raw = [flat[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                rows = slice(w.first, w.first + len(raw))
                same = [seen.setdefault((r, hash(s), len(s)), d) for r, s, d in zip(regions[rows], raw, docs[rows], strict=True)]
                yield pa.RecordBatch.from_pydict({
                    "region": regions[rows], "doc": docs[rows], "same": same, "size": np.diff(bounds),
                    "shingles": pa.array([s if d == e else None for s, d, e in zip(raw, docs[rows], same, strict=True)], pa.binary())})

    return work


def _apart(pivots: list[np.ndarray], least: float) -> list[int]:
    """Which pivots lie farther than ``least`` from all those before them that stay."""
    kept: list[int] = []
    for i, own in enumerate(pivots):
        if all(_distance(own, pivots[k])[2] > least for k in kept):
            kept.append(i)
    return kept


def _distance(a: np.ndarray, b: np.ndarray) -> tuple[int, int, float]:
    """Sizes of the intersection and the union of two sets, and their Jaccard distance."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    either = len(a) + len(b) - both
    return both, either, 1 - both / either


def _deal(part: int, whole: int):
    """Deals documents to the cells of their region's pivots: one row per document and cell it takes part in.

    A document's home is the cell of its nearest pivot, or cell -1 if no pivot is within ``HOME``. If x has its home with
    pivot p and y is within the threshold e of x, then d(y, p) <= d(x, p) + e, so y is at most HOME + e from p; and
    at most 2 e farther from p than from its own pivot. Documents in these windows join as guests, in one of two cells."""
    eps = 1 - part / whole + 1e-9

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, list] = {}
        for batch in batches:
            row, cell, pivot, distance, near = [], [], [], [], []
            for n, (region, own) in enumerate(zip(batch["region"].to_pylist(), batch["shingles"].to_pylist(), strict=True)):
                if region not in known:
                    if len(known) > PIVOTS:
                        known.clear()
                    found = [(p["doc"], np.frombuffer(p["shingles"], np.uint64)) for p in batch["pivots"][n].as_py()]
                    known[region] = [found[i] for i in _apart([s for _, s in found], 2 * eps)]
                own = np.frombuffer(own, np.uint64)
                to = [_distance(own, s) for _, s in known[region]]
                far = [d for *_, d in to]
                home = int(np.argmin(far))
                reach, others = (min(HOME, far[home] + eps) + eps, range(home)) if far[home] <= HOME else (HOME + eps, range(len(to)))
                for i in [home if far[home] <= HOME else -1, *(i for i in others if far[i] <= reach)]:
                    row.append(n)
                    cell.append(i)
                    pivot.append(known[region][i][0] if i >= 0 else None)
                    distance.append(far[i] if i >= 0 else 1.0)
                    near.append(i >= 0 and to[i][0] * whole >= to[i][1] * part)
            same = batch.select(["region", "doc", "size", "shingles"]).take(pa.array(row, pa.int64()))
            yield pa.RecordBatch.from_arrays([*same.columns, pa.array(cell, pa.int32()), pa.array(pivot, pa.int64()), pa.array(distance, pa.float64()),
                                              pa.array(near, pa.bool_())], [*same.schema.names, "cell", "pivot", "distance", "near"])

    return work


def _blocks(rows: DataFrame, limit: int) -> DataFrame:
    """Regions as blocks that are joined pair by pair; those near one pivot are a group already and join only the others."""
    blocks = rows.groupBy("region").agg(*(F.ceil(F.sum(F.when(c, F.col("size")).otherwise(0)) * 2 / limit).cast("int").alias(n)
                                          for n, c in (("far_blocks", ~F.col("near")), ("near_blocks", F.col("near")))))
    spread = lambda n: F.pmod(F.xxhash64("doc"), F.greatest(F.lit(1), F.col(n))).cast("int")
    own = F.when(F.col("near"), F.col("far_blocks") + spread("near_blocks")).otherwise(spread("far_blocks"))
    reach = F.when(F.col("near"), F.col("far_blocks")).otherwise(F.col("far_blocks") + F.col("near_blocks"))
    return (rows.join(blocks, "region").withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.greatest(reach, F.lit(1)) - 1)))
            .select(F.xxhash64("region", F.least("own", "other"), F.greatest("own", "other")).alias("region"), "doc", "shingles"))


def split_regions(rows: DataFrame, part: int, whole: int, limit: int) -> tuple[DataFrame, DataFrame]:
    """Splits regions above ``limit`` shingles: links to pivots, and what is left to join as rows (region, doc, shingles).

    ``rows``: (region, doc, size, shingles). Every pair within the threshold meets in a new region or is linked through a pivot."""
    eps, level, links, parts = 1 - part / whole + 1e-9, 0, [], []
    while True:
        totals = rows.groupBy("region").agg(F.sum("size").alias("before"), F.avg("size").alias("mean"))
        pivots = (rows.join(totals, "region").where("size <= 2 * mean").groupBy("region", F.pmod(F.xxhash64("doc", F.lit(level)), F.lit(PIVOTS)).alias("slot"))
                  .agg(F.min_by(F.struct("doc", "shingles"), F.xxhash64(F.lit(level), "doc")).alias("pivot"))
                  .groupBy("region").agg(F.sort_array(F.collect_list("pivot")).alias("pivots")))
        dealt = saved(rows.join(pivots, "region").select("region", "doc", "size", "shingles", "pivots").mapInArrow(
            _deal(part, whole), "region bigint, doc bigint, size bigint, shingles binary, cell int, pivot bigint, distance double, near boolean"))
        links.append(dealt.where("near and doc != pivot").select("doc", F.col("pivot").alias("key")))
        # a cell whose documents are all near its pivot is done; otherwise those far inside the group reach no other document
        least = dealt.where("not near").groupBy("region", "cell").agg(F.min("distance").alias("least"))
        rest = dealt.join(least, ["region", "cell"]).where(F.col("distance") >= F.col("least") - eps)
        sizes = saved(rest.groupBy("region", "cell").agg(F.sum("size").alias("total")).join(totals.select("region", "before"), "region"))
        cells = rest.join(sizes, ["region", "cell"]).withColumn("region", F.xxhash64("region", "cell", F.lit(level)))
        shrunk = F.col("total") <= SHRINK * F.col("before")
        parts.append(cells.where(F.col("total") <= limit).select("region", "doc", "shingles"))
        if sizes.where((F.col("total") > limit) & ~shrunk).limit(1).count():
            parts.append(_blocks(cells.where((F.col("total") > limit) & ~shrunk), limit))
        if not sizes.where((F.col("total") > limit) & shrunk).limit(1).count():
            return reduce(DataFrame.union, links), reduce(DataFrame.union, parts)
        rows, level = cells.where((F.col("total") > limit) & shrunk).select("region", "doc", "size", "shingles"), level + 1


def _components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(doc, group_id) for linked documents; ``links``: (doc, key), both documents."""
    both = links.select("doc", "key").union(links.select(F.col("key").alias("doc"), "key"))
    return connected_components(nodes, both, "doc", "key")


def similar_groups(docs: DataFrame, id_col: str, text: str = "text", shingle: int = 5, part: int = 4, whole: int = 5,
                   limit: int = LIMIT) -> DataFrame:
    """(id, component_id) of every document that some other one links to: |A and B| * whole >= |A or B| * part on sets of
    ``shingle``-word shingles. component_id is the smallest id reachable by links."""
    parts = partitions(docs.sparkSession)
    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    links = candidates(rows, shingle, part, whole)
    nodes = links.select("doc").union(links.select("key"))
    regions = sent_if_few(_components(nodes, links))
    members = saved(rows.join(regions, rows["id"] == regions["doc"]).select("id", F.col("group_id").alias("region"), "text")
                    .mapInArrow(_sets(shingle), "region bigint, doc bigint, same bigint, size bigint, shingles binary"))
    sets = members.where(F.col("shingles").isNotNull()).select("region", "doc", "size", "shingles")
    large = sets.groupBy("region").agg(F.sum("size").alias("total")).where(F.col("total") > limit).select("region")
    pairs = members.where("doc != same").select("doc", F.col("same").alias("key"))
    if large.limit(1).count():
        near, blocked = split_regions(sets.join(large, "region"), part, whole, limit)
        pairs, sets = pairs.union(near), sets.join(large, "region", "left_anti").select("region", "doc", "shingles").union(blocked)
    joined = (sets.select("region", "doc", "shingles").repartition(parts, "region").sortWithinPartitions("region")
              .mapInArrow(_join(part, whole), "doc bigint, key bigint"))
    pairs = saved(pairs.union(joined.where("doc != key")))
    groups = _components(pairs.select("doc").union(pairs.select("key")), pairs)
    return groups.select(F.col("doc").alias(id_col), F.col("group_id").alias("component_id"))


def _count(k: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = [np.diff(shingle_sets(w, k)[1]) for w in words(batch["text"])]
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "n_shingles": np.concatenate(size) if size else np.zeros(0, np.int64)})

    return work


def group_similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its number of 3-word shingles and the group of documents it reaches at a similarity of 0.9."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    groups = similar_groups(docs, "doc_id", shingle=3, part=9, whole=10)
    counted = docs.mapInArrow(_count(3), "doc_id bigint, n_shingles bigint")
    return counted.join(groups, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
