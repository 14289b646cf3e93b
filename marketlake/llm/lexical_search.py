"""Ranked keyword search over whole texts: an inverted index in segments, searched by Block-Max MaxScore.

A term is a run of ASCII digits, ASCII letters (A-Z lower-cased) and characters beyond ASCII. A document
scores, for each distinct term of the query that it holds, weight * f(tf, m), where the weight falls with
the number of documents that hold the term, tf counts the term in the document and m grows with the
document's length; all of it in whole numbers (see :func:`weights` and :func:`strength`).

*Index.* Tasks cut their documents into segments of about ``SEGMENT`` bytes of text. Within a segment
documents are numbered by length, so that a block of ``BLOCK`` postings holds documents of like length and
its highest count and shortest document bound its scores closely. Postings are packed in the narrowest of
three layouts that fits their list. The index covers every term of every document.

*Search.* For a query, the lists of a segment are ordered by their global bounds. Lists are read whole while
those left could still lift a document into the results on their own: these are the essential ones. For the
others, block maxima first reject documents that can't get in any more; only blocks that hold a remaining
document are unpacked. A task keeps one heap per query for all its segments; the heaps merge at the end.

Rows without an id, and texts without terms, take no part. Repeated rows count as documents of their own.
Of query rows with the same id, the first text in order counts. Terms are compared by 64-bit fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import table
from marketlake.llm.words import words
from marketlake.operators.ranking import top_k_per_group
from marketlake.session import work_root

SEGMENT = 1 << 24  # bytes of text after which a segment is closed
DOCS = 1 << 16  # documents a segment holds at most
BLOCK = 128  # postings that share their bounds
ITEMS = 4096  # queries that are searched in one pass over the index, about
#: Bytes that separate terms: ASCII other than digits and letters.
SEPARATORS = [*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]
#: Postings as (document, counted from its block's first one; occurrences).
LAYOUTS = [np.dtype([("doc", d), ("tf", t)]) for d, t in (("u1", "u1"), ("<u2", "u1"), ("<u2", "<u4"))]
_ARRAYS = {"ids": "<i8", "sizes": "<i8", "terms": "<u8", "df": "<u4", "layout": "u1", "at": "<u4", "first": "<u2", "top": "<u4", "postings": "u1"}
_SCHEMA = ", ".join(f"{name} binary" for name in _ARRAYS)


def weights(df: np.ndarray, docs: int) -> np.ndarray:
    return np.floor(1000 * np.log((2 * docs + 2) / (2 * df.astype(np.float64) + 1))).astype(np.int64)


def length_factor(sizes: np.ndarray, docs: int, total: int) -> np.ndarray:
    """m of documents with so many terms, when ``docs`` documents hold ``total`` terms."""
    return 50 + (50 * sizes * docs) // max(total, 1)


def strength(tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    return (10**9 * tf) // (1000 * tf + 20 * m)


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All whole numbers from each start on, as many as its length."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


def segment(ids: np.ndarray, sizes: np.ndarray, term: np.ndarray, doc: np.ndarray, tf: np.ndarray) -> pa.RecordBatch:
    """One index row from documents (ids, number of terms) and postings (term, document, occurrences)."""
    by_size = np.argsort(sizes, kind="stable")
    place = np.empty(len(ids), np.int64)
    place[by_size] = np.arange(len(ids))
    doc = place[doc]
    order = np.lexsort((doc, term))
    term, doc, tf = term[order], doc[order], tf[order]
    starts = np.flatnonzero(np.append(True, term[1:] != term[:-1]))
    df = np.diff(np.append(starts, len(term)))
    blocks = -(-df // BLOCK)
    heads = np.repeat(starts, blocks) + BLOCK * spans(np.zeros(len(df), np.int64), blocks)
    first, top = doc[heads], np.maximum.reduceat(tf, heads)
    offset = doc - np.repeat(first, np.diff(np.append(heads, len(doc))))
    widest, most = np.maximum.reduceat(offset, starts), np.maximum.reduceat(tf, starts)
    layout = np.where(most >= 256, 2, np.where(widest >= 256, 1, 0))
    at, packed, end = np.zeros(len(df), np.int64), [], 0
    own = np.repeat(layout, df)
    for i, kind in enumerate(LAYOUTS):
        lists = np.flatnonzero(layout == i)
        data = np.empty(int(df[lists].sum()), kind)
        data["doc"], data["tf"] = offset[own == i], tf[own == i]
        at[lists] = end + kind.itemsize * (np.cumsum(df[lists]) - df[lists])
        packed.append(data.tobytes())
        end += len(packed[-1])
    values = {"ids": ids[by_size], "sizes": sizes[by_size], "terms": term[starts], "df": df, "layout": layout, "at": at, "first": first, "top": top}
    arrays = {name: x.astype(_ARRAYS[name]).tobytes() for name, x in values.items()} | {"postings": b"".join(packed)}
    return pa.RecordBatch.from_pydict({name: pa.array([arrays[name]], pa.binary()) for name in _ARRAYS})


def _segments(most: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, docs, size = [], 0, 0
        for batch in batches:
            ids = batch["id"].to_numpy()
            for w in words(batch["text"], spaces=SEPARATORS):
                n = np.diff(w.bounds)
                some = np.flatnonzero(n)
                for part in np.split(some, range(DOCS, len(some), DOCS)) if len(some) else ():
                    if held and (size + len(w.data) > most or docs + len(part) > DOCS):
                        yield segment(*(np.concatenate(x) for x in zip(*held, strict=True)))
                        held, docs, size = [], 0, 0
                    own = slice(w.bounds[part[0]], w.bounds[part[-1] + 1])
                    term, doc = w.hashes[own], np.repeat(np.arange(len(part)), n[part])
                    order = np.argsort(term, kind="stable")
                    term, doc = term[order], doc[order]
                    heads = np.flatnonzero(np.append(True, (term[1:] != term[:-1]) | (doc[1:] != doc[:-1])))
                    held.append((ids[w.first + part], n[part], term[heads], doc[heads] + docs, np.diff(np.append(heads, len(term)))))
                    docs += len(part)
                size += len(w.data)
        if held:
            yield segment(*(np.concatenate(x) for x in zip(*held, strict=True)))

    return work


def build_index(docs: DataFrame, folder: str, id_col: str, text: str = "text", segment_bytes: int = SEGMENT) -> None:
    """Writes the index of ``docs`` (integer ids) to ``folder``, which tasks must share."""
    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    rows.mapInArrow(_segments(segment_bytes), _SCHEMA).write.parquet(folder)


class Queries(NamedTuple):
    ids: np.ndarray
    terms: list[np.ndarray]  # of each query, as places in the vocabulary
    vocabulary: np.ndarray  # sorted fingerprints


def _distinct_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for w in words(batch["text"], spaces=SEPARATORS):
            found = [np.unique(w.hashes[a:b]).tobytes() for a, b in zip(w.bounds[:-1], w.bounds[1:], strict=True)]
            yield pa.RecordBatch.from_pydict({"id": batch["id"].slice(w.first, len(found)), "terms": pa.array(found, pa.binary())})


def read_queries(items: DataFrame) -> Queries:
    """A bounded number of queries (id, text) with their distinct terms."""
    rows = items.mapInArrow(_distinct_terms, "id bigint, terms binary").toArrow()
    terms = [np.frombuffer(x.as_buffer(), np.uint64) for x in rows["terms"]]
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *terms]))
    return Queries(rows["id"].to_numpy(), [np.searchsorted(vocabulary, x) for x in terms], vocabulary)


def places(terms: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted term is in the sorted ``terms``, -1 if it is not."""
    at = np.minimum(np.searchsorted(terms, wanted), len(terms) - 1)
    return np.where(terms[at] == wanted, at, -1)


def statistics(index: DataFrame, vocabulary: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Number of documents, number of their terms and, for each term, the documents that hold it."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(vocabulary) + 2, np.int64)
        for batch in batches:
            for sizes, terms, df in zip(*batch.columns, strict=True):
                sizes, terms, df = (np.frombuffer(x.as_buffer(), t) for x, t in ((sizes, "<i8"), (terms, "<u8"), (df, "<u4")))
                sums[-2:] += len(sizes), sizes.sum()
                at = places(terms, vocabulary)
                sums[:-2] += np.where(at >= 0, df[at], 0)
        some = np.flatnonzero(sums)
        yield pa.RecordBatch.from_pydict({"place": some, "n": sums[some]})

    found = index.select("sizes", "terms", "df").mapInArrow(work, "place bigint, n bigint").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    sums = np.zeros(len(vocabulary) + 2, np.int64)
    sums[found["place"].to_numpy()] = found["n"].to_numpy()
    return int(sums[-2]), int(sums[-1]), sums[:-2]


class Segment:
    """A segment opened for search."""

    def __init__(self, row: dict, vocabulary: np.ndarray, weight: np.ndarray, docs: int, total: int) -> None:
        for name, kind in _ARRAYS.items():
            setattr(self, name, np.frombuffer(row[name], kind))
        self.m = length_factor(self.sizes, docs, total)
        blocks = -(-self.df.astype(np.int64) // BLOCK)
        self.start = np.append(0, np.cumsum(blocks))  # of each list's blocks
        self.bounds = strength(self.top.astype(np.int64), self.m[self.first])
        self.list, self.weight = places(self.terms, vocabulary), weight
        self.bound = weight * np.where(self.list >= 0, np.maximum.reduceat(self.bounds, self.start[:-1])[self.list], 0)
        self.score, self.read = np.zeros(len(self.ids), np.int64), {}

    def unpacked(self, at: int, blocks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Documents and strengths of a list, or of some of its blocks."""
        if at in self.read:
            return self.read[at]
        df, kind = int(self.df[at]), LAYOUTS[self.layout[at]]
        data = np.frombuffer(self.postings, kind, df, int(self.at[at]))
        chosen = np.arange(self.start[at + 1] - self.start[at]) if blocks is None else blocks
        lengths = np.minimum(df - chosen * BLOCK, BLOCK)
        if blocks is not None:
            data = data[spans(chosen * BLOCK, lengths)]
        doc = np.repeat(self.first[self.start[at] + chosen].astype(np.int64), lengths) + data["doc"]
        found = doc, strength(data["tf"].astype(np.int64), self.m[doc])
        if blocks is None:
            self.read[at] = found
        return found

    def search(self, terms: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """(scores, ids) of all documents that may be among the best ``k``, given that those found so far have ``least`` or more."""
        terms = terms[np.argsort(-self.bound[terms], kind="stable")]
        terms = terms[self.bound[terms] > 0]
        left = np.append(np.cumsum(self.bound[terms][::-1])[::-1], 0)  # bound of each list and all after it
        score, i = self.score, 0
        score[:] = 0
        while i < len(terms) and left[i] >= least:  # essential lists
            doc, value = self.unpacked(self.list[terms[i]])
            score[doc] += self.weight[terms[i]] * value
            i += 1
            if len(score) >= k and left[i] > least:
                least = max(least, int(np.partition(score, -k)[-k]))
        found = np.flatnonzero(score)
        found = found[score[found] + left[i] >= least]
        for j in range(i, len(terms)):
            if not len(found):
                break
            at = self.list[terms[j]]
            first = self.first[self.start[at]:self.start[at + 1]]
            block = np.searchsorted(first, found, "right") - 1
            bound = np.where(block >= 0, self.bounds[self.start[at] + block], 0) * self.weight[terms[j]]
            open_ = score[found] + bound + left[j + 1] >= least
            found, block = found[open_], block[open_]
            doc, value = self.unpacked(at, np.unique(block[block >= 0]))
            if len(doc) and len(found):
                place = np.minimum(np.searchsorted(doc, found), len(doc) - 1)
                score[found] += np.where(doc[place] == found, value[place], 0) * self.weight[terms[j]]
            found = found[score[found] + left[j + 1] >= least]
        return score[found], self.ids[found]


def best(score: np.ndarray, doc: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores, equal ones by ascending document."""
    order = np.lexsort((doc, -score))[:k]
    return score[order], doc[order]


def search_index(index: DataFrame, queries: Queries, k: int) -> DataFrame:
    """(item_id, doc_id, score): each task's best ``k`` documents for every query."""
    docs, total, df = statistics(index, queries.vocabulary)
    weight = weights(df, docs)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        heaps = [(none, none)] * len(queries.ids)
        for batch in batches:
            for i in range(len(batch)):
                part = Segment({name: batch[name][i].as_buffer() for name in _ARRAYS}, queries.vocabulary, weight, docs, total)
                for q, terms in enumerate(queries.terms):
                    score, doc = heaps[q]
                    found = part.search(terms, k, int(score[-1]) if len(score) == k else 1)
                    if len(found[0]):
                        heaps[q] = best(np.append(score, found[0]), np.append(doc, found[1]), k)
        size = [len(x) for x, _ in heaps]
        if sum(size):
            yield pa.RecordBatch.from_pydict({"item_id": np.repeat(queries.ids, size), "doc_id": np.concatenate([x for _, x in heaps]),
                                              "score": np.concatenate([x for x, _ in heaps])})

    return index.mapInArrow(work, "item_id bigint, doc_id bigint, score bigint")


def search(index: DataFrame, items: DataFrame, id_col: str, text: str = "text", k: int = 50) -> DataFrame:
    """The ``k`` best documents of each item with a score above 0: item_id, rank, doc_id, score."""
    rows = items.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).cast("long").alias("id")).agg(F.min(F.col(text).cast("string")).alias("text"))
    passes = max(1, -(-rows.count() // ITEMS))
    found = None
    for i in range(passes):
        queries = read_queries(rows.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == i))
        part = search_index(index, queries, k)
        found = part if found is None else found.unionByName(part)
    return top_k_per_group(found, ["item_id"], [F.col("score").desc(), F.col("doc_id")], k).select("item_id", "rank", "doc_id", "score")


def rank_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 50 best documents for every benchmark item."""
    folder = work_root(spark, "lexical_index")
    build_index(table(spark, root, "documents"), folder, "doc_id")
    return search(spark.read.parquet(folder), table(spark, root, "benchmark"), "item_id")
