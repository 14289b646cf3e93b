"""Deletes runs of lines that repeat earlier ones, within or across documents.

Documents are sequences of line ids, and a suffix is the sequence from one line to the end of
its document. Prefix doubling names the first 1, 2, 4, ... lines of every suffix: the name of
2n lines is the fingerprint of two names of n lines. As names are fingerprints and not ranks,
doubling needs no shuffle. Any number of lines is then named by two overlapping powers of two.

Sorting suffixes by the name of just so many lines as hold ``min_words`` words puts those
that share them side by side: an interval of the suffix array whose common prefix is at least
that long. Its first suffix in (document, line) order is the original; in the others those
lines are copies. The same is done backwards, for the lines before each line end. Every line
of a maximal repeated run of ``min_words`` words lies in one of its forward or backward
windows, so their union is exactly the maximal repeated runs.

Lines are compared by their words (A-Z lower-cased, white space ignored); lines without words
are skipped and stay. Null and empty texts, and rows without an id, come back unchanged.
Repeated rows, of equal id and text, count as one document and all come back alike. Rows that
share only their id are documents of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from marketlake.llm.common import by_part, packed_rows, part_of, partitions, table, unpacked
from marketlake.llm.words import Words, mix, pair, words

FLUSH = 2_000_000  # windows a task holds before it hands them on
_BLANKS = " \t\n\v\f\r"


def line_ids(w: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(id, number of words, text) of every line that has words."""
    if not len(w.hashes):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    breaks = np.union1d(np.flatnonzero(w.data == 10), w.offsets[1:-1])
    line = np.searchsorted(breaks, w.starts, "right")
    heads = np.flatnonzero(np.diff(line, prepend=-1))
    size = np.diff(np.append(heads, len(line)))
    place = (np.arange(len(line)) - np.repeat(heads, size)).astype(np.uint64)
    ids = mix(np.add.reduceat(mix(w.hashes + place * np.uint64(0x9E3779B97F4A7C15)), heads))
    return ids, size, np.searchsorted(w.bounds, heads, "right") - 1


def windows(ids: np.ndarray, size: np.ndarray, text: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(name, first line, line after the last) of the shortest windows of ``min_words`` words from and up to each line."""
    n = len(ids)
    total = np.append(0, np.cumsum(size))
    line = np.arange(n)
    to = np.searchsorted(total, total[:-1] + min_words)
    since = np.searchsorted(total, total[1:] - min_words, "right") - 1
    forward = np.flatnonzero((to <= n) & (text[np.minimum(to, n) - 1] == text))
    backward = np.flatnonzero((since >= 0) & (text[np.maximum(since, 0)] == text))
    spans = np.unique(np.concatenate([np.stack([forward, to[forward]], 1), np.stack([since[backward], line[backward] + 1], 1)]), axis=0)
    first, last = spans[:, 0], spans[:, 1]
    length = last - first
    names, level, done = np.zeros(len(spans), np.uint64), ids, 1
    while len(spans) and done <= length.max():
        own = np.flatnonzero((length >= done) & (length < 2 * done))
        names[own] = pair(pair(level[first[own]], level[last[own] - done]), length[own].astype(np.uint64))
        level, done = pair(level[:-done], level[done:]) if len(level) > done else level[:0], 2 * done
    return names, first, last


def originals(name: np.ndarray, *place: np.ndarray) -> np.ndarray:
    """Which of the sorted windows lie where the first one of their name does."""
    if not len(name):
        return np.zeros(0, bool)
    head = np.maximum.accumulate(np.where(np.append(True, name[1:] != name[:-1]), np.arange(len(name)), 0))
    return np.logical_and.reduce([x == x[head] for x in place])


def _search(parts: int, min_words: int):
    def flush(held: list) -> Iterator[pa.RecordBatch]:
        name, doc, row, first, last = (np.concatenate(x) for x in zip(*held, strict=True))
        order = np.lexsort((first, row, doc, name))
        name, doc, row, first, last = name[order], doc[order], row[order], first[order], last[order]
        copy = ~originals(name, doc, row, first)  # copies known here go where their document's hash sends them
        part = part_of(np.where(copy, mix(doc.astype(np.uint64)), name), parts)
        order = np.argsort(part, kind="stable")
        yield from packed_rows(part[order], name=name[order], doc=doc[order], row=row[order], first=first[order], last=last[order], copy=copy[order])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            docs, rows = batch["id"].to_numpy(), batch["row"].to_numpy()
            for w in words(batch["text"]):
                ids, size, text = line_ids(w)
                name, first, last = windows(ids, size, text, min_words)
                if len(name):
                    start = np.searchsorted(text, text[first])  # lines count from the start of their document
                    held.append((name, docs[w.first + text[first]], rows[w.first + text[first]], (first - start).astype(np.int32), (last - start).astype(np.int32)))
                    n += len(name)
                if n > FLUSH:
                    yield from flush(held)
                    held, n = [], 0
        if n:
            yield from flush(held)

    return work


def _copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    got = unpacked(batches, name=np.uint64, doc=np.int64, row=np.int64, first=np.int32, last=np.int32, copy=np.bool_)
    open_ = np.flatnonzero(~got["copy"])
    order = open_[np.lexsort([got[k][open_] for k in ("first", "row", "doc", "name")])]
    later = order[~originals(*(got[k][order] for k in ("name", "doc", "row", "first")))]
    found = np.union1d(later, np.flatnonzero(got["copy"]))
    yield pa.RecordBatch.from_pydict({k: got[k][found] for k in ("doc", "row", "first", "last")})


def row_hash(text: Column) -> Column:
    return F.xxhash64(text.cast("string"))


def repeated_runs(docs: DataFrame, id_col: str, text: str = "text", min_words: int = 50) -> DataFrame:
    """(doc, row, runs): for each document with copied lines, (first, last) of windows that cover them; lines with words count from 0.

    ``row`` is :func:`row_hash` of the document's text, which tells rows apart that share an id."""
    parts = partitions(docs.sparkSession)
    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text).cast("string").alias("text"), row_hash(F.col(text)).alias("row"))
    found = rows.mapInArrow(_search(parts, min_words), "part int, name binary, doc binary, row binary, first binary, last binary, copy binary")
    return (by_part(found, parts, _copies, "doc bigint, row bigint, first int, last int")
            .groupBy("doc", "row").agg(F.collect_list(F.struct("first", "last")).alias("runs")))


def _keep(text: str, runs: list) -> tuple[str, int]:
    lines = text.split("\n")
    numbers = [i for i, x in enumerate(lines) if x.strip(_BLANKS)]
    gone = np.zeros(len(numbers) + 1, np.int64)
    for r in runs:
        gone[r["first"]] += 1
        gone[r["last"]] -= 1
    drop = {i for i, x in zip(numbers, np.cumsum(gone), strict=False) if x}
    return "\n".join(x for i, x in enumerate(lines) if i not in drop), len(drop)


@F.pandas_udf(StructType([StructField("text", StringType()), StructField("removed", IntegerType())]))
def _without(text: pd.Series, runs: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([(t, 0) if r is None else _keep(t, r) for t, r in zip(text, runs, strict=True)], columns=["text", "removed"])


def drop_repeated_lines(docs: DataFrame, id_col: str, text: str = "text", min_words: int = 50, removed: str | None = None) -> DataFrame:
    """``docs`` with later copies of repeated line runs deleted from ``text``; column ``removed``, if named, counts the deleted lines."""
    runs = repeated_runs(docs, id_col, text, min_words)
    whole = docs.select(F.struct(*docs.columns).alias("whole"))
    joined = whole.join(runs, (F.col(f"whole.{id_col}") == runs["doc"]) & (row_hash(F.col(f"whole.{text}")) == runs["row"]), "left")
    cut = joined.select("whole", _without(F.col(f"whole.{text}").cast("string"), "runs").alias("cut"))
    columns = [F.col("cut.text").alias(c) if c == text else F.col(f"whole.{c}") for c in docs.columns if c != removed]
    return cut.select(*columns, *([F.col("cut.removed").alias(removed)] if removed else []))


def deduplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without its copied line runs of 50 words or more, and how many lines went."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs, "doc_id", removed="removed_lines")
