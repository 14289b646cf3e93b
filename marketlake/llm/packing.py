"""Packs tokenized documents into fixed-length training sequences, one pass per partition.

Each partition keeps at most ``windows`` sequences open. What is left of a document after
its whole sequences goes into the open sequence it fits best. When it fits none and no
further one may be opened, its head fills up the fullest, which is emitted, and the rest is
placed anew. At its end a partition pours its open sequences together, so that at most one
stays part-filled. Those leftovers merge in groups of ``MERGE`` partitions, level by level,
until one is left; it alone is padded.

A null or empty text is the end token alone. Repeated rows are packed as often as they occur.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlake.llm.common import saved, table
from marketlake.llm.language_model import END, with_ends
from marketlake.llm.words import words

MERGE = 256
KNOWN = 600_000  # distinct words at which a worker forgets those it has not met again
ROWS = 1024  # pieces handed back at once: 8 MB of ids at most


class Piece(NamedTuple):
    doc: int
    start: int  # ids of the document before this piece
    ids: np.ndarray
    total: int  # ids of the document


class WordIds:
    """Token ids of words, encoded once per distinct word while it is kept.

    For tokenizers that lower-case, drop white space and encode each word by itself. Words that come back are
    kept, so memory does not grow with the many words that occur once."""

    def __init__(self, definition: str, end_id: int) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_str(definition)
        self.keys, self.ids = np.array([END]), np.array([end_id], np.uint32)
        self.start, self.length = np.array([0]), np.array([1])
        self.again = np.array([False])  # met in a later slice than the one it was learned from

    def ids_of(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words at these places in a row, and where each word's end."""
        length = self.length[at]
        ends = np.cumsum(length)
        return self.ids[np.repeat(self.start[at] - (ends - length), length) + np.arange(ends[-1])], ends

    def forget(self) -> None:
        """Drops the words not met again since the last time."""
        kept = np.flatnonzero(self.again | (self.keys == END))
        self.ids, ends = self.ids_of(kept)
        self.keys, self.length, self.again = self.keys[kept], self.length[kept], np.zeros(len(kept), bool)
        self.start = ends - self.length

    def learn(self, keys: np.ndarray, texts: list[str]) -> None:
        found = [x.ids for i in range(0, len(texts), 8192) for x in self.tokenizer.encode_batch_fast(texts[i:i + 8192], add_special_tokens=False)]
        length = np.array([len(x) for x in found])
        start = len(self.ids) + np.cumsum(length) - length
        self.ids = np.concatenate([self.ids, np.fromiter((i for x in found for i in x), np.uint32, int(length.sum()))])
        at = np.searchsorted(self.keys, keys)
        self.keys, self.start, self.length, self.again = (np.insert(a, at, b) for a, b in (
            (self.keys, keys), (self.start, start), (self.length, length), (self.again, False)))

    def texts(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, with the end id."""
        for w in words(column):
            if len(self.keys) > KNOWN:
                self.forget()
            distinct, first = np.unique(w.hashes, return_index=True)
            at = np.minimum(np.searchsorted(self.keys, distinct), len(self.keys) - 1)
            known = self.keys[at] == distinct
            self.again[at[known]] = True
            new = np.flatnonzero(~known)
            if len(new):
                raw = w.data.tobytes()
                self.learn(distinct[new], [raw[a:b].decode() for a, b in zip(w.starts[first[new]], w.ends[first[new]], strict=True)])
            _, token, text = with_ends(w)
            flat, ends = self.ids_of(np.searchsorted(self.keys, token))
            yield from np.split(flat, ends[np.flatnonzero(np.diff(text))])


@lru_cache(maxsize=1)
def word_ids(definition: str, end_id: int) -> WordIds:
    """Kept between the tasks of a Python worker, since they meet mostly the same words."""
    return WordIds(definition, end_id)


class Packer:
    def __init__(self, size: int, windows: int) -> None:
        self.size, self.windows, self.open = size, windows, []  # open: [free, pieces]

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Places a piece; yields the sequences this fills."""
        while len(piece.ids):
            n = len(piece.ids)
            if n >= self.size:
                head, piece = self.cut(piece, self.size)
                yield [head]
                continue
            fits = [w for w in self.open if w[0] >= n]
            if fits:
                best = min(fits, key=lambda w: w[0])
            elif len(self.open) < self.windows:
                best = [self.size, []]
                self.open.append(best)
            else:
                best = min(self.open, key=lambda w: w[0])
            head, piece = self.cut(piece, best[0])
            best[1].append(head._replace(ids=head.ids.copy()))  # a view would keep the ids of all its neighbours
            best[0] -= len(head.ids)
            if not best[0]:
                self.open = [w for w in self.open if w is not best]
                yield best[1]

    @staticmethod
    def cut(piece: Piece, n: int) -> tuple[Piece, Piece]:
        return piece._replace(ids=piece.ids[:n]), piece._replace(ids=piece.ids[n:], start=piece.start + min(n, len(piece.ids)))

    def merge(self) -> Iterator[list[Piece]]:
        """Pours the open sequences together until at most one is left."""
        rest, self.open, self.windows = self.open, [], 1
        for _, pieces in rest:
            for piece in pieces:
                yield from self.add(piece)


def _pack(size: int, windows: int, level: int, pieces_of, keep_ids: bool, last: bool):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, rows = Packer(size, windows), []
        number = (level << 56) | (TaskContext.get().partitionId() << 32)

        def put(sequence: list[Piece], full: bool = True) -> None:
            nonlocal number
            offset = 0
            for p in sequence:
                raw = p.ids.astype("<u4").tobytes()
                rows.append((p.doc, p.start, len(p.ids), zlib.crc32(raw), p.total, number, offset, raw if keep_ids or not full else None, full))
                offset += len(p.ids)
            number += 1

        def flush() -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True))
            rows.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _TYPES, strict=True)], _NAMES)

        for batch in batches:
            for piece in pieces_of(batch):
                for sequence in packer.add(piece):
                    put(sequence)
                if len(rows) >= ROWS:
                    yield flush()
        for sequence in packer.merge():
            put(sequence)
        for _, pieces in packer.open:
            put(pieces, last)
        if rows:
            yield flush()

    return work


_NAMES = ["doc", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids", "full"]
_TYPES = [pa.int64()] * 7 + [pa.binary(), pa.bool_()]
_SCHEMA = ", ".join(f"{n} bigint" for n in _NAMES[:7]) + ", ids binary, full boolean"


def pack(docs: DataFrame, tokenizer: str, id_col: str, text: str = "text", end_id: int = 1, size: int = 2048,
         windows: int = 64, keep_ids: bool = True) -> DataFrame:
    """One row per piece: its document (an integer id), start, length, ids_crc32, doc_tokens, sequence_id, its offset
    there and, with ``keep_ids``, ids (little-endian unsigned 32-bit).

    ``tokenizer``: path of a tokenizer file on Spark's driver; its content travels with the tasks."""
    definition = Path(tokenizer).read_text(encoding="utf-8")

    def of_texts(batch: pa.RecordBatch) -> Iterator[Piece]:
        for doc, ids in zip(batch["doc"].to_pylist(), word_ids(definition, end_id).texts(batch["text"]), strict=True):
            yield Piece(doc, 0, ids, len(ids))

    def of_leftovers(batch: pa.RecordBatch) -> Iterator[Piece]:
        for r in batch.to_pylist():
            yield Piece(r["doc"], r["start"], np.frombuffer(r["ids"], "<u4"), r["doc_tokens"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text).cast("string").alias("text"))
    parts, level = rows.rdd.getNumPartitions(), 0
    packed = saved(rows.mapInArrow(_pack(size, windows, 0, of_texts, keep_ids, parts <= 1), _SCHEMA))
    done = packed.where("full")
    while parts > 1:
        parts, level = -(-parts // MERGE), level + 1
        packed = saved(packed.where("not full").coalesce(parts).mapInArrow(
            _pack(size, windows, level, of_leftovers, keep_ids, parts <= 1), _SCHEMA))
        done = done.unionByName(packed.where("full"))
    return done.drop("full", *([] if keep_ids else ["ids"])).withColumnRenamed("doc", id_col)


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in sequences of 2048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(table(spark, root, "documents"), path, "doc_id", keep_ids=False)
