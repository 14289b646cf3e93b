"""Perplexity of texts under an interpolated modified Kneser-Ney bigram model.

Training counts word pairs of all given texts in two shuffles, both dealt by hash
so that a frequent word loads no single task:

1. pairs, summed per task first, meet by pair hash; each range is written as a sorted
   hash array with its counts;
2. what the pairs say about single words (count, distinct predecessors, distinct
   successors) meets by word hash and is written the same way.

The arrays lie in the session's shared folder. Scoring tasks map them into memory and
look up each slice of text in hash order, so they hold no copy of the model. Where the
folder is not a mounted one, each executor first copies the files into its own folder.

A text is its words (lower-cased A-Z, separated by ASCII white space) and one end token.
A null or empty text is the end token alone. With no training text, every token has the
uniform probability 1.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import by_part, packed_rows, part_of, partitions, remainder, table, unpacked
from marketlake.llm.words import Words, mix, pair, words
from marketlake.session import work_root

BEGIN, END = mix(np.array([1, 2], np.uint64))
FLUSH = 3_000_000  # word pairs a task holds before it hands them on
PAIR_FIELDS = ("count",)
WORD_FIELDS = ("count", "before", "total", "once", "twice", "more")


class Model(NamedTuple):
    folder: str
    parts: int
    tokens: int  # training tokens, ends included
    vocabulary: int  # distinct training tokens
    pairs: int  # distinct word pairs
    pair_discounts: tuple[float, ...]  # for counts of 0, 1, 2 and more
    word_discounts: tuple[float, ...]
    spare: float  # probability that the single-word discounts leave to all words alike


def with_ends(w: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(previous word, word, text) of every token, the end of each text included."""
    n = len(w.bounds) - 1
    token = np.insert(w.hashes, w.bounds[1:], END)
    text = np.repeat(np.arange(n), np.diff(w.bounds) + 1)
    before = np.empty_like(token)
    before[1:] = token[:-1]
    before[w.bounds[:-1] + np.arange(n)] = BEGIN
    return before, token, text


def summed(keys: np.ndarray, **values: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Sorted distinct keys and the sums of their values."""
    if not len(keys):
        return keys, values
    order = np.argsort(keys)
    keys = keys[order]
    heads = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[heads], {k: np.add.reduceat(v[order], heads) for k, v in values.items()}


def store_of(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a path or URI."""
    local = re.fullmatch(r"(?:file:/*(?=/))?(/.*)", folder)
    return (fs.LocalFileSystem(), local[1]) if local else fs.FileSystem.from_uri(folder)


def write_arrays(folder: str, name: str, **arrays: np.ndarray) -> None:
    """Writes each array, in its narrowest integer type, as a .npy file that gets its final name
    only once it is whole, so a repeated task does no harm."""
    store, path = store_of(folder)
    store.create_dir(path)
    for field, values in arrays.items():
        draft = f"{path}/.{name}.{field}.{uuid.uuid4().hex}"
        with store.open_output_stream(draft) as out:
            np.save(out, values.astype(np.min_scalar_type(int(values.max(initial=0)))) if field != "key" else values)
        store.move(draft, f"{path}/{name}.{field}.npy")


def _pairs(parts: int):
    def flush(before: list, token: list) -> Iterator[pa.RecordBatch]:
        u, v = np.concatenate(before), np.concatenate(token)
        key = pair(u, v)
        order = np.argsort(key)
        key = key[order]
        heads = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        count = np.diff(np.append(heads, len(key))).astype(np.int64)
        part, u, v = part_of(key[heads], parts), u[order[heads]], v[order[heads]]
        near = np.lexsort((u, part))  # equal neighbours compress well
        yield from packed_rows(part[near], u=u[near], v=v[near], count=count[near])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, token, held = [], [], 0
        for batch in batches:
            for w in words(batch["text"]):
                u, v, _ = with_ends(w)
                before.append(u)
                token.append(v)
                held += len(v)
                if held > FLUSH:
                    yield from flush(before, token)
                    before, token, held = [], [], 0
        if held:
            yield from flush(before, token)

    return work


def _pair_arrays(folder: str, parts: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = unpacked(batches, u=np.uint64, v=np.uint64, count=np.int64)
        if not len(got["u"]):
            return
        key = pair(got["u"], got["v"])
        order = np.argsort(key)
        key = key[order]
        heads = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        count = np.add.reduceat(got["count"][order], heads)
        u, v = got["u"][order[heads]], got["v"][order[heads]]
        key = key[heads]
        write_arrays(folder, f"pairs-{part_of(key[:1], parts)[0]}", key=key, count=count)
        ones, none = np.ones_like(count), np.zeros_like(count)
        second, of_second = summed(v, count=count, before=ones)
        first, of_first = summed(u, total=count, once=(count == 1) * ones, twice=(count == 2) * ones, more=(count > 2) * ones)
        either = np.union1d(first, second)
        at = {f: np.searchsorted(either, k) for f, k in (("first", first), ("second", second))}
        out = {}
        for side, sums in (("first", of_first), ("second", of_second)):
            for name, values in sums.items():
                out[name] = np.zeros(len(either), np.int64)
                out[name][at[side]] = values
        exact = np.array([np.count_nonzero(count == 3), np.count_nonzero(count == 4)])
        for rows in packed_rows(part_of(either, parts), word=either, **out):
            thrice = [exact.tobytes(), *[none[:0].tobytes()] * (len(rows) - 1)]
            yield rows.append_column("exact", pa.array(thrice, pa.binary()))

    return work


def _word_arrays(folder: str, parts: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = unpacked(batches, word=np.uint64, exact=np.int64, **dict.fromkeys(WORD_FIELDS, np.int64))
        exact, keys = got.pop("exact").reshape(-1, 2).sum(0), got.pop("word")
        if not len(keys):
            return
        keys, sums = summed(keys, **got)
        write_arrays(folder, f"words-{part_of(keys[:1], parts)[0]}", key=keys, **sums)
        spread = sums["before"]
        yield pa.RecordBatch.from_pydict({"sums": [[
            int(x) for x in (sums["count"].sum(), np.count_nonzero(sums["count"]), spread.sum(), sums["once"].sum(),
                             sums["twice"].sum(), *exact, *(np.count_nonzero(spread == k) for k in (1, 2, 3, 4)))]]})

    return work


def discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, ...]:
    """Modified Kneser-Ney discounts from the numbers of events seen one to four times; 0.5, 1 and 1.5 where those are too few."""
    if min(n1, n2, n3, n4) == 0:
        return 0.0, 0.5, 1.0, 1.5
    y = n1 / (n1 + 2 * n2)
    return 0.0, *(min(max(k - (k + 1) * y * b / a, 0.05 * k), 0.95 * k) for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))


def train(texts: DataFrame, text: str = "text", folder: str | None = None) -> Model:
    """Counts all rows of the column ``text`` and stores the model under ``folder`` (default: the session's shared folder)."""
    spark = texts.sparkSession
    folder, parts = folder or work_root(spark, "language-model"), partitions(spark)
    blobs = lambda *names: "part int, " + ", ".join(f"{n} binary" for n in names)
    pairs = texts.select(F.col(text).cast("string").alias("text")).mapInArrow(_pairs(parts), blobs("u", "v", "count"))
    found = by_part(pairs, parts, _pair_arrays(folder, parts), blobs("word", "total", "once", "twice", "more", "count", "before", "exact"))
    rows = by_part(found, parts, _word_arrays(folder, parts), "sums array<bigint>").collect()  # one row per range
    total = np.sum([r.sums for r in rows], 0) if rows else np.zeros(11, np.int64)
    tokens, vocabulary, distinct, *seen = (int(x) for x in total)
    off = discounts(*seen[4:])
    left = off[1] * seen[4] + off[2] * seen[5] + off[3] * (vocabulary - seen[4] - seen[5])
    return Model(folder, parts, tokens, vocabulary, distinct, discounts(*seen[:4]), off, left / distinct if distinct else 1.0)


class _Arrays:
    """The model's files, mapped when first needed."""

    def __init__(self, model: Model) -> None:
        store, path = store_of(model.folder)
        if not isinstance(store, fs.LocalFileSystem):
            local = f"{tempfile.gettempdir()}/{path.strip('/').rpartition('/')[2]}"
            if not os.path.isdir(local):
                draft = tempfile.mkdtemp(dir=tempfile.gettempdir())
                fs.copy_files(path, draft, source_filesystem=store, destination_filesystem=fs.LocalFileSystem())
                try:
                    os.rename(draft, local)
                except OSError:  # another worker of this executor was faster
                    local = local if os.path.isdir(local) else draft
            path = local
        self.path, self.parts, self.open = path, model.parts, {}

    def file(self, name: str) -> np.ndarray:
        if name not in self.open:
            path = f"{self.path}/{name}.npy"
            self.open[name] = np.load(path, mmap_mode="r") if os.path.exists(path) else np.zeros(0, np.uint64)
        return self.open[name]

    def find(self, table_name: str, keys: np.ndarray, fields: tuple[str, ...]) -> list[np.ndarray]:
        """Values of sorted keys; 0 where a key is absent."""
        out = [np.zeros(len(keys), np.int64) for _ in fields]
        part = part_of(keys, self.parts)
        edges = np.searchsorted(part, np.arange(self.parts + 1))
        for p in np.unique(part):
            a, b = edges[p], edges[p + 1]
            stored = self.file(f"{table_name}-{p}.key")
            if len(stored):
                at = np.minimum(np.searchsorted(stored, keys[a:b]), len(stored) - 1)
                hit = np.flatnonzero(stored[at] == keys[a:b])
                for values, field in zip(out, fields, strict=True):
                    values[a + hit] = self.file(f"{table_name}-{p}.{field}")[at[hit]]
        return out


def _score(model: Model):
    off = lambda table_, n: np.array(table_)[np.minimum(n, 3)]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays = _Arrays(model)
        for batch in batches:
            found = []
            for w in words(batch["text"], 2 << 20):
                u, v, text = with_ends(w)
                known, place = np.unique(np.concatenate([v, u]), return_inverse=True)
                here, previous = place[:len(v)], place[len(v):]
                count, before, total, once, twice, more = arrays.find("words", known, WORD_FIELDS)
                single = np.maximum(before - off(model.word_discounts, before), 0) / max(model.pairs, 1)
                single += model.spare / (model.vocabulary + 1)
                kept = np.ones(len(known))  # what a context leaves to the single-word probability
                seen = total > 0
                kept[seen] = (once * model.pair_discounts[1] + twice * model.pair_discounts[2] + more * model.pair_discounts[3])[seen] / total[seen]
                keys, of = np.unique(pair(u, v), return_inverse=True)
                times = arrays.find("pairs", keys, PAIR_FIELDS)[0][of]
                chance = np.maximum(times - off(model.pair_discounts, times), 0) / np.maximum(total[previous], 1)
                chance += kept[previous] * single[here]
                base = np.log10((count[here] + 1) / (model.tokens + model.vocabulary + 1))
                add = lambda x, n=len(w.bounds) - 1, text=text: np.bincount(text, x, n)
                found.append((np.diff(w.bounds) + 1, add(count[here] > 0).astype(np.int64), add(base), add(np.log10(chance))))
            if found:
                tokens, in_vocabulary, base, score = (np.concatenate(x) for x in zip(*found, strict=True))
                yield pa.RecordBatch.from_pydict({
                    "id": batch["id"], "n_tokens": tokens, "n_known": in_vocabulary, "base_score": base, "score": score,
                    "perplexity": 10 ** np.minimum(-score / tokens, 300)})

    return work


def score(docs: DataFrame, model: Model, id_col: str, text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, n_tokens, n_known (tokens seen in training), base_score (add-one
    single-word log10 probability), score (the model's log10 probability) and perplexity per token."""
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text).cast("string").alias("text"))
    out = rows.mapInArrow(_score(model), f"id {kind}, n_tokens bigint, n_known bigint, base_score double, score double, perplexity double")
    return out.withColumnRenamed("id", id_col)


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Scores every document with a model learnt from all documents outside one fold of seven."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(remainder("doc_id", 7) == 2, F.lit(False))
    model = train(docs.where(~held_out))
    return score(docs, model, "doc_id").select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score", "perplexity")
