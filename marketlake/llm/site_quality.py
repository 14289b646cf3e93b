"""Document quality from a text classifier and from the site a document comes from.

The classifier is a logistic regression on the shape of a text (capitals, symbols, repetition,
lengths) and on how many of its words belong to a list of words and word beginnings that labelled
bad documents use and good ones do not. It is fitted on at most ``SAMPLE`` labelled documents.

Its probabilities are summed over hosts and over paths within hosts. A host's share of good
documents is shrunk towards the global share, and a path's towards its host's: the fewer documents
and the less the sites differ, the more (empirical Bayes, prior strength by the method of moments).
A document's posterior odds are its own odds times those of its path over the global ones.

Null hosts and paths are values of their own; a null text counts as empty. Without labels of both
kinds the classifier gives every document the same probability and none is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import saved, table
from marketlake.llm.words import Words, affix, mix, words
from marketlake.operators.joins import join_hot

SAMPLE = 5_000  # labelled documents the classifier is fitted on
BROADCAST_SITES = 100_000  # paths whose shares are sent to every task; beyond, documents are dealt to them by hash
CLEAR = 6  # bad documents in the sample that a listed word is in, at least
_SYMBOLS = [*b"#%&*$!|<>{}[]=_^~@\\+"]


class Classifier(NamedTuple):
    listed: np.ndarray  # fingerprints of words and word beginnings, sorted
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray  # the constant last

    def good(self, shape: np.ndarray) -> np.ndarray:
        x = (shape - self.mean) / self.spread
        return 1 / (1 + np.exp(-np.clip(x @ self.weights[:-1] + self.weights[-1], -30, 30)))


def marks(w: Words) -> np.ndarray:
    """Per word the fingerprints of itself and of its first four and five bytes."""
    return np.stack([w.hashes, mix(affix(w, 4) + np.uint64(4 << 56)), mix(affix(w, 5) + np.uint64(5 << 56))])


def among(codes: np.ndarray, listed: np.ndarray) -> np.ndarray:
    """Which codes a sorted list holds."""
    return listed[np.minimum(np.searchsorted(listed, codes), len(listed) - 1)] == codes if len(listed) else np.zeros(codes.shape, bool)


def distinct_words(w: Words, text: np.ndarray) -> np.ndarray:
    """Position of one occurrence of each word of each text, text by text."""
    order = np.lexsort((w.hashes, text))
    word, text = w.hashes[order], text[order]
    return order[np.append(True, (word[1:] != word[:-1]) | (text[1:] != text[:-1]))[:len(order)]]


def shapes(w: Words, listed: np.ndarray) -> np.ndarray:
    """One row of numbers per text."""
    n, size = np.diff(w.bounds), np.maximum(np.diff(w.offsets), 1)
    text = np.repeat(np.arange(len(n)), n)
    some = np.maximum(n, 1)
    kind = np.zeros(256, np.uint8)
    kind[65:91], kind[48:58], kind[_SYMBOLS] = 1, 2, 3
    kinds = kind[w.data]
    place = np.repeat(np.arange(len(n)), np.diff(w.offsets))
    share = [np.bincount(place[kinds == k], minlength=len(n)) / size for k in (1, 2, 3)]
    own = distinct_words(w, text)
    distinct = np.bincount(text[own], minlength=len(n))
    again = np.append(False, (w.hashes[1:] == w.hashes[:-1]) & (text[1:] == text[:-1]))[:len(text)]
    bad = np.bincount(text[own][among(marks(w)[:, own], listed).any(0)], minlength=len(n))
    return np.stack([*share, *(np.minimum(x * 8, 1) for x in share), np.log1p(n), distinct / some, np.minimum(distinct / some * 5, 1),
                     np.bincount(text[again], minlength=len(n)) / some, size / some / 10, np.log1p(bad), np.minimum(bad, 1)], 1)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        good = batch["good"].to_pylist()
        for w in words(batch["text"]):
            plain, text = shapes(w, np.zeros(0, np.uint64)), np.repeat(np.arange(len(w.bounds) - 1), np.diff(w.bounds))
            own = distinct_words(w, text)
            codes, edges = marks(w)[:, own], np.searchsorted(text[own], np.arange(len(w.bounds)))
            for i, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
                yield pa.RecordBatch.from_pydict({"good": [good[w.first + i]], "words": [codes[:, a:b].tobytes()], "shape": [plain[i].tobytes()]})


def fit(docs: DataFrame, labels: DataFrame, id_col: str, good: Column, text: str = "text") -> Classifier:
    """``labels``: (id, ...) with ``good`` an expression over its columns."""
    picked = labels.select(F.col(id_col).alias("id"), good.alias("good")).dropna().dropDuplicates(["id"]).orderBy(F.xxhash64("id")).limit(SAMPLE)
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text).cast("string").alias("text")).join(F.broadcast(picked), "id")
            .dropDuplicates(["text"]).select("good", "text").mapInArrow(_features, "good boolean, words binary, shape binary").toArrow())
    is_good = np.array(rows["good"].to_pylist(), bool)
    if not is_good.any() or is_good.all():
        return Classifier(np.zeros(0, np.uint64), np.zeros(13), np.ones(13), np.append(np.zeros(13), 2.0))
    used = [np.frombuffer(x.as_buffer(), np.uint64).reshape(3, -1) for x in rows["words"]]
    fold = np.arange(len(used)) % 2
    joined = lambda own: np.concatenate([np.zeros(0, np.uint64), *(np.unique(used[i]) for i in np.flatnonzero(own))])

    def clear(own: np.ndarray) -> np.ndarray:
        """Words of at least CLEAR bad documents and hardly any good one."""
        bad, n = np.unique(joined(own & ~is_good), return_counts=True)
        bad, n = bad[n >= CLEAR * own.mean()], n[n >= CLEAR * own.mean()]
        seen = joined(own & is_good)
        seen = seen[among(seen, bad)]
        return bad[np.bincount(np.searchsorted(bad, seen), minlength=len(bad)) <= 0.02 * n]

    shape = np.stack([np.frombuffer(x.as_buffer()) for x in rows["shape"]])
    for half in (0, 1):  # counted with the other half's list, so that the weights are honest
        listed = clear(fold != half)
        for i in np.flatnonzero(fold == half):
            bad = np.count_nonzero(among(used[i], listed).any(0))
            shape[i, -2:] = np.log1p(bad), min(bad, 1)
    mean, spread = shape.mean(0), shape.std(0) + 1e-6
    x, weights = np.column_stack([(shape - mean) / spread, np.ones(len(shape))]), np.zeros(shape.shape[1] + 1)
    for _ in range(30):  # Newton's method with a small ridge
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        ridge = 1e-3 * len(x) * np.append(np.ones(x.shape[1] - 1), 0)
        step = np.linalg.solve((x.T * (p * (1 - p) + 1e-9)) @ x + np.diag(ridge + 1e-9), x.T @ (is_good - p) - ridge * weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return Classifier(clear(np.ones(len(used), bool)), mean, spread, weights)


def document_evidence(text: Column, model: Classifier) -> Column:
    """Probability that a text is good, by the text alone."""
    def work(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(np.concatenate([np.zeros(0), *(model.good(shapes(w, model.listed)) for w in words(texts))]))

    work.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(work, "double")(text.cast("string"))


def _strength(groups: DataFrame, prior: Column) -> float:
    """How many documents a prior is worth, from how far group shares spread beyond chance."""
    share = F.col("good") / F.col("n")
    r = groups.agg(F.sum("n").alias("n"), F.count("*").alias("k"), F.avg(prior * (1 - prior)).alias("chance"),
                   (F.sum(F.col("n") * (share - prior) ** 2) / F.sum("n")).alias("spread")).first()
    beyond = (r.spread or 0) - (r.chance or 0) * r.k / max(r.n or 0, 1)
    return float(min(max((r.chance or 0) / beyond - 1, 1.0), 1e6)) if beyond > 0 else 1e6


def site_shares(evidence: DataFrame) -> tuple[DataFrame, float]:
    """From (host, path, p): each path's shrunk share of good documents, and the global share."""
    paths = saved(evidence.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("p").alias("good")))
    hosts = saved(paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good")))
    total = hosts.agg(F.sum("good") / F.sum("n")).first()[0]
    overall = min(max(0.5 if total is None else total, 1e-6), 1 - 1e-6)
    worth = _strength(hosts, F.lit(overall))
    host = hosts.select(F.col("host").alias("of"), ((F.col("good") + worth * overall) / (F.col("n") + worth)).alias("host_share"))
    within = saved(paths.join(host, F.col("host").eqNullSafe(F.col("of"))).drop("of"))
    worth = _strength(within, F.col("host_share"))
    share = (F.col("good") + worth * F.col("host_share")) / (F.col("n") + worth)
    return within.select("host", "path", "host_share", share.alias("path_share")), overall


def posterior(p: Column, path_share: Column, overall: float) -> Column:
    odds = lambda x: x / (1 - x)
    bounded = lambda x: F.greatest(F.least(x, F.lit(1 - 1e-12)), F.lit(1e-12))
    both = odds(bounded(p)) * odds(bounded(path_share)) / odds(F.lit(overall))
    return both / (1 + both)


def with_quality(docs: DataFrame, model: Classifier, host: str, path: str, text: str = "text", columns: Sequence[str] | None = None) -> DataFrame:
    """(row, evidence, host_share, path_share, quality): each row of ``docs`` as a struct, with its probabilities of being good.

    ``columns`` are those of ``docs`` that the struct holds, all by default. Without the text among them, the
    classifier's results are stored, so that every text is read and judged once. Repeated rows count each."""
    columns = docs.columns if columns is None else columns
    site = F.struct(F.col(host).alias("host"), F.col(path).alias("path"))  # structs match where both hold a null
    rows = docs.select(F.struct(*columns).alias("row"), site.alias("site"), document_evidence(F.col(text), model).alias("p"))
    if text not in columns:
        rows = saved(rows)
    shares, overall = site_shares(rows.select("site.*", "p"))
    shares = saved(shares.select(F.struct("host", "path").alias("site"), "host_share", "path_share"))
    small = shares.count() <= BROADCAST_SITES
    found = rows.join(F.broadcast(shares), "site") if small else join_hot(rows, shares, "site", ["row"])
    return found.select("row", F.col("p").alias("evidence"), "host_share", "path_share", posterior(F.col("p"), F.col("path_share"), overall).alias("quality"))


def fit_documents(spark: SparkSession, root: str) -> Classifier:
    """The classifier for good, non-toxic documents from the labelled ones."""
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    return fit(table(spark, root, "documents"), table(spark, root, "labels"), "doc_id", good)


def classify_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's evidence, its site's shares, its posterior quality and whether it is kept."""
    docs = table(spark, root, "documents").select("doc_id", "text", "source", "lang")
    found = with_quality(docs, fit_documents(spark, root), "source", "lang", columns=["doc_id"])
    return found.select("row.doc_id", "evidence", "host_share", "path_share", "quality", (F.col("quality") >= 0.5).alias("kept"))
