"""Language of every word, and from them of every text, by a linear-chain conditional random field.

A word's features are its first and last one to four bytes, its byte trigrams and itself (the
lexicon), each hashed to a row of weights with one column per language. Transitions between the
languages of neighbouring words are learnt as well, from training chains spliced from documents of
different languages, so that the model follows switches inside a text. Forward-backward gives each
word's probabilities. A text's language has the largest mean over its words; that mean is its score.
Scripts without spaces make whole paragraphs one word, so words of more than ``PIECE`` bytes are cut
into several.

Chains have at most ``CHAIN`` words; longer texts are several. Null texts and texts without a
letter are ``und`` with score 0. The model is fitted on at most ``SAMPLE`` documents a language.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.common import remainder, table
from marketlake.llm.words import Words, affix, lowered, mix, words

SAMPLE = 300
CHAIN = 64
ROWS = 1 << 17
PIECE = 48  # bytes


class Tagger(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # ROWS x languages
    moves: np.ndarray  # score of a language following another


def spread(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of these sizes, laid end to end: each member's group, and its place there."""
    return np.repeat(np.arange(len(sizes)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def pieces_of(w: Words) -> Words:
    """The words, with long ones cut between characters into pieces of about ``PIECE`` bytes."""
    count = -(-(w.ends - w.starts) // PIECE)
    if count.max(initial=0) < 2:
        return w
    word, place = spread(count)
    starts, ends = w.starts[word] + place * PIECE, w.ends[word]
    for _ in range(3):  # back to the first byte of a character
        starts -= (place > 0) & (w.data[starts] & 0xC0 == 0x80)
    ends[:-1] = np.where(place[1:] > 0, starts[1:], ends[:-1])
    hashes, cut = w.hashes[word], np.flatnonzero(count[word] > 1)
    sizes = (ends - starts)[cut]
    piece, at = spread(sizes)
    values = mix(lowered(w.data)[starts[cut][piece] + at].astype(np.uint64) + (at.astype(np.uint64) + np.uint64(1) << np.uint64(8)))
    hashes[cut] = mix(np.add.reduceat(values, np.cumsum(sizes) - sizes))
    return w._replace(hashes=hashes, bounds=np.append(0, np.cumsum(count))[w.bounds], starts=starts, ends=ends)


def features(w: Words, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of weights for the words at positions ``own``, and which of these words each row is for."""
    part = w._replace(hashes=w.hashes[own], starts=w.starts[own], ends=w.ends[own])
    rows, first, last = [part.hashes], affix(part, 4), affix(part, 4, end=True)
    for n in range(1, 5):
        below = np.uint64((1 << 8 * n) - 1)
        rows += [mix((first & below) + np.uint64(n << 56)), mix((last & below) + np.uint64(n + 4 << 56))]
    word, place = spread(np.maximum(part.ends - part.starts - 3, 0))  # the first trigram is among the first bytes
    data, at = lowered(w.data), part.starts[word] + place + 1
    inner = sum(data[at + i].astype(np.uint64) << np.uint64(8 * i) for i in range(3))
    owner = np.concatenate([np.tile(np.arange(len(own)), len(rows)), word])
    return (np.concatenate([*rows, mix(inner + np.uint64(9 << 56))]) % np.uint64(ROWS)).astype(np.int32), owner


def forward_backward(score: np.ndarray, moves: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of each chain's labels, and the expected number of each move; chains x places x labels."""
    emit, step = np.exp(score - score.max(2, keepdims=True)), np.exp(moves)
    ahead, back = np.empty_like(emit), np.ones_like(emit)
    norm = lambda x: x / x.sum(1, keepdims=True)
    ahead[:, 0] = norm(emit[:, 0])
    for t in range(1, emit.shape[1]):
        ahead[:, t] = norm(ahead[:, t - 1] @ step * emit[:, t])
    for t in range(emit.shape[1] - 2, -1, -1):
        back[:, t] = np.where(inside[:, t + 1, None], norm((back[:, t + 1] * emit[:, t + 1]) @ step.T), 1.0)
    both = ahead * back
    both /= both.sum(2, keepdims=True)
    expected = np.zeros_like(moves)
    for t in range(1, emit.shape[1]):
        pairs = ahead[:, t - 1, :, None] * step * (back[:, t] * emit[:, t])[:, None, :]
        expected += (pairs / pairs.sum((1, 2), keepdims=True) * inside[:, t, None, None]).sum(0)
    return both, expected


def summed(values: np.ndarray, rows: np.ndarray, group: np.ndarray, groups: int) -> np.ndarray:
    """The sum of these rows of ``values`` in each group."""
    return np.stack([np.bincount(group, values[rows, y], groups) for y in range(values.shape[1])], 1)


def fit(docs: DataFrame, id_col: str, lang: str = "lang", text: str = "text", rounds: int = 40) -> Tagger:
    """Learns from the rows with a language."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    picked = (docs.select(F.col(id_col).alias("id"), F.col(lang).alias("lang")).dropna()
              .withColumn("n", F.row_number().over(order)).where(F.col("n") <= SAMPLE).select("id", F.col("lang").alias("known")))
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text).cast("string").alias("text")).join(F.broadcast(picked), "id")
            .dropna().orderBy("id").select("known", "text").toArrow().combine_chunks())
    languages = sorted(set(rows["known"].to_pylist()))
    k, rng = len(languages), np.random.default_rng(1)
    weights, moves = np.zeros((ROWS, k)), np.zeros((k, k))
    index, found, pieces = {x: i for i, x in enumerate(languages)}, [], []
    label = np.array([index[x] for x in rows["known"].to_pylist()], np.int64)
    at = 0
    for w in map(pieces_of, words(rows["text"].combine_chunks()) if k > 1 else ()):
        used, word = features(w, np.arange(len(w.hashes)))
        found.append((used[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(w.hashes))))
        for i, (a, b) in enumerate(zip(w.bounds[:-1], w.bounds[1:], strict=True)):
            cuts = [a, *np.unique(rng.integers(a, b, (b - a) // 30)), b] if b > a else []
            pieces += [(at + c, at + d, label[w.first + i]) for c, d in zip(cuts[:-1], cuts[1:], strict=True)]
        at += len(w.hashes)
    if at < CHAIN:
        return Tagger(languages, weights, moves)
    rows_of, sizes = (np.concatenate(x) for x in zip(*found, strict=True))
    heads = np.cumsum(sizes) - sizes
    pieces = [pieces[i] for i in rng.permutation(len(pieces))]
    order = np.concatenate([np.arange(a, b) for a, b, _ in pieces])[:at // CHAIN * CHAIN].reshape(-1, CHAIN)
    truth = np.concatenate([np.full(b - a, y) for a, b, y in pieces])[:order.size].reshape(order.shape)
    truth, past, past_moves = np.eye(k)[truth], np.full((ROWS, k), 1e-3), np.full((k, k), 1e-3)
    for i in range(rounds):
        own = np.arange(i % 4, len(order), 4) if len(order) > 400 else np.arange(len(order))
        chosen = order[own].ravel()
        word, place = spread(sizes[chosen])
        used = rows_of[heads[chosen][word] + place]
        score = summed(weights, used, word, len(chosen)).reshape(len(own), CHAIN, k)
        both, expected = forward_backward(score, moves, np.ones((len(own), CHAIN), bool))
        off = truth[own] - both
        slope = summed(off.reshape(-1, k), word, used, ROWS)
        slope -= 0.01 * weights
        seen = np.einsum("stx,sty->xy", truth[own, :-1], truth[own, 1:])
        past += slope**2
        past_moves += (seen - expected) ** 2
        weights += 0.3 * slope / np.sqrt(past)
        moves += 0.3 * (seen - expected) / np.sqrt(past_moves)
    return Tagger(languages, weights.astype(np.float32), moves.astype(np.float32))


def word_languages(w: Words, model: Tagger) -> np.ndarray:
    """Probabilities of each word's language."""
    n, k = np.diff(w.bounds), len(model.languages)
    _, own, place = np.unique(w.hashes, return_index=True, return_inverse=True)
    score = summed(model.weights, *features(w, own), len(own))
    within = np.arange(len(w.hashes)) - np.repeat(w.bounds[:-1], n)
    chains = -(-n // CHAIN)
    row, column = np.repeat(np.cumsum(chains) - chains, n) + within // CHAIN, within % CHAIN
    grid, inside = np.zeros((int(chains.sum()), CHAIN, k), np.float32), np.zeros((int(chains.sum()), CHAIN), bool)
    grid[row, column], inside[row, column] = score[place], True
    return forward_backward(grid, model.moves, inside)[0][row, column]


def languages_of(text: Column, model: Tagger) -> Column:
    """(lang, score) of each text."""
    def work(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            best, mean = [np.zeros(0, np.int64)], [np.zeros(0)]
            for w in map(pieces_of, words(texts)):
                n = len(w.bounds) - 1
                share = np.zeros((n, len(model.languages)))
                if len(w.hashes):
                    text_of, chance = np.repeat(np.arange(n), np.diff(w.bounds)), word_languages(w, model)
                    for y in range(share.shape[1]):
                        share[:, y] = np.bincount(text_of, chance[:, y], n)
                share /= np.maximum(np.diff(w.bounds), 1)[:, None]
                best.append(share.argmax(1))
                mean.append(np.clip(share.max(1), 0, 1))
            names = pa.array(model.languages, pa.string()).take(pa.array(np.concatenate(best)))
            yield pa.StructArray.from_arrays([names, pa.array(np.concatenate(mean))], ["lang", "score"])

    work.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    found = F.arrow_udf(work, "lang string, score double")(text.cast("string"))
    none = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"))
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), found).otherwise(none) if model.languages else none


def identify_documents(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learnt from those outside one fold of four."""
    docs = table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(remainder("doc_id", 4) == 2, F.lit(False))
    model = fit(docs.where(~held_out), "doc_id")
    found = docs.select("doc_id", held_out.alias("held_out"), languages_of(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
