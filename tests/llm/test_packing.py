"""Packing: an exact round trip of every id, full sequences, and the tokenizer's own ids."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from marketlake.llm import packing
from marketlake.llm.packing import Packer, Piece, WordIds, pack

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
TEXTS = [None, "", "  \n\t", "Hello World", "it's 12345 CAFÉ x ÀÉ <|endoftext|> don't!! ###", "é" * 500, "word " * 9000,
         "Ärger　mit ＦＵＬＬ width\x1cz", *["same text again"] * 40, *[f"row {i} " * (i % 97) for i in range(400)]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")


@pytest.mark.parametrize(("parts", "size", "windows"), [(1, 2048, 64), (7, 64, 3), (300, 128, 4)])
def test_every_id_lies_in_one_piece(docs, parts, size, windows):
    tokenizer = Tokenizer.from_file(PATH)
    rows = pack(docs.repartition(parts), PATH, "doc_id", size=size, windows=windows).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length > 0
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text in enumerate(TEXTS):
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        own = sorted(pieces[i], key=lambda r: r.start)
        assert [r.start for r in own] == [0, *np.cumsum([r.length for r in own])[:-1]]
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == want, text
        assert {r.doc_tokens for r in own} == {len(want)}
    lengths = []
    for s in sequences.values():
        s.sort(key=lambda r: r.offset)
        assert [r.offset for r in s] == [0, *np.cumsum([r.length for r in s])[:-1]]
        lengths.append(sum(r.length for r in s))
    assert max(lengths) <= size and sum(n < size for n in lengths) <= 1


def test_no_documents(docs):
    assert pack(docs.limit(0), PATH, "doc_id").count() == 0


def test_words_that_do_not_come_back_are_forgotten(monkeypatch):
    monkeypatch.setattr(packing, "KNOWN", 300)
    tokenizer, encoded = Tokenizer.from_file(PATH), []
    known = WordIds(tokenizer.to_str(), 1)
    learn = known.learn
    monkeypatch.setattr(known, "learn", lambda keys, texts: (encoded.extend(texts), learn(keys, texts)))
    for i in range(20):
        text = "common words " + " ".join(f"once{i}x{j}" for j in range(100))
        assert next(known.texts(pa.array([text]))).tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        assert len(known.keys) <= 300 + 102
    assert encoded.count("common") == 1 and len(encoded) == 20 * 100 + 2


def test_open_sequences_hold_only_their_own_ids():
    packer, ids = Packer(64, 4), np.arange(1000, dtype=np.uint32)
    assert not list(packer.add(Piece(0, 0, ids[10:20], 10)))
    held = packer.open[0][1][0].ids
    assert held.tolist() == list(range(10, 20)) and not np.shares_memory(held, ids)
