"""Vector joins against every pair compared one by one."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.llm import vectors
from marketlake.llm.near_vectors import near_vectors
from marketlake.llm.top_products import top_products


def rows(seed: int, n: int = 300) -> list[tuple]:
    rng = np.random.default_rng(seed)
    centre = rng.normal(size=(20, 8)) * rng.choice([0.2, 1, 5], (20, 1))
    found = [(i, [float(np.float32(x)) for x in centre[i % 20] + rng.normal(size=8) * rng.choice([0.0, 0.05, 0.5])], int(i % 3)) for i in range(n)]
    odd = [None, [], [0.0] * 8, [1.0, None, *[0.0] * 6], [float("nan")] * 8, [float("inf"), *[1.0] * 7], [3.0, 1.0]]
    return found + [(n + i, v, 1) for i, v in enumerate(odd)] + [(n + 20, found[0][1], None), (n + 21, found[4][1], 1), (None, found[1][1], 1)]


def usable(v) -> bool:
    return bool(v) and all(x is not None and np.isfinite(x) for x in v)


@pytest.fixture(params=[2048, 16])
def block_size(request, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", request.param)


def frame(spark, data):
    return spark.createDataFrame([(*r, 7) for r in data], "vec_id long, embedding array<double>, label int, weight int").repartition(3)


def test_near_vectors(spark, block_size):
    data = rows(1)
    good = {i: (np.pad(v, (0, 8 - len(v))), g) for i, v, g in data if i is not None and usable(v) and any(v) and g is not None}
    links = {i: {j for j, (w, h) in good.items() if j != i and g == h and v @ w >= 0.93 * np.sqrt(v @ v) * np.sqrt(w @ w)} for i, (v, g) in good.items()}
    root = {i: i for i, _, _ in data if i is not None}
    for _ in data:
        root |= {i: min([root[i], *(root[j] for j in own)]) for i, own in links.items()}
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(frame(spark, data), "vec_id", "embedding", "label").collect()}
    assert got == {i: (len(links.get(i, ())), root[i]) for i in root}


def test_top_products(spark, block_size):
    data = rows(2)
    good = {i: np.pad(np.floor(np.array(v) * 256), (0, 8 - len(v))).astype(int) for i, v, _ in data if i is not None and usable(v)}
    want = [(q, rank, vec, -score) for q in good if q % 7 == 0 for rank, (score, vec) in
            enumerate(sorted((-int(good[q] @ w), i) for i, w in good.items() if i != q)[:5], 1)]
    got = top_products(frame(spark, data), "vec_id", "embedding", F.col("vec_id") % 7 == 0).collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_few_or_no_vectors(spark):
    few = frame(spark, [(1, [1.0], 1), (2, [2.0], 1)])
    assert [tuple(r) for r in top_products(few, "vec_id", "embedding", F.lit(True)).orderBy("query_id").collect()] == [(1, 1, 2, 131072), (2, 1, 1, 131072)]
    assert top_products(few.limit(0), "vec_id", "embedding", F.lit(True)).count() == 0
    assert near_vectors(few.limit(0), "vec_id", "embedding", "label").count() == 0


def test_very_small_and_large_vectors(spark):
    rows = [(1, [1e-200, 0.0], 1), (2, [1.0, 0.0], 1), (3, [0.0, 1e-200], 1), (4, [1e200, 1e199], 1), (5, [5e-324, 0.0], 1)]
    got = near_vectors(spark.createDataFrame(rows, "vec_id long, v array<double>, label int"), "vec_id", "v", "label").collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == [(1, 3, 1), (2, 3, 1), (3, 0, 3), (4, 3, 1), (5, 3, 1)]
