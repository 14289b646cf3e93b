"""Manifest digests and proofs against a tree built level by level in memory."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest

from marketlake.llm.manifest import build, build_log, height_of, leaves, position, verify


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return h(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in row))


def tree(nodes):
    """(root, siblings of every leaf from the bottom up)"""
    siblings, own = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for x in own[i]:
                    siblings[x] += [nodes[j] for j in run if j != i]
        own = [[x for i in run for x in own[i]] for run in runs]
        nodes = [h(*(nodes[i] for i in run)) for run in runs]
    return nodes[0], siblings


def by_hand(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[r[1]].append((r[0] is not None, r[0] or 0, leaf_of(r)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [tree([x[-1] for x in sorted(groups[g])]) for g in names]
    root, above = tree([t[0] for t in trees])
    return sorted((str(x[1] if x[0] else None), x[2], trees[k][0], root, h(*trees[k][1][i], *above[k]))
                  for k, g in enumerate(names) for i, x in enumerate(sorted(groups[g])))


def check(spark, rows, parts):
    df = spark.createDataFrame([(*r, r[0] is not None and r[0] % 3 == 0) for r in rows],
                               "doc_id long, lang string, leaf string, text string, changed boolean").repartition(parts)
    manifest = build(leaves(df, ["doc_id", "lang", "leaf", "text"], "lang", "doc_id", "changed"))
    got = verify(manifest).collect()
    assert sorted((str(r.id), r.leaf, r.subroot, r.root, r.proof) for r in got) == by_hand(rows)
    text = {leaf_of(r): r[3] or "" for r in rows}
    for r in got:
        same = r.id is None or r.id % 3 or not re.search("[A-Z]", text[r.leaf])
        assert r.verified == (r.folded_root == manifest.root) == bool(same)


def test_groups_of_all_sizes(spark):
    rows = [(i, "big", "x", f"Text {i}") for i in range(5000)]  # more than one builder
    rows += [(i, f"g{n}", None, None if i % 5 == 0 else f"t{i}") for n in (1, 2, 7, 8, 9, 64, 65) for i in range(n)]
    check(spark, rows + [(3, None, "x", "É"), (None, "ß", "", ""), (4, "ß", "", "ABC"), (5, "Z", "1:a", "")], 7)


def test_repeated_rows_and_single_row(spark):
    check(spark, [(1, "a", "x", "same")] * 20 + [(1, "a", "x", "other")], 3)
    check(spark, [(2, "a", "x", "y")], 1)


def test_no_rows(spark):
    df = spark.createDataFrame([], "id long, lang string")
    manifest = build(leaves(df, ["id", "lang"], "lang", "id"))
    assert manifest.root is None and verify(manifest).count() == 0


@pytest.mark.parametrize("n", [1, 2, 8, 9, 63, 64, 65, 577, 4096])
@pytest.mark.parametrize("alone", [True, False])
def test_every_log_place_is_taken_once_and_children_come_first(n, alone):
    height = height_of(n, alone)
    levels = [position(k, np.arange(-(-n // 8**k)), n, height) for k in range(height + 1)]
    every = np.concatenate(levels)
    assert sorted(every) == list(range(len(every))) and levels[-1][-1] == len(every) - 1
    assert len(build_log(bytes(32 * n), height)) == 32 * len(every)
    for below, own in zip(levels, levels[1:], strict=False):
        assert (below <= own[np.arange(len(below)) // 8]).all()
