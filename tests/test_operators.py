"""Operators checked against brute force: ids, graph components, parent chains,
ranking, path splitting, and approximate aggregates against exact ones."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from marketlake.functions import paths
from marketlake.operators import graph
from marketlake.operators.graph import connected_components, walk_to_root
from marketlake.operators.ids import assign_ids
from marketlake.operators.ranking import top_k_per_group
from marketlake.plans import catalog, reconcile, report
from marketlake.sources.tables import Tables
from tests.conftest import data_dir


def test_assign_ids_independent_of_partitioning(spark):
    rows = [(f"T{i}", random.Random(i).randint(0, 10**9) * 100 + i) for i in range(500)]
    df = spark.createDataFrame(rows, "ticker string, first_row_seq long")
    results = []
    for parts in (1, 3, 17):
        out = assign_ids(df.repartition(parts), ["first_row_seq"], "symbol_id", 41, partitions=parts)
        results.append(sorted((r.ticker, r.symbol_id) for r in out.collect()))
    assert results[0] == results[1] == results[2]
    by_seq = sorted(rows, key=lambda r: r[1])
    assert dict(results[0]) == {t: 42 + i for i, (t, _) in enumerate(by_seq)}


def test_path_parts_cases(spark):
    df = spark.createDataFrame([(1, "D:\\k\\ETFs\\aaa.us.txt"), (2, "D:\\e\\NYSE_20240830.csv"),
                                (3, "\\No File Placeholder."), (4, "plain"), (5, "a/b/c.d.e")],
                               "file_id long, path string")
    got = {r.file_id: tuple(r)[1:] for r in catalog.path_parts(df).collect()}
    assert got[1] == ("D:\\k\\ETFs", "aaa.us.txt", "aaa.us", "aaa")
    assert got[2] == ("D:\\e", "NYSE_20240830.csv", "NYSE_20240830", "NYSE_20240830")
    assert got[3] == ("", "No File Placeholder.", "No File Placeholder", "No File Placeholder")
    assert got[4] == (None, "plain", "plain", "plain")
    assert got[5] == ("a/b", "c.d.e", "c.d", "c")


def test_exchange_prefix_needs_underscore_after_first_char(spark):
    df = spark.createDataFrame([("D:\\x\\NYSE_1.csv",), ("D:\\x\\_misc.csv",), ("D:\\x\\NYSE.csv",)], "path string")
    assert [r[0] for r in df.select(paths.exchange_prefix("path")).collect()] == ["NYSE", None, None]


def _components_brute(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for a, b in edges:
        parent[find(a)] = find(b)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    return {x: min(g) for g in groups.values() for x in g}


@pytest.mark.parametrize("sent", [100_000, 0])
def test_connected_components_match_union_find(spark, monkeypatch, sent):
    monkeypatch.setattr(graph, "BROADCAST_LABELS", sent)
    rng = random.Random(7)
    nodes = list(range(1, 120))
    edges = [(n, f"k{rng.randint(0, 60)}") for n in nodes for _ in range(rng.randint(0, 2))]
    # a long chain through keys, to need several rounds
    edges += [(200 + i, f"chain{i}") for i in range(30)] + [(200 + i + 1, f"chain{i}") for i in range(30)]
    all_nodes = sorted(set(nodes) | {e[0] for e in edges})
    ndf = spark.createDataFrame([(n,) for n in all_nodes], "symbol_id long")
    edf = spark.createDataFrame(edges, "symbol_id long, key string")
    got = {r.symbol_id: r.group_id for r in connected_components(ndf, edf, "symbol_id", "key").collect()}
    pairs = []
    by_key = {}
    for n, k in edges:
        by_key.setdefault(k, []).append(n)
    for ns in by_key.values():
        pairs += [(ns[0], x) for x in ns[1:]]
    want = _components_brute(pairs + [(n, n) for n in all_nodes])
    assert got == want


def test_sizes_of_identity_groups_are_not_broadcast(spark):
    symbols = spark.createDataFrame([(1, "A", "One"), (2, "a ", "Two"), (3, "B", "two"), (4, "C", None)], "symbol_id long, ticker string, name string")
    found = reconcile.symbol_identity_groups(symbols)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, found.collect())) == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1)]


def test_walk_to_root_chains_cycles_and_missing_parents(spark):
    rows = [(1, None, "root"), (2, 1, "a"), (3, 2, "b"), (4, 99, "orphan"), (5, 4, "under orphan"),
            (6, 7, "c1"), (7, 6, "c2")]
    rows += [(100 + i, 100 + i - 1 if i else 1, f"n{i}") for i in range(40)]
    df = spark.createDataFrame(rows, "source_id long, parent_id long, name string")
    got = {r.source_id: r for r in walk_to_root(df, "source_id", "parent_id", "name").collect()}
    assert (got[3].root_id, got[3].depth, got[3].name_path, got[3].broken) == (1, 2, "root > a > b", False)
    assert (got[1].root_id, got[1].depth, got[1].broken) == (1, 0, False)
    assert (got[5].root_id, got[5].depth, got[5].name_path, got[5].broken) == (4, 1, "orphan > under orphan", True)
    assert got[6].root_id is None and got[6].broken and got[7].depth is None
    assert (got[139].root_id, got[139].depth) == (1, 40)


def test_top_k_per_group_equals_full_sort(spark):
    rng = random.Random(3)
    rows = [(g, rng.randint(0, 50), i) for g in range(4) for i in range(300 if g == 0 else 20)]
    df = spark.createDataFrame(rows, "g long, v long, i long")
    got = top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("i").asc()], 5, salt_buckets=8)
    want = {}
    for g, v, i in sorted(rows, key=lambda r: (r[0], -r[1], r[2])):
        want.setdefault(g, [])
        if len(want[g]) < 5:
            want[g].append(i)
    assert {g: [r.i for r in sorted(got.where(F.col("g") == g).collect(), key=lambda r: r["rank"])]
            for g in range(4)} == want


def test_approx_tickers_within_error(spark):
    t = Tables(spark, data_dir("sf0.1"))
    approx = {r.exchange: r.approx_tickers for r in reconcile.approx_tickers_per_exchange(t.eod_stage, t.file_log).collect()}
    from marketlake.functions import keys
    f = t.file_log.select("file_id", keys.key(paths.exchange_prefix("path")).alias("exchange"))
    exact = {r.exchange: r.n for r in t.eod_stage.select("file_id", keys.ticker_or_null("ticker").alias("t"))
             .where(F.col("t").isNotNull()).join(f, "file_id", "left").groupBy("exchange")
             .agg(F.countDistinct("t").alias("n")).collect()}
    assert set(approx) == set(exact)
    for k, n in exact.items():
        if n < 100:
            assert approx[k] == n
        else:
            assert abs(approx[k] - n) <= 0.05 * n


def test_approx_growth_percentiles_within_rank_error(spark):
    t = Tables(spark, data_dir("sf0.1"))
    got = {r.exchange_id: r for r in report.approx_growth_percentiles(t.bar_history, t.symbol_dim, "M", 6).collect()}
    pairs = report.growth_pairs_all(t.bar_history, t.symbol_dim, "M", 6).where(F.col("percent_growth").isNotNull())
    values = {}
    for r in pairs.select("exchange_id", "percent_growth").collect():
        values.setdefault(r.exchange_id, []).append(r.percent_growth)
    assert set(got) == set(values)
    for eid, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[eid].n_pairs == n
        tol = max(1, math.ceil(0.01 * n))
        for p, name in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            target = math.ceil(p * n)
            lo, hi = max(1, target - tol), min(n, target + tol)
            assert getattr(got[eid], name) in vs[lo - 1:hi]


def test_normalize_tickers_laws(spark):
    rng = random.Random(11)
    alphabet = ["a", "B", " ", "\t", "é", "ß", "1", ".", "Z"]
    # made-up tickers with padding, tabs, mixed case and empty values
    raw = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 6))) for _ in range(400)] + [None, "", "   "]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(raw)], "row_seq long, ticker string")
    once = {r.row_seq: (r.ticker, r.rejected) for r in catalog.normalize_tickers(df).collect()}
    twice_df = catalog.normalize_tickers(catalog.normalize_tickers(df).select("row_seq", "ticker"))
    twice = {r.row_seq: r.ticker for r in twice_df.collect()}
    variant = spark.createDataFrame([(i, None if t is None else "  " + t.lower() + " ") for i, t in enumerate(raw)],
                                    "row_seq long, ticker string")
    other = {r.row_seq: r.ticker for r in catalog.normalize_tickers(variant).collect()}
    for i, t in enumerate(raw):
        norm, rejected = once[i]
        assert rejected == (t is None or t.strip(" ") == "")
        assert twice[i] == norm
        assert other[i] == norm
        if norm is not None and "\t" in t.strip(" "):
            assert "\t" in norm   # only spaces are trimmed; a tab stays part of the ticker


def _parts_brute(path):
    last = max(path.rfind("\\"), path.rfind("/"))
    directory = None if last < 0 else path[:last]
    short = path[last + 1:]
    no_ext = short[:short.rfind(".")] if "." in short else short
    return directory, short, no_ext, short.split(".", 1)[0]


def test_path_parts_against_brute_force(spark):
    rng = random.Random(5)
    pieces = ["D:", "\\", "/", ".", "a", "Ü", " ", "_", "NYSE", "x.y", ""]
    paths_ = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 8))) for _ in range(500)]
    df = spark.createDataFrame(list(enumerate(paths_)), "file_id long, path string")
    got = {r.file_id: tuple(r)[1:] for r in catalog.path_parts(df).collect()}
    for i, p in enumerate(paths_):
        assert got[i] == _parts_brute(p), p


def test_route_files_rules(spark):
    landed = spark.createDataFrame([
        ("D:\\EOD Data\\Daily\\b0\\EUREX_1.csv",), ("D:\\EOD Data\\History\\b0\\EUREX_1.zip",),
        ("D:\\EOD Data\\History\\b0\\AMEX_1.zip",), ("d:\\eod data\\daily\\in\\deep\\cfe_20240830.CSV",),
        ("D:\\EOD Data\\History\\b0\\deeper\\NYSE_2024.zip",), ("D:\\EOD Data\\Daily\\b0\\readme.txt",),
        ("D:\\EOD Data\\Daily\\b0\\BATS_20240830.csv",), ("D:\\EOD Data\\History\\b0\\TSXV_2024.zip",)],
        "path string").withColumn("size_bytes", F.lit(1)).withColumn("modified_at", F.lit(None).cast("timestamp_ntz"))
    got = {r.path.rsplit("\\", 1)[-1]: (r.kind, r.layout) for r in catalog.route_files(landed).collect()}
    assert got == {"EUREX_1.csv": ("daily", "no_open_interest"), "EUREX_1.zip": ("historic", "open_interest"),
                   "AMEX_1.zip": ("historic", None), "cfe_20240830.CSV": ("daily", "open_interest"),
                   "NYSE_2024.zip": (None, None), "readme.txt": (None, None),
                   "BATS_20240830.csv": ("daily", None), "TSXV_2024.zip": ("historic", "no_open_interest")}
