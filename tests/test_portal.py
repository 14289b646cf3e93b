"""Matching and loading another portal's histories, on made-up prices and names."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from marketlake.operators.upsert import Audit
from marketlake.plans import portal
from marketlake.sources.tables import Tables
from tests.conftest import data_dir


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, old = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (x != y)))
    return row[-1]


def test_names_against_all_pairs(spark):
    rng = random.Random(3)

    def altered(name, n):
        for _ in range(n):
            i = rng.randrange(len(name) + 1)
            name = name[:i] + rng.choice(["", "x", "É", " "]) + name[i + rng.randint(0, 1):]
        return name

    stored = ["".join(rng.choices("abÉc ", k=n)) for n in (1, 2, 3, 5, 8, 20, 62, 63, 64, 65, 66, 67, 130, 400) for _ in range(6)]
    series = [altered(rng.choice(stored), rng.randint(0, 3)) for _ in range(250)] + [None, "", "  "]
    got = portal.match_company_names(spark.createDataFrame(list(enumerate(series)), "series_id long, name string"),
                                     spark.createDataFrame([*enumerate(stored + stored[:9]), (999, None)], "symbol_id long, name string"))
    clean = lambda x: (x or "").strip(" ").upper()
    want = []
    for i, name in enumerate(series):
        near = defaultdict(list)
        for k, other in enumerate(stored + stored[:9]):
            if clean(name) and clean(other) and abs(len(clean(name)) - len(clean(other))) <= 2:
                near[distance(clean(name), clean(other))].append(k)
        if near and min(near) <= 2:
            want.append((i, name, min(near), len(near[min(near)]), near[min(near)][0]))
    assert sorted(map(tuple, got.collect())) == want


def test_remains_of_names_are_not_broadcast(spark):
    names = spark.createDataFrame([(1, "Groton Vincor ETF")], "id long, name string")
    found = portal.match_company_names(names.withColumnRenamed("id", "series_id"), names.withColumnRenamed("id", "symbol_id"))
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def check_matches(spark, series, symbols):
    """Matches of histories given as changes by date, against a comparison of all pairs."""
    frame = lambda found, name: spark.createDataFrame([(k, d, c) for k, x in found.items() for d, c in x.items()], "id long, bar_date date, change long")
    want = set()
    for i, a in series.items():
        for j, b in symbols.items():
            common = a.keys() & b.keys()
            equal = sum(a[d] == b[d] for d in common)
            if len(common) >= 20 and 100 * equal >= 80 * len(common):
                want.add((i, j, len(common), equal))
    original = portal.price_changes
    portal.price_changes = lambda df, _id: df
    try:
        got = portal.match_price_histories(frame(series, "series_id"), frame(symbols, "symbol_id")).select("series_id", "symbol_id", "n_common", "n_equal")
        assert {tuple(r) for r in got.collect()} == want and want
    finally:
        portal.price_changes = original


@pytest.mark.parametrize("every", [1, 2, 7])
def test_histories_against_all_pairs(spark, every):
    """Also where histories have few days a week, or never two common ones."""
    rng = random.Random(every)
    start, series, symbols = date(2024, 1, 1), {}, {}
    for k in range(12):
        changes = {start + timedelta(every * d + rng.randrange(every)): rng.choice([-30, -20, -10, 10, 20, 30]) for d in range(rng.choice([25, 60]))}
        own = {d: c if rng.random() < 0.9 else 5 for d, c in changes.items()}
        extra = {start + timedelta(rng.randrange(60 * every)): 7 for _ in range(10)}
        series[k], symbols[k] = changes, extra | own
    check_matches(spark, series, symbols)


def test_regular_histories_against_all_pairs(spark):
    """Daily histories of many lengths that overlap in part, lack some days and agree on about four of five."""
    rng = random.Random(5)
    days = [date(2024, 1, 1) + timedelta(d) for d in range(420) if d % 7 < 5]
    series, symbols = {}, {}
    for k in range(40):
        first, n = rng.randrange(150), rng.choice([24, 30, 36, 45, 60, 150])
        whole = {d: rng.choice([-20, -10, 10, 20]) for d in days[first:first + n]}
        series[k] = {d: c for d, c in whole.items() if rng.random() < 0.95}
        cut = rng.randrange(n - 22)
        symbols[k] = {d: c if rng.random() < 0.82 else 5 for d, c in whole.items() if d >= days[first + cut] and rng.random() < 0.95}
    check_matches(spark, series, symbols)


def test_unrelated_histories_seldom_meet(spark):
    """Candidates must not grow with the product of the tables: of 90,000 pairs of unrelated histories, few are compared."""
    rng = random.Random(6)
    days = [date(2024, 1, 1) + timedelta(d) for d in range(280) if d % 7 < 5]
    rows = [(k, d, rng.choice([-1, 1]) * rng.randint(1, 30)) for k in range(600) for d in days]
    found = portal.with_regular(spark.createDataFrame(rows, "id long, bar_date date, change long"))
    assert not found.where("not regular").count()
    keys = portal.weekly_keys(found).checkpoint()
    assert portal.meetings(keys.where("id < 300"), keys.where("id >= 300"), ["key"], 2).count() < 90


def test_series_is_loaded_in_todays_shares(spark):
    t = Tables(spark, data_dir("sf0.001"))
    rng, day, price = random.Random(5), date(2024, 1, 1), Decimal("90.00000000")
    stamp = {"changed_by": "x", "changed_at": datetime(2020, 1, 1)}
    like = lambda frame, rows: spark.createDataFrame([tuple((stamp | r).get(f.name) for f in frame.schema) for r in rows], frame.schema)
    stored, traded = [], []
    for i in range(60):
        price = (price * Decimal("1.01" if i == 40 else rng.choice(["0.95", "1.03", "1.07"]))).quantize(Decimal("1e-8"))
        shown = price if i < 40 else (price / 3).quantize(Decimal("1e-8"))  # three shares for one on day 40
        p = dict.fromkeys(("open", "high", "low", "close"), shown)
        traded.append({"row_seq": i, "series_id": 8, "bar_date": day + timedelta(i), "volume": Decimal(9)} | p)
        if i < 35:
            stored.append({"source_id": 3, "symbol_id": 70, "file_id": 0, "bar_date": day + timedelta(i), "volume": Decimal(9), "is_altered": False, "is_locked": False}
                          | dict.fromkeys(p, price))
    series = like(t.portal_series, [{"series_id": 8, "ticker": "OLD", "name": "x"}, {"series_id": 9, "ticker": "Q", "name": "y"}])
    symbols = like(t.symbol_dim, [{"symbol_id": 70, "ticker": "NEW"}, {"symbol_id": 71, "ticker": "OLD"}])
    args = series, like(t.portal_bars, traded), symbols
    res = portal.load_portal_histories(*args, like(t.bar_history, stored), Audit("test", datetime(2030, 1, 1)))
    assert [(r.series_id, r.bar_date, r.ratio) for r in res.splits.collect()] == [(8, day + timedelta(40), 3.0)]
    assert [r.series_id for r in res.unmatched.collect()] == [9]
    new = {r.bar_date: r for r in res.bars.where("source_id = 11").collect()}
    assert len(new) == 60 and res.bars.count() == 95 and {r.symbol_id for r in new.values()} == {70}
    assert new[day].close == (traded[0]["close"] / 3).quantize(Decimal("1e-8")) and new[day].volume == 27 and new[day + timedelta(50)].close == traded[50]["close"]
    again = portal.load_portal_histories(*args, res.bars, Audit("other", datetime(2031, 1, 1)))
    assert again.bars.exceptAll(res.bars).count() == 0 and again.bars.count() == 95


def test_bars_are_dealt_out_by_series_once(spark):
    prices = [Decimal(1)] * 5
    bars = spark.createDataFrame([(1, date(2024, 1, 1), 1, *prices)], "series_id long, bar_date date, row_seq long, " + ", ".join(
        f"{c} decimal(38,8)" for c in (*portal.PRICES, "volume")))
    plan = portal.with_factor(portal.with_splits(portal.portal_closes(bars)))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1
