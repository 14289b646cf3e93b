"""Feed comparison, symbol merges, starting rows and the load audit on small tables made up here."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from marketlake import jobs
from marketlake.plans import reconcile, seeds
from marketlake.plans.report import backtest_top_gainers
from marketlake.sources.tables import Tables
from tests.conftest import data_dir
from tests.test_loads import AUDIT, BAR_SCHEMA, D1, D2, bar

SYMBOLS = "symbol_id long, ticker string, exchange_id long"


def test_feeds_that_disagree_give_one_row_per_pair(spark):
    bars = spark.createDataFrame(
        [bar(3, 1, 1, D1, 10), bar(3, 1, 1, D1, 11), bar(9, 1, 1, D1, 12), bar(10, 1, 1, D1, "12.5"),  # three closes
         bar(3, 1, 1, D2, 10), bar(9, 1, 1, D2, 10),  # agree
         bar(None, 1, 1, D2, 99), bar(3, 7, 1, D1, 1), bar(9, 7, 1, D1, 2)], BAR_SCHEMA)  # no source; no such symbol
    symbols = spark.createDataFrame([(1, "aaa ", 5)], SYMBOLS)
    exchanges = spark.createDataFrame([(4, "NYSE")], "exchange_id long, name string")
    got = {(r.source_a, r.source_b): r for r in reconcile.feed_disagreements(bars, symbols, exchanges).collect()}
    assert {k: r.difference for k, r in got.items()} == {(3, 9): Decimal(1), (3, 10): Decimal("1.5"), (9, 10): Decimal("0.5")}
    assert got[3, 9].ticker == "aaa " and got[3, 9].exchange_name is None and got[3, 9].close_a == 11


def test_parked_symbols_merge_once(spark):
    symbols = spark.createDataFrame(
        [(1, "AAA", 2), (5, " aaa", 0), (6, "AAA", 0), (7, "BBB", 0), (8, "BBB", 1), (9, "BBB", 2), (10, "CCC", 0)], SYMBOLS)
    bars = spark.createDataFrame(
        [bar(3, 1, 1, D1, 10), bar(3, 5, 1, D1, 11),  # the real symbol's own bar wins
         bar(None, 6, 1, D2, 12), bar(None, 5, 1, D2, 13), bar(None, 5, 1, D2, 13),  # the smaller id's bars win, repeats stay
         bar(3, 7, 1, D1, 14), bar(3, 10, 1, D1, 15), bar(3, None, 1, D1, 16)], BAR_SCHEMA)
    kept, out = reconcile.merge_unknown_symbols(symbols, bars, AUDIT)
    assert sorted(r.symbol_id for r in kept.collect()) == [1, 7, 8, 9, 10]
    assert sorted((r.symbol_id or 0, int(r.close), r.changed_by) for r in out.collect()) == [
        (0, 16, "old"), (1, 10, "old"), (1, 13, "tester"), (1, 13, "tester"), (7, 14, "old"), (10, 15, "old")]
    again, same = reconcile.merge_unknown_symbols(kept, out, AUDIT)
    assert again.count() == 5 and same.exceptAll(out).count() == 0 and same.count() == 6


def test_seeding_twice_adds_nothing(spark):
    t = Tables(spark, data_dir("sf0.001"))
    sources = t.feed_sources.where("name not like 'Kaggle%'")
    rows = seeds.seed_rows(spark, sources, t.file_log, t.exchange_dim)
    new = {r.name: r for r in rows.where("is_new and table_name = 'feed_sources'").collect()}
    assert {"Kaggle", "Kaggle Bitcoin", "Kaggle ETFs", "Kaggle Stocks"} <= set(new) and "Other" not in new
    assert new["Kaggle Stocks"].parent_id == new["Kaggle"].id and new["Kaggle"].parent_id is None
    seeded = seeds.with_seeds(rows, sources, t.file_log, t.exchange_dim, AUDIT)
    assert seeded["feed_sources"].count() == sources.count() + len(new) and seeded["stock_types"].count() == 5
    again = seeds.seed_rows(spark, seeded["feed_sources"], seeded["file_log"], seeded["exchange_dim"])
    assert again.where("is_new and table_name != 'stock_types'").count() == 0
    assert again.select("name", "id").exceptAll(rows.select("name", "id")).count() == 0


def test_audit_counts_every_reject(spark):
    root = data_dir("odd")
    audit = jobs.eod_load_audit_job(spark, root).agg(*[F.sum(c).alias(c) for c in ("n_rows", "n_rejected")]).first()
    assert audit.n_rejected == jobs.eod_load_rejects_job(spark, root).count()
    assert audit.n_rows == Tables(spark, root).eod_stage.count()


def test_backtest_looks_six_months_back_and_one_ahead(spark):
    def month(m: int, symbol: int, close) -> tuple:
        return bar(3, symbol, 1, date(2024, m, 15), close)

    rows = [month(1, 1, 10), month(7, 1, 20), month(8, 1, 30), month(1, 2, 10), month(7, 2, 11), month(2, 3, 1), month(7, 3, 9)]
    symbols = spark.createDataFrame([(1, "A", 1), (2, "B", 1), (3, "C", 1)], SYMBOLS)
    got = backtest_top_gainers(spark.createDataFrame(rows, BAR_SCHEMA), symbols, n=1).collect()
    assert [tuple(r) for r in got] == [(1, date(2024, 7, 1), 2, 1, 1.0, 0.5, 0.5)]
