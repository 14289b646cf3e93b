"""Load rules on small hand-made tables, replay and restart properties, and the
versioned warehouse."""

from __future__ import annotations

import os
import tempfile
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlake.operators.upsert import BAR_COLS, Audit
from marketlake.plans import catalog, loads, runs
from marketlake.sources.tables import Tables
from marketlake.sources.warehouse import Warehouse
from tests.conftest import data_dir

AUDIT = Audit("tester", datetime(2027, 1, 2))
D1, D2 = date(2024, 8, 29), date(2024, 8, 30)
DEC = "decimal(38,8)"
BAR_SCHEMA = (f"source_id long, symbol_id long, file_id long, bar_date date, open {DEC}, high {DEC}, low {DEC}, "
              f"close {DEC}, volume {DEC}, open_interest {DEC}, is_altered boolean, is_locked boolean, "
              "changed_by string, changed_at timestamp_ntz")
STAGE_SCHEMA = (f"row_seq long, source_id long, file_id long, ticker string, bar_date date, open {DEC}, "
                f"high {DEC}, low {DEC}, close {DEC}, volume {DEC}, open_interest {DEC}")


def d(x):
    return None if x is None else Decimal(str(x))


def bar(source, symbol, file_id, day, close, oi=None):
    return (source, symbol, file_id, day, d(close), d(close), d(close), d(close), d(100), d(oi), False, False,
            "old", datetime(2024, 1, 1))


def staged(seq, source, file_id, ticker, day, close, oi=None):
    return (seq, source, file_id, ticker, day, d(close), d(close), d(close), d(close), d(100), d(oi))


@pytest.fixture(scope="module")
def tables(spark):
    """Files 10-12 unlocked daily files, 13 locked; 14 and 15 name no exchange."""
    files = spark.createDataFrame([
        (10, 3, "D:\\e\\NASDAQ_20240830.csv", False), (11, 3, "D:\\e\\NYSE_20240830.csv", False),
        (12, 3, "D:\\e\\nasdaq_20240829.csv", False), (13, 3, "D:\\e\\NASDAQ_20240828.csv", True),
        (14, 3, "D:\\e\\_x.csv", False), (15, 3, "D:\\e\\NYSE.csv", False), (16, 3, "D:\\e\\CFE_20240830.csv", True)],
        "file_id long, source_id long, path string, is_locked boolean")
    exchanges = spark.createDataFrame([(0, "Unknown"), (1, "NASDAQ"), (2, "NYSE"), (3, "CFE")],
                                      "exchange_id long, name string")
    symbols = spark.createDataFrame([(1, 3, 4, 1, 10, "AAA", "Alpha", None), (2, 3, 4, 2, 11, "BBB", "Beta", None),
                                     (3, 3, 4, 1, 10, "CCC", None, None), (4, 3, 4, 3, 16, "FUT", None, None)],
                                    "symbol_id long, source_id long, type_id long, exchange_id long, file_id long, "
                                    "ticker string, name string, description string") \
        .withColumn("changed_by", F.lit("old")).withColumn("changed_at", F.lit(datetime(2024, 1, 1)).cast("timestamp_ntz"))
    bars = spark.createDataFrame([
        bar(3, 1, 12, D1, 10),          # AAA, unlocked file: corrected below
        bar(3, 3, 13, D1, 20),          # CCC, locked file: never changes
        bar(3, 3, None, D2, 21),        # CCC, no file: never changes
        bar(3, 4, 10, D2, 30, None),    # FUT, open interest appears: a null-to-value change alone
        bar(3, 1, 10, D2, 11),          # AAA on D2, same values arriving from a locked file
    ], BAR_SCHEMA)
    stage = spark.createDataFrame([
        staged(1, 3, 12, "AAA", D1, 12),           # correction of an unlocked bar
        staged(2, 3, 12, "ccc", D1, 25),           # correction of a locked bar (refused)
        staged(3, 3, 10, "CCC", D2, 26),           # correction of a bar without file (refused)
        staged(4, 3, 10, "FUT ", D2, 30, 7),       # FUT on NASDAQ: known only on CFE, rejected
        staged(5, 5, 10, " aaa ", D2, 11),         # same symbol and date from another source: inserted
        staged(6, 3, 13, "AAA", D2, 11),           # incoming file locked, stored file unlocked: file id changes
        staged(7, 3, 10, "DDD", D2, 5),            # new ticker, placed on NASDAQ
        staged(8, 3, 10, "DDD", D2, 6),            # same key again: the later row wins
        staged(9, 3, 14, "EEE", D2, 1),            # _x.csv names no exchange
        staged(10, 3, 15, "BBB", D2, 1),           # NYSE.csv names no exchange
        staged(11, 3, 11, None, D2, 1),            # no ticker
        staged(12, 3, 11, "BBB", D2, 2),           # BBB on NYSE: new bar
    ], STAGE_SCHEMA)
    return files, exchanges, symbols, bars, stage


def _load(tables):
    files, exchanges, symbols, bars, stage = tables
    return loads.load_eod_bars(stage, files, exchanges, symbols, bars, AUDIT)


def _bars(res):
    return {(r.source_id, r.symbol_id, r.bar_date): r for r in res.bars.collect()}


def test_unlocked_bar_corrected(tables):
    b = _bars(_load(tables))
    assert b[(3, 1, D1)].close == d(12) and b[(3, 1, D1)].changed_by == "tester"


def test_locked_or_fileless_bars_unchanged(tables):
    b = _bars(_load(tables))
    assert b[(3, 3, D1)].close == d(20) and b[(3, 3, D1)].changed_by == "old"
    assert b[(3, 3, D2)].close == d(21) and b[(3, 3, D2)].file_id is None


def test_incoming_lock_is_irrelevant(tables):
    b = _bars(_load(tables))
    assert b[(3, 1, D2)].file_id == 13 and b[(3, 1, D2)].changed_by == "tester"


def test_other_source_inserted_and_ticker_normalised(tables):
    b = _bars(_load(tables))
    assert b[(5, 1, D2)].close == d(11) and not b[(5, 1, D2)].is_locked


def test_new_symbol_from_first_row_and_later_row_wins(tables):
    res = _load(tables)
    new = res.new_symbols.collect()
    assert [(r.ticker, r.exchange_id, r.symbol_id, r.type_id, r.name) for r in new] == [("DDD", 1, 5, 4, None)]
    assert _bars(res)[(3, 5, D2)].close == d(6)


def test_rejects_with_reasons(tables):
    got = {r.row_seq: r.reason for r in _load(tables).rejects.collect()}
    assert got == {4: "no_symbol", 9: "no_exchange", 10: "no_exchange", 11: "no_ticker"}


def test_null_to_value_alone_is_no_change(tables):
    b = _bars(_load(tables))
    assert b[(3, 4, D2)].open_interest is None and b[(3, 4, D2)].changed_by == "old"


def test_no_duplicate_keys_and_row_count(tables):
    res = _load(tables)
    rows = res.bars.collect()
    assert len(rows) == 5 + 3   # three inserts: AAA from source 5, DDD, BBB
    assert len({(r.source_id, r.symbol_id, r.bar_date) for r in rows}) == len(rows)


def test_locked_conflicts_reported(tables):
    files, exchanges, symbols, bars, stage = tables
    win = loads.winners(loads.resolve_eod_rows(loads.eod_rows(stage, files, exchanges), symbols))
    got = {(r.row_seq, r.reason) for r in loads.locked_bar_conflicts(win, bars, files).collect()}
    assert got == {(2, "locked"), (3, "no_file")}


def test_replay_changes_nothing(spark, tables):
    files, exchanges, symbols, bars, stage = tables
    first = loads.load_eod_bars(stage, files, exchanges, symbols, bars, AUDIT)
    again = loads.load_eod_bars(stage, files, exchanges, first.symbols, first.bars, Audit("other", datetime(2030, 1, 1)))
    assert Counter(map(tuple, again.bars.collect())) == Counter(map(tuple, first.bars.collect()))
    assert again.new_symbols.count() == 0


def test_result_independent_of_partitioning(spark, tables):
    files, exchanges, symbols, bars, stage = tables
    a = loads.load_eod_bars(stage.repartition(1), files, exchanges, symbols, bars.repartition(1), AUDIT)
    b = loads.load_eod_bars(stage.repartition(7), files, exchanges, symbols, bars.repartition(5), AUDIT)
    assert Counter(map(tuple, a.bars.collect())) == Counter(map(tuple, b.bars.collect()))


def test_listing_from_unknown_folder_loaded_twice_adds_one_symbol(spark):
    files = spark.createDataFrame([(20, "D:\\s\\MARS\\symbols.xml", False)], "file_id long, path string, is_locked boolean")
    exchanges = spark.createDataFrame([(1, "NASDAQ")], "exchange_id long, name string")
    symbols = spark.createDataFrame([(1, 7, 4, 1, 20, "AAA", None, None, "old", datetime(2024, 1, 1))],
                                    "symbol_id long, source_id long, type_id long, exchange_id long, file_id long, "
                                    "ticker string, name string, description string, changed_by string, "
                                    "changed_at timestamp_ntz")
    stage = spark.createDataFrame([(1, 7, 20, "zzz ", "Zed")], "row_seq long, source_id long, file_id long, code string, name string")
    once, new1 = loads.load_symbol_listings(stage, files, exchanges, symbols, AUDIT)
    twice, new2 = loads.load_symbol_listings(stage, files, exchanges, once, AUDIT)
    assert [(r.ticker, r.exchange_id) for r in new1.collect()] == [("ZZZ", None)]
    assert new2.count() == 0 and twice.count() == 2


def test_coin_end_at_ten_loaded_twice_gives_one_bar(spark):
    files = spark.createDataFrame([(30, "D:\\k\\btc.csv", False)], "file_id long, path string, is_locked boolean")
    symbols = spark.createDataFrame([], "symbol_id long, source_id long, type_id long, exchange_id long, "
                                        "file_id long, ticker string, name string, description string, "
                                        "changed_by string, changed_at timestamp_ntz")
    bars = spark.createDataFrame([], BAR_SCHEMA)
    stage = spark.createDataFrame([(1, 8, 30, datetime(2024, 8, 29), datetime(2024, 8, 30, 10), d(1), d(2), d(1), d(2),
                                    d(5), d(9))],
                                  f"row_seq long, source_id long, file_id long, start_ts timestamp_ntz, "
                                  f"end_ts timestamp_ntz, open {DEC}, high {DEC}, low {DEC}, close {DEC}, "
                                  f"volume {DEC}, market_cap {DEC}")
    one = loads.load_crypto_bars(stage, files, symbols, bars, AUDIT)
    two = loads.load_crypto_bars(stage, files, one.symbols, one.bars, AUDIT)
    rows = two.bars.collect()
    assert len(rows) == 1 and rows[0].bar_date == D2 and rows[0].open_interest is None
    assert [(r.ticker, r.name, r.exchange_id) for r in two.symbols.collect()] == [("BTC", "BitCoin", 0)]


def test_fund_folder_retag(spark):
    files = spark.createDataFrame([(40, 2, "D:\\k\\ETFs\\aaa.us.txt"), (41, 10, "D:\\k\\etfs\\bbb.us.txt"),
                                   (42, 10, "D:\\k\\Stocks\\ccc.us.txt")], "file_id long, source_id long, path string")
    got = {r.file_id: r.source_id for r in catalog.retag_etf_files(files).collect()}
    assert got == {40: 2, 41: 9, 42: 10}
    stage = spark.createDataFrame([(1, 2, 40), (2, 10, 42)], "row_seq long, source_id long, file_id long")
    rows = {r.row_seq: r.source_id for r in catalog.retag_etf_rows(stage, files).collect()}
    assert rows == {1: 9, 2: 10}


# ------------------------------------------------------------------ warehouse and restarts

def test_publish_switches_atomically_and_keeps_untouched_years(spark):
    root = tempfile.mkdtemp(prefix="run-wh-")
    wh = Warehouse(spark, root)
    b = spark.createDataFrame([bar(1, 1, 1, date(2023, 5, 1), 1), bar(1, 1, 1, D2, 2), bar(1, 1, 1, D2, 2)],
                              BAR_SCHEMA)
    wh.publish({}, bars=b)
    assert wh.read("bar_history").count() == 3
    changed = spark.createDataFrame([bar(1, 1, 1, D2, 3)], BAR_SCHEMA)
    wh.publish({}, bars=changed, years=[2024])
    rows = sorted((r.bar_date, r.close, r.year) for r in wh.read("bar_history").collect())
    assert rows == [(date(2023, 5, 1), d(1), 2023), (D2, d(3), 2024)]


def test_stopped_run_leaves_previous_state_and_rerun_equals_one_run(spark, monkeypatch):
    t = Tables(spark, data_dir("sf0.001"))
    stage = t.eod_stage
    clean = Warehouse(spark, tempfile.mkdtemp(prefix="run-clean-"))
    runs.bootstrap(clean, t)
    runs.run_eod_load(clean, stage, AUDIT)

    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-stop-"))
    runs.bootstrap(wh, t)
    before = Counter(map(tuple, wh.read("bar_history").select(*BAR_COLS).collect()))

    def stop(before):  # the gate runs when everything is written and nothing is committed
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(catalog, "gate", lambda before: stop)
        with pytest.raises(RuntimeError):
            runs.run_eod_load(wh, stage, AUDIT)
    assert Counter(map(tuple, wh.read("bar_history").select(*BAR_COLS).collect())) == before
    runs.run_eod_load(wh, stage, AUDIT)
    runs.run_eod_load(wh, stage, AUDIT)
    want = Counter(map(tuple, clean.read("bar_history").select(*BAR_COLS).collect()))
    assert Counter(map(tuple, wh.read("bar_history").select(*BAR_COLS).collect())) == want
    assert wh.read("symbol_dim").count() == clean.read("symbol_dim").count()


def test_stream_restart_equals_batch_load(spark):
    from marketlake.streaming import eod as eod_stream

    t = Tables(spark, data_dir("sf0.001"))
    work = tempfile.mkdtemp(prefix="run-stream-")
    landing = os.path.join(work, "landing")
    # deliver the staged rows as several files, half before and half after a restart
    parts = t.eod_stage.withColumn("_p", F.col("row_seq") % 6)
    for p in range(3):
        parts.where(F.col("_p") == p).drop("_p").coalesce(1).write.parquet(os.path.join(landing, f"p{p}"))
    out = Warehouse(spark, os.path.join(work, "wh"))
    ckpt = os.path.join(work, "ckpt")

    def run():
        s = eod_stream.stage_stream(spark, landing + "/*", t.eod_stage.schema, max_files_per_trigger=1)
        q = eod_stream.stream_eod_load(spark, s, t, out, os.path.join(work, "staged"), ckpt, AUDIT)
        q.awaitTermination()
    run()
    for p in range(3, 6):
        parts.where(F.col("_p") == p).drop("_p").coalesce(1).write.parquet(os.path.join(landing, f"p{p}"))
    run()
    want = loads.load_eod_bars(t.eod_stage, t.file_log, t.exchange_dim, t.symbol_dim, t.bar_history, AUDIT)
    assert Counter(map(tuple, eod_stream.read_bars(out).collect())) == Counter(map(tuple, want.bars.collect()))


def test_per_exchange_discovery_keeps_cross_listed_rows(tables):
    files, exchanges, symbols, bars, stage = tables
    res = loads.load_eod_bars(stage, files, exchanges, symbols, bars, AUDIT, per_exchange=True)
    new = {(r.ticker, r.exchange_id) for r in res.new_symbols.collect()}
    assert ("FUT", 1) in new and ("DDD", 1) in new
    assert 4 not in {r.row_seq for r in res.rejects.collect()}


def test_null_safe_change_detection(tables):
    files, exchanges, symbols, bars, stage = tables
    res = loads.load_eod_bars(stage, files, exchanges, symbols, bars, AUDIT, per_exchange=True, null_safe=True)
    fut = [r for r in res.bars.collect() if r.symbol_id == 4 and r.bar_date == D2][0]
    assert fut.open_interest is None  # the staged FUT row now resolves to a new NASDAQ symbol, not this one
    files2 = files
    stage2 = stage.where(F.col("row_seq") == 4).withColumn("file_id", F.lit(16).cast("long"))
    one = loads.load_eod_bars(stage2, files2, exchanges, symbols, bars.where(F.col("symbol_id") == 4)
                              .withColumn("file_id", F.lit(11).cast("long")), AUDIT, null_safe=True)
    got = [r for r in one.bars.collect() if r.symbol_id == 4][0]
    assert got.open_interest == d(7)


def test_all_feeds_replay_changes_nothing(spark):
    t = Tables(spark, data_dir("sf0.001"))
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-all-"))
    runs.bootstrap(wh, t)
    runs.run_all_feeds(wh, t, AUDIT)
    state = {name: Counter(map(tuple, runs.current(wh).__getattr__(name).collect()))
             for name in ("bar_history", "symbol_dim", "exchange_dim", "file_log")}
    runs.run_all_feeds(wh, t, AUDIT)
    again = {name: Counter(map(tuple, runs.current(wh).__getattr__(name).collect())) for name in state}
    assert again == state


def test_load_audit_against_brute_force(tables):
    files, exchanges, symbols, bars, stage = tables
    got = {r.file_id: tuple(r)[1:] for r in loads.eod_load_audit(stage, files, exchanges, symbols, bars).collect()}
    # by hand from the table comments: (rows, rejected, superseded, inserted, updated, refused, unchanged)
    assert got[12] == (2, 0, 0, 0, 1, 1, 0)    # AAA corrected; ccc refused (locked)
    assert got[10] == (5, 1, 1, 2, 0, 1, 0)    # CCC refused (no file); FUT rejected; aaa and DDD inserted
    assert got[13] == (1, 0, 0, 0, 1, 0, 0)    # AAA on D2: file id differs, stored file unlocked
    assert got[14] == (1, 1, 0, 0, 0, 0, 0) and got[15] == (1, 1, 0, 0, 0, 0, 0)
    assert got[11] == (2, 1, 0, 1, 0, 0, 0)    # no ticker; BBB inserted
    res = loads.load_eod_bars(stage, files, exchanges, symbols, bars, AUDIT)
    assert sum(v[3] for v in got.values()) == res.inserted.count()
    assert sum(v[1] for v in got.values()) == res.rejects.count()


def test_load_audit_totals_match_the_load(spark):
    t = Tables(spark, data_dir("sf0.01"))
    audit = loads.eod_load_audit(t.eod_stage, t.file_log, t.exchange_dim, t.symbol_dim, t.bar_history)
    tot = audit.agg(*[F.sum(c).alias(c) for c in audit.columns[1:]]).first()
    res = loads.load_eod_bars(t.eod_stage, t.file_log, t.exchange_dim, t.symbol_dim, t.bar_history, AUDIT)
    assert tot.n_rows == t.eod_stage.count()
    assert tot.n_inserted == res.inserted.count()
    assert tot.n_rejected == res.rejects.count()
    changed = res.bars.where((F.col("changed_by") == "tester")).count() - res.inserted.count()
    assert changed >= tot.n_updated


def test_gate_blocks_added_violations(spark, tables):
    files, exchanges, symbols, bars, _ = tables
    sources = spark.createDataFrame([(3, None)], "source_id long, parent_id long")
    before = Tables(spark, None, feed_sources=sources, file_log=files, exchange_dim=exchanges, symbol_dim=symbols,
                    bar_history=bars)

    def added(**after):
        return {(r.table_name, r.rule, r.column_name, r.bad_value, r.n_rows)
                for r in catalog.added_violations(before, after).collect()}

    assert added(symbol_dim=symbols, bar_history=bars) == set()      # what is stored already blocks nothing
    clash = symbols.unionByName(symbols.where("symbol_id = 1"))      # a new symbol reusing a stored id
    orphan = bars.unionByName(spark.createDataFrame([bar(3, 999, 10, D2, 1)], BAR_SCHEMA))  # of an unknown symbol
    assert {("symbol_dim", "primary_key", "symbol_id", "1", 2), ("bar_history", "foreign_key", "symbol_id", "999", 1)} \
        == added(symbol_dim=clash, bar_history=orphan)
    moved = symbols.withColumn("exchange_id", F.when(F.col("symbol_id") == 1, 888).otherwise(F.col("exchange_id")))
    assert ("symbol_dim", "foreign_key", "exchange_id", "888", 1) in added(symbol_dim=moved)  # a changed row


def test_refused_publish_keeps_the_stored_state(spark, tables, tmp_path):
    files, exchanges, symbols, bars, _ = tables
    exchanges = exchanges.withColumn("source_id", F.lit(3)).withColumn("file_id", F.lit(None).cast("long"))
    before = Tables(spark, None, feed_sources=spark.createDataFrame([(3, None)], "source_id long, parent_id long"),
                    file_log=files, exchange_dim=exchanges, symbol_dim=symbols, bar_history=bars)
    wh = Warehouse(spark, str(tmp_path / "w"))
    wh.publish({"symbol_dim": symbols, "exchange_dim": exchanges}, bars=bars)
    long_name = exchanges.withColumn("name", F.when(F.col("exchange_id") == 1, F.repeat(F.lit("x"), 300)).otherwise(F.col("name")))
    undated = bars.unionByName(spark.createDataFrame([bar(3, 1, 10, None, 1)], BAR_SCHEMA))
    for tables_, bars_, years in (({"symbol_dim": symbols.withColumn("ticker", F.lit(None).cast("string"))}, None, None),
                                  ({"exchange_dim": long_name}, None, None), ({}, undated, [D2.year])):
        with pytest.raises(catalog.ConstraintViolation):
            wh.publish(tables_, bars=bars_, years=years, gate=catalog.gate(before))
    assert wh.version() == 1
    assert wh.read("bar_history").count() == bars.count() and wh.read("symbol_dim").exceptAll(symbols).count() == 0


def test_registration_refuses_with_reasons(spark):
    sources = spark.createDataFrame([(0, None, "Vendor"), (3, 0, "Daily")], "source_id long, parent_id long, name string")
    new = spark.createDataFrame([(None, 3, "Zed feed"), (None, 3, "Alpha feed"), (500, 0, "Explicit"),
                                 (None, 0, "  "), (None, 42, "Orphan"), (3, 0, "Taken")],
                                "source_id long, parent_id long, name string")
    out, rejected = catalog.register_sources(sources, new)
    assert {r.name: r.source_id for r in out.collect()} == {"Vendor": 0, "Daily": 3, "Explicit": 500,
                                                             "Alpha feed": 501, "Zed feed": 502}
    assert {(r.name, r.reason) for r in rejected.collect()} == {
        ("  ", "empty_name"), ("Orphan", "unknown_parent"), ("Taken", "duplicate_id")}
    files = spark.createDataFrame([(7, 3, "D:\\a.csv", 1, None, False, False)],
                                  "file_id long, source_id long, path string, size_bytes long, "
                                  "modified_at timestamp_ntz, is_altered boolean, is_locked boolean")
    manifest = spark.createDataFrame([(3, "D:\\a.csv", 2, None), (3, "", 1, None), (9, "D:\\b.csv", 1, None),
                                      (None, "D:\\c.csv", 1, None), (0, "D:\\0.csv", 1, None)],
                                     "source_id long, path string, size_bytes long, modified_at timestamp_ntz")
    after, refused = catalog.register_files(files, manifest, sources)
    assert sorted((r.file_id, r.path) for r in after.collect()) == [(7, "D:\\a.csv"), (8, "D:\\0.csv"), (9, "D:\\a.csv")]
    assert {(r.path, r.reason) for r in refused.collect()} == {
        ("", "empty_path"), ("D:\\b.csv", "unknown_source"), ("D:\\c.csv", "unknown_source")}
