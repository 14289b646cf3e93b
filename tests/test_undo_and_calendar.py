"""Undoing files after a published load, the stored trading calendar and the incremental stream, on made-up bars."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest

from marketlake.operators.upsert import BAR_COLS, Audit
from marketlake.plans import loads, report, runs
from marketlake.session import work_root
from marketlake.sources.tables import Tables
from marketlake.sources.warehouse import Warehouse
from marketlake.streaming import eod
from tests.conftest import data_dir

AUDIT = Audit("test", datetime(2030, 1, 1))
OPEN_ROWS = ("N_1.csv", "L_1.csv", "N_resend.csv", "L_resend.csv")


@pytest.fixture(scope="module")
def tables(spark):
    t = Tables(spark, data_dir("sf0.001"))
    like = lambda frame, rows: spark.createDataFrame(
        [tuple(r.get(f.name) for f in frame.schema) for r in rows], frame.schema)
    audit = {"changed_by": "x", "changed_at": datetime(2020, 1, 1)}
    files = like(t.file_log, [audit | {"file_id": i, "source_id": 3, "path": rf"C:\in\{name}", "size_bytes": 1, "modified_at": datetime(2020, 1, 1), "is_altered": False, "is_locked": False}
                              for i, name in enumerate(["none.x", *OPEN_ROWS])])
    exchanges = like(t.exchange_dim, [audit | {"exchange_id": i, "name": n, "source_id": 3, "file_id": 0} for i, n in enumerate(["Unknown", "N", "L"])])
    symbols = like(t.symbol_dim, [audit | {"symbol_id": i, "source_id": 3, "type_id": 4, "exchange_id": e, "file_id": 0, "ticker": x} for i, e, x in [(1, 1, "A"), (2, 2, "B")]])

    def bar(day, close, **more):
        return audit | {"source_id": 3, "bar_date": date(2025, 1, day) if day else None, "is_altered": False, "is_locked": False, "open_interest": None} | {
            c: Decimal(close) for c in ("open", "high", "low", "close", "volume")} | more

    bars = like(t.bar_history, [bar(1, 10, symbol_id=1, file_id=0), bar(2, 11, symbol_id=1, file_id=0), bar(2, 11, symbol_id=1, file_id=0),
                                bar(2, 7, symbol_id=2, file_id=0), bar(1, 9, symbol_id=1, file_id=0, bar_date=date(2020, 5, 5)), bar(None, 5, symbol_id=2, file_id=0)])
    stage = like(t.eod_stage, [bar(d, c, row_seq=i, ticker=x, file_id=f) for i, (x, f, d, c) in enumerate([
        ("NEW", 3, 2, 50), ("A", 1, 2, 12), ("NEW", 2, 2, 51), ("NEW", 2, 3, 52), ("B", 2, 3, 8), ("A", 3, 2, 13), ("A", 3, 3, 14), ("ONLY", 4, 3, 1), ("NEW", 3, 4, 53)])])
    return t.replace(file_log=files, exchange_dim=exchanges, symbol_dim=symbols, bar_history=bars, eod_stage=stage)


def by_ticker(bars, symbols):
    names = symbols.select("symbol_id", "ticker", "exchange_id")
    return Counter(map(tuple, bars.select(*BAR_COLS).join(names, "symbol_id", "left").drop("symbol_id").collect()))


def batch_load(t, stage):
    res = loads.load_eod_bars(stage, t.file_log, t.exchange_dim, t.symbol_dim, t.bar_history, AUDIT)
    return by_ticker(res.bars, res.symbols)


def test_stream_places_a_ticker_by_a_late_first_row(spark, tables):
    work = work_root(spark, "stream_test")
    out = Warehouse(spark, f"{work}/warehouse")
    for part in ("row_seq in (2, 3, 6)", "row_seq in (1, 4, 7, 8)", "row_seq in (0, 5)"):
        tables.eod_stage.where(part).coalesce(1).write.mode("append").parquet(f"{work}/in")
        stream = eod.stage_stream(spark, f"{work}/in", tables.eod_stage.schema)
        eod.stream_eod_load(spark, stream, tables, out, f"{work}/staged", f"{work}/checkpoint", AUDIT).awaitTermination()
    assert by_ticker(eod.read_bars(out), out.read("symbol_dim")) == batch_load(tables, tables.eod_stage)
    rejected = {r.row_seq for r in out.read(eod.REJECTS).collect()}
    assert rejected == {2, 3}  # NEW is placed on N by row 0


def test_report_reads_the_calendar_and_two_days(spark):
    wh = Warehouse(spark, work_root(spark, "calendar_test"))
    t = Tables(spark, data_dir("sf0.001"))
    runs.bootstrap(wh, t)
    found = runs.top_gainers(wh, "NASDAQ", 10, "month", 6)
    want = report.top_n_by_exchange(t.exchange_dim, t.bar_history, t.symbol_dim, "NASDAQ", 10, "month", 6)
    assert found.collect() == want.collect()
    plan = found._jdf.queryExecution().executedPlan().toString()
    scans = [x for x in plan.split("\n") if "FileScan" in x and "bar_date#" in x]
    assert scans and all("PushedFilters: [In(bar_date" in x or "Or(" in x or "EqualTo(bar_date" in x for x in scans)
    assert all("PartitionFilters: [" in x and "year" in x.split("PartitionFilters: [")[1].split("]")[0] for x in scans)


def test_many_targets_snap_in_one_pass(spark):
    cal = spark.createDataFrame([(e, date(2025, 1, d)) for e in (1, 2) for d in range(e, 29, 3 * e)], "exchange_id long, bar_date date")
    asked = spark.createDataFrame([(e, date(2025, 1, d), d) for e in (1, 2, 3) for d in range(1, 31)] + [(1, date(2025, 1, 5), 99), (1, None, 0)],
                                  "exchange_id long, target_date date, report int")
    days = {1: range(1, 29, 3), 2: range(2, 29, 6), 3: ()}
    for r in report.snap_to_trading_date(asked, cal).collect():
        before = [d for d in days[r.exchange_id] if r.target_date and d <= r.target_date.day]
        assert r.start_date == (date(2025, 1, max(before)) if before else None)
