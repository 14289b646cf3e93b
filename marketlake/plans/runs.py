"""Restartable load runs against a published warehouse.

A run reads the warehouse's current published state, computes the new state
with the load operators, writes every changed table, checks what it wrote
against the warehouse constraints, and publishes it in one commit
(:class:`marketlake.sources.warehouse.Warehouse`). Readers keep seeing the
previous state until that commit.

Restarting a stopped run is simply running it again: nothing it wrote before
the commit is referenced, and the inputs are the same published state, so
the result equals one uninterrupted run. Replaying a batch that was already
committed changes nothing, because every load rule is idempotent (discovered
tickers are known the second time, overwritten bars already carry the
staged values, inserted keys exist).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.operators.ids import assign_ids
from marketlake.operators.upsert import BAR_COLS, Audit
from marketlake.plans import catalog, loads, report, undo
from marketlake.sources import files as readers
from marketlake.sources.tables import Tables
from marketlake.sources.warehouse import BARS, Warehouse

WAREHOUSE_TABLES = ("feed_sources", "file_log", "exchange_dim", "symbol_dim")
CALENDAR = "trading_calendar"  # exchange_id, bar_date; kept up to date by every load
REJECTS = "load_rejects"  # staged rows the last load could not place


def bootstrap(wh: Warehouse, source: Tables) -> int:
    """Publishes a starting state (dimensions, all bars and the trading calendar) copied from ``source``."""
    return wh.publish({name: getattr(source, name) for name in WAREHOUSE_TABLES}
                      | {CALENDAR: report.trading_calendar(source.bar_history, source.symbol_dim)},
                      bars=source.bar_history.select(*BAR_COLS))


def calendar_after(wh: Warehouse, years: list[int]) -> Callable[[dict[str, DataFrame]], dict[str, DataFrame]]:
    """The trading calendar after a load that has written symbols and the bars of ``years``.

    Other years keep their dates, unless a stored symbol has changed its exchange: then all bars count again."""
    def derive(written: dict[str, DataFrame]) -> dict[str, DataFrame]:
        symbols = written["symbol_dim"]
        old = wh.read("symbol_dim").select("symbol_id", F.col("exchange_id").alias("_old"))
        moved = symbols.select("symbol_id", "exchange_id").join(old, "symbol_id").where(~F.col("exchange_id").eqNullSafe(F.col("_old")))
        here = report.trading_calendar(written[BARS], symbols)
        other = F.year("bar_date").isNull() | ~F.year("bar_date").isin(years)
        if CALENDAR in wh.tables() and not moved.limit(1).count():
            rest = wh.read(CALENDAR).where(other)
        else:
            rest = report.trading_calendar(wh.read(BARS).where(other), symbols)
        return {CALENDAR: rest.unionByName(here).distinct()}

    return derive


def top_gainers(wh: Warehouse, exchange: str | int, n: int, unit: str, interval: int, min_price=0) -> DataFrame:
    """The gainers report on the published state: it reads the stored calendar and the bars of two days."""
    return report.top_n_by_exchange(wh.read("exchange_dim"), wh.read(BARS), wh.read("symbol_dim"), exchange, n, unit, interval,
                                    min_price, calendar=wh.read(CALENDAR))


def current(wh: Warehouse, stage: Tables | None = None) -> Tables:
    """The published state as :class:`Tables`; staged tables come from ``stage``."""
    frames = {name: wh.read(name) for name in WAREHOUSE_TABLES}
    frames["bar_history"] = wh.read(BARS).select(*BAR_COLS)
    t = Tables(wh.spark, stage.root if stage is not None else None, **frames)
    return t


def touched_years(dates: DataFrame) -> list[int]:
    """Years of the batch's dates: at most one row per trading day, read on the driver."""
    return sorted(r[0] for r in dates.select(F.year("bar_date")).distinct().collect() if r[0] is not None)


def in_years(years: list[int]) -> Column:
    """Whether a bar's date lies in one of ``years``, as date ranges that a Parquet scan can skip by."""
    ranges = [F.col("bar_date").between(date(y, 1, 1), date(y, 12, 31)) for y in years]
    return F.coalesce(reduce(or_, ranges, F.lit(False)), F.lit(False))


def run_eod_load(wh: Warehouse, stage: DataFrame, audit: Audit, undoable: bool = False) -> int:
    """Applies a daily batch to the published state and commits it; returns the version.

    Only the bar years of the batch's dates are read and rewritten: a bar
    outside them can neither be updated nor inserted by this batch. An ``undoable``
    load also keeps what :func:`marketlake.plans.undo.undo_files` needs."""
    t = current(wh)
    years = touched_years(stage.select("bar_date"))
    bars = wh.read(BARS, years=years).select(*BAR_COLS)
    res = loads.load_eod_bars(stage, t.file_log, t.exchange_dim, t.symbol_dim, bars, audit)
    tables = {"symbol_dim": res.symbols, REJECTS: res.rejects}
    if undoable:
        tables |= undo.kept(stage, res)
    return wh.publish(tables, bars=res.bars, years=years, gate=catalog.gate(t.replace(bar_history=bars)),
                      derived=calendar_after(wh, years))


def run_history_load(wh: Warehouse, archives: DataFrame, audit: Audit, arrival: DataFrame | None = None) -> int:
    """Expands the yearly archives of registered files and applies their rows like a daily batch.

    ``archives`` gives each file's file_id, source_id and the ``location`` of its archive. Later rows win. Rows count in
    the order of file, member and line, unless ``arrival`` states a ``row_seq`` by location, member and line_no."""
    plain = lambda c: F.regexp_replace(c, "^file:/*", "/")
    places = [r["location"] for r in archives.select("location").collect()]  # one row per archive: the read list
    rows = readers.expand_archives(wh.spark, places).rows.withColumn("_at", plain("archive_path"))
    rows = rows.join(archives.select("file_id", "source_id", plain("location").alias("_at")), "_at")
    if arrival is None:
        stage = assign_ids(rows, ["file_id", "member", "line_no"], "row_seq", 0)
    else:
        stage = rows.join(arrival.select(plain("location").alias("_at"), "member", "line_no", "row_seq"), ["_at", "member", "line_no"]).checkpoint()
    return run_eod_load(wh, stage.drop("_at", "archive_path", "archive", "member", "line_no"), audit)


def settle(res: loads.BarLoad) -> loads.BarLoad:
    """Materialises a load's outputs in the checkpoint folder (bars: the touched years only)."""
    return loads.BarLoad(res.bars.checkpoint(), res.symbols.checkpoint(), res.new_symbols, res.inserted,
                         res.rejects, res.dates,
                         None if res.files is None else res.files.checkpoint())


@dataclass
class FeedsState:
    """What all feeds together leave behind, not yet published."""
    tables: dict[str, DataFrame]   # whole dimension tables
    bars: DataFrame                # every bar of ``years``
    years: list[int]
    rejects: DataFrame             # feed, row_seq, reason
    before: Tables                 # the published state they replace, with the bars of ``years``


def run_all_feeds(wh: Warehouse, stage: Tables, audit: Audit) -> int:
    """Every feed applied and published as one commit, with the rows no load could place."""
    state = apply_all_feeds(wh, stage, audit)
    return wh.publish(state.tables | {REJECTS: state.rejects}, bars=state.bars, years=state.years,
                      gate=catalog.gate(state.before), derived=calendar_after(wh, state.years))


def apply_all_feeds(wh: Warehouse, stage: Tables, audit: Audit, files: DataFrame | None = None) -> FeedsState:
    """Every feed in dependency order - exchanges, listings, manual lists, daily bars,
    per-ticker files, coin series - over the published state, not yet published.

    ``files`` replaces the published file log, for files registered in the same run."""
    t = current(wh)
    dates = (stage.eod_stage.select("bar_date").unionByName(stage.ticker_stage.select("bar_date"))
             .unionByName(stage.crypto_stage.where(F.col("end_ts").isNotNull())
                          .select(F.to_date("end_ts").alias("bar_date"))))
    years = touched_years(dates)
    t = before = t.replace(bar_history=wh.read(BARS, years=years).select(*BAR_COLS))
    if files is not None:
        t = t.replace(file_log=files)
    # each feed reads the previous feed's result several times; checkpointing the
    # intermediate states keeps the plans flat and each step computed once
    exchanges = loads.load_exchanges(stage.exchange_stage, t.file_log, t.exchange_dim, audit).checkpoint()
    symbols, _ = loads.load_symbol_listings(stage.listing_stage, t.file_log, exchanges, t.symbol_dim, audit)
    symbols, _ = loads.load_manual_symbols(stage.manual_stage, t.file_log, exchanges, symbols.checkpoint(), audit)
    symbols = symbols.checkpoint()
    eod = settle(loads.load_eod_bars(stage.eod_stage, t.file_log, exchanges, symbols, t.bar_history, audit))
    tick = settle(loads.load_ticker_files(stage.ticker_stage, t.file_log, eod.symbols, eod.bars, audit))
    coin = loads.load_crypto_bars(stage.crypto_stage, tick.files, tick.symbols, tick.bars, audit)
    rejects = (eod.rejects.select(F.lit("eod_stage").alias("feed"), "row_seq", "reason")
               .unionByName(loads.manual_rejects(stage.manual_stage, t.file_log, exchanges)
                            .select(F.lit("manual_stage").alias("feed"), "row_seq", "reason")))
    return FeedsState({"exchange_dim": exchanges, "symbol_dim": coin.symbols, "file_log": tick.files},
                      coin.bars, years, rejects, before)


@dataclass
class IngestResult:
    version: int
    registered: DataFrame   # newly registered files
    unrouted: DataFrame     # pending files no routing rule accepts
    rejected: DataFrame     # manifest entries registration refused
    quarantine: DataFrame   # unparsable lines, with file and line


# Feed that registers each kind of routed file: daily files and history archives.
FEED_FOR_KIND = {"daily": 3, "historic": 5}


def run_ingest(wh: Warehouse, landed: DataFrame, storage: DataFrame, audit: Audit,
               feed_for_kind: dict[str, int] | None = None) -> IngestResult:
    """Whole run from landed files to a published warehouse.

    ``landed`` lists the landing folders (path, size_bytes, modified_at);
    ``storage`` maps each landed vendor ``path`` to the ``location`` where its
    bytes can be read. Routed files not yet consumed are registered, parsed
    (daily CSV of both layouts, yearly zip archives), staged in file-then-line
    order and loaded like a daily batch; files, symbols and bars publish
    together."""
    spark = wh.spark
    kinds = feed_for_kind or FEED_FOR_KIND
    t = current(wh)
    routed = catalog.route_files(landed)
    pending = catalog.pending_files(landed, t.file_log).join(routed, "path")
    todo = pending.where(F.col("layout").isNotNull())
    unrouted = pending.where(F.col("layout").isNull()).select("path", "kind")
    feed = None
    for kind, source in kinds.items():
        cond = F.col("kind") == kind
        feed = F.when(cond, F.lit(source)) if feed is None else feed.when(cond, F.lit(source))
    manifest = todo.select(feed.cast("long").alias("source_id"), "path", "size_bytes", "modified_at")
    files, rejected = catalog.register_files(t.file_log, manifest, t.feed_sources)
    files = files.checkpoint()
    new_files = files.join(t.file_log.select("file_id"), "file_id", "left_anti")
    located = (new_files.join(todo.select("path", "kind"), "path").join(storage.select("path", "location"), "path")
               .select("file_id", "source_id", "path", "kind", "location"))
    plan = located.collect()   # one row per newly registered file: the read list
    norm = F.regexp_replace(F.col("file_path"), "^file:", "")
    loc_map = located.select("file_id", "source_id", F.regexp_replace("location", "^file:", "").alias("_loc"))
    parts, quarantine = [], []
    daily = [r["location"] for r in plan if r["kind"] == "daily"]
    if daily:
        res = readers.read_eod_csv(spark, daily)
        parts.append(res.rows.withColumn("_loc", norm).withColumn("member", F.lit("")))
        quarantine.append(res.quarantine.select("file_path", "line_no", "line"))
    zips = [r["location"] for r in plan if r["kind"] == "historic"]
    if zips:
        res = readers.expand_archives(spark, zips)
        parts.append(res.rows.withColumnRenamed("archive_path", "file_path").withColumn("_loc", norm))
        quarantine.append(res.quarantine.withColumnRenamed("archive_path", "file_path")
                          .select("file_path", "line_no", "line"))
    stage_cols = ["file_id", "source_id", "member", "line_no", "ticker", "bar_date", "open", "high", "low", "close",
                  "volume", "open_interest"]
    if parts:
        rows = parts[0].select(*[c for c in parts[0].columns])
        rows = rows.unionByName(parts[1], allowMissingColumns=True) if len(parts) > 1 else rows
        rows = rows.join(loc_map, "_loc").select(*stage_cols)
    else:
        rows = spark.createDataFrame([], "file_id long, source_id long, member string, line_no int, ticker string, "
                                         "bar_date date, open decimal(38,8), high decimal(38,8), low decimal(38,8), "
                                         "close decimal(38,8), volume decimal(38,8), open_interest decimal(38,8)")
    stage = assign_ids(rows, ["file_id", "member", "line_no"], "row_seq", 0).drop("member", "line_no")
    years = touched_years(stage.select("bar_date"))
    bars = wh.read(BARS, years=years).select(*BAR_COLS)
    res = loads.load_eod_bars(stage, files, t.exchange_dim, t.symbol_dim, bars, audit)
    q = quarantine[0] if quarantine else spark.createDataFrame([], "file_path string, line_no int, line string")
    for extra in quarantine[1:]:
        q = q.unionByName(extra)
    version = wh.publish({"file_log": files, "symbol_dim": res.symbols, REJECTS: res.rejects, "quarantine": q},
                         bars=res.bars, years=years, gate=catalog.gate(t.replace(bar_history=bars)),
                      derived=calendar_after(wh, years))
    return IngestResult(version, new_files, unrouted, rejected, q)
