"""Ready-to-run jobs: each takes ``(spark, root)`` where ``root`` is a table root
(see :mod:`marketlake.sources.tables`) and returns a DataFrame.

These wire the operators in :mod:`marketlake.plans` to the stored tables
with the standard parameters of each report, e.g. the gainers report for
NASDAQ, top 37 over six months with a minimum price of 2.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions import keys
from marketlake.operators.graph import walk_to_root
from marketlake.operators.ids import assign_ids, max_id
from marketlake.operators.upsert import BAR_COLS, MEASURES, Audit, upsert_bars
from marketlake.plans import catalog, feed_files, loads, portal, reconcile, report, runs, seeds, summary, undo
from marketlake.session import work_root
from marketlake.sources.tables import Tables
from marketlake.sources.warehouse import Warehouse
from marketlake.streaming import eod as eod_stream

# Standard gainers report: exchange, rows, look-back unit and length, minimum price.
REPORT_EXCHANGE = "NASDAQ"
REPORT_N = 37
REPORT_UNIT = "month"
REPORT_INTERVAL = 6
REPORT_MIN_PRICE = 2
ALL_EXCHANGES_N = 10
# Probes of the exchange resolver: names in several spellings, id texts, and misses.
RESOLVER_PROBES = ("NASDAQ", "nasdaq", "NASDAQ  ", " NYSE", "2", "0", "Unknown", "XSTU", "99")


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


# ---------------------------------------------------------------- gainers report

def resolve_exchange_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    probes = spark.createDataFrame([(p,) for p in RESOLVER_PROBES], "probe string")
    return report.resolve_exchange_id(t.exchange_dim, probes)


def trading_calendar_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return report.trading_calendar(t.bar_history, t.symbol_dim)


def latest_trading_date_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return report.latest_trading_date(report.trading_calendar(t.bar_history, t.symbol_dim))


def lookback_date_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    cal = report.trading_calendar(t.bar_history, t.symbol_dim)
    return report.lookback_dates(cal, REPORT_UNIT, REPORT_INTERVAL)


def snap_to_trading_date_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return report.report_dates(t.bar_history, t.symbol_dim, REPORT_UNIT, REPORT_INTERVAL)


def _report_snapshot(t: Tables) -> DataFrame:
    eid = report.resolve_exchange(t.exchange_dim, REPORT_EXCHANGE)
    cal = report.trading_calendar(t.bar_history, t.symbol_dim.where(F.col("exchange_id") == eid))
    row = report.report_dates_from_calendar(cal, REPORT_UNIT, REPORT_INTERVAL).first()
    start, end = (row["start_date"], row["end_date"]) if row else (None, None)
    return report.snapshot_for_exchange(t.bar_history, t.symbol_dim, eid, start, end)


def two_date_snapshot_job(spark: SparkSession, root: str) -> DataFrame:
    return _report_snapshot(_t(spark, root)).select(*report.SNAPSHOT_COLS)


def period_growth_job(spark: SparkSession, root: str) -> DataFrame:
    return report.period_growth(_report_snapshot(_t(spark, root))).select(*report.REPORT_COLS)


def min_price_filter_job(spark: SparkSession, root: str) -> DataFrame:
    pairs = report.period_growth(_report_snapshot(_t(spark, root)))
    return report.min_price_filter(pairs, REPORT_MIN_PRICE).select(*report.REPORT_COLS)


def top_n_by_exchange_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return report.top_n_by_exchange(t.exchange_dim, t.bar_history, t.symbol_dim, REPORT_EXCHANGE,
                                    REPORT_N, REPORT_UNIT, REPORT_INTERVAL, REPORT_MIN_PRICE)


def top_n_all_exchanges_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return report.top_n_all_exchanges(t.bar_history, t.symbol_dim, ALL_EXCHANGES_N, REPORT_UNIT,
                                      REPORT_INTERVAL, REPORT_MIN_PRICE)


def approx_growth_percentiles_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return report.approx_growth_percentiles(t.bar_history, t.symbol_dim, REPORT_UNIT, REPORT_INTERVAL)


# ---------------------------------------------------------------- summaries

def bar_count_job(spark: SparkSession, root: str) -> DataFrame:
    return summary.bar_count(_t(spark, root).bar_history)


def company_summary_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return summary.company_summary(t.bar_history, t.symbol_dim)


def price_history_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    company = summary.most_traded_company(t.bar_history, t.symbol_dim)
    return summary.price_history(t.bar_history, t.symbol_dim, t.exchange_dim, t.feed_sources, company)


def monthly_bars_job(spark: SparkSession, root: str) -> DataFrame:
    return summary.monthly_bars(_t(spark, root).bar_history)


def exchange_breadth_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return summary.exchange_breadth(t.bar_history, t.symbol_dim)


def file_bar_counts_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return summary.file_bar_counts(t.file_log, t.bar_history, t.eod_stage, t.ticker_stage)


# ---------------------------------------------------------------- reconciliation

def file_symbol_matches_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reconcile.file_symbol_matches(t.ticker_stage, t.file_log, t.symbol_dim, t.exchange_dim)


def duplicate_tickers_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reconcile.duplicate_tickers(t.symbol_dim, t.exchange_dim)


def unknown_exchange_matches_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reconcile.unknown_exchange_matches(t.symbol_dim, t.exchange_dim, t.feed_sources, t.file_log)


def symbols_without_source_job(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.symbols_without_source(_t(spark, root).symbol_dim)


def manual_list_matches_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reconcile.manual_list_matches(t.symbol_dim, t.manual_stage)


def ticker_conflicts_by_feed_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reconcile.ticker_conflicts_by_feed(t.symbol_dim, t.exchange_dim)


def symbol_identity_groups_job(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.symbol_identity_groups(_t(spark, root).symbol_dim)


def approx_tickers_per_exchange_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reconcile.approx_tickers_per_exchange(t.eod_stage, t.file_log)


def source_lineage_tree_job(spark: SparkSession, root: str) -> DataFrame:
    return walk_to_root(_t(spark, root).feed_sources, "source_id", "parent_id", "name")


# ---------------------------------------------------------------- catalog

def path_parts_job(spark: SparkSession, root: str) -> DataFrame:
    return catalog.path_parts(_t(spark, root).file_log)


def map_files_to_exchanges_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return catalog.map_files_to_exchanges(t.file_log, t.exchange_dim)


def check_constraints_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return catalog.check_constraints(t.feed_sources, t.file_log, t.exchange_dim, t.symbol_dim, t.bar_history)


def normalize_tickers_job(spark: SparkSession, root: str) -> DataFrame:
    return catalog.normalize_tickers(_t(spark, root).eod_stage)


def assign_surrogate_ids_job(spark: SparkSession, root: str) -> DataFrame:
    """Ids the daily batch's unseen tickers would get, in order of first appearance."""
    t = _t(spark, root)
    staged = (t.eod_stage.select(keys.ticker_or_null("ticker").alias("ticker"), "row_seq")
              .where(F.col("ticker").isNotNull())
              .join(t.symbol_dim.select(keys.key("ticker").alias("ticker")).distinct(), "ticker", "left_anti")
              .groupBy("ticker").agg(F.min("row_seq").alias("first_row_seq")))
    return assign_ids(staged, ["first_row_seq"], "symbol_id", max_id(t.symbol_dim, "symbol_id"))


def retag_etf_rows_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return catalog.retag_etf_rows(t.ticker_stage, t.file_log).select("row_seq", "old_source_id", "source_id")


def retag_etf_files_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    files = catalog.retag_etf_files(t.file_log)
    wh = Warehouse(spark, work_root(spark, "retag_etf_files"))
    wh.publish({"file_log": files}, gate=catalog.gate(t))
    return wh.read("file_log").select("file_id", "path", "source_id")


def pending_files_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return catalog.pending_files(t.landed_files, t.file_log)


def route_files_job(spark: SparkSession, root: str) -> DataFrame:
    return catalog.route_files(_t(spark, root).landed_files)


def backfill_symbol_source_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    symbols = loads.backfill_symbol_source(t.symbol_dim, t.manual_stage)
    wh = Warehouse(spark, work_root(spark, "backfill_symbol_source"))
    wh.publish({"symbol_dim": symbols}, gate=catalog.gate(t))
    return wh.read("symbol_dim").select("symbol_id", "ticker", "source_id")


# ---------------------------------------------------------------- loads

# Audit stamp of the registered loads; fixed so that reruns are reproducible.
LOAD_AUDIT = Audit("loader", datetime(2027, 1, 2))
BAR_OUT = list(BAR_COLS)


def _eod_rows(t: Tables) -> DataFrame:
    return loads.eod_rows(t.eod_stage, t.file_log, t.exchange_dim)


def discover_eod_symbols_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return loads.discover_eod_symbols(_eod_rows(t), t.symbol_dim)


def _eod_winners_on_stored_symbols(t: Tables) -> DataFrame:
    return loads.winners(loads.resolve_eod_rows(_eod_rows(t), t.symbol_dim))


def update_eod_bars_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    res = upsert_bars(t.bar_history, _eod_winners_on_stored_symbols(t), t.file_log, ["file_id", *MEASURES],
                      LOAD_AUDIT, require_change=True, insert=False, dates=t.eod_stage)
    return res.bars.select(*BAR_OUT)


def insert_eod_bars_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    res = upsert_bars(t.bar_history, _eod_winners_on_stored_symbols(t), t.file_log, ["file_id", *MEASURES],
                      LOAD_AUDIT, require_change=True, dates=t.eod_stage)
    return res.inserted.select(*BAR_OUT)


def eod_load_rejects_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    rows = _eod_rows(t)
    found = loads.discover_eod_symbols(rows, t.symbol_dim).select("ticker", "exchange_id")
    symbols = t.symbol_dim.select("ticker", "exchange_id").unionByName(found)
    return loads.eod_rejects(rows, symbols)


def locked_bar_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return loads.locked_bar_conflicts(_eod_winners_on_stored_symbols(t), t.bar_history, t.file_log)


def _publish_load(spark: SparkSession, purpose: str, result: loads.BarLoad, t: Tables, years: list[int] | None = None) -> Warehouse:
    wh = Warehouse(spark, work_root(spark, purpose))
    tables = {"symbol_dim": result.symbols}
    if result.files is not None:
        tables["file_log"] = result.files
    if result.rejects is not None:
        tables[runs.REJECTS] = result.rejects
    wh.publish(tables, bars=result.bars, years=years, gate=catalog.gate(t))
    return wh


def _load_days(spark: SparkSession, purpose: str, t: Tables, load: Callable[[Tables], loads.BarLoad]) -> DataFrame:
    """All bars after a daily batch. Only the years of its dates are loaded, checked and published: no other bar can change."""
    years = runs.touched_years(t.eod_stage)
    rest = t.bar_history.where(~runs.in_years(years)).select(*BAR_OUT)
    if not years:
        return rest
    t = t.replace(bar_history=t.bar_history.where(runs.in_years(years)))
    return _publish_load(spark, purpose, load(t), t, years).read("bar_history").select(*BAR_OUT).unionByName(rest)


def _eod_load(t: Tables, stage: DataFrame | None = None) -> loads.BarLoad:
    return loads.load_eod_bars(t.eod_stage if stage is None else stage, t.file_log, t.exchange_dim,
                               t.symbol_dim, t.bar_history, LOAD_AUDIT)


def load_eod_bars_job(spark: SparkSession, root: str) -> DataFrame:
    return _load_days(spark, "load_eod_bars", _t(spark, root), _eod_load)


def load_eod_bars_by_ticker_job(spark: SparkSession, root: str) -> DataFrame:
    def load(t: Tables) -> loads.BarLoad:
        return loads.load_eod_bars_by_ticker(t.eod_stage, t.file_log, t.symbol_dim, t.bar_history, LOAD_AUDIT)

    return _load_days(spark, "load_eod_bars_by_ticker", _t(spark, root), load)


def load_ticker_files_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    res = loads.load_ticker_files(t.ticker_stage, t.file_log, t.symbol_dim, t.bar_history, LOAD_AUDIT)
    return _publish_load(spark, "load_ticker_files", res, t).read("bar_history").select(*BAR_OUT)


def load_crypto_bars_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    res = loads.load_crypto_bars(t.crypto_stage, t.file_log, t.symbol_dim, t.bar_history, LOAD_AUDIT)
    return _publish_load(spark, "load_crypto_bars", res, t).read("bar_history").select(*BAR_OUT)


def update_crypto_bars_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    res = loads.load_crypto_bars(t.crypto_stage, t.file_log, t.symbol_dim, t.bar_history, LOAD_AUDIT,
                                 add_symbol=False, insert=False)
    return res.bars.select(*BAR_OUT)


def insert_crypto_bars_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    res = loads.load_crypto_bars(t.crypto_stage, t.file_log, t.symbol_dim, t.bar_history, LOAD_AUDIT,
                                 add_symbol=False)
    return res.inserted.select(*BAR_OUT)


def ensure_crypto_symbol_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return loads.ensure_crypto_symbol(t.crypto_stage, t.symbol_dim)


def discover_file_symbols_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return loads.discover_file_symbols(loads.ticker_rows(t.ticker_stage, t.file_log), t.symbol_dim)


def _ticker_winners(t: Tables) -> DataFrame:
    return loads.winners(loads.resolve_by_ticker(loads.ticker_rows(t.ticker_stage, t.file_log), t.symbol_dim))


def update_ticker_bars_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    res = upsert_bars(t.bar_history, _ticker_winners(t), t.file_log, ["file_id", *MEASURES], LOAD_AUDIT,
                      require_change=False, insert=False, dates=t.ticker_stage)
    return res.bars.select(*BAR_OUT)


def insert_ticker_bars_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    res = upsert_bars(t.bar_history, _ticker_winners(t), t.file_log, ["file_id", *MEASURES], LOAD_AUDIT,
                      require_change=False, dates=t.ticker_stage)
    return res.inserted.select(*BAR_OUT)


def resolve_listing_exchange_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return loads.listing_rows(t.listing_stage, t.file_log, t.exchange_dim).select("row_seq", "folder", "exchange_id")


def rename_symbols_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return loads.rename_symbols(loads.listing_rows(t.listing_stage, t.file_log, t.exchange_dim), t.symbol_dim)


def insert_listed_symbols_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    rows = loads.listing_rows(t.listing_stage, t.file_log, t.exchange_dim)
    return loads.insert_listed_symbols(rows, t.symbol_dim).drop("row_seq")


def load_symbol_listings_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    symbols, _ = loads.load_symbol_listings(t.listing_stage, t.file_log, t.exchange_dim, t.symbol_dim, LOAD_AUDIT)
    wh = Warehouse(spark, work_root(spark, "load_symbol_listings"))
    wh.publish({"symbol_dim": symbols}, gate=catalog.gate(t))
    return wh.read("symbol_dim").select(*loads.SYMBOL_COLS)


def update_exchanges_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return loads.update_exchanges(t.exchange_stage, t.file_log, t.exchange_dim)


def insert_exchanges_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return loads.insert_exchanges(t.exchange_stage, t.exchange_dim).drop("row_seq")


def load_exchanges_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    exchanges = loads.load_exchanges(t.exchange_stage, t.file_log, t.exchange_dim, LOAD_AUDIT)
    wh = Warehouse(spark, work_root(spark, "load_exchanges"))
    wh.publish({"exchange_dim": exchanges}, gate=catalog.gate(t))
    return wh.read("exchange_dim").select(*loads.EXCHANGE_COLS)


def update_manual_symbols_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return loads.update_manual_symbols(t.manual_stage, t.file_log, t.exchange_dim, t.symbol_dim)


def insert_manual_symbols_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return loads.insert_manual_symbols(t.manual_stage, t.file_log, t.exchange_dim, t.symbol_dim).drop("row_seq")


def load_manual_symbols_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    symbols, _ = loads.load_manual_symbols(t.manual_stage, t.file_log, t.exchange_dim, t.symbol_dim, LOAD_AUDIT)
    wh = Warehouse(spark, work_root(spark, "load_manual_symbols"))
    wh.publish({"symbol_dim": symbols}, gate=catalog.gate(t))
    return wh.read("symbol_dim").select(*loads.SYMBOL_COLS)


# ---------------------------------------------------------------- publish and restartable runs

def publish_warehouse_job(spark: SparkSession, root: str) -> DataFrame:
    """Bars written to a year-partitioned, versioned table and read back with their year."""
    t = _t(spark, root)
    wh = Warehouse(spark, work_root(spark, "publish_warehouse"))
    wh.publish({}, bars=t.bar_history.select(*BAR_OUT))
    return wh.read("bar_history").select(*BAR_OUT, "year")


def resume_eod_load_job(spark: SparkSession, root: str) -> DataFrame:
    """The daily load run, then run again on its own result: the replay changes nothing."""
    t = _t(spark, root)
    wh = Warehouse(spark, work_root(spark, "resume_eod_load"))
    runs.bootstrap(wh, t)
    runs.run_eod_load(wh, t.eod_stage, LOAD_AUDIT)
    runs.run_eod_load(wh, t.eod_stage, LOAD_AUDIT)
    return wh.read("bar_history").select(*BAR_OUT)


def load_then_top_n_job(spark: SparkSession, root: str) -> DataFrame:
    """The daily load published, then the standard gainers report over the refreshed state."""
    t = _t(spark, root)
    wh = Warehouse(spark, work_root(spark, "load_then_top_n"))
    runs.bootstrap(wh, t)
    runs.run_eod_load(wh, t.eod_stage, LOAD_AUDIT)
    return runs.top_gainers(wh, REPORT_EXCHANGE, REPORT_N, REPORT_UNIT, REPORT_INTERVAL, REPORT_MIN_PRICE)


def undo_file_load_job(spark: SparkSession, root: str) -> DataFrame:
    """The daily load published, then its re-deliveries undone where their files aren't locked; the bars."""
    t = _t(spark, root)
    wh = Warehouse(spark, work_root(spark, "undo_file_load"))
    runs.bootstrap(wh, t)
    runs.run_eod_load(wh, t.eod_stage, LOAD_AUDIT, undoable=True)
    path = F.lower("path")
    undo.undo_files(wh, t.file_log.where(~F.col("is_locked") & (path.contains("\\resend\\") | path.contains("\\final\\"))), LOAD_AUDIT)
    return wh.read("bar_history").select(*BAR_OUT)


def load_all_feeds_job(spark: SparkSession, root: str) -> DataFrame:
    """Every feed applied in dependency order and published together; returns the bars."""
    t = _t(spark, root)
    wh = Warehouse(spark, work_root(spark, "load_all_feeds"))
    runs.bootstrap(wh, t)
    runs.run_all_feeds(wh, t, LOAD_AUDIT)
    return wh.read("bar_history").select(*BAR_OUT)


# ---------------------------------------------------------------- streams

def stream_eod_files_job(spark: SparkSession, root: str) -> DataFrame:
    """The staged daily rows consumed as a stream and loaded continuously; the bars at the end."""
    t = _t(spark, root)
    work = work_root(spark, "stream_eod_files")
    out = Warehouse(spark, f"{work}/warehouse")
    stream = eod_stream.stage_stream(spark, f"{root}/eod_stage.parque[t]", t.eod_stage.schema)
    q = eod_stream.stream_eod_load(spark, stream, t, out, f"{work}/staged", f"{work}/checkpoint", LOAD_AUDIT)
    q.awaitTermination()
    return eod_stream.read_bars(out)


def stream_last_close_job(spark: SparkSession, root: str) -> DataFrame:
    """Latest close per ticker and exchange, kept by a streaming aggregation over the staged rows."""
    t = _t(spark, root)
    work = work_root(spark, "stream_last_close")
    out = Warehouse(spark, f"{work}/warehouse")
    stream = eod_stream.stage_stream(spark, f"{root}/eod_stage.parque[t]", t.eod_stage.schema)
    q = eod_stream.stream_last_close(spark, stream, t.file_log, out, f"{work}/checkpoint")
    q.awaitTermination()
    return out.read(eod_stream.LAST_CLOSE)


def symbol_history_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return summary.symbol_history_gaps(t.bar_history, t.symbol_dim)


def eod_load_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Per staged daily file: what the daily load would insert, update, refuse, skip or reject."""
    t = _t(spark, root)
    return loads.eod_load_audit(t.eod_stage, t.file_log, t.exchange_dim, t.symbol_dim, t.bar_history)


def backtest_top_gainers_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return report.backtest_top_gainers(t.bar_history, t.symbol_dim, ALL_EXCHANGES_N, REPORT_INTERVAL)


def merge_unknown_symbols_job(spark: SparkSession, root: str) -> DataFrame:
    """Symbols parked on the unknown exchange merged and their bars moved, published together; the bars."""
    t = _t(spark, root)
    symbols, bars = reconcile.merge_unknown_symbols(t.symbol_dim, t.bar_history, LOAD_AUDIT)
    wh = Warehouse(spark, work_root(spark, "merge_unknown_symbols"))
    wh.publish({"symbol_dim": symbols}, bars=bars, gate=catalog.gate(t))
    return wh.read("bar_history").select(*BAR_OUT)


def compare_feeds_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily files and per-ticker histories loaded, then the closes on which feeds disagree."""
    t = _t(spark, root)
    eod = runs.settle(_eod_load(t))
    both = loads.load_ticker_files(t.ticker_stage, t.file_log, eod.symbols, eod.bars, LOAD_AUDIT)
    return reconcile.feed_disagreements(both.bars, both.symbols, t.exchange_dim)


def exchange_index_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return summary.exchange_index(t.bar_history, t.symbol_dim)


def adjust_for_splits_job(spark: SparkSession, root: str) -> DataFrame:
    """The portal's bars in today's shares; the splits found are stored beside them."""
    found = portal.with_splits(portal.portal_closes(_t(spark, root).portal_bars))
    wh = Warehouse(spark, work_root(spark, "adjust_for_splits"))
    wh.publish({"portal_splits": portal.splits(found), "adjusted_bars": portal.adjusted_bars(found)})
    return wh.read("adjusted_bars")


def match_price_histories_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return portal.match_price_histories(portal.portal_closes(t.portal_bars), portal.symbol_closes(t.bar_history))


def match_company_names_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return portal.match_company_names(t.portal_series, t.symbol_dim)


def load_portal_histories_job(spark: SparkSession, root: str) -> DataFrame:
    """The portal's histories loaded and published with the splits found and the series without a symbol; the bars."""
    t = _t(spark, root)
    res = portal.load_portal_histories(t.portal_series, t.portal_bars, t.symbol_dim, t.bar_history, LOAD_AUDIT)
    wh = Warehouse(spark, work_root(spark, "load_portal_histories"))
    wh.publish({"portal_splits": res.splits, "unmatched_series": res.unmatched}, bars=res.bars, gate=catalog.gate(t))
    return wh.read("bar_history").select(*BAR_OUT)


def seed_dimensions_job(spark: SparkSession, root: str) -> DataFrame:
    """The starting rows added where they are missing; each with its id."""
    t = _t(spark, root)
    rows = seeds.seed_rows(spark, t.feed_sources, t.file_log, t.exchange_dim)
    Warehouse(spark, work_root(spark, "seed_dimensions")).publish(
        seeds.with_seeds(rows, t.feed_sources, t.file_log, t.exchange_dim, LOAD_AUDIT), gate=catalog.gate(t))
    return rows


def _ingest_feed_files(spark: SparkSession, root: str, purpose: str) -> Warehouse:
    t = _t(spark, root)
    wh = Warehouse(spark, work_root(spark, purpose))
    runs.bootstrap(wh, t)
    feed_files.run_feed_files(wh, t.feed_lines, LOAD_AUDIT)
    return wh


def ingest_feed_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Newly landed files of every feed registered, parsed and loaded; the bars stored from them."""
    cur = runs.current(_ingest_feed_files(spark, root, "ingest_feed_files"))
    files = cur.file_log.join(_t(spark, root).file_log.select("file_id"), "file_id", "left_anti").select("file_id", "path")
    symbols = cur.symbol_dim.select("symbol_id", "ticker", "exchange_id")
    exchanges = cur.exchange_dim.select("exchange_id", F.col("name").alias("exchange_name"))
    return (cur.bar_history.join(files, "file_id").join(symbols, "symbol_id", "left").join(exchanges, "exchange_id", "left")
            .select("path", "source_id", "exchange_name", "ticker", "bar_date", *MEASURES))


def feed_error_log_job(spark: SparkSession, root: str) -> DataFrame:
    """Every line refused while the landed feed files were loaded, with its reason."""
    return _ingest_feed_files(spark, root, "feed_error_log").read(feed_files.ERRORS)
