"""Feed loads: staged rows -> exchanges, symbols and daily bars.

Each feed has its own matching rules, kept exactly because they decide which
bars a user sees:

* daily bars (``eod_stage``): exchange from the file name, symbol on
  (ticker, exchange), overwrite only changed bars from unlocked files;
* the older ticker-only daily load: symbol on ticker alone, new symbols on
  exchange 0, unlocked bars always overwritten;
* listings (``listing_stage``): exchange from the last folder, rename and add;
* exchange list (``exchange_stage``): refresh unless any same-named exchange
  came from a locked file, add new codes;
* manual lists (``manual_stage``): exchange from the file stem, matched on
  ticker alone;
* coin series (``crypto_stage``): one BTC symbol, bars dated by their end;
* per-ticker history files (``ticker_stage``): ticker from the file name,
  fund folders retagged to the fund feed, bars copied to every symbol
  sharing the ticker.

Duplicates inside a batch collapse to one row per logical key, the highest
``row_seq`` winning (``max_by`` aggregates, combined map-side), so replaying
a batch changes nothing. Discovery rules that use a first row use the lowest
``row_seq``. Small fixed dimensions (exchanges, sources) are broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions import keys, paths
from marketlake.operators.ids import assign_ids, max_id
from marketlake.operators.ranking import earliest_per_key, latest_per_key
from marketlake.operators.upsert import BAR_KEY, MEASURES, Audit, key_match, upsert_bars
from marketlake.plans.catalog import retag_etf_files, retag_etf_rows

SYMBOL_COLS = ("symbol_id", "source_id", "type_id", "exchange_id", "file_id", "ticker", "name",
               "description", "changed_by", "changed_at")
EXCHANGE_COLS = ("exchange_id", "source_id", "file_id", "name", "description", "country", "currency",
                 "suffix", "timezone", "is_intraday", "last_trade", "advances", "declines", "wiki_url",
                 "changed_by", "changed_at")
UNKNOWN_TYPE = 4
UNKNOWN_EXCHANGE = 0
FUND_SOURCE = 9
STOCK_SOURCE = 10
COIN_TICKER = "BTC"
COIN_NAME = "BitCoin"


def symbol_rows(df: DataFrame, audit: Audit) -> DataFrame:
    """Project new-symbol candidates to the symbol table's columns."""
    def pick(c, default):
        return F.col(c) if c in df.columns else default
    return df.select(
        F.col("symbol_id").cast("long"), pick("source_id", F.lit(None)).cast("long").alias("source_id"),
        pick("type_id", F.lit(UNKNOWN_TYPE)).cast("long").alias("type_id"),
        pick("exchange_id", F.lit(None)).cast("long").alias("exchange_id"),
        pick("file_id", F.lit(None)).cast("long").alias("file_id"), F.col("ticker"),
        pick("name", F.lit(None)).cast("string").alias("name"),
        pick("description", F.lit(None)).cast("string").alias("description"),
        audit.user_col().alias("changed_by"), audit.at_col().alias("changed_at"))


def _add_symbols(symbols: DataFrame, new: DataFrame, order_col: str, audit: Audit) -> tuple[DataFrame, DataFrame]:
    """Numbers ``new`` after the largest symbol id in ``order_col`` order and appends it."""
    numbered = assign_ids(new, [order_col], "symbol_id", max_id(symbols, "symbol_id"))
    rows = symbol_rows(numbered, audit)
    return symbols.select(*SYMBOL_COLS).unionByName(rows), rows


def _symbol_keys(symbols: DataFrame) -> DataFrame:
    return symbols.select(keys.key("ticker").alias("ticker")).distinct()


# ====================================================================== daily bars

def eod_rows(stage: DataFrame, files: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Staged daily rows with ``tkey`` (normalised ticker or null), ``in_log`` (file
    registered) and ``exchange_id`` (from the file name; null when it maps to none).
    A file whose prefix names two same-named exchanges gives one row per exchange."""
    # one join of the staged rows with the file log, then a broadcast join with the
    # (fixed, small) exchange list on the name key derived once per file
    f = files.select("file_id", keys.key(paths.exchange_prefix("path")).alias("_xk"), F.lit(True).alias("in_log"))
    e = F.broadcast(exchanges.select("exchange_id", keys.key("name").alias("_xk")))
    return (stage.withColumn("tkey", keys.ticker_or_null("ticker"))
            .join(f, "file_id", "left").join(e, "_xk", "left").drop("_xk")
            .withColumn("in_log", F.coalesce("in_log", F.lit(False))))


def discover_eod_symbols(rows: DataFrame, symbols: DataFrame, per_exchange: bool = False) -> DataFrame:
    """Tickers unknown on every exchange, placed by their lowest-row_seq registered row.

    Returns ticker, exchange_id, source_id, file_id, first_row_seq, type_id;
    a ticker whose first row's file maps to no exchange adds nothing. With
    ``per_exchange`` a ticker is new per (ticker, exchange) pair instead, so a
    ticker known on one exchange is added for another exchange's files."""
    cand = (rows.where(F.col("tkey").isNotNull() & F.col("in_log"))
            .select(F.col("tkey").alias("ticker"), "row_seq", "exchange_id", "source_id", "file_id"))
    if per_exchange:
        known = symbols.select(keys.key("ticker").alias("ticker"), "exchange_id").distinct()
        cand = cand.where(F.col("exchange_id").isNotNull()).join(known, ["ticker", "exchange_id"], "left_anti")
        first = earliest_per_key(cand, ["ticker", "exchange_id"], "row_seq")
        return first.select("ticker", "exchange_id", "source_id", "file_id",
                            F.col("row_seq").alias("first_row_seq"), F.lit(UNKNOWN_TYPE).cast("long").alias("type_id"))
    first = first_eod_rows(rows, symbols)
    return first.where(F.col("exchange_id").isNotNull()).select(
        "ticker", "exchange_id", "source_id", "file_id", F.col("row_seq").alias("first_row_seq"),
        F.lit(UNKNOWN_TYPE).cast("long").alias("type_id"))


def first_eod_rows(rows: DataFrame, symbols: DataFrame) -> DataFrame:
    """The lowest-row_seq registered row of each ticker unknown on every exchange: ticker, row_seq,
    exchange_id (null when its file maps to none), source_id, file_id."""
    cand = (rows.where(F.col("tkey").isNotNull() & F.col("in_log"))
            .select(F.col("tkey").alias("ticker"), "row_seq", "exchange_id", "source_id", "file_id")
            .join(_symbol_keys(symbols), "ticker", "left_anti"))
    # lowest row_seq first; a file naming two same-named exchanges gives its smallest id
    # (a null exchange sorts after any id, so it is kept only when the row maps nowhere)
    order = F.struct(F.col("row_seq"), F.col("exchange_id").isNull(), F.col("exchange_id"))
    return cand.groupBy("ticker").agg(F.min_by(F.struct("row_seq", "exchange_id", "source_id", "file_id"),
                                               order).alias("_f")).select("ticker", "_f.*")


def resolve_eod_rows(rows: DataFrame, symbols: DataFrame) -> DataFrame:
    """Rows matched to symbols on (ticker, exchange); one row per matching symbol."""
    s = symbols.select("symbol_id", keys.key("ticker").alias("tkey"), "exchange_id")
    return rows.where(F.col("tkey").isNotNull() & F.col("exchange_id").isNotNull()).join(s, ["tkey", "exchange_id"])


def winners(resolved: DataFrame, cols=("file_id", *MEASURES)) -> DataFrame:
    """One staged row per bar key, the highest row_seq winning."""
    return latest_per_key(resolved.select(*BAR_KEY, "row_seq", *cols), list(BAR_KEY), "row_seq")


def eod_rejects(rows: DataFrame, symbols: DataFrame) -> DataFrame:
    """Staged daily rows that no symbol takes, with the first reason that applies."""
    s = symbols.select(keys.key("ticker").alias("tkey"), "exchange_id").distinct().withColumn("_ok", F.lit(True))
    j = rows.join(s, ["tkey", "exchange_id"], "left")
    per_row = j.groupBy("row_seq", "ticker", "file_id").agg(
        F.max(F.col("tkey").isNull().cast("int")).alias("_no_t"),
        F.max(F.col("exchange_id").isNotNull().cast("int")).alias("_has_ex"),
        F.max(F.coalesce(F.col("_ok"), F.lit(False)).cast("int")).alias("_ok"))
    reason = (F.when(F.col("_no_t") == 1, F.lit("no_ticker"))
              .when(F.col("_has_ex") == 0, F.lit("no_exchange"))
              .when(F.col("_ok") == 0, F.lit("no_symbol")))
    return per_row.select("row_seq", "ticker", "file_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def locked_bar_conflicts(win: DataFrame, bars: DataFrame, files: DataFrame) -> DataFrame:
    """Winning staged rows whose changes a load refuses: the stored bar has no file or a locked one."""
    w = win.select(*[F.col(k).alias(f"_k_{k}") for k in BAR_KEY], "row_seq",
                   *[F.col(c).alias(f"_n_{c}") for c in ("file_id", *MEASURES)])
    dates = win.select("bar_date").distinct()
    b = bars.join(F.broadcast(dates), "bar_date", "left_semi")
    b = b.join(w, key_match(b, w))
    lock = files.select(F.col("file_id").alias("_lock_fid"), F.col("is_locked").alias("_lock"))
    b = b.join(lock, F.col("file_id") == F.col("_lock_fid"), "left")
    diff = None
    for c in ("file_id", *MEASURES):
        d = F.col(c) != F.col(f"_n_{c}")
        diff = d if diff is None else diff | d
    reason = F.when(F.col("file_id").isNull(), F.lit("no_file")).when(F.col("_lock"), F.lit("locked"))
    b = b.where(F.coalesce(diff, F.lit(False))).withColumn("reason", reason).where(F.col("reason").isNotNull())
    return b.select("row_seq", "source_id", "symbol_id", "bar_date", F.col("file_id").alias("stored_file_id"),
                    F.col("close").alias("stored_close"), F.col("_n_close").alias("staged_close"), "reason")


@dataclass
class BarLoad:
    """Outcome of a price load."""
    bars: DataFrame
    symbols: DataFrame
    new_symbols: DataFrame
    inserted: DataFrame
    rejects: DataFrame | None
    dates: DataFrame
    files: DataFrame | None = None
    changed: DataFrame | None = None  # overwritten bars as they were, and the keys of new ones, with was_added


def load_eod_bars(stage: DataFrame, files: DataFrame, exchanges: DataFrame, symbols: DataFrame,
                  bars: DataFrame, audit: Audit, discover: bool = True, per_exchange: bool = False,
                  null_safe: bool = False) -> BarLoad:
    """Applies a staged daily batch: discover symbols, overwrite changed unlocked bars, insert new.

    ``per_exchange`` discovers symbols per (ticker, exchange) so bars of a
    ticker listed elsewhere are kept; ``null_safe`` also treats a change
    between null and a value as a change."""
    rows = eod_rows(stage, files, exchanges)
    new_syms = symbols.limit(0).select(*SYMBOL_COLS)
    all_syms = symbols.select(*SYMBOL_COLS)
    if discover:
        found = discover_eod_symbols(rows, symbols, per_exchange)
        all_syms, new_syms = _add_symbols(symbols, found, "first_row_seq", audit)
    win = winners(resolve_eod_rows(rows, all_syms))
    res = upsert_bars(bars, win, files, ["file_id", *MEASURES], audit, require_change=True, null_safe=null_safe,
                      dates=stage)
    return BarLoad(res.bars, all_syms, new_syms, res.inserted, eod_rejects(rows, all_syms), res.dates, changed=res.changed)


def load_eod_bars_by_ticker(stage: DataFrame, files: DataFrame, symbols: DataFrame, bars: DataFrame,
                            audit: Audit) -> BarLoad:
    """Older daily load: symbols by ticker alone; new tickers go to exchange 0; unlocked
    bars are overwritten whether or not anything changed."""
    rows = stage.withColumn("tkey", keys.ticker_or_null("ticker"))
    cand = (rows.where(F.col("tkey").isNotNull())
            .select(F.col("tkey").alias("ticker"), "row_seq", "source_id", "file_id")
            .join(_symbol_keys(symbols), "ticker", "left_anti"))
    first = earliest_per_key(cand, ["ticker"], "row_seq").withColumn(
        "exchange_id", F.lit(UNKNOWN_EXCHANGE).cast("long"))
    all_syms, new_syms = _add_symbols(symbols, first, "row_seq", audit)
    s = all_syms.select("symbol_id", keys.key("ticker").alias("tkey"))
    win = winners(rows.where(F.col("tkey").isNotNull()).join(s, "tkey"))
    res = upsert_bars(bars, win, files, ["file_id", *MEASURES], audit, require_change=False, dates=stage)
    rejects = rows.where(F.col("tkey").isNull()).select("row_seq", "ticker", "file_id",
                                                        F.lit("no_ticker").alias("reason"))
    return BarLoad(res.bars, all_syms, new_syms, res.inserted, rejects, res.dates)


# ====================================================================== per-ticker files

def ticker_rows(stage: DataFrame, files: DataFrame) -> DataFrame:
    """Per-ticker rows with the fund retag applied and ``ticker`` from the file name."""
    r = retag_etf_rows(stage, files, FUND_SOURCE).drop("old_source_id")
    f = files.select("file_id", F.upper(paths.to_first_dot(paths.short_name("path"))).alias("ticker"))
    return r.join(f, "file_id")


def discover_file_symbols(rows: DataFrame, symbols: DataFrame) -> DataFrame:
    """Tickers from file names unknown on every exchange, from their highest-row_seq row."""
    cand = rows.select("ticker", "row_seq", "source_id", "file_id").join(_symbol_keys(symbols), "ticker", "left_anti")
    last = latest_per_key(cand, ["ticker"], "row_seq")
    return last.select("ticker", F.lit(UNKNOWN_EXCHANGE).cast("long").alias("exchange_id"),
                       F.lit(UNKNOWN_TYPE).cast("long").alias("type_id"), F.lit(None).cast("string").alias("name"),
                       "source_id", "file_id", "row_seq")


def resolve_by_ticker(rows: DataFrame, symbols: DataFrame) -> DataFrame:
    """Every row copied to every symbol whose ticker key equals the row's ticker."""
    s = symbols.select("symbol_id", keys.key("ticker").alias("ticker"))
    return rows.join(s, "ticker")


def load_ticker_files(stage: DataFrame, files: DataFrame, symbols: DataFrame, bars: DataFrame,
                      audit: Audit) -> BarLoad:
    """Applies one-file-per-ticker histories."""
    new_files = retag_etf_files(files, FUND_SOURCE, STOCK_SOURCE)
    rows = ticker_rows(stage, files)
    found = discover_file_symbols(rows, symbols)
    all_syms, new_syms = _add_symbols(symbols, found, "row_seq", audit)
    win = winners(resolve_by_ticker(rows, all_syms))
    res = upsert_bars(bars, win, new_files, ["file_id", *MEASURES], audit, require_change=False, dates=stage)
    return BarLoad(res.bars, all_syms, new_syms, res.inserted, None, res.dates, new_files)


# ====================================================================== coin series

def coin_rows(stage: DataFrame) -> DataFrame:
    """Coin rows dated by the calendar day of their end stamp; one per (source, day)."""
    r = stage.where(F.col("end_ts").isNotNull()).withColumn("bar_date", F.to_date("end_ts"))
    return latest_per_key(r.select("source_id", "bar_date", "row_seq", "file_id", "open", "high", "low",
                                   "close", "volume"), ["source_id", "bar_date"], "row_seq")


def ensure_crypto_symbol(stage: DataFrame, symbols: DataFrame) -> DataFrame:
    """The BTC symbol to add when the batch has rows and none exists (at most one row)."""
    first = stage.agg(F.min_by(F.struct("source_id", "file_id"), F.col("row_seq")).alias("_f"),
                      F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 0)
    cand = first.select(F.lit(COIN_TICKER).alias("ticker"), F.lit(COIN_NAME).alias("name"),
                        F.lit(UNKNOWN_EXCHANGE).cast("long").alias("exchange_id"),
                        F.lit(UNKNOWN_TYPE).cast("long").alias("type_id"),
                        F.col("_f.source_id").alias("source_id"), F.col("_f.file_id").alias("file_id"))
    existing = _symbol_keys(symbols).where(F.col("ticker") == COIN_TICKER)
    return cand.join(F.broadcast(existing), "ticker", "left_anti")


def resolve_coin(rows: DataFrame, symbols: DataFrame) -> DataFrame:
    """Every coin row for every BTC symbol; the BTC symbols are a handful of rows, broadcast."""
    s = symbols.select("symbol_id", keys.key("ticker").alias("_t")).where(F.col("_t") == COIN_TICKER)
    return rows.withColumn("_t", F.lit(COIN_TICKER)).join(F.broadcast(s), "_t").drop("_t")


def load_crypto_bars(stage: DataFrame, files: DataFrame, symbols: DataFrame, bars: DataFrame,
                     audit: Audit, add_symbol: bool = True, insert: bool = True) -> BarLoad:
    """Applies the coin series: ensure BTC, overwrite unlocked bars (open interest untouched), insert new days."""
    all_syms, new_syms = symbols.select(*SYMBOL_COLS), symbols.limit(0).select(*SYMBOL_COLS)
    if add_symbol:
        all_syms, new_syms = _add_symbols(symbols, ensure_crypto_symbol(stage, symbols).withColumn(
            "_o", F.lit(0)), "_o", audit)
    win = resolve_coin(coin_rows(stage), all_syms).drop("row_seq")
    res = upsert_bars(bars, win, files, ["file_id", "open", "high", "low", "close", "volume"], audit,
                      require_change=False, insert=insert)
    return BarLoad(res.bars, all_syms, new_syms, res.inserted, None, res.dates)


# ====================================================================== listings

def listing_rows(stage: DataFrame, files: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Listing rows with ``folder`` (last folder of the file) and its exchange (null if unknown).
    Rows of unregistered files or of paths without a folder drop."""
    f = files.select("file_id", paths.last_folder("path").alias("folder")).where(F.col("folder").isNotNull())
    e = F.broadcast(exchanges.select("exchange_id", keys.key("name").alias("_k")))
    return stage.join(f, "file_id").join(e, keys.key(F.col("folder")) == F.col("_k"), "left").drop("_k")


def listing_winners(rows: DataFrame, drop_empty: bool) -> DataFrame:
    r = rows.withColumn("tkey", keys.key("code"))
    r = r.where(F.col("tkey").isNotNull() & (F.col("tkey") != "") if drop_empty else F.col("tkey").isNotNull())
    return latest_per_key(r.select("tkey", "exchange_id", "row_seq", "name", "source_id", "file_id"),
                          ["tkey", "exchange_id"], "row_seq")


def _null_safe_pair(left: DataFrame, right: DataFrame) -> Column:
    return (left["tkey"] == right["_tk"]) & left["exchange_id"].eqNullSafe(right["_ex"])


def rename_symbols(rows: DataFrame, symbols: DataFrame, null_safe: bool = False) -> DataFrame:
    """symbol_id, old_name, new_name, source_id, file_id for listed names that differ.

    By default both names must be non-null; ``null_safe`` also names symbols
    that have no name yet."""
    w = listing_winners(rows, drop_empty=True)
    s = symbols.select("symbol_id", F.col("name").alias("old_name"), keys.key("ticker").alias("_tk"),
                       F.col("exchange_id").alias("_ex"))
    j = w.join(s, _null_safe_pair(w, s))
    if null_safe:
        j = j.where(F.col("name").isNotNull() & ~keys.name_key("old_name").eqNullSafe(keys.name_key("name")))
    else:
        j = j.where(F.col("old_name").isNotNull() & F.col("name").isNotNull()
                    & (keys.name_key("old_name") != keys.name_key("name")))
    return j.select("symbol_id", "old_name", F.col("name").alias("new_name"), "source_id", "file_id")


def insert_listed_symbols(rows: DataFrame, symbols: DataFrame) -> DataFrame:
    """New (ticker, exchange) pairs from listings, one per pair, type 4."""
    w = listing_winners(rows, drop_empty=True)
    s = symbols.select(keys.key("ticker").alias("_tk"), F.col("exchange_id").alias("_ex")).distinct()
    new = w.join(s, _null_safe_pair(w, s), "left_anti")
    return new.select(F.col("tkey").alias("ticker"), "exchange_id", "name", "source_id", "file_id",
                      F.lit(UNKNOWN_TYPE).cast("long").alias("type_id"), "row_seq")


def load_symbol_listings(stage: DataFrame, files: DataFrame, exchanges: DataFrame, symbols: DataFrame,
                         audit: Audit, null_safe: bool = False) -> tuple[DataFrame, DataFrame]:
    """Renames listed symbols (changed_by kept, locks ignored) and adds unknown pairs.
    Returns (all symbols afterwards, new symbols)."""
    rows = listing_rows(stage, files, exchanges)
    ren = rename_symbols(rows, symbols, null_safe).select(
        "symbol_id", F.col("new_name").alias("_name"), F.col("source_id").alias("_src"),
        F.col("file_id").alias("_fid"), F.lit(True).alias("_ren"))
    j = symbols.select(*SYMBOL_COLS).join(ren, "symbol_id", "left")
    hit = F.coalesce(F.col("_ren"), F.lit(False))
    renamed = j.select(*[
        F.when(hit, F.col("_name")).otherwise(F.col("name")).alias("name") if c == "name" else
        F.when(hit, F.col("_src")).otherwise(F.col("source_id")).alias("source_id") if c == "source_id" else
        F.when(hit, F.col("_fid")).otherwise(F.col("file_id")).alias("file_id") if c == "file_id" else
        F.when(hit, audit.at_col()).otherwise(F.col("changed_at")).alias("changed_at") if c == "changed_at" else
        F.col(c) for c in SYMBOL_COLS])
    new = insert_listed_symbols(rows, symbols)
    return _add_symbols(renamed, new, "row_seq", audit)


# ====================================================================== exchange list

_EX_ATTRS = ("country", "currency", "suffix", "timezone")


def exchange_winners(stage: DataFrame) -> DataFrame:
    """Trimmed staged exchanges, empty codes dropped, one per code key (highest row_seq)."""
    s = stage.select("row_seq", "source_id", "file_id", F.trim("code").alias("code"),
                     F.trim("name").alias("name"), "last_trade", *[F.trim(c).alias(c) for c in _EX_ATTRS],
                     F.col("advances").cast("int").alias("advances"), F.col("declines").cast("int").alias("declines"),
                     "is_intraday")
    s = s.where(F.col("code").isNotNull() & (F.col("code") != "")).withColumn("ckey", F.upper("code"))
    return latest_per_key(s, ["ckey"], "row_seq")


def _locked_names(exchanges: DataFrame, files: DataFrame) -> DataFrame:
    locked = files.where(F.col("is_locked")).select("file_id")
    return exchanges.join(locked, "file_id", "left_semi").select(keys.key("name").alias("ckey")).distinct()


def update_exchanges(stage: DataFrame, files: DataFrame, exchanges: DataFrame) -> DataFrame:
    w = exchange_winners(stage)
    e = exchanges.select("exchange_id", keys.key("name").alias("ckey"))
    j = e.join(w, "ckey").join(_locked_names(exchanges, files), "ckey", "left_anti")
    return j.select("exchange_id", F.col("name").alias("description"), *_EX_ATTRS, "is_intraday", "last_trade",
                    "advances", "declines", "source_id", "file_id")


def insert_exchanges(stage: DataFrame, exchanges: DataFrame) -> DataFrame:
    w = exchange_winners(stage)
    e = exchanges.select(keys.key("name").alias("ckey"))
    return w.join(e, "ckey", "left_anti").select(
        F.col("code").alias("name"), F.col("name").alias("description"), *_EX_ATTRS, "is_intraday", "last_trade",
        "advances", "declines", "source_id", "file_id", "row_seq")


def load_exchanges(stage: DataFrame, files: DataFrame, exchanges: DataFrame, audit: Audit) -> DataFrame:
    """All exchanges after refreshing known codes (unless locked) and adding new ones."""
    upd = update_exchanges(stage, files, exchanges)
    set_cols = [c for c in upd.columns if c != "exchange_id"]
    u = upd.select("exchange_id", *[F.col(c).alias(f"_n_{c}") for c in set_cols], F.lit(True).alias("_hit"))
    j = exchanges.select(*EXCHANGE_COLS).join(u, "exchange_id", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    cur = j.select(*[
        F.when(hit, F.col(f"_n_{c}")).otherwise(F.col(c)).alias(c) if c in set_cols else
        F.when(hit, audit.user_col()).otherwise(F.col(c)).alias(c) if c == "changed_by" else
        F.when(hit, audit.at_col()).otherwise(F.col(c)).alias(c) if c == "changed_at" else
        F.col(c) for c in EXCHANGE_COLS])
    new = assign_ids(insert_exchanges(stage, exchanges), ["row_seq"], "exchange_id", max_id(exchanges, "exchange_id"))
    new = new.select(*[F.col(c) if c in new.columns else
                       audit.user_col().alias(c) if c == "changed_by" else
                       audit.at_col().alias(c) if c == "changed_at" else
                       F.lit(None).cast(exchanges.schema[c].dataType).alias(c) for c in EXCHANGE_COLS])
    return cur.unionByName(new)


# ====================================================================== manual lists

def manual_rows(stage: DataFrame, files: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Manual rows placed on the exchange named by their file stem, one per ticker key."""
    f = files.select("file_id", keys.key(paths.no_ext(paths.short_name("path"))).alias("_k"))
    e = F.broadcast(exchanges.select("exchange_id", keys.key("name").alias("_k")))
    r = (stage.join(f, "file_id").join(e, "_k")
         .select("row_seq", "source_id", "file_id", "exchange_id", keys.key("ticker").alias("tkey"),
                 F.trim("description").alias("description")))
    return latest_per_key(r, ["tkey"], "row_seq")


def manual_rejects(stage: DataFrame, files: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Manual rows whose file names no exchange."""
    f = files.select("file_id", keys.key(paths.no_ext(paths.short_name("path"))).alias("_k"))
    placed = f.join(exchanges.select(keys.key("name").alias("_k")), "_k", "left_semi").select("file_id")
    return stage.join(placed, "file_id", "left_anti").select("row_seq", "ticker", "file_id",
                                                             F.lit("no_exchange").alias("reason"))


def update_manual_symbols(stage: DataFrame, files: DataFrame, exchanges: DataFrame, symbols: DataFrame) -> DataFrame:
    w = manual_rows(stage, files, exchanges).select("tkey", F.col("description").alias("_desc"),
                                                    F.col("exchange_id").alias("_ex"), F.col("source_id").alias("_src"),
                                                    F.col("file_id").alias("_fid"))
    locked = files.where(F.col("is_locked")).select(F.col("file_id").alias("_lf"), F.lit(True).alias("_locked"))
    s = (symbols.select("symbol_id", "file_id", "description", keys.key("ticker").alias("tkey"))
         .join(locked, F.col("file_id") == F.col("_lf"), "left").where(F.col("_locked").isNull()))
    j = s.join(w, "tkey").where(F.col("description").isNotNull() & (F.col("description") != F.col("_desc")))
    return j.select("symbol_id", F.col("_desc").alias("description"), F.col("_ex").alias("exchange_id"),
                    F.col("_src").alias("source_id"), F.col("_fid").alias("file_id"))


def insert_manual_symbols(stage: DataFrame, files: DataFrame, exchanges: DataFrame, symbols: DataFrame) -> DataFrame:
    w = manual_rows(stage, files, exchanges)
    new = w.join(_symbol_keys(symbols).withColumnRenamed("ticker", "tkey"), "tkey", "left_anti")
    return new.select(F.col("tkey").alias("ticker"), "exchange_id", F.col("description").alias("name"),
                      F.lit(None).cast("string").alias("description"), "source_id", "file_id",
                      F.lit(UNKNOWN_TYPE).cast("long").alias("type_id"), "row_seq")


def load_manual_symbols(stage: DataFrame, files: DataFrame, exchanges: DataFrame, symbols: DataFrame,
                        audit: Audit) -> tuple[DataFrame, DataFrame]:
    upd = update_manual_symbols(stage, files, exchanges, symbols)
    set_cols = ("description", "exchange_id", "source_id", "file_id")
    u = upd.select("symbol_id", *[F.col(c).alias(f"_n_{c}") for c in set_cols], F.lit(True).alias("_hit"))
    j = symbols.select(*SYMBOL_COLS).join(u, "symbol_id", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    cur = j.select(*[
        F.when(hit, F.col(f"_n_{c}")).otherwise(F.col(c)).alias(c) if c in set_cols else
        F.when(hit, audit.user_col()).otherwise(F.col(c)).alias(c) if c == "changed_by" else
        F.when(hit, audit.at_col()).otherwise(F.col(c)).alias(c) if c == "changed_at" else
        F.col(c) for c in SYMBOL_COLS])
    return _add_symbols(cur, insert_manual_symbols(stage, files, exchanges, symbols), "row_seq", audit)


def backfill_symbol_source(symbols: DataFrame, manual_stage: DataFrame) -> DataFrame:
    """Symbols with a null source take the source of the latest manual row with their ticker."""
    m = latest_per_key(manual_stage.select(keys.key("ticker").alias("tkey"), "row_seq", "source_id"),
                       ["tkey"], "row_seq").select("tkey", F.col("source_id").alias("_src"))
    j = symbols.withColumn("tkey", keys.key("ticker")).join(m, "tkey", "left")
    return j.withColumn("source_id", F.coalesce("source_id", "_src")).drop("tkey", "_src")


def eod_load_audit(stage: DataFrame, files: DataFrame, exchanges: DataFrame, symbols: DataFrame,
                   bars: DataFrame) -> DataFrame:
    """What a daily load does, per staged file.

    Staged rows: ``n_rows``, ``n_rejected`` (no ticker, exchange or symbol) and
    ``n_superseded`` (a later row won their bar key). Bar keys won by the
    file's rows: ``n_inserted`` (new), ``n_updated`` (stored bar's file known
    and unlocked, a value differs), ``n_refused`` (a value differs but the
    stored bar's file is locked or missing) and ``n_unchanged``. Keys match
    null-safely, as in the load; only the bars of the batch's dates are read.
    """
    rows = eod_rows(stage, files, exchanges)
    found = assign_ids(discover_eod_symbols(rows, symbols), ["first_row_seq"], "symbol_id", max_id(symbols, "symbol_id"))
    cols = ("symbol_id", "ticker", "exchange_id")
    syms = symbols.select(*cols).unionByName(found.select(*cols))
    resolved = resolve_eod_rows(rows, syms)
    win = winners(resolved)
    won = win.select(*[F.col(k).alias(f"_k_{k}") for k in BAR_KEY], F.col("row_seq").alias("_w"))
    lost = resolved.join(won, key_match(resolved, won)).where(F.col("row_seq") != F.col("_w"))
    dates = win.select("bar_date").distinct()
    touched = bars.join(F.broadcast(dates), "bar_date", "left_semi")
    cmp = ("file_id", *MEASURES)
    stored = touched.select(*[F.col(k).alias(f"_k_{k}") for k in BAR_KEY],
                            *[F.col(c).alias(f"_o_{c}") for c in cmp])
    j = win.join(stored, key_match(win, stored), "left")
    lock = files.select(F.col("file_id").alias("_lf"), F.col("is_locked").alias("_locked"))
    j = j.join(lock, F.col("_o_file_id") == F.col("_lf"), "left")
    diff = None
    for c in cmp:
        d = F.col(f"_o_{c}") != F.col(c)
        diff = d if diff is None else diff | d
    exists = F.col("_k_bar_date").isNotNull()
    ok = F.col("_o_file_id").isNotNull() & (F.col("_locked") == F.lit(False))
    changed = F.coalesce(diff, F.lit(False))
    state = (F.when(~exists, F.lit(3)).when(changed & F.coalesce(ok, F.lit(False)), F.lit(2))
             .when(changed, F.lit(1)).otherwise(F.lit(0)))
    # one outcome per won key (repeated stored rows share it): 3 inserted, 2 updated, 1 refused, 0 unchanged
    keyed = j.groupBy(*BAR_KEY, "file_id").agg(F.max(state).alias("_s"))
    per_key = keyed.groupBy("file_id").agg(
        *[F.count(F.when(F.col("_s") == v, 1)).alias(n) for v, n in
          ((3, "n_inserted"), (2, "n_updated"), (1, "n_refused"), (0, "n_unchanged"))])
    # counts are stacked and summed, not joined, so that rows without a file keep theirs
    counts = (stage.select("file_id", F.lit(1).alias("n_rows")),
              eod_rejects(rows, syms).select("file_id", F.lit(1).alias("n_rejected")),
              lost.select("row_seq", "file_id").distinct().select("file_id", F.lit(1).alias("n_superseded")), per_key)
    out = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), counts)
    names = ("n_rows", "n_rejected", "n_superseded", "n_inserted", "n_updated", "n_refused", "n_unchanged")
    return out.groupBy("file_id").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in names])
