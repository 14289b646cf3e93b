"""Summaries over the stored bars: counts, per-company ranges, one company's
history, monthly roll-ups, market breadth and per-file bar counts.

All are group-bys whose aggregates (count, min, max, sum, min_by, max_by)
combine map-side before the shuffle, so a company, file or exchange holding a
large share of the bars does not end up as one oversized task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions import keys

DEC = "decimal(38,8)"


def bar_count(bars: DataFrame) -> DataFrame:
    """n_bars and the same count with thousands separators ('1,234,567')."""
    return (bars.agg(F.count(F.lit(1)).alias("n_bars"))
            .select("n_bars", F.format_number(F.col("n_bars"), 0).alias("n_bars_text")))


def company_key(name_col="name", ticker_col="ticker"):
    return keys.name_key(F.coalesce(F.col(name_col), F.col(ticker_col)))


def company_summary(bars: DataFrame, symbols: DataFrame) -> DataFrame:
    """Per company (symbol name, else ticker; upper-cased, right-trimmed) across
    listings and sources: first/last date, lowest low, highest high, total volume."""
    s = symbols.select("symbol_id", company_key().alias("company"))
    return (bars.select("symbol_id", "bar_date", "low", "high", "volume").join(s, "symbol_id")
            .groupBy("company")
            .agg(F.min("bar_date").alias("first_date"), F.max("bar_date").alias("last_date"),
                 F.min("low").alias("lowest_low"), F.max("high").alias("highest_high"),
                 F.sum("volume").cast(DEC).alias("total_volume"),
                 F.count(F.lit(1)).alias("n_bars")))


def most_traded_company(bars: DataFrame, symbols: DataFrame) -> DataFrame:
    """One row ``company``: the name key of the named symbol with the most bars
    (ties: smallest symbol_id)."""
    counts = bars.groupBy("symbol_id").agg(F.count(F.lit(1)).alias("_n"))
    named = symbols.where(F.col("name").isNotNull()).select("symbol_id", keys.name_key("name").alias("company"))
    return (counts.join(named, "symbol_id")
            .orderBy(F.col("_n").desc(), F.col("symbol_id").asc()).limit(1).select("company"))


def price_history(bars: DataFrame, symbols: DataFrame, exchanges: DataFrame, sources: DataFrame,
                  company: DataFrame | str) -> DataFrame:
    """Every bar of every symbol whose name key equals ``company``, with exchange and
    source names, ordered by date then ticker. ``company`` is a name or a one-row frame."""
    if isinstance(company, str):
        company = bars.sparkSession.createDataFrame([(company,)], "company string").select(
            keys.name_key("company").alias("company"))
    syms = (symbols.join(F.broadcast(company), keys.name_key("name") == F.col("company"))
            .select("symbol_id", "ticker", "name", "exchange_id"))
    ex = F.broadcast(exchanges.select("exchange_id", F.col("name").alias("exchange_name")))
    src = F.broadcast(sources.select("source_id", F.col("name").alias("source_name")))
    out = (bars.join(syms, "symbol_id").join(ex, "exchange_id", "left").join(src, "source_id", "left"))
    return out.select("symbol_id", "ticker", "name", "exchange_name", "source_name", "bar_date",
                      "open", "high", "low", "close", "volume", "open_interest").orderBy(
        F.col("bar_date").asc_nulls_last(), F.col("ticker").asc_nulls_last())


def monthly_bars(bars: DataFrame) -> DataFrame:
    """Monthly OHLCV per (source_id, symbol_id, month), nulls forming their own groups.

    open is the open of the earliest bar (ties: smallest file_id, null file ids
    last, then smallest open); close the close of the latest bar (ties: largest
    file_id, null file ids last, then largest close). Null prices are skipped.
    """
    fid_missing = F.col("file_id").isNull()
    fid = F.coalesce(F.col("file_id"), F.lit(0))
    open_order = F.when(F.col("open").isNotNull(),
                        F.struct(F.col("bar_date"), fid_missing, fid, F.col("open")))
    close_order = F.when(F.col("close").isNotNull(),
                         F.struct(F.col("bar_date"), ~fid_missing, fid, F.col("close")))
    return (bars.withColumn("month", F.trunc("bar_date", "month"))
            .groupBy("source_id", "symbol_id", "month")
            .agg(F.min_by("open", open_order).alias("open"), F.max("high").alias("high"),
                 F.min("low").alias("low"), F.max_by("close", close_order).alias("close"),
                 F.sum("volume").cast(DEC).alias("volume"), F.count(F.lit(1)).alias("n_bars"),
                 F.min("bar_date").alias("first_date"), F.max("bar_date").alias("last_date")))


def exchange_breadth(bars: DataFrame, symbols: DataFrame) -> DataFrame:
    """Advancing, declining and unchanged symbols per exchange and day.

    Each (source, symbol, date) first collapses to its greatest close; the
    previous close comes from a ``lag`` window over that (source, symbol)'s
    dates. After the collapse a window partition holds at most one row per
    trading day, so its size is bounded by the calendar, not by the data.
    """
    daily = (bars.where(F.col("close").isNotNull())
             .groupBy("source_id", "symbol_id", "bar_date").agg(F.max("close").alias("close")))
    w = Window.partitionBy("source_id", "symbol_id").orderBy("bar_date")
    moves = daily.withColumn("prev", F.lag("close").over(w)).where(F.col("prev").isNotNull())
    s = symbols.select("symbol_id", "exchange_id")
    return (moves.join(s, "symbol_id")
            .groupBy("exchange_id", "bar_date")
            .agg(F.count(F.when(F.col("close") > F.col("prev"), 1)).alias("advances"),
                 F.count(F.when(F.col("close") < F.col("prev"), 1)).alias("declines"),
                 F.count(F.when(F.col("close") == F.col("prev"), 1)).alias("unchanged")))


def file_bar_counts(files: DataFrame, bars: DataFrame, *staged: DataFrame) -> DataFrame:
    """Per registered file: lock flag, stored bars and staged rows carrying its id."""
    nb = bars.where(F.col("file_id").isNotNull()).groupBy("file_id").agg(F.count(F.lit(1)).alias("n_bars"))
    st = None
    for s in staged:
        part = s.select("file_id").where(F.col("file_id").isNotNull())
        st = part if st is None else st.unionByName(part)
    ns = st.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_staged"))
    return (files.select("file_id", "path", "is_locked")
            .join(nb, "file_id", "left").join(ns, "file_id", "left")
            .select("file_id", "path", "is_locked",
                    F.coalesce("n_bars", F.lit(0)).cast("long").alias("n_bars"),
                    F.coalesce("n_staged", F.lit(0)).cast("long").alias("n_staged")))


def symbol_closes(bars: DataFrame) -> DataFrame:
    """One close per symbol and date: the greatest of all sources, if above 0."""
    return bars.where("symbol_id is not null").groupBy("symbol_id", "bar_date").agg(F.max("close").alias("close")).where("close > 0")


def exchange_index(bars: DataFrame, symbols: DataFrame) -> DataFrame:
    """A daily index per exchange from the growth of its symbols' closes, each with the same weight; 100 before the first day."""
    before = F.lag("close").over(Window.partitionBy("symbol_id").orderBy("bar_date"))
    growth = symbol_closes(bars).withColumn("close", F.col("close").cast("double")).withColumn("_old", before).where("_old is not null")
    listed = symbols.where("exchange_id is not null").select("symbol_id", "exchange_id").distinct()
    days = (growth.join(listed, "symbol_id").groupBy("exchange_id", "bar_date")
            .agg(F.count("*").alias("n_symbols"), F.avg((F.col("close") - F.col("_old")) / F.col("_old")).alias("avg_growth")))
    upto = Window.partitionBy("exchange_id").orderBy("bar_date")  # one row per trading day
    return days.withColumn("index_level", 100 * F.product(1 + F.col("avg_growth")).over(upto))


def symbol_history_gaps(bars: DataFrame, symbols: DataFrame) -> DataFrame:
    """Runs of trading sessions without a bar between two bars of a (source, symbol), to find missing files.

    One row per run: its first and last session and their number. A session is a day on which any symbol of
    the exchange has a bar. Every bar looks up its day's number and neighbours in that calendar, so dates are
    never expanded per symbol, and a symbol's window holds at most one row per trading day."""
    days = (bars.select("source_id", "symbol_id", "bar_date").where(F.col("bar_date").isNotNull())
            .join(symbols.select("symbol_id", "exchange_id").where(F.col("exchange_id").isNotNull()), "symbol_id")
            .distinct())
    sessions = Window.partitionBy("exchange_id").orderBy("bar_date")
    calendar = days.select("exchange_id", "bar_date").distinct().select(
        "exchange_id", "bar_date", F.row_number().over(sessions).alias("number"),
        F.lag("bar_date").over(sessions).alias("session_before"), F.lead("bar_date").over(sessions).alias("session_after"))
    history = Window.partitionBy("source_id", "symbol_id", "exchange_id").orderBy("bar_date")
    return (days.join(calendar, ["exchange_id", "bar_date"])
            .select("source_id", "symbol_id", "exchange_id", F.lag("session_after").over(history).alias("first_missing"),
                    F.col("session_before").alias("last_missing"),
                    (F.col("number") - F.lag("number").over(history) - 1).cast("long").alias("n_missing"))
            .where(F.col("n_missing") > 0))
