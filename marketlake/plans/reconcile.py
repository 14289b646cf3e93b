"""Symbol reconciliation between feeds.

Tickers are not unique: cross-listings share a ticker on two exchanges,
loaders park unplaced symbols on exchange 0, and per-ticker files and manual
lists match by ticker alone. These reports expose those cases so they can be
resolved. Tickers always compare on the trimmed, upper-cased key.

The small fixed dimensions (exchanges, feed sources) are broadcast; symbol
and file tables grow with the data and are left to adaptive execution, which
broadcasts them at runtime only when their measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions import keys, paths
from marketlake.operators.graph import connected_components
from marketlake.operators.upsert import BAR_COLS, Audit


def _exchange_names(exchanges: DataFrame, alias: str = "exchange_name") -> DataFrame:
    return F.broadcast(exchanges.select("exchange_id", F.col("name").alias(alias)))


def file_symbol_matches(ticker_stage: DataFrame, files: DataFrame, symbols: DataFrame,
                        exchanges: DataFrame) -> DataFrame:
    """Distinct (exchange_name, ticker, file_stem, path) that per-ticker files resolve to."""
    staged_files = ticker_stage.select("file_id").distinct()
    f = (files.join(staged_files, "file_id", "left_semi")
         .select("path", paths.to_first_dot(paths.short_name("path")).alias("file_stem")))
    s = symbols.select("ticker", "exchange_id", keys.key("ticker").alias("_k"))
    out = (f.join(s, keys.key(F.col("file_stem")) == F.col("_k"))
           .join(_exchange_names(exchanges), "exchange_id", "left")
           .select("exchange_name", "ticker", "file_stem", "path").distinct())
    return out.orderBy(F.col("exchange_name").asc_nulls_last(), F.col("ticker").asc_nulls_last(),
                       F.col("path").asc_nulls_last())


def duplicate_tickers(symbols: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Symbols whose ticker key is shared by at least one other symbol, with the count."""
    s = symbols.withColumn("_k", keys.key("ticker"))
    counts = s.groupBy("_k").agg(F.count(F.lit(1)).alias("n_same")).where(F.col("n_same") > 1)
    out = (s.join(counts, "_k").join(_exchange_names(exchanges), "exchange_id", "left")
           .select("symbol_id", "ticker", "name", "exchange_id", "exchange_name", "n_same"))
    return out.orderBy(F.col("ticker").asc_nulls_last(), F.col("exchange_name").asc_nulls_last(),
                       "symbol_id")


def unknown_exchange_matches(symbols: DataFrame, exchanges: DataFrame, sources: DataFrame,
                             files: DataFrame) -> DataFrame:
    """Each exchange-0 symbol paired with same-ticker symbols on real exchanges.

    Every symbol joins only its own source and file (left joins), so a pair
    appears exactly once."""
    src = F.broadcast(sources.select("source_id", F.col("name").alias("_src")))
    fl = files.select("file_id", F.col("path").alias("_path"))

    def side(df: DataFrame) -> DataFrame:
        return (df.join(src, "source_id", "left").join(fl, "file_id", "left")
                .withColumn("_k", keys.key("ticker")))

    u = side(symbols.where(F.col("exchange_id") == 0)).select(
        "_k", F.col("symbol_id").alias("unknown_symbol_id"), "ticker",
        F.col("_src").alias("unknown_source_name"), F.col("_path").alias("unknown_path"))
    s = side(symbols.where(F.col("exchange_id").isNotNull() & (F.col("exchange_id") != 0))) \
        .join(_exchange_names(exchanges), "exchange_id", "left").select(
        "_k", "symbol_id", "exchange_name", F.col("_src").alias("source_name"),
        F.col("_path").alias("path"))
    return u.join(s, "_k").select("unknown_symbol_id", "ticker", "unknown_source_name", "unknown_path",
                                  "symbol_id", "exchange_name", "source_name", "path")


def symbols_without_source(symbols: DataFrame) -> DataFrame:
    return symbols.where(F.col("source_id").isNull()).select(
        "symbol_id", "ticker", "name", "exchange_id", "file_id")


def manual_list_matches(symbols: DataFrame, manual_stage: DataFrame) -> DataFrame:
    """Stored symbols beside every manual-list row carrying their ticker."""
    s = symbols.select("symbol_id", "ticker", "name", "exchange_id", keys.key("ticker").alias("_k"))
    m = manual_stage.select("row_seq", "description", "file_id", keys.key("ticker").alias("_k"))
    return s.join(m, "_k").select("symbol_id", "ticker", "name", "exchange_id", "row_seq",
                                  "description", "file_id")


def ticker_conflicts_by_feed(symbols: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Tickers that at least two feeds place on at least two different exchanges.

    The per-ticker sets are bounded by the number of exchanges and sources
    (both fixed tables), so ``collect_set`` stays small."""
    s = (symbols.where(F.col("source_id").isNotNull() & F.col("exchange_id").isNotNull())
         .join(_exchange_names(exchanges), "exchange_id", "left")
         .select(keys.key("ticker").alias("ticker"), "exchange_id", "source_id", "exchange_name"))
    g = s.groupBy("ticker").agg(
        F.size(F.collect_set("exchange_id")).cast("long").alias("n_exchanges"),
        F.size(F.collect_set("source_id")).cast("long").alias("n_sources"),
        F.array_join(F.array_sort(F.collect_set("exchange_name")), ",").alias("exchanges"))
    return g.where((F.col("n_exchanges") >= 2) & (F.col("n_sources") >= 2))


def symbol_identity_groups(symbols: DataFrame) -> DataFrame:
    """Groups of symbols linked by equal ticker key or equal non-null name key, transitively.

    The links form a bipartite graph symbol - key; its connected components
    are found by :func:`marketlake.operators.graph.connected_components`.
    group_id is the smallest symbol_id of the group."""
    s = symbols.select("symbol_id", "ticker", "name")
    edges = (s.select("symbol_id", F.concat(F.lit("T:"), keys.key("ticker")).alias("key"))
             .unionByName(s.where(F.col("name").isNotNull())
                          .select("symbol_id", F.concat(F.lit("N:"), keys.name_key("name")).alias("key")))
             .where(F.col("key").isNotNull()))
    labels = connected_components(s.select("symbol_id"), edges, "symbol_id", "key")
    sizes = labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes.hint("merge"), "group_id").select("symbol_id", "group_id", "group_size")


def approx_tickers_per_exchange(eod_stage: DataFrame, files: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct tickers per exchange named by the daily file names.

    Uses a mergeable HyperLogLog sketch (``hll_sketch_agg``, lgK=14: about
    0.8% standard error; small counts are kept exactly by the sketch's list
    mode), so each task ships a fixed-size sketch per exchange."""
    f = files.select("file_id", keys.key(paths.exchange_prefix("path")).alias("exchange"))
    rows = (eod_stage.select("file_id", keys.ticker_or_null("ticker").alias("t"))
            .where(F.col("t").isNotNull()).join(f, "file_id", "left"))
    return rows.groupBy("exchange").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("t", lg_k)).cast("double").alias("approx_tickers"))


def merge_unknown_symbols(symbols: DataFrame, bars: DataFrame, audit: Audit) -> tuple[DataFrame, DataFrame]:
    """Merges symbols parked on exchange 0 into their only same-ticker symbol on a real exchange.

    Returns (symbols, bars) afterwards. Bars move to the real symbol. Where several symbols then
    have a bar with one source and date, only one symbol's bars stay: the real symbol's own, else
    those of the smallest old id. A symbol with no or several counterparts stays as it is."""
    s = symbols.select("symbol_id", keys.key("ticker").alias("_k"), "exchange_id").distinct()
    real = (s.where(F.col("exchange_id") != 0).groupBy("_k")
            .agg(F.min("symbol_id").alias("_to"), F.count(F.lit(1)).alias("_n")).where(F.col("_n") == 1))
    moves = s.where(F.col("exchange_id") == 0).join(real, "_k").select("symbol_id", "_to")
    involved = moves.unionByName(moves.select(F.col("_to").alias("symbol_id"), "_to").distinct())
    b = bars.select(*BAR_COLS).join(involved, "symbol_id", "left")
    moved = F.col("symbol_id") != F.col("_to")
    same_bar = Window.partitionBy("source_id", "_to", "bar_date")
    owner = F.min(F.struct(moved, F.col("symbol_id"))).over(same_bar)["symbol_id"]
    kept = (b.where(F.col("_to").isNotNull()).withColumn("_owner", owner).where(F.col("symbol_id") == F.col("_owner"))
            .withColumn("changed_by", F.when(moved, audit.user_col()).otherwise(F.col("changed_by")))
            .withColumn("changed_at", F.when(moved, audit.at_col()).otherwise(F.col("changed_at")))
            .withColumn("symbol_id", F.col("_to")))
    others = b.where(F.col("_to").isNull())
    return symbols.join(moves, "symbol_id", "left_anti"), others.select(*BAR_COLS).unionByName(kept.select(*BAR_COLS))


def feed_disagreements(bars: DataFrame, symbols: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Days on which two feeds give a symbol different closes, one row per pair of feeds.

    A feed's close is its greatest on that day. The lists per symbol and day hold one entry per
    feed, so they stay as short as the feed table."""
    closes = (bars.where(F.col("source_id").isNotNull() & F.col("close").isNotNull())
              .groupBy("symbol_id", "bar_date", "source_id").agg(F.max("close").alias("close")))
    feeds = closes.groupBy("symbol_id", "bar_date").agg(F.collect_list(F.struct("source_id", "close")).alias("feeds"))
    pairs = (feeds.where(F.size("feeds") > 1).withColumn("a", F.explode("feeds")).withColumn("b", F.explode("feeds"))
             .where((F.col("a.source_id") < F.col("b.source_id")) & (F.col("a.close") != F.col("b.close"))))
    return (pairs.join(symbols.select("symbol_id", "ticker", "exchange_id").distinct(), "symbol_id")
            .join(exchanges.select("exchange_id", F.col("name").alias("exchange_name")), "exchange_id", "left")
            .select("ticker", "exchange_name", "bar_date", F.col("a.source_id").alias("source_a"),
                    F.col("b.source_id").alias("source_b"), F.col("a.close").alias("close_a"),
                    F.col("b.close").alias("close_b"),
                    (F.col("b.close") - F.col("a.close")).cast("decimal(38,8)").alias("difference")))
