"""Top gainers of an exchange over a look-back snapped to trading days.

The report works in steps that are also useful on their own:

1. :func:`resolve_exchange` - exchange by name (trimmed, case-free) or by id text.
2. :func:`trading_calendar` - distinct (exchange, date) pairs that have bars.
3. :func:`latest_trading_date` - newest date per exchange.
4. :func:`lookback_dates` - newest date minus a calendar interval.
5. :func:`snap_to_trading_date` - the exchange's last trading date on or before it.
6. :func:`two_date_snapshot` - the exchange's bars on those two dates.
7. :func:`period_growth` - start bar paired with end bar per ticker.
8. :func:`min_price_filter` - keep pairs where any price reaches a minimum.
9. :func:`top_n_by_exchange` / :func:`top_n_all_exchanges` - ranked report.

Plan shape: the calendar is a distinct over (exchange, date) after joining
bars to symbols; it combines map-side, so what is shuffled is bounded by
exchanges x trading days, not by bars. The per-exchange date frame has one
row per exchange (a fixed, small table) and is broadcast into the bar scan.
For a single exchange the two dates are resolved first and pushed into the
Parquet scan as literal filters, so only the row groups of those two days
are read.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions import keys
from marketlake.functions.dates import lookback
from marketlake.operators.ranking import top_k_per_group

PRICE_COLS = ("open", "high", "low", "close")
REPORT_COLS = (
    "symbol", "name", "historic_date", "most_recent_date",
    "historic_open", "current_open", "historic_high", "current_high",
    "historic_low", "current_low", "historic_close", "current_close",
    "historic_volume", "current_volume", "percent_growth", "absolute_growth",
)
SNAPSHOT_COLS = ("symbol", "name", "bar_date", "open", "high", "low", "close", "volume",
                 "open_interest")


def resolve_exchange_id(exchanges: DataFrame, probes: DataFrame) -> DataFrame:
    """Adds ``exchange_id`` to a frame of ``probe`` strings (null when nothing matches).

    A probe matches an exchange whose name equals it after trimming spaces and
    upper-casing (the smallest id wins when several do); failing that, an
    exchange whose id written as decimal text equals the trimmed probe.
    """
    by_name = (probes.select("probe").distinct()
               .join(F.broadcast(exchanges.select("exchange_id", keys.key("name").alias("_k"))),
                     keys.key(F.col("probe")) == F.col("_k"))
               .groupBy("probe").agg(F.min("exchange_id").alias("_by_name")))
    by_id = (probes.select("probe").distinct()
             .join(F.broadcast(exchanges.select("exchange_id",
                                                F.col("exchange_id").cast("string").alias("_t"))),
                   F.trim(F.col("probe")) == F.col("_t"))
             .groupBy("probe").agg(F.min("exchange_id").alias("_by_id")))
    return (probes.join(by_name, "probe", "left").join(by_id, "probe", "left")
            .select(*probes.columns, F.coalesce("_by_name", "_by_id").alias("exchange_id")))


def resolve_exchange(exchanges: DataFrame, name_or_id: str | int) -> int:
    """The exchange id for a name or id text; raises ``ValueError`` when none matches."""
    spark = exchanges.sparkSession
    probes = spark.createDataFrame([(str(name_or_id),)], "probe string")
    row = resolve_exchange_id(exchanges, probes).first()
    if row is None or row["exchange_id"] is None:
        raise ValueError(f"invalid exchange name or id: {name_or_id!r}")
    return int(row["exchange_id"])


def exchange_bars(bars: DataFrame, symbols: DataFrame) -> DataFrame:
    """Bars with their symbol's exchange, ticker and name; bars without a symbol drop."""
    s = symbols.select("symbol_id", "exchange_id", "ticker", F.col("name").alias("symbol_name"))
    return bars.join(s, "symbol_id")


def trading_calendar(bars: DataFrame, symbols: DataFrame) -> DataFrame:
    """Distinct (exchange_id, bar_date) among bars whose symbol has an exchange."""
    return (exchange_bars(bars.select("symbol_id", "bar_date"), symbols)
            .where(F.col("exchange_id").isNotNull())
            .select("exchange_id", "bar_date").distinct())


def latest_trading_date(calendar: DataFrame) -> DataFrame:
    return calendar.groupBy("exchange_id").agg(F.max("bar_date").alias("end_date"))


def lookback_dates(calendar: DataFrame, unit: str, interval: int) -> DataFrame:
    end = latest_trading_date(calendar)
    return end.withColumn("target_date", lookback(F.col("end_date"), unit, interval))


def snap_to_trading_date(targets: DataFrame, calendar: DataFrame) -> DataFrame:
    """Adds ``start_date``: the greatest calendar date of the same exchange on or before
    ``target_date`` (null when there is none).

    An exchange may have any number of targets: they are merged with its trading dates in one
    sorted pass, which carries the last trading date along."""
    dates = calendar.select("exchange_id", F.col("bar_date").alias("target_date"), F.col("bar_date").alias("_d"))
    asked = targets.select("exchange_id", "target_date", F.lit(None).cast("date").alias("_d")).distinct()
    upto = Window.partitionBy("exchange_id").orderBy("target_date", F.col("_d").asc_nulls_last())
    snapped = (dates.unionByName(asked).withColumn("start_date", F.last("_d", ignorenulls=True).over(upto.rowsBetween(Window.unboundedPreceding, 0)))
               .where("_d is null and target_date is not null").drop("_d"))
    return targets.join(snapped, ["exchange_id", "target_date"], "left").select(*targets.columns, "start_date")


def report_dates(bars: DataFrame, symbols: DataFrame, unit: str, interval: int) -> DataFrame:
    """Per exchange with bars: exchange_id, end_date, target_date, start_date."""
    cal = trading_calendar(bars, symbols)
    return snap_to_trading_date(lookback_dates(cal, unit, interval), cal).select(
        "exchange_id", "end_date", "target_date", "start_date")


def two_date_snapshot(bars: DataFrame, symbols: DataFrame, dates: DataFrame) -> DataFrame:
    """Bars of each exchange in ``dates`` on its start or end date, all sources,
    repeated bars kept; ``name`` falls back to the ticker."""
    d = F.broadcast(dates.select("exchange_id", "start_date", "end_date"))
    eb = exchange_bars(bars, symbols).join(d, "exchange_id")
    eb = eb.where((F.col("bar_date") == F.col("start_date")) | (F.col("bar_date") == F.col("end_date")))
    return eb.select(
        "exchange_id", F.col("ticker").alias("symbol"),
        F.coalesce(F.col("symbol_name"), F.col("ticker")).alias("name"),
        "bar_date", *PRICE_COLS, "volume", "open_interest", "start_date", "end_date")


def on_days(bars: DataFrame, days: Iterable[date | None]) -> DataFrame:
    """The bars of a few days. Bars that carry their ``year``, as a warehouse stores them, are read from its folder alone."""
    known = sorted({d for d in days if d is not None})
    if not known:
        return bars.limit(0)
    found = bars.where(F.col("bar_date").isin(known))
    return found.where(F.col("year").isin(sorted({d.year for d in known}))) if "year" in bars.columns else found


def snapshot_for_exchange(bars: DataFrame, symbols: DataFrame, exchange_id: int,
                          start_date, end_date) -> DataFrame:
    """:func:`two_date_snapshot` for one exchange whose dates are already known.

    The literals reach the Parquet scans as pushed filters (bar_date IN (...),
    exchange_id = ...), so only the two days are read."""
    spark = bars.sparkSession
    b = on_days(bars, (start_date, end_date))
    s = symbols.where(F.col("exchange_id") == F.lit(exchange_id))
    dates = spark.createDataFrame([(exchange_id, start_date, end_date)],
                                  "exchange_id long, start_date date, end_date date")
    return two_date_snapshot(b, s, dates)


def period_growth(snapshot: DataFrame) -> DataFrame:
    """Pairs every start-date row with every end-date row of the same exchange and symbol.

    ``absolute_growth`` is exact at scale 8 (both closes are cast to
    decimal(37,8) so the difference keeps eight digits); ``percent_growth`` is
    the unrounded double ratio, null when the historic close is 0 or null.
    """
    h = snapshot.where(F.col("bar_date") == F.col("start_date")).select(
        "exchange_id", "symbol", F.col("bar_date").alias("historic_date"),
        *[F.col(c).alias(f"historic_{c}") for c in (*PRICE_COLS, "volume")])
    c = snapshot.where(F.col("bar_date") == F.col("end_date")).select(
        "exchange_id", "symbol", "name", F.col("bar_date").alias("most_recent_date"),
        *[F.col(x).alias(f"current_{x}") for x in (*PRICE_COLS, "volume")])
    pairs = h.join(c, ["exchange_id", "symbol"]).where(F.col("historic_date") < F.col("most_recent_date"))
    diff = (F.col("current_close").cast("decimal(37,8)") - F.col("historic_close").cast("decimal(37,8)"))
    ratio = F.try_divide(diff.cast("double"), F.col("historic_close").cast("double"))
    ratio = F.when(F.col("historic_close") != 0, ratio)
    return pairs.select("exchange_id", *REPORT_COLS[:-2], ratio.alias("percent_growth"),
                        diff.cast("decimal(38,8)").alias("absolute_growth"))


def min_price_filter(pairs: DataFrame, min_price) -> DataFrame:
    """Keeps pairs where any of the eight open/high/low/close values is at least ``min_price``."""
    cols = [F.col(f"{side}_{p}") for p in PRICE_COLS for side in ("historic", "current")]
    return pairs.where(F.greatest(*cols) >= F.lit(min_price).cast("decimal(38,8)"))


def report_order() -> list[Column]:
    """Growth descending (nulls last), then every report column ascending: a total order."""
    return [F.col("percent_growth").desc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in REPORT_COLS if c != "percent_growth"]


def top_n_by_exchange(exchanges: DataFrame, bars: DataFrame, symbols: DataFrame,
                      exchange: str | int, n: int, unit: str, interval: int,
                      min_price=0, source_id: int | None = None, calendar: DataFrame | None = None) -> DataFrame:
    """Top ``n`` gainers of one exchange: the 16 report columns, best first.

    Bars of every source pair up (m start bars and n end bars of a ticker give
    m x n pairs); ``source_id`` restricts the report to one feed's bars. With a stored
    ``calendar`` of all feeds only the bars of two days are read."""
    if not isinstance(n, int) or n < 0:
        raise ValueError(f"n must be a non-negative integer, got {n!r}")
    if source_id is not None:
        bars = bars.where(F.col("source_id") == F.lit(source_id))
    eid = resolve_exchange(exchanges, exchange)
    lookback(F.lit(None).cast("date"), unit, interval)  # validates the unit eagerly
    here = F.col("exchange_id") == F.lit(eid)
    cal = trading_calendar(bars, symbols.where(here)) if calendar is None or source_id is not None else calendar.where(here)
    row = report_dates_from_calendar(cal, unit, interval).first()
    if row is None:
        return period_growth(snapshot_for_exchange(bars, symbols, eid, None, None)).select(
            *REPORT_COLS).limit(0)
    snap = snapshot_for_exchange(bars, symbols, eid, row["start_date"], row["end_date"])
    pairs = min_price_filter(period_growth(snap), min_price)
    return pairs.select(*REPORT_COLS).orderBy(*report_order()).limit(n)


def report_dates_from_calendar(cal: DataFrame, unit: str, interval: int) -> DataFrame:
    return snap_to_trading_date(lookback_dates(cal, unit, interval), cal)


def growth_pairs_all(bars: DataFrame, symbols: DataFrame, unit: str, interval: int) -> DataFrame:
    """Growth pairs of every exchange with bars, with ``exchange_id``.

    The per-exchange dates (at most two per exchange) are read on the driver
    and pushed into the bar scan as ``bar_date IN (...)``, so only those days
    are read; the broadcast date frame then pairs each exchange with its own."""
    rows = report_dates(bars, symbols, unit, interval).collect()
    spark = bars.sparkSession
    fixed = spark.createDataFrame([(r["exchange_id"], r["end_date"], r["target_date"], r["start_date"]) for r in rows],
                                  "exchange_id long, end_date date, target_date date, start_date date")
    scoped = on_days(bars, [d for r in rows for d in (r["start_date"], r["end_date"])])
    return period_growth(two_date_snapshot(scoped, symbols, fixed))


def top_n_all_exchanges(bars: DataFrame, symbols: DataFrame, n: int, unit: str, interval: int,
                        min_price=0) -> DataFrame:
    """The report for every exchange at once: exchange_id, rank (1..n) and the 16 columns."""
    pairs = min_price_filter(growth_pairs_all(bars, symbols, unit, interval), min_price)
    ranked = top_k_per_group(pairs, ["exchange_id"], report_order(), n)
    return ranked.select("exchange_id", "rank", *REPORT_COLS)


def approx_growth_percentiles(bars: DataFrame, symbols: DataFrame, unit: str, interval: int,
                              percentiles=(0.1, 0.5, 0.9), accuracy: int = 10_000) -> DataFrame:
    """Approximate growth percentiles per exchange over all pairs (no price filter).

    ``percentile_approx`` keeps a mergeable quantile summary per exchange, so
    the aggregate combines map-side; the rank error is about n / accuracy.
    Pairs with a null or zero historic close are left out.
    """
    pairs = growth_pairs_all(bars, symbols, unit, interval).where(F.col("percent_growth").isNotNull())
    q = F.percentile_approx("percent_growth", list(percentiles), accuracy)
    out = pairs.groupBy("exchange_id").agg(F.count(F.lit(1)).alias("n_pairs"), q.alias("_q"))
    names = [f"p{round(p * 100):02d}" for p in percentiles]
    return out.select("exchange_id", "n_pairs", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])


def backtest_top_gainers(bars: DataFrame, symbols: DataFrame, n: int = 10, months: int = 6) -> DataFrame:
    """Per exchange and month: how the ``n`` best gainers of the last ``months`` months did in the next.

    A symbol's month counts with its last close above 0, whatever the feed. ``n_ranked`` symbols
    have a close now and ``months`` before; averages are null where no pick has a next month."""
    closes = (bars.where("close > 0").withColumn("month", F.trunc("bar_date", "month"))
              .groupBy("symbol_id", "month").agg(F.max(F.struct("bar_date", "close"))["close"].alias("close")))
    # a symbol has one row a month here, so its window is short
    by_month = Window.partitionBy("symbol_id").orderBy(F.year("month") * 12 + F.month("month"))

    def close_at(offset: int) -> Column:
        return F.max("close").over(by_month.rangeBetween(offset, offset))

    def growth(old: str, new: str) -> Column:
        return (F.col(new) - F.col(old)).cast("double") / F.col(old).cast("double")

    ranked = (closes.withColumn("old", close_at(-months)).withColumn("next", close_at(1)).where(F.col("old").isNotNull())
              .join(symbols.where(F.col("exchange_id").isNotNull()).select("symbol_id", "exchange_id"), "symbol_id")
              .select("exchange_id", "month", "symbol_id", growth("old", "close").alias("growth"),
                      growth("close", "next").alias("next_growth")))
    group = ["exchange_id", "month"]
    picks = top_k_per_group(ranked, group, [F.col("growth").desc(), F.col("symbol_id")], n)
    every = ranked.groupBy(*group).agg(F.count(F.lit(1)).alias("n_ranked"), F.avg("next_growth").alias("avg_next_all"))
    best = picks.groupBy(*group).agg(F.count(F.lit(1)).alias("n_picked"), F.avg("growth").alias("avg_growth"),
                                     F.avg("next_growth").alias("avg_next_growth"))
    return every.join(best, group).select(*group, "n_ranked", "n_picked", "avg_growth", "avg_next_growth", "avg_next_all")
