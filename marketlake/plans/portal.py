"""Price histories of another portal: recognised, freed of stock splits and loaded.

The portal numbers its series itself, and its tickers repeat and change. So a series is recognised by its
daily price changes (:func:`match_price_histories`) or, for reports, by a similar company name
(:func:`match_company_names`). Prices come as traded: a split looks like a crash or a jump until
:func:`adjusted_bars` carries it back.

Both matches compare every series with every symbol, but only meet where they share something that a match
must share, so the work follows the number of likely matches and not the product of the tables.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.operators.ranking import latest_per_key
from marketlake.operators.upsert import BAR_COLS, Audit
from marketlake.plans.summary import symbol_closes
from marketlake.session import checkpoint_dir

PRICES = ("open", "high", "low", "close")
PORTAL_SOURCE = 11
MIN_DATES = 20      # common dates with a price change that a match needs
MIN_EQUAL = 80      # per cent of them with the same change
MONDAY = "1970-01-05"
FEW_SERIES = 500_000  # recognised series whose symbols may be sent to every task
LONG_NAME = 64      # characters beyond which names are compared by their thirds
#: Split ratios (new shares for old) with their powers of 2, 3 and 5; each also occurs the other way round.
RATIOS = {(3, 2): (-1, 1, 0), (2, 1): (1, 0, 0), (3, 1): (0, 1, 0), (4, 1): (2, 0, 0), (5, 1): (0, 0, 1), (10, 1): (1, 0, 1)}


# ---------------------------------------------------------------- splits

def portal_closes(bars: DataFrame) -> DataFrame:
    """One row per series and date, the last delivered; dates whose close is not above 0 are left out.

    Bars are dealt out by series once, which also serves all later steps along a series."""
    rows = bars.select("series_id", "bar_date", "row_seq", *PRICES, "volume").repartition("series_id")
    return latest_per_key(rows, ["series_id", "bar_date"], "row_seq").where("close > 0")


def with_splits(closes: DataFrame) -> DataFrame:
    """Adds ``split``, the powers of 2, 3 and 5 in the ratio of a split just before the bar, null without one.

    A split lies between two bars when the earlier close is within 5 % of its ratio times the later open."""
    before = F.lag("close").over(Window.partitionBy("series_id").orderBy("bar_date"))
    exact = closes.withColumn("_close", before.cast("decimal(26,8)")).withColumn("_open", F.col("open").cast("decimal(26,8)"))
    found = F.lit(None).cast("array<int>")
    for (new, old), powers in RATIOS.items():
        for p, q, sign in ((new, old, 1), (old, new, -1)):
            near = (100 * q * F.col("_close") >= 95 * p * F.col("_open")) & (100 * q * F.col("_close") <= 105 * p * F.col("_open"))
            found = F.when(near, F.array(*[F.lit(sign * x) for x in powers])).otherwise(found)
    return exact.withColumn("split", F.when(F.col("open") > 0, found)).drop("_close", "_open")


def ratio(powers: Column, sign: int) -> Column:
    """The numerator (sign 1) or denominator (-1) of 2^a * 3^b * 5^c."""
    terms = [F.pow(F.lit(float(base)), F.greatest(sign * powers[i], F.lit(0)).cast("double")) for i, base in enumerate((2, 3, 5))]
    return terms[0] * terms[1] * terms[2]


def splits(found: DataFrame) -> DataFrame:
    """The splits among bars of :func:`with_splits`: series_id, bar_date (first day after it), ratio."""
    return found.where("split is not null").select("series_id", "bar_date", (ratio(F.col("split"), 1) / ratio(F.col("split"), -1)).alias("ratio"))


def with_factor(found: DataFrame) -> DataFrame:
    """Adds ``up`` and ``down``: prices of a bar are to be divided by up / down, the product of all later splits' ratios."""
    later = Window.partitionBy("series_id").orderBy("bar_date").rowsBetween(1, Window.unboundedFollowing)
    powers = F.array(*[F.coalesce(F.sum(F.col("split")[i]).over(later), F.lit(0)) for i in range(3)])
    return found.withColumn("_p", powers).withColumn("up", ratio(F.col("_p"), 1)).withColumn("down", ratio(F.col("_p"), -1)).drop("_p")


def adjusted_bars(found: DataFrame) -> DataFrame:
    """Bars of :func:`with_splits` in today's shares: series_id, bar_date, factor, prices and volume."""
    factor = F.col("up") / F.col("down")
    return with_factor(found).select("series_id", "bar_date", factor.alias("factor"), *[(F.col(c).cast("double") / factor).alias(c) for c in PRICES],
                                     (F.col("volume").cast("double") * factor).alias("volume"))


# ---------------------------------------------------------------- matching by price changes

def price_changes(closes: DataFrame, id_col: str) -> DataFrame:
    """(id, bar_date, change): changes to the previous close in whole thousandths other than 0, of histories with enough of them."""
    before = F.lag("close").over(Window.partitionBy(id_col).orderBy("bar_date"))
    rows = closes.select(F.col(id_col).alias("id"), "bar_date", F.col("close").cast("decimal(26,8)").alias("close"), before.cast("decimal(26,8)").alias("old"))
    change = F.expr("(2000 * abs(close - old) + old) div (2 * old)") * F.signum((F.col("close") - F.col("old")).cast("double")).cast("long")
    rows = rows.where("old is not null").select("id", "bar_date", change.alias("change")).where("change != 0")
    return rows.join(rows.groupBy("id").count().where(F.col("count") >= MIN_DATES).select("id"), "id", "left_semi")


def with_regular(changes: DataFrame) -> DataFrame:
    """Adds ``regular``: whether a history has changes on Mondays to Fridays only, and on more than 3.75 w + 0.625 days in any w weeks of it from w = 8."""
    def regular(days: np.ndarray) -> bool:  # counted from a Monday
        per_week = np.bincount(days // 7 - days.min() // 7)
        ahead = np.concatenate([[0], np.cumsum(per_week - 3.75)])
        return bool((days % 7 < 5).all() and (len(ahead) <= 8 or (ahead[8:] - np.maximum.accumulate(ahead)[:-8]).min() > 0.625))

    def check(days: pd.Series) -> pd.Series:
        return days.map(regular)

    days = F.collect_list(F.datediff("bar_date", F.lit(MONDAY).cast("date")))
    return changes.join(changes.groupBy("id").agg(days.alias("days")).select("id", F.pandas_udf(check, "boolean")("days").alias("regular")), "id")


def weekly_keys(changes: DataFrame) -> DataFrame:
    """(id, key) for every three changes of a week."""
    week = F.floor(F.datediff("bar_date", F.lit(MONDAY).cast("date")) / 7)
    weeks = changes.groupBy("id", week.alias("week")).agg(F.sort_array(F.collect_list(F.struct("bar_date", "change"))).alias("days"))
    after = lambda a: F.filter("days", lambda b: b["bar_date"] > a["bar_date"])
    three = F.transform("days", lambda a: F.flatten(F.transform(after(a), lambda b: F.transform(after(b), lambda c: F.xxhash64(a, b, c)))))
    return weeks.select("id", F.explode(F.flatten(three)).alias("key"))


def meetings(left: DataFrame, right: DataFrame, on: list[str], least: int) -> DataFrame:
    """(series_id, symbol_id) of histories that have at least ``least`` rows in common."""
    pairs = left.select(F.col("id").alias("series_id"), *on).join(right.select(F.col("id").alias("symbol_id"), *on).hint("merge"), on)
    return pairs.groupBy("series_id", "symbol_id").count().where(F.col("count") >= least).drop("count")


def match_price_histories(series_closes: DataFrame, stored_closes: DataFrame) -> DataFrame:
    """(series_id, symbol_id, n_common, n_equal) for all pairs whose changes agree on enough common dates.

    No match is missed. Say that two regular histories overlap in w weeks. They have more than 2.5 w + 1.25 common dates:
    20 are enough for that in up to 7 weeks, and in more weeks each lacks fewer than 1.25 w - 0.625 of the 5 w days. In a
    match, more than 2 w + 1 changes are then equal, so two weeks have three equal ones or one week has four. Either way
    the pair meets on two threes of a week. Where a history is not regular, all its equal changes are counted."""
    checkpoint_dir(series_closes.sparkSession)
    left, right = (with_regular(price_changes(df, c)).checkpoint() for df, c in ((series_closes, "series_id"), (stored_closes, "symbol_id")))
    least, day = MIN_DATES * MIN_EQUAL // 100, ["bar_date", "change"]
    pairs = (meetings(weekly_keys(left.where("regular")), weekly_keys(right.where("regular")), ["key"], 2)
             .unionByName(meetings(left.where("not regular"), right, day, least))
             .unionByName(meetings(left.where("regular"), right.where("not regular"), day, least)))
    both = (pairs.join(left.select(F.col("id").alias("series_id"), "bar_date", "change"), "series_id")
            .join(right.select(F.col("id").alias("symbol_id"), "bar_date", F.col("change").alias("_change")), ["symbol_id", "bar_date"]))
    counts = both.groupBy("series_id", "symbol_id").agg(F.count("*").alias("n_common"), F.count_if(F.col("change") == F.col("_change")).alias("n_equal"))
    return counts.where((F.col("n_common") >= MIN_DATES) & (100 * F.col("n_equal") >= MIN_EQUAL * F.col("n_common")))


# ---------------------------------------------------------------- matching by name

def shortened(name: Column) -> Column:
    """Hashes of a name and of what is left of it without any one or two of its characters."""
    n = F.char_length(name)
    cut = lambda i, j: F.concat(F.substring(name, F.lit(1), i - 1), F.when(i < j, F.substring(name, i + 1, j - i - 1)).otherwise(F.lit("")), F.substring(name, j + 1, n))
    places = F.sequence(F.lit(1), n)
    return F.array_append(F.flatten(F.transform(places, lambda i: F.transform(F.sequence(i, n), lambda j: F.xxhash64(cut(i, j))))), F.xxhash64(name))


def thirds(name: Column, length: Column, shift: Column) -> Column:
    """Hashes of the parts of a name that lie where the thirds of a name of ``length`` would, moved by ``shift``."""
    start = lambda k: (length * k / 3).cast("int")
    return F.array(*[F.xxhash64(length, F.lit(k), F.substring(name, start(k) + shift + 1, start(k + 1) - start(k))) for k in range(3)])


def match_company_names(series: DataFrame, symbols: DataFrame) -> DataFrame:
    """For each series with a stored name at most two characters away: the nearest one's distance and symbols.

    Two names at most two edits apart become equal when each loses up to two characters. Long names, which have too
    many such remains, share one of three parts unchanged, moved by at most two places. A name has hundreds of remains,
    so they are joined by merging: Spark would take them for a small table and broadcast them."""
    clean = F.upper(F.trim("name"))
    named = series.withColumn("_key", clean).where("_key != ''")
    left = named.select(F.col("_key").alias("name")).distinct()
    right = symbols.withColumn("_key", clean).where("_key != ''").groupBy(F.col("_key").alias("stored")).agg(F.count("*").alias("n"), F.min("symbol_id").alias("symbol_id"))
    size = F.char_length("stored")
    right_keys = right.select("stored", "n", "symbol_id", F.explode(F.array_distinct(F.when(size <= LONG_NAME, shortened(F.col("stored"))).otherwise(
        thirds(F.col("stored"), size, F.lit(0))))).alias("key"))
    own = F.char_length("name")
    moved = F.flatten(F.transform(F.sequence(own - 2, own + 2), lambda n: F.flatten(F.transform(F.sequence(F.lit(-2), F.lit(2)), lambda s: thirds(F.col("name"), n, s)))))
    none = F.array().cast("array<bigint>")
    left_keys = left.select("name", F.explode(F.array_distinct(F.concat(F.when(own <= LONG_NAME + 2, shortened(F.col("name"))).otherwise(none),
                                                                        F.when(own > LONG_NAME - 2, moved).otherwise(none)))).alias("key"))
    near = (left_keys.join(right_keys.hint("merge"), "key").select("name", "stored", "n", "symbol_id").distinct()
            .withColumn("distance", F.levenshtein("name", "stored")).where("distance <= 2"))
    by_distance = near.groupBy("name", "distance").agg(F.sum("n").alias("n_symbols"), F.min("symbol_id").alias("symbol_id"))
    best = latest_per_key(by_distance.withColumn("_o", -F.col("distance")), ["name"], "_o").withColumnRenamed("name", "_key")
    return named.join(best.hint("merge"), "_key").select("series_id", "name", "distance", "n_symbols", "symbol_id")


# ---------------------------------------------------------------- load

@dataclass
class PortalLoad:
    bars: DataFrame        # every bar afterwards
    splits: DataFrame      # series_id, bar_date, ratio
    unmatched: DataFrame   # series without a symbol, with ticker and name


def load_portal_histories(series: DataFrame, portal_bars: DataFrame, symbols: DataFrame, bars: DataFrame, audit: Audit) -> PortalLoad:
    """Inserts the bars that each recognised series adds to its symbol, in today's shares; stored bars never change."""
    checkpoint_dir(bars.sparkSession)
    found = with_factor(with_splits(portal_closes(portal_bars))).checkpoint()
    others = bars.where(F.coalesce(F.col("source_id") != PORTAL_SOURCE, F.lit(True))).join(symbols.select("symbol_id"), "symbol_id", "left_semi")
    matches = match_price_histories(found, symbol_closes(others))
    order = F.struct("n_equal", (-F.col("symbol_id")).alias("_s"))
    placed = matches.groupBy("series_id").agg(F.max_by("symbol_id", order).alias("symbol_id")).checkpoint()

    def exact(c: str, by: str, over: str) -> Column:
        return F.round(F.col(c).cast("decimal(24,8)") * F.col(by).cast("decimal(8,0)") / F.col(over).cast("decimal(8,0)"), 8).cast("decimal(38,8)").alias(c)

    listed = placed.join(series.select("series_id").distinct(), "series_id", "left_semi")
    rows = found.join(F.broadcast(listed) if placed.count() <= FEW_SERIES else listed, "series_id")  # the bars then stay where they are
    rows = rows.select("symbol_id", "bar_date", "row_seq", *[exact(c, "down", "up") for c in PRICES], exact("volume", "up", "down"))
    rows = latest_per_key(rows, ["symbol_id", "bar_date"], "row_seq").withColumns({
        "source_id": F.lit(PORTAL_SOURCE).cast("long"), "file_id": F.lit(0).cast("long"), "open_interest": F.lit(None).cast("decimal(38,8)"),
        "is_altered": F.lit(False), "is_locked": F.lit(False), "changed_by": audit.user_col(), "changed_at": audit.at_col()})
    new = rows.join(bars.where(F.col("source_id") == PORTAL_SOURCE).select("symbol_id", "bar_date"), ["symbol_id", "bar_date"], "left_anti")
    unmatched = series.join(placed, "series_id", "left_anti").select("series_id", "ticker", "name")
    return PortalLoad(bars.select(*BAR_COLS).unionByName(new.select(*BAR_COLS)), splits(found), unmatched)
