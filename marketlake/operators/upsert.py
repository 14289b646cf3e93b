"""The shared bar upsert every price load is configured from.

Given the stored bars and one winning incoming row per logical key
(source_id, symbol_id, bar_date), an existing bar is overwritten when

* the file behind the **stored** bar is known and unlocked (the incoming
  file's lock never matters; a stored bar with no file is never touched), and
* for loads that require it, at least one compared value differs with both
  sides non-null (SQL three-valued ``<>``: a null-to-value change alone does
  not count).

Keys absent from the store are inserted. Repeated stored rows of one key are
all updated alike. Keys match null-safely (a null source is a value of its
own), so replaying a batch never inserts a bar twice.

Plan shape: the batch covers a bounded set of trading days, so stored bars
are split by a broadcast semi/anti join on those dates. Only bars of touched
days take part in the key join - one full outer join (one shuffle on the
key) yields both the updated and the inserted bars; every other bar passes
through without a shuffle, and a writer can rewrite just the touched years.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BAR_KEY = ("source_id", "symbol_id", "bar_date")
BAR_COLS = ("source_id", "symbol_id", "file_id", "bar_date", "open", "high", "low", "close", "volume",
            "open_interest", "is_altered", "is_locked", "changed_by", "changed_at")
MEASURES = ("open", "high", "low", "close", "volume", "open_interest")


@dataclass(frozen=True)
class Audit:
    """Who and when to stamp on written rows; defaults to the session user and now."""
    user: str | None = None
    at: datetime | None = None

    def user_col(self) -> Column:
        return F.lit(self.user) if self.user is not None else F.expr("current_user()")

    def at_col(self) -> Column:
        return (F.lit(self.at).cast("timestamp_ntz") if self.at is not None
                else F.expr("localtimestamp()"))


def unlocked_file(files: DataFrame, file_col: Column) -> tuple[DataFrame, Column]:
    """Lock lookup frame and predicate: the file is non-null, registered and not locked."""
    lock = files.select(F.col("file_id").alias("_lock_fid"), F.col("is_locked").alias("_lock"))
    return lock, file_col.isNotNull() & (F.col("_lock") == F.lit(False))


def key_match(left: DataFrame, right: DataFrame) -> Column:
    """Null-safe match on the bar key: a null source or symbol is a value of its own, so a
    bar stored with a null source is found again when the same batch is replayed."""
    cond = None
    for k in BAR_KEY:
        c = left[k].eqNullSafe(right[f"_k_{k}"])
        cond = c if cond is None else cond & c
    return cond


@dataclass
class UpsertResult:
    bars: DataFrame        # every bar afterwards
    inserted: DataFrame    # new bars only
    dates: DataFrame       # distinct bar_date values the batch touched
    changed: DataFrame     # overwritten bars as they were, and the keys of new ones, with was_added


def upsert_bars(bars: DataFrame, incoming: DataFrame, files: DataFrame, set_cols: Sequence[str],
                audit: Audit, require_change: bool, insert: bool = True,
                compare_cols: Sequence[str] | None = None, null_safe: bool = False,
                dates: DataFrame | None = None) -> UpsertResult:
    """``incoming`` holds one row per key with at least the key, ``file_id`` and ``set_cols``.

    Updates and inserts come from one full outer join of the touched bars with
    the incoming rows: a row with a stored side is an existing bar (overwritten
    when the rules allow), a row with only an incoming side is a new bar.
    ``dates`` may give the batch's dates (any superset of the incoming dates,
    e.g. the staged rows' dates, which avoids computing ``incoming`` twice).
    With ``null_safe`` a change between null and a value also counts."""
    key = list(BAR_KEY)
    compare = list(compare_cols if compare_cols is not None else set_cols)
    if dates is None:
        dates = incoming.select("bar_date").distinct()
    else:
        dates = dates.select("bar_date").distinct()
    # bounded by the trading calendar (one row per day), so safe to broadcast
    touched = bars.join(F.broadcast(dates), "bar_date", "left_semi").withColumn("_stored", F.lit(True))
    untouched = bars.join(F.broadcast(dates), "bar_date", "left_anti")
    # locks are looked up before the outer join: new bars have no file to look up, and would all meet under a null key
    lock, ok = unlocked_file(files, F.col("file_id"))
    touched = touched.join(lock, F.col("file_id") == F.col("_lock_fid"), "left")

    inc = incoming.select(*[F.col(k).alias(f"_k_{k}") for k in key],
                          *[F.col(c).alias(f"_n_{c}") for c in set_cols if c in incoming.columns],
                          F.lit(True).alias("_hit"))
    j = touched.join(inc, key_match(touched, inc), "full_outer" if insert else "left")
    stored = F.coalesce(F.col("_stored"), F.lit(False))
    cond = stored & F.coalesce(F.col("_hit"), F.lit(False)) & F.coalesce(ok, F.lit(False))
    if require_change:
        diff = None
        for c in compare:
            d = ~F.col(c).eqNullSafe(F.col(f"_n_{c}")) if null_safe else F.col(c) != F.col(f"_n_{c}")
            diff = d if diff is None else (diff | d)
        cond = cond & F.coalesce(diff, F.lit(False))
    j = j.withColumn("_apply", cond).withColumn("_new", ~stored)

    def out_col(c: str) -> Column:
        new = F.col("_new")
        if c in key:
            return F.when(new, F.col(f"_k_{c}")).otherwise(F.col(c)).alias(c)
        if c in set_cols:
            return F.when(F.col("_apply") | new, F.col(f"_n_{c}")).otherwise(F.col(c)).alias(c)
        if c in ("is_altered", "is_locked"):
            return F.when(new, F.lit(False)).otherwise(F.col(c)).alias(c)
        if c == "changed_by":
            return F.when(F.col("_apply") | new, audit.user_col()).otherwise(F.col(c)).alias(c)
        if c == "changed_at":
            return F.when(F.col("_apply") | new, audit.at_col()).otherwise(F.col(c)).alias(c)
        return F.when(new, F.lit(None).cast(bars.schema[c].dataType)).otherwise(F.col(c)).alias(c)

    merged = j.select(*[out_col(c) for c in BAR_COLS], "_new")
    inserted = merged.where(F.col("_new")).drop("_new")
    out = untouched.select(*BAR_COLS).unionByName(merged.drop("_new"))
    before = [F.when(F.col("_new"), F.col(f"_k_{c}")).otherwise(F.col(c)).alias(c) if c in key else F.col(c) for c in BAR_COLS]
    changed = j.where(F.col("_apply") | F.col("_new")).select(*before, F.col("_new").alias("was_added"))
    return UpsertResult(out, inserted, dates, changed)
