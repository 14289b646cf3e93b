"""Ranking operators that stay safe when one group holds much of the data.

``top_k_per_group`` ranks rows within groups (top gainers of every exchange).
A plain ``row_number`` window sorts each whole group inside one task, so one
big exchange would serialise the job. Instead rows are first ranked inside
(group, salt) buckets, where the salt is a hash of the row; only the best
``k`` of each bucket survive, and the final ranking sorts at most
``k * salt_buckets`` rows per group. The result is exactly the global top-k
because every row of the true top-k is also in the top-k of its bucket.

``latest_per_key`` keeps the row with the greatest ordering value per key
with a ``max_by`` aggregate, which combines map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank", salt_buckets: int = 64) -> DataFrame:
    if k < 1:
        return df.limit(0).withColumn(rank_col, F.lit(0).cast("int"))
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salt_buckets))
    salted = df.withColumn("_salt", salt)
    w1 = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    pre = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r", "_salt")
    w2 = Window.partitionBy(*group_cols).orderBy(*order)
    return (pre.withColumn(rank_col, F.row_number().over(w2).cast("int"))
            .where(F.col(rank_col) <= k))


def latest_per_key(df: DataFrame, key_cols: Sequence[str], order_col: str) -> DataFrame:
    """One row per key: the row with the greatest ``order_col`` (unique within a key)."""
    payload = [c for c in df.columns if c not in key_cols]
    agg = df.groupBy(*key_cols).agg(
        F.max_by(F.struct(*[F.col(c) for c in payload]), F.col(order_col)).alias("_w"))
    return agg.select(*key_cols, *[F.col("_w")[c].alias(c) for c in payload])


def earliest_per_key(df: DataFrame, key_cols: Sequence[str], order_col: str) -> DataFrame:
    """One row per key: the row with the smallest ``order_col`` (unique within a key)."""
    payload = [c for c in df.columns if c not in key_cols]
    agg = df.groupBy(*key_cols).agg(
        F.min_by(F.struct(*[F.col(c) for c in payload]), F.col(order_col)).alias("_w"))
    return agg.select(*key_cols, *[F.col("_w")[c].alias(c) for c in payload])
