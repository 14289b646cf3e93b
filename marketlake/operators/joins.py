"""Joins that stay spread out when one key holds much of the rows.

``join_hot`` looks up one row per key for rows of which a third may share a key. A plain
shuffle join puts all rows of a key into one task. Here each key's rows are dealt to up to
``parts`` groups by a hash of other columns; only the (key, group) pairs that occur fetch the
looked-up row, and the rows then meet it within their group. The result is that of a plain join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_hot(rows: DataFrame, lookup: DataFrame, key: str, spread_by: Sequence[str], parts: int = 256,
             how: str = "inner") -> DataFrame:
    """``rows`` with the columns of ``lookup``, which has one row per ``key``; ``how`` is inner or left."""
    dealt = rows.withColumn("_group", F.pmod(F.xxhash64(*spread_by), F.lit(parts)))
    fetched = dealt.select(key, "_group").distinct().join(lookup, key)
    return dealt.join(fetched, [key, "_group"], how).drop("_group")
