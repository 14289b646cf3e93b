"""Normalisation of the text keys that tie feeds to the warehouse.

Vendor files spell tickers and exchange codes with stray case and padding.
Every match in the library goes through these expressions so that
"` aaa `" in a daily file, "AAA" in a listing and "aaa" in a file name meet
on one key. Spark's ``trim``/``rtrim`` strip the space character (U+0020)
only, which is the rule the loads follow: a tab stays part of the ticker.
All helpers return JVM-side column expressions (no Python UDFs).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key(c: Column | str) -> Column:
    """Ticker / exchange-code match key: spaces trimmed both sides, upper case."""
    return F.upper(F.trim(_col(c)))


def ticker_or_null(c: Column | str) -> Column:
    """Like :func:`key`, but null when the value is null or empty after trimming."""
    k = key(c)
    return F.when(k != F.lit(""), k)


def name_key(c: Column | str) -> Column:
    """Company-name match key: right-trimmed, upper case."""
    return F.upper(F.rtrim(_col(c)))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
