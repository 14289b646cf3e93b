"""Shared fixtures: one local Spark session, DuckDB views over the same tables,
and a multiset comparison of a DataFrame against a SQL text."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb
import pytest

from marketlake.session import build_session

SQL_DIR = Path(__file__).resolve().parent.parent / "marketlake" / "plans" / "sql"
TABLES = ("feed_sources", "file_log", "landed_files", "exchange_dim", "exchange_stage", "symbol_dim",
          "bar_history", "eod_stage", "ticker_stage", "crypto_stage", "listing_stage", "manual_stage",
          "portal_series", "portal_bars")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="marketlake-tests-")
    s = build_session("local[8]", 8, extra={
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        "spark.driver.memory": "4g",
    })
    yield s
    s.stop()


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="marketlake-scratch-")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(root, f"{t}.parquet")
        if os.path.exists(p):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def sql_text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.12g}")
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    return v


def rows_of_df(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in con.sql(sql).fetchall()]


def _close(a: Counter, b: Counter) -> bool:
    """Whether rows differ only where rounding doubles to 12 digits falls apart."""
    order = lambda rows: sorted(rows.elements(), key=lambda r: [str(x) for x in r if not isinstance(x, float)])
    return all(x == y or (isinstance(x, float) and isinstance(y, float) and math.isclose(x, y, rel_tol=1e-11))
               for r, s in zip(order(a), order(b), strict=True) for x, y in zip(r, s, strict=True))


def assert_same_rows(df, con, sql: str, ordered: bool = False):
    got = rows_of_df(df)
    want = rows_of_sql(con, sql)
    if ordered:
        assert got == want
        return
    cg, cw = Counter(got), Counter(want)
    if cg != cw:
        missing = list((cw - cg).elements())[:5]
        extra = list((cg - cw).elements())[:5]
        if len(got) == len(want) and _close(cw - cg, cg - cw):
            return
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; "
                             f"missing {missing}; unexpected {extra}")
