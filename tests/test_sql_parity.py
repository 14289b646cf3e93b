"""Every job that has a reference SQL text returns the same rows as DuckDB over the
same tables, on the regular tables and on the small copy with nulls, repeated
rows and repeated keys."""

from __future__ import annotations

import pytest

from marketlake import jobs
from tests.conftest import SQL_DIR, assert_same_rows, data_dir, duck

# Reports with a defined row order: the columns that order them.
ORDERED = {"price_history": ("bar_date", "ticker"),
           "file_symbol_matches": ("exchange_name", "ticker", "path"),
           "duplicate_tickers": ("ticker", "exchange_name", "symbol_id")}
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql") if hasattr(jobs, f"{p.stem}_job"))


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, name, dataset):
    root = data_dir(dataset)
    df = getattr(jobs, f"{name}_job")(spark, root)
    con = duck(root)
    sql = (SQL_DIR / f"{name}.sql").read_text()
    want_cols = [d[0] for d in con.sql(sql).description]
    assert df.columns == want_cols
    assert_same_rows(df, con, sql)
    if name in ORDERED:
        idx = [df.columns.index(c) for c in ORDERED[name]]
        seq = [tuple((r[i] is None, r[i]) for i in idx) for r in df.collect()]
        assert seq == sorted(seq)
