"""Hand-computed cases for the gainers report and its date arithmetic."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from marketlake.plans import report

BAR_SCHEMA = ("source_id long, symbol_id long, file_id long, bar_date date, open decimal(38,8), "
              "high decimal(38,8), low decimal(38,8), close decimal(38,8), volume decimal(38,8), "
              "open_interest decimal(38,8)")


@pytest.fixture(scope="module")
def market(spark):
    """One exchange, one source; open = high = low = close; a dash in the table means no bar."""
    exchanges = spark.createDataFrame([(0, "Unknown"), (1, "NASDAQ"), (2, "NYSE ")], "exchange_id long, name string")
    tickers = ["AAA", "BBB", "CCC", "DDD", "EEE", "FFF"]
    symbols = spark.createDataFrame([(i + 1, 1, t, None if t == "EEE" else f"{t} Corp") for i, t in enumerate(tickers)],
                                    "symbol_id long, exchange_id long, ticker string, name string")
    prices = {"AAA": (10, 11, 15), "BBB": (1, None, 3), "CCC": (0.5, None, 1.5), "DDD": (None, 5, 50),
              "EEE": (20, None, 10), "FFF": (0, None, 4)}
    days = (date(2024, 2, 28), date(2024, 3, 1), date(2024, 8, 30))
    rows = []
    for i, t in enumerate(tickers):
        for d, p in zip(days, prices[t]):
            if p is not None:
                v = Decimal(str(p))
                rows.append((1, i + 1, 7, d, v, v, v, v, Decimal(100), None))
    bars = spark.createDataFrame(rows, BAR_SCHEMA)
    return exchanges, bars, symbols


def _top(market, interval, unit="M", min_price=2, n=10):
    exchanges, bars, symbols = market
    return report.top_n_by_exchange(exchanges, bars, symbols, "NASDAQ", n, unit, interval, min_price).collect()


def test_top_n_order_and_values(market):
    got = [(r.symbol, r.percent_growth, r.absolute_growth) for r in _top(market, 6)]
    assert got == [("BBB", 2.0, Decimal("2")), ("AAA", 0.5, Decimal("5")), ("EEE", -0.5, Decimal("-10")),
                   ("FFF", None, Decimal("4"))]


def test_top_n_dates_and_name_fallback(market):
    rows = _top(market, 6)
    assert {(r.historic_date, r.most_recent_date) for r in rows} == {(date(2024, 2, 28), date(2024, 8, 30))}
    assert {r.symbol: r.name for r in rows}["EEE"] == "EEE"


def test_top_n_interval_sign_ignored(market):
    assert _top(market, -6) == _top(market, 6)


@pytest.mark.parametrize("interval", [0, 12])
def test_top_n_no_rows(market, interval):
    assert _top(market, interval) == []


def test_top_n_limit(market):
    assert [r.symbol for r in _top(market, 6, n=2)] == ["BBB", "AAA"]


def test_resolve_exchange(market):
    exchanges = market[0]
    assert report.resolve_exchange(exchanges, " nasdaq ") == 1
    assert report.resolve_exchange(exchanges, "nyse") == 2
    assert report.resolve_exchange(exchanges, "2") == 2
    with pytest.raises(ValueError):
        report.resolve_exchange(exchanges, "XSTU")


def test_bad_unit_raises(market):
    with pytest.raises(ValueError):
        _top(market, 6, unit="fortnight")


def test_snap_to_trading_date(spark):
    cal = spark.createDataFrame([(1, date(2024, 2, 27)), (1, date(2024, 3, 4)), (2, date(2024, 3, 4))],
                                "exchange_id long, bar_date date")
    targets = spark.createDataFrame([(1, date(2024, 2, 29)), (2, date(2024, 2, 29))],
                                    "exchange_id long, target_date date")
    got = {r.exchange_id: r.start_date for r in report.snap_to_trading_date(targets, cal).collect()}
    assert got == {1: date(2024, 2, 27), 2: None}


def test_report_plan_prunes_and_stays_on_jvm(market):
    exchanges, bars, symbols = market
    df = report.top_n_all_exchanges(bars, symbols, 10, "M", 6, 2)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
