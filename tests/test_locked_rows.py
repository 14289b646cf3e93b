"""Exchange and manual lists against rows whose outcome was worked out by hand, locks included."""

from __future__ import annotations

from marketlake.plans import loads
from tests.test_loads import AUDIT

FILES = [(1, "D:\\e\\all.xml", False), (2, "D:\\e\\locked.xml", True), (3, "D:\\m\\nyse .txt", False), (4, "D:\\m\\CFE.txt", True),
         (5, "D:\\m\\nowhere.txt", False)]
EXCHANGE = ("exchange_id long, source_id long, file_id long, name string, description string, country string, currency string, suffix string, "
            "timezone string, is_intraday boolean, last_trade timestamp_ntz, advances int, declines int, wiki_url string, changed_by string, changed_at timestamp_ntz")
SYMBOL = ("symbol_id long, source_id long, type_id long, exchange_id long, file_id long, ticker string, name string, description string, "
          "changed_by string, changed_at timestamp_ntz")


def exchange(number, file_id, name, description):
    return (number, 4, file_id, name, description, *[None] * 9, "old", None)


def files(spark):
    return spark.createDataFrame(FILES, "file_id long, path string, is_locked boolean")


def test_exchange_list(spark):
    stored = spark.createDataFrame([
        exchange(0, None, "Unknown", None), exchange(1, 1, "NYSE", "old"), exchange(2, 2, "CFE", "locked"),
        exchange(3, 1, "cfe ", "shares its name with a locked one"), exchange(4, None, "LSE", "without a file"), exchange(5, 1, "TSX", "not listed")], EXCHANGE)
    staged = [(1, "nyse", "first"), (2, " NYSE ", "last "), (3, "CFE", "refused"), (4, "LSE", None), (5, "NEW", "new"), (6, " ", "no code"), (7, None, "no code")]
    stage = spark.createDataFrame([(n, 4, 2, code, name, *[None] * 8) for n, code, name in staged],
                                  "row_seq long, source_id long, file_id long, code string, name string, last_trade timestamp_ntz, country string, "
                                  "currency string, advances int, declines short, suffix string, timezone string, is_intraday boolean")
    after = {r.exchange_id: r for r in loads.load_exchanges(stage, files(spark), stored, AUDIT).collect()}
    assert {n: (r.name, r.description, r.changed_by) for n, r in after.items()} == {
        0: ("Unknown", None, "old"), 1: ("NYSE", "last", "tester"), 2: ("CFE", "locked", "old"), 3: ("cfe ", "shares its name with a locked one", "old"),
        4: ("LSE", None, "tester"), 5: ("TSX", "not listed", "old"), 6: ("NEW", "new", "tester")}
    assert after[1].file_id == 2  # a lock on the arriving file does not matter


def test_manual_list(spark):
    exchanges = spark.createDataFrame([(0, "Unknown"), (1, "NYSE"), (2, "CFE")], "exchange_id long, name string")
    stored = spark.createDataFrame([(n, 3, 4, 0, file_id, ticker, "name", description, "old", None) for n, file_id, ticker, description in [
        (1, 1, "AAA", "old"), (2, 1, "aaa ", "old"), (3, 2, "AAA", "locked"), (4, 1, "BBB", None), (5, None, "CCC", "old"), (6, 1, "DDD", "same"), (7, 1, "EEE", "old")]], SYMBOL)
    staged = [(1, 3, "AAA", "first"), (2, 4, " aaa", "last "), (3, 3, "BBB", "no description stored"), (4, 3, "CCC", "new"), (5, 3, "DDD", "same"),
              (6, 5, "EEE", "list of no exchange"), (7, 3, "fff", "unknown ticker")]
    stage = spark.createDataFrame([(n, 6, file_id, ticker, text) for n, file_id, ticker, text in staged],
                                  "row_seq long, source_id long, file_id long, ticker string, description string")
    after = loads.load_manual_symbols(stage, files(spark), exchanges, stored, AUDIT)[0].collect()
    assert {r.symbol_id: (r.exchange_id, r.description, r.changed_by) for r in after} == {
        1: (2, "last", "tester"), 2: (2, "last", "tester"), 3: (0, "locked", "old"), 4: (0, None, "old"), 5: (1, "new", "tester"),
        6: (0, "same", "old"), 7: (0, "old", "old"), 8: (1, None, "tester")}
    assert [(r.ticker, r.name) for r in after if r.symbol_id == 8] == [("FFF", "unknown ticker")]
