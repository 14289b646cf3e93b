"""The rows every warehouse starts with: feeds, the placeholder file, stock types, the Unknown exchange.

Seeds are looked up by name (files by path), so a warehouse that already has one keeps its row and
id, and seeding twice adds nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions import keys
from marketlake.operators.ids import max_id
from marketlake.operators.upsert import Audit

#: Providers and their feeds.
FEEDS = {
    "EOD Data": ("EOD Data Daily", "EOD Data Exchanges", "EOD Data Historic", "EOD Data Manual Download Symbols",
                 "EOD Data Symbols"),
    "Kaggle": ("Kaggle Bitcoin", "Kaggle ETFs", "Kaggle Stocks"),
    "Other": (),
}
NO_FILE = "\\No File Placeholder."
STOCK_TYPES = ("Stock", "Mutual Funds", "Index Funds", "ETF", "Unknown")
SCHEMA = "table_name string, name string, id long, parent_name string, parent_id long, is_new boolean"


def _ids(table: DataFrame, id_col: str, name_col: str, names: list[str]) -> dict[str, tuple[int, bool]]:
    """Each name's id and whether it is new; reads at most one row a name."""
    wanted = {name.upper().rstrip(" "): name for name in names}
    rows = (table.select(keys.name_key(name_col).alias("k"), id_col).where(F.col("k").isin(list(wanted)))
            .groupBy("k").agg(F.min(id_col)).collect())
    out = {wanted[k]: (found, False) for k, found in rows}
    new = [name for name in names if name not in out]
    first = max_id(table, id_col) + 1 if new else 0
    return out | {name: (first + i, True) for i, name in enumerate(new)}


def seed_rows(spark: SparkSession, sources: DataFrame, files: DataFrame, exchanges: DataFrame) -> DataFrame:
    """One row per seed with its id in the warehouse, its parent seed and whether it has to be added."""
    parents = dict.fromkeys(FEEDS) | {feed: provider for provider, feeds in FEEDS.items() for feed in feeds}
    feed_ids = _ids(sources, "source_id", "name", list(parents))
    file_id, new_file = _ids(files, "file_id", "path", [NO_FILE])[NO_FILE]
    exchange_id, new_exchange = _ids(exchanges, "exchange_id", "name", ["Unknown"])["Unknown"]
    rows = [("feed_sources", name, feed_ids[name][0], parent, feed_ids[parent][0] if parent else None, feed_ids[name][1])
            for name, parent in parents.items()]
    rows.append(("file_log", NO_FILE, file_id, "Other", feed_ids["Other"][0], new_file))
    rows += [("stock_types", name, i, None, None, True) for i, name in enumerate(STOCK_TYPES)]
    rows.append(("exchange_dim", "Unknown", exchange_id, NO_FILE, file_id, new_exchange))
    return spark.createDataFrame(rows, SCHEMA)


def with_seeds(seeds: DataFrame, sources: DataFrame, files: DataFrame, exchanges: DataFrame, audit: Audit) -> dict[str, DataFrame]:
    """The tables with their missing seeds added, by name."""
    stamp = (audit.user_col().alias("changed_by"), audit.at_col().alias("changed_at"))

    def new(table: str, *columns) -> DataFrame:
        return seeds.where((F.col("table_name") == table) & F.col("is_new")).select(*columns, *stamp)

    name, parent = F.col("name"), F.col("parent_id")
    no = F.lit(False)
    added = {
        "feed_sources": (sources, new("feed_sources", F.col("id").alias("source_id"), parent, name)),
        "file_log": (files, new("file_log", F.col("id").alias("file_id"), parent.alias("source_id"), name.alias("path"),
                                no.alias("is_altered"), no.alias("is_locked"))),
        "exchange_dim": (exchanges, new("exchange_dim", F.col("id").alias("exchange_id"), parent.alias("file_id"), name)),
    }
    return {table: old.unionByName(rows, allowMissingColumns=True) for table, (old, rows) in added.items()} | {
        "stock_types": new("stock_types", F.col("id").alias("type_id"), name)}
