"""Scans of the warehouse and staging tables stored as Parquet.

A *table root* is a folder holding one ``<name>.parquet`` dataset per table:
the lineage log (``file_log``, ``feed_sources``, ``landed_files``), the
warehouse (``exchange_dim``, ``symbol_dim``, ``bar_history``) and the staged
feeds (``eod_stage``, ``ticker_stage``, ``crypto_stage``, ``exchange_stage``,
``listing_stage``, ``manual_stage``). Scans are lazy; Catalyst prunes columns
and pushes filters into each Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_TABLES = ("feed_sources", "file_log", "exchange_dim", "symbol_dim", "bar_history")
STAGE_TABLES = ("eod_stage", "ticker_stage", "crypto_stage", "exchange_stage",
                "listing_stage", "manual_stage")
ALL_TABLES = WAREHOUSE_TABLES + STAGE_TABLES + ("landed_files",)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessor: ``Tables(spark, root).bar_history`` scans ``root/bar_history.parquet``.

    Individual tables can be replaced (``tables.replace(symbol_dim=df)``),
    which is how a load hands its new state to the next step.
    """

    def __init__(self, spark: SparkSession, root: str | None, **frames: DataFrame):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(frames)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        frames = self.__dict__.get("_frames", {})
        if name not in frames:
            if self.root is None:
                raise AttributeError(f"table {name!r} not provided")
            frames[name] = read_table(self.spark, self.root, name)
        return frames[name]

    def replace(self, **frames: DataFrame) -> "Tables":
        t = Tables(self.spark, self.root, **self._frames)
        t._frames.update(frames)
        return t
