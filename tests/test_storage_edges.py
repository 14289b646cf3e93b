"""Storage edges: tables stored as folders, stopped publishes, years without bars, and unusual file names."""

from __future__ import annotations

import shutil
from pathlib import Path

from pyspark.sql import functions as F

from marketlake import jobs
from marketlake.sources.warehouse import Warehouse
from tests.conftest import data_dir


def test_stream_reads_a_table_stored_as_a_folder(spark, tmp_path):
    source, root = Path(data_dir("sf0.001")), tmp_path / "tables"
    root.mkdir()
    for p in source.glob("*.parquet"):
        if p.stem != "eod_stage":
            (root / p.name).symlink_to(p)
    spark.read.parquet(str(source / "eod_stage.parquet")).repartition(3).write.parquet(str(root / "eod_stage.parquet"))
    want = jobs.stream_last_close_job(spark, str(source))
    got = jobs.stream_last_close_job(spark, str(root))
    assert got.count() == want.count() > 0 and got.exceptAll(want).count() == 0


def test_year_without_bars_can_be_read(spark, tmp_path):
    bars = spark.read.parquet(f"{data_dir('sf0.001')}/bar_history.parquet")
    w = Warehouse(spark, str(tmp_path / "w"))
    w.publish({}, bars)
    w.publish({}, bars.where("year(bar_date) = 2026"), years=[2026, 2099])
    assert w.read("bar_history").count() == bars.count()
    assert w.read("bar_history", years=[2099]).count() == 0


def test_stopped_publish_leaves_nothing_behind(spark, tmp_path):
    bars = spark.read.parquet(f"{data_dir('sf0.001')}/bar_history.parquet")
    w = Warehouse(spark, str(tmp_path / "w"))
    w.publish({}, bars)
    shutil.rmtree(tmp_path / "w" / "_manifest", ignore_errors=True)
    for p in (tmp_path / "w").iterdir():  # as if it had stopped just before its commit
        if p.name != "bar_history":
            shutil.rmtree(p)
    recent = bars.where("year(bar_date) = 2026")
    again = Warehouse(spark, str(tmp_path / "w"))
    again.publish({}, recent)
    assert again.read("bar_history").count() == recent.count() < bars.count()
