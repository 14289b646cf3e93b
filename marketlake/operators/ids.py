"""Surrogate ids for new rows, stable under any partitioning.

``assign_ids`` numbers rows ``base + 1, base + 2, ...`` in the order of
``order_cols`` (which must be unique). It avoids a global ``row_number()``
window, which would pull every row into one task: rows are range-partitioned
and sorted on the order columns, each partition is counted, and a partition's
rows are offset by the counts of the partitions before it. The positioned
rows are checkpointed first so that the counts and the numbering read the
same materialised data, even if an executor is lost and tasks rerun.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.session import checkpoint_dir


def assign_ids(df: DataFrame, order_cols: Sequence[str], id_col: str, base: int | Column,
               partitions: int | None = None) -> DataFrame:
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    positioned = (df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
                  .withColumn("_pid", F.spark_partition_id())
                  .withColumn("_mid", F.monotonically_increasing_id())
                  .checkpoint())
    counts = positioned.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    base_col = base if isinstance(base, Column) else F.lit(base)
    # one row per partition: bounded by the partition count, safe to broadcast
    out = positioned.join(F.broadcast(offsets.select("_pid", "_off", "_first")), "_pid")
    out = out.withColumn(id_col, (base_col + F.col("_off") + (F.col("_mid") - F.col("_first")) + 1).cast("long"))
    return out.drop("_pid", "_mid", "_off", "_first")


def max_id(df: DataFrame, id_col: str) -> int:
    """Largest id in ``df`` (-1 when empty): one aggregated value read on the driver."""
    v = df.agg(F.max(id_col)).first()[0]
    return -1 if v is None else int(v)
