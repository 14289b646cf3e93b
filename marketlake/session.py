"""Session settings and shared-folder helpers.

``build_session`` gives the configuration the jobs are tuned for: adaptive
query execution (runtime broadcast of small sides, partition coalescing and
skew-join splitting), UTC session time, Arrow transfer and no web UI. On a
cluster pass ``master=None`` and let the submitter choose.

Jobs that cut lineage or stage intermediate tables use the shared folder
the cluster names in ``spark.checkpoint.dir``; see :func:`work_root`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "marketlake", extra: dict | None = None) -> SparkSession:
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = dict(SPARK_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Taken from ``SparkContext.getCheckpointDir()`` or ``spark.checkpoint.dir``.
    When neither is set, a ``_checkpoints`` folder under the session's
    warehouse location (``spark.sql.warehouse.dir``, itself a shared path on
    a cluster) is used and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if d:
        return d
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        wh = spark.conf.get("spark.sql.warehouse.dir")
        d = wh.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(d)
    return sc.getCheckpointDir() or d


def work_root(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run's intermediate or published tables."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/marketlake/{purpose}/{uuid.uuid4().hex}"
