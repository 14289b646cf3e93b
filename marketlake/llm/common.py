"""Helpers shared by the operators: tables, shared folders and hash-range shuffles of packed arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.session import checkpoint_dir

FEW_IDS = 500_000  # rows of one or two ids that may be sent to every task


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def remainder(id_col: str, n: int) -> Column:
    """CRC-32 of the id's text modulo n: a fold that does not depend on order or partitioning."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % n


def saved(df: DataFrame) -> DataFrame:
    """The rows, computed once and kept in the session's shared checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def sent_if_few(ids: DataFrame) -> DataFrame:
    """Marks a stored table of ids to be sent to every task, unless it is large. Texts that it is joined to then stay where they are."""
    return F.broadcast(ids) if ids.count() <= FEW_IDS else ids


def part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Which of ``parts`` equal hash ranges each 64-bit hash lies in."""
    return (((hashes >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)).astype(np.int64)


def packed_rows(part: np.ndarray, **columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row per part with each column's values as bytes; ``part`` must be sorted."""
    if not len(part):
        return
    heads = np.flatnonzero(np.diff(part, prepend=-1))
    tails = np.append(heads[1:], len(part))
    out = {"part": pa.array(part[heads].astype(np.int32))}
    for name, values in columns.items():
        out[name] = pa.array([values[a:b].tobytes() for a, b in zip(heads, tails, strict=True)], pa.binary())
    yield pa.RecordBatch.from_pydict(out)


def unpacked(batches: Iterator[pa.RecordBatch], **dtypes: type) -> dict[str, np.ndarray]:
    """All values of this partition's packed rows, one array per column."""
    found: dict[str, list[np.ndarray]] = {name: [np.zeros(0, kind)] for name, kind in dtypes.items()}
    for batch in batches:
        for name, kind in dtypes.items():
            found[name] += [np.frombuffer(x.as_buffer(), kind) for x in batch[name]]
    return {name: np.concatenate(x) for name, x in found.items()}


def by_part(df: DataFrame, parts: int, work: Callable, schema: str) -> DataFrame:
    """Runs ``work(batches)`` once for each hash range, over that range's packed rows."""
    return df.repartitionById(parts, F.col("part")).mapInArrow(work, schema)
