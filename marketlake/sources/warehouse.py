"""Versioned Parquet warehouse with an atomic switch between states.

Layout under a warehouse root::

    <root>/<table>/version=<v>/part-*.parquet             dimension tables
    <root>/bar_history/version=<v>/year=<y>/part-*.parquet bars, by year
    <root>/_manifest/version=<v>/part-*.json               one commit record

A publish writes every changed table (for bars, optionally only the touched
years) into folders of a new version, then commits by writing one small
manifest file listing, for every table, the version that holds it; for bars
a base version plus per-year replacements. Readers take the newest manifest,
so they see the state before or after a publish, never a mixture. A stopped
publish leaves an unreferenced folder and the old state in force; rerunning
it writes a newer version. Each task writes a stretch of the year, and several
tasks share a stretch by symbol, so that neither a hot day nor a hot symbol is
one task's work. Files are sorted by date and symbol: a report on two days
skips all other stretches by their Parquet min/max statistics.
One writer at a time is assumed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BARS = "bar_history"
NO_BARS = 0  # data version of a year that holds no bars
MANIFEST = "_manifest"
_MANIFEST_SCHEMA = "table string, year int, data_version long, version long"


DEALT = 4  # tasks that share a stretch of the year, at least


def part_of_year(n: int) -> Column:
    """Which of ``n`` tasks writes a bar: by its day of the year, then by its symbol. It needs no sampling of the bars."""
    share = min(n, max(DEALT, -(-n // 366)))
    stretch = F.floor((F.dayofyear("bar_date") - 1) * (n // share) / 366)
    return (F.coalesce(stretch, F.lit(0)) * share + F.pmod(F.xxhash64("symbol_id"), F.lit(share))).cast("int")


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._cached: list | None = None

    # ------------------------------------------------------------ reading
    def _manifest(self) -> list:
        """The newest commit record; kept until this object publishes again."""
        if self._cached is None:
            self._cached = self._read_manifest()
        return self._cached

    def refresh(self) -> None:
        """Forget the cached commit record (another writer may have published)."""
        self._cached = None

    def _read_manifest(self) -> list:
        path = f"{self.root}/{MANIFEST}"
        try:
            m = self.spark.read.schema(_MANIFEST_SCHEMA).option("recursiveFileLookup", "true").json(path)
            v = m.agg(F.max("version")).first()[0]
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc).lower():
                return []
            raise
        if v is None:
            return []
        return m.where(F.col("version") == v).collect()

    def version(self) -> int:
        return max((r["version"] for r in self._manifest()), default=0)

    def tables(self) -> set[str]:
        """Names of the published tables."""
        return {r["table"] for r in self._manifest()}

    def read(self, table: str, years: list[int] | None = None) -> DataFrame:
        """The published state of ``table``; for bars, optionally only some years.

        Year folders are selected by path, so a load that touches two years
        reads two years, however large the table."""
        rows = [r for r in self._manifest() if r["table"] == table]
        if not rows:
            raise ValueError(f"table {table!r} has not been published under {self.root}")
        if table != BARS:
            return self.spark.read.parquet(f"{self.root}/{table}/version={rows[0]['data_version']}")
        base = f"{self.root}/{BARS}"
        full = [r for r in rows if r["year"] is None]
        wanted = None if years is None else {int(y) for y in years}
        years = [r for r in rows if r["year"] is not None]
        if wanted is not None:
            years = [r for r in years if r["year"] in wanted]
        parts = []
        if full:
            df = self.spark.read.parquet(f"{base}/version={full[0]['data_version']}")
            if years:
                df = df.where(F.col("year").isNull() | ~F.col("year").isin([r["year"] for r in years]))
            if wanted is not None:
                df = df.where(F.col("year").isin(sorted(wanted)))   # partition pruning
            parts.append(df)
        by_version: dict[int, list[int]] = {}
        for r in years:
            if r["data_version"] != NO_BARS:
                by_version.setdefault(r["data_version"], []).append(r["year"])
        for dv, ys in sorted(by_version.items()):
            root = f"{base}/version={dv}"
            parts.append(self.spark.read.option("basePath", root).parquet(*[f"{root}/year={y}" for y in ys]))
        if not parts:
            return self.spark.read.parquet(f"{base}/version={max(r['data_version'] for r in rows)}").limit(0)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    # ------------------------------------------------------------ writing
    def publish(self, tables: dict[str, DataFrame], bars: DataFrame | None = None, years: list[int] | None = None,
                gate: Callable[[dict[str, DataFrame]], None] | None = None,
                derived: Callable[[dict[str, DataFrame]], dict[str, DataFrame]] | None = None) -> int:
        """Writes ``tables`` whole and ``bars`` for ``years`` (every year when None), then commits.

        With ``years``, ``bars`` must hold every bar of those years (it may hold
        others, which are not written); the remaining years keep their current
        version. ``gate`` gets the tables as written, before the commit; when it raises,
        nothing is published. ``derived`` gives further tables from the written ones.
        Working on what was written saves computing a load twice.
        Returns the committed version."""
        current = self._read_manifest()
        v = max((r["version"] for r in current), default=0) + 1
        entries = {(r["table"], r["year"]): r["data_version"] for r in current}
        written = {}

        def put(name: str, df: DataFrame) -> None:
            df.write.mode("overwrite").parquet(f"{self.root}/{name}/version={v}")
            written[name] = self.spark.read.schema(df.schema).parquet(f"{self.root}/{name}/version={v}")
            entries[(name, None)] = v

        for name, df in tables.items():
            put(name, df)
        if bars is not None:
            out = bars.withColumn("year", F.year("bar_date"))
            if years is not None:  # a bar without a date is in no year: written for the gate to see, never read
                out = out.where(F.col("year").isin([int(y) for y in years]) | F.col("year").isNull())
            n = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            (out.repartitionById(n, part_of_year(n)).sortWithinPartitions("year", "bar_date", "symbol_id")
             .write.mode("overwrite").option("partitionOverwriteMode", "static")  # clears what a stopped attempt left
             .partitionBy("year").parquet(f"{self.root}/{BARS}/version={v}"))
            written[BARS] = self.spark.read.schema(out.schema).parquet(f"{self.root}/{BARS}/version={v}")
            if years is None:
                entries = {k: dv for k, dv in entries.items() if k[0] != BARS}
                entries[(BARS, None)] = v
            else:
                filled = {r["year"] for r in written[BARS].select("year").distinct().collect()}
                for y in years:
                    entries[(BARS, int(y))] = v if int(y) in filled else NO_BARS
        if gate is not None:
            gate(written)
        if derived is not None:
            for name, df in derived(written).items():
                put(name, df)
        rows = [(t, y, dv, v) for (t, y), dv in sorted(entries.items(), key=lambda kv: (kv[0][0], kv[0][1] or -1))]
        (self.spark.createDataFrame(rows, _MANIFEST_SCHEMA)
         .coalesce(1).write.mode("overwrite").json(f"{self.root}/{MANIFEST}/version={v}"))
        self._cached = None
        return v
