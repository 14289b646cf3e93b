"""Structured Streaming jobs over arriving daily price rows.

``stream_last_close`` keeps the latest close per (ticker, exchange) as a
streaming aggregation: ``max`` of a (bar_date, row_seq, close) struct, whose
state is one row per key, checkpointed by the state store. Each trigger
rewrites the (small) result table through the versioned warehouse, so
readers see whole results.

``stream_eod_load`` loads daily rows continuously, and its result always equals
one load of everything that has arrived. The load rules look back - the row with
the highest row_seq wins a bar, a ticker is placed by its lowest-row_seq row, and
locks are judged on the bar that was stored at the start - so a batch can't simply
be applied on top of the last one. Instead every batch is kept, sorted by date,
and each trigger settles only the trading days it touches: their kept rows are
loaded over their starting bars. The first row of every unknown ticker is kept as
well. When an earlier one arrives late and changes a ticker's exchange or number, the
days of that ticker's rows are settled anew too. So a trigger's work depends on the
days in its batch, not on what arrived before.

A batch is published in one commit with its number; one that is replayed after a
restart is recognised by it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions import keys, paths
from marketlake.operators.ids import assign_ids, max_id
from marketlake.operators.upsert import BAR_COLS, Audit
from marketlake.plans import catalog, loads
from marketlake.session import checkpoint_dir
from marketlake.sources.tables import Tables
from marketlake.sources.warehouse import BARS, Warehouse

LAST_CLOSE = "last_close"
REJECTS = "eod_rejects"        # staged rows that no symbol takes, with the reason
FIRST_ROWS = "first_rows"      # the row that places each ticker unknown at the start
PROGRESS = "stream_progress"   # the last batch published


def stage_stream(spark: SparkSession, folder: str, schema, file_glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Staged daily rows arriving as Parquet files in ``folder`` (optionally only names
    matching ``file_glob``). ``folder`` may be a pattern, which also matches single files."""
    r = spark.readStream.schema(schema)
    if file_glob:
        r = r.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.parquet(folder)


def last_close(stream: DataFrame, files: DataFrame) -> DataFrame:
    """Streaming aggregate: the latest (bar_date, row_seq) row per (ticker, exchange)."""
    fx = files.select("file_id", keys.key(paths.exchange_prefix("path")).alias("exchange"))
    rows = (stream.select("file_id", "row_seq", "bar_date", "close", keys.ticker_or_null("ticker").alias("ticker"))
            .where(F.col("ticker").isNotNull()).join(fx, "file_id", "left"))
    agg = rows.groupBy("ticker", "exchange").agg(F.max(F.struct("bar_date", "row_seq", "close")).alias("_m"))
    return agg.select("ticker", "exchange", F.col("_m.bar_date").alias("bar_date"),
                      F.col("_m.close").alias("close"), F.col("_m.row_seq").alias("row_seq"))


def stream_last_close(spark: SparkSession, stream: DataFrame, files: DataFrame, out: Warehouse,
                      checkpoint: str, available_now: bool = True):
    """Starts the latest-close query; every trigger publishes the full result table."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        out.publish({LAST_CLOSE: batch})

    w = (last_close(stream, files).writeStream.outputMode("complete").foreachBatch(publish)
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def placed_tickers(found: DataFrame, known: DataFrame | None, last_id: int) -> tuple[DataFrame, DataFrame]:
    """First rows of unknown tickers after a batch, and the tickers seen before whose exchange or id it changes.

    Placed tickers are numbered after ``last_id`` in the order of their first rows, as one load of everything would."""
    cols = ("ticker", "row_seq", "exchange_id", "source_id", "file_id")
    first = found.select(*cols)
    if known is not None:
        first = (first.unionByName(known.select(*cols)).groupBy("ticker").agg(F.min_by(F.struct(*cols[1:]), "row_seq").alias("_f"))
                 .select("ticker", "_f.*"))
    numbered = assign_ids(first.where("exchange_id is not null"), ["row_seq"], "symbol_id", last_id)
    first = first.where("exchange_id is null").withColumn("symbol_id", F.lit(None).cast("long")).unionByName(numbered).checkpoint()
    if known is None:
        return first, first.limit(0).select("ticker")
    old = known.select("ticker", F.struct("exchange_id", "symbol_id").alias("_old"))
    return first, first.join(old, "ticker").where(~F.struct("exchange_id", "symbol_id").eqNullSafe(F.col("_old"))).select("ticker")


def stream_eod_load(spark: SparkSession, stream: DataFrame, base: Tables, out: Warehouse, staged_root: str,
                    checkpoint: str, audit: Audit, available_now: bool = True):
    """Starts the continuous daily load from ``base`` into ``out``.

    Each micro-batch lands in ``staged_root/batch_id=<id>`` (overwritten if the batch is replayed after a
    restart); then the days it touches are settled, checked and published, with the rejected rows."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        tables = out.tables()
        if PROGRESS in tables and out.read(PROGRESS).first()["batch_id"] >= batch_id:
            return
        batch.sortWithinPartitions("bar_date").write.mode("overwrite").parquet(f"{staged_root}/batch_id={batch_id}")
        staged = spark.read.parquet(staged_root)
        own = staged.where(F.col("batch_id") == batch_id)

        known = out.read(FIRST_ROWS) if FIRST_ROWS in tables else None
        found = loads.first_eod_rows(loads.eod_rows(own, base.file_log, base.exchange_dim), base.symbol_dim)
        first, moved = placed_tickers(found, known, max_id(base.symbol_dim, "symbol_id"))
        added = first.where(F.col("exchange_id").isNotNull())
        symbols = base.symbol_dim.select(*loads.SYMBOL_COLS).unionByName(loads.symbol_rows(added, audit))

        dates = own.select("bar_date")
        if moved.limit(1).count():
            late = staged.select("bar_date", keys.ticker_or_null("ticker").alias("ticker")).join(moved, "ticker", "left_semi")
            dates = dates.unionByName(late.select("bar_date"))
        days = [r[0] for r in dates.where("bar_date is not null").distinct().collect()]  # at most the trading calendar
        years = sorted({d.year for d in days})

        rows = staged.where(F.col("bar_date").isin(days)).drop("batch_id")
        start = base.bar_history.where(F.col("bar_date").isin(days))
        res = loads.load_eod_bars(rows, base.file_log, base.exchange_dim, symbols, start, audit, discover=False)
        stored = out.read(BARS, years=years).select(*BAR_COLS)
        bars = stored.where(~F.col("bar_date").isin(days)).unionByName(res.bars.select(*BAR_COLS))
        rejects = res.rejects
        if REJECTS in tables:
            rejects = out.read(REJECTS).join(rows.select("row_seq"), "row_seq", "left_anti").unionByName(rejects)
        progress = spark.createDataFrame([(batch_id,)], "batch_id long")
        out.publish({"symbol_dim": symbols, REJECTS: rejects, FIRST_ROWS: first, PROGRESS: progress}, bars=bars, years=years,
                    gate=catalog.gate(base.replace(bar_history=stored)))

    checkpoint_dir(spark)
    if BARS not in out.tables():
        # the starting bars are published once; micro-batches then rewrite only touched years
        out.publish({}, bars=base.bar_history.select(*BAR_COLS))
    w = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def read_bars(out: Warehouse) -> DataFrame:
    return out.read(BARS).select(*BAR_COLS)
