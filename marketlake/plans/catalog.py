"""Lineage catalog: feed sources, registered files, their path parts, and
warehouse constraint checks.

Every loaded row points at the file it came from, and every file at the feed
(source) that delivered it. Registration appends; it never rewrites existing
rows. Rejected input comes back as rows with a reason, not as exceptions, so
a whole manifest can be processed in one pass.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions import keys, paths
from marketlake.operators.ids import assign_ids
from marketlake.sources.tables import Tables


def path_parts(files: DataFrame) -> DataFrame:
    """file_id with directory, short name, name without last extension, name up to first dot."""
    short = paths.short_name("path")
    return files.select("file_id", paths.directory("path").alias("directory"), short.alias("short_name"),
                        paths.no_ext(short).alias("no_ext"), paths.to_first_dot(short).alias("to_first_dot"))


def map_files_to_exchanges(files: DataFrame, exchanges: DataFrame) -> DataFrame:
    """(file_id, exchange_id, exchange_name) for daily files named ``<EXCHANGE>_...``.

    The exchange list is a small fixed dimension and is broadcast; the key is
    derived once per file, not once per bar."""
    f = files.select("file_id", keys.key(paths.exchange_prefix("path")).alias("_k")).where(F.col("_k").isNotNull())
    e = F.broadcast(exchanges.select("exchange_id", F.col("name").alias("exchange_name"),
                                     keys.key("name").alias("_k")))
    return f.join(e, "_k").select("file_id", "exchange_id", "exchange_name")


def register_sources(sources: DataFrame, new: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Appends feeds to the source tree.

    ``new`` has ``source_id`` (null: generate), ``parent_id``, ``name`` and any
    other source columns. A row is rejected when its name is null or blank, its
    parent is given but unknown, or its explicit id already exists. Generated
    ids follow the largest existing or explicit id, in order of name.
    Returns (all sources afterwards, rejected rows with ``reason``).
    """
    existing_ids = sources.select(F.col("source_id").alias("_sid"))
    parents = sources.select(F.col("source_id").alias("_pid"), F.lit(True).alias("_parent_ok"))
    n = (new.withColumn("_row", F.monotonically_increasing_id())
         .join(F.broadcast(parents), F.col("parent_id") == F.col("_pid"), "left")
         .join(F.broadcast(existing_ids.withColumn("_taken", F.lit(True))),
               F.col("source_id") == F.col("_sid"), "left"))
    reason = (F.when(F.col("name").isNull() | (F.trim("name") == ""), F.lit("empty_name"))
              .when(F.col("parent_id").isNotNull() & F.col("_parent_ok").isNull(), F.lit("unknown_parent"))
              .when(F.col("_taken").isNotNull(), F.lit("duplicate_id")))
    n = n.withColumn("reason", reason).drop("_pid", "_parent_ok", "_sid", "_taken", "_row")
    rejected = n.where(F.col("reason").isNotNull())
    accepted = n.where(F.col("reason").isNull()).drop("reason")
    explicit = accepted.where(F.col("source_id").isNotNull())
    base = (sources.select("source_id").unionByName(explicit.select("source_id"))
            .agg(F.max("source_id")).first()[0])
    unnumbered = accepted.where(F.col("source_id").isNull()).drop("source_id")
    unnumbered = unnumbered.withColumn("_tb", F.xxhash64(*[F.col(c) for c in unnumbered.columns]))
    generated = assign_ids(unnumbered, ["name", "_tb"], "source_id",
                           -1 if base is None else int(base)).drop("_tb")
    out = sources.unionByName(explicit, allowMissingColumns=True).unionByName(generated, allowMissingColumns=True)
    return out, rejected


def register_files(files: DataFrame, manifest: DataFrame, sources: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Registers arriving files: one new file id per accepted manifest entry.

    ``manifest`` has ``source_id``, ``path``, ``size_bytes``, ``modified_at`` and
    optionally ``is_locked``. Entries with an unknown or null source or an empty
    path are rejected. A path registered before still gets a new id. Ids follow
    the largest existing id in order of path, then modification time.
    Returns (all files afterwards, rejected entries with ``reason``).
    """
    if "is_locked" not in manifest.columns:
        manifest = manifest.withColumn("is_locked", F.lit(False))
    src = F.broadcast(sources.select(F.col("source_id").alias("_sid"), F.lit(True).alias("_src_ok")))
    m = manifest.join(src, F.col("source_id") == F.col("_sid"), "left")
    reason = (F.when(F.col("source_id").isNull() | F.col("_src_ok").isNull(), F.lit("unknown_source"))
              .when(F.col("path").isNull() | (F.col("path") == ""), F.lit("empty_path")))
    m = m.withColumn("reason", reason).drop("_sid", "_src_ok")
    rejected = m.where(F.col("reason").isNotNull())
    accepted = m.where(F.col("reason").isNull()).drop("reason")
    base = files.agg(F.max("file_id")).first()[0]
    # a tie-breaker keeps the order total when a manifest lists one path twice at one time
    accepted = accepted.withColumn("_tb", F.xxhash64(*[F.col(c) for c in accepted.columns]))
    new = assign_ids(accepted, ["path", "modified_at", "size_bytes", "_tb"], "file_id",
                     -1 if base is None else int(base)).drop("_tb")
    new = new.select("file_id", "source_id", "path", "size_bytes", "modified_at",
                     F.lit(False).alias("is_altered"), F.col("is_locked").cast("boolean").alias("is_locked"))
    cols = ["file_id", "source_id", "path", "size_bytes", "modified_at", "is_altered", "is_locked"]
    return files.select(*cols).unionByName(new), rejected


CHECKED_TABLES = ("feed_sources", "file_log", "exchange_dim", "symbol_dim", "bar_history")


def check_constraints(sources: DataFrame, files: DataFrame, exchanges: DataFrame, symbols: DataFrame,
                      bars: DataFrame, max_len: int = 255, tables: Collection[str] = CHECKED_TABLES) -> DataFrame:
    """Constraint violations as rows (table_name, rule, column_name, bad_value, n_rows).

    Rules: primary keys of the four dimensions, foreign keys to their parents,
    required columns, name lengths, and the file-name pattern (a '\\' later
    followed by '.'). Each rule is a group-by or an anti-join; no row means clean.
    Only violations in ``tables`` (at least one) are looked for.
    """
    out = []

    def viol(df, table, rule, col):
        return (df.groupBy(F.col(col).cast("string").alias("bad_value")).agg(F.count(F.lit(1)).alias("n_rows"))
                .select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                        F.lit(col).alias("column_name"), "bad_value", "n_rows"))

    for table, df, col in (("feed_sources", sources, "source_id"), ("file_log", files, "file_id"),
                           ("exchange_dim", exchanges, "exchange_id"), ("symbol_dim", symbols, "symbol_id")):
        if table not in tables:
            continue
        dup = df.groupBy(col).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)
        out.append(dup.select(F.lit(table).alias("table_name"), F.lit("primary_key").alias("rule"),
                              F.lit(col).alias("column_name"), F.col(col).cast("string").alias("bad_value"),
                              "n_rows"))

    parents = {"source_id": sources.select(F.col("source_id").alias("_p")),
               "exchange_id": exchanges.select(F.col("exchange_id").alias("_p")),
               "symbol_id": symbols.select(F.col("symbol_id").alias("_p")),
               "file_id": files.select(F.col("file_id").alias("_p"))}
    fks = [("feed_sources", sources, "parent_id", "source_id"),
           ("file_log", files, "source_id", "source_id"),
           ("exchange_dim", exchanges, "source_id", "source_id"),
           ("exchange_dim", exchanges, "file_id", "file_id"),
           ("symbol_dim", symbols, "source_id", "source_id"),
           ("symbol_dim", symbols, "exchange_id", "exchange_id"),
           ("symbol_dim", symbols, "file_id", "file_id"),
           ("bar_history", bars, "source_id", "source_id"),
           ("bar_history", bars, "symbol_id", "symbol_id"),
           ("bar_history", bars, "file_id", "file_id")]
    fks = [fk for fk in fks if fk[0] in tables]
    # one pass per child table: its key columns stacked into (column, value) rows and
    # counted map-side, so the bars are scanned once and only distinct ids shuffle
    by_table: dict[str, list] = {}
    frames = {}
    for table, df, col, parent in fks:
        by_table.setdefault(table, []).append((col, parent))
        frames[table] = df
    tagged_parents = None
    for col, parent in {(c, p) for _, _, c, p in fks}:
        tp = parents[parent].select(F.lit(col).alias("column_name"), F.col("_p").alias("_v")).distinct()
        tagged_parents = tp if tagged_parents is None else tagged_parents.unionByName(tp)
    for table, cols in by_table.items():
        args = ", ".join(f"'{c}', CAST({c} AS BIGINT)" for c, _ in cols)
        stacked = frames[table].select(F.expr(f"stack({len(cols)}, {args}) AS (column_name, _v)"))
        counted = (stacked.where(F.col("_v").isNotNull()).groupBy("column_name", "_v")
                   .agg(F.count(F.lit(1)).alias("n_rows")))
        orphans = counted.join(tagged_parents, ["column_name", "_v"], "left_anti")
        out.append(orphans.select(F.lit(table).alias("table_name"), F.lit("foreign_key").alias("rule"),
                                  "column_name", F.col("_v").cast("string").alias("bad_value"), "n_rows"))

    for table, df, col in (("symbol_dim", symbols, "ticker"), ("exchange_dim", exchanges, "name"),
                           ("bar_history", bars, "bar_date"), ("file_log", files, "path")):
        if table in tables:
            out.append(viol(df.select(col).where(F.col(col).isNull()), table, "not_null", col))

    for table, df, col in (("symbol_dim", symbols, "ticker"), ("symbol_dim", symbols, "name"),
                           ("exchange_dim", exchanges, "name")):
        if table in tables:
            out.append(viol(df.select(col).where(F.length(col) > max_len), table, "length", col))

    if "file_log" in tables:
        bad_path = files.select("path").where(F.col("path").isNotNull() & ~F.col("path").rlike(r"\\.*\."))
        out.append(viol(bad_path, "file_log", "file_name", "path"))

    res = out[0]
    for df in out[1:]:
        res = res.unionByName(df)
    return res


def normalize_tickers(stage: DataFrame) -> DataFrame:
    """row_seq, normalised ticker (null when unusable) and a ``rejected`` flag."""
    t = keys.ticker_or_null("ticker")
    return stage.select("row_seq", t.alias("ticker"), t.isNull().alias("rejected"))


def retag_etf_rows(ticker_stage: DataFrame, files: DataFrame, fund_source: int = 9) -> DataFrame:
    """Staged per-ticker rows from a fund folder ('\\ETFs' in the directory) take the fund feed."""
    f = files.select("file_id", paths.dir_contains_ci("path", "\\ETFs").alias("_fund"))
    j = ticker_stage.join(f, "file_id", "left")
    return j.withColumn("old_source_id", F.col("source_id")).withColumn(
        "source_id", F.when(F.col("_fund"), F.lit(fund_source).cast("long")).otherwise(F.col("source_id"))
    ).drop("_fund")


def retag_etf_files(files: DataFrame, fund_source: int = 9, stock_source: int = 10) -> DataFrame:
    """Registered files in fund folders move from the stock feed to the fund feed."""
    fund = paths.dir_contains_ci("path", "\\ETFs") & (F.col("source_id") == stock_source)
    return files.withColumn("source_id", F.when(fund, F.lit(fund_source).cast("long")).otherwise(F.col("source_id")))


def pending_files(landed: DataFrame, files: DataFrame) -> DataFrame:
    """Landed files with no registered twin (same path, size and modification time)."""
    f = files.select("path", "size_bytes", "modified_at")
    return landed.join(f, ["path", "size_bytes", "modified_at"], "left_anti").select(
        "path", "size_bytes", "modified_at")


# Daily-file routing: exchange prefixes without and with an open-interest field.
DAILY_NO_OPEN_INTEREST = ("AMEX", "ASX", "EUREX", "FOREX", "INDEX", "LSE", "NASDAQ", "NYSE", "OTCBB",
                          "SGX", "TSX", "TSXV", "USMF")
DAILY_OPEN_INTEREST = ("CFE", "LIFFE", "MGEX", "NYBOT", "WCE")
# Historic (yearly zip) routing: EUREX carries open interest and AMEX is not routed.
HISTORIC_NO_OPEN_INTEREST = ("ASX", "FOREX", "INDEX", "LSE", "NASDAQ", "NYSE", "OTCBB", "SGX", "TSX",
                             "TSXV", "USMF")
HISTORIC_OPEN_INTEREST = ("CFE", "EUREX", "LIFFE", "MGEX", "NYBOT", "WCE")
DAILY_ROOT = "D:\\EOD Data\\Daily\\"
HISTORY_ROOT = "D:\\EOD Data\\History\\"


def route_files(landed: DataFrame, daily_root: str = DAILY_ROOT, history_root: str = HISTORY_ROOT,
                daily_rules: tuple = (DAILY_NO_OPEN_INTEREST, DAILY_OPEN_INTEREST),
                historic_rules: tuple = (HISTORIC_NO_OPEN_INTEREST, HISTORIC_OPEN_INTEREST)) -> DataFrame:
    """Labels landed files by kind (daily / historic) and layout (open interest or not).

    Case is ignored throughout; files matching no rule get a null layout and
    stay visible as unrouted. The rule lists are parameters."""
    p = F.lower(F.col("path"))
    name = F.lower(paths.short_name("path"))
    daily = p.startswith(daily_root.lower()) & name.endswith(".csv")
    rest = F.substring(p, F.lit(len(history_root) + 1), F.length(p))
    historic = p.startswith(history_root.lower()) & rest.rlike(r"^[^\\]+\\[^\\]*\.zip$")
    kind = F.when(daily, F.lit("daily")).when(historic, F.lit("historic"))

    def layout(rules):
        no_oi, oi = rules
        # a longer prefix wins over a shorter one (TSXV before TSX)
        ordered = sorted([(x, "no_open_interest") for x in no_oi] + [(x, "open_interest") for x in oi],
                         key=lambda t: -len(t[0]))
        expr = None
        for prefix, lab in ordered:
            cond = name.startswith(prefix.lower())
            expr = F.when(cond, F.lit(lab)) if expr is None else expr.when(cond, F.lit(lab))
        return expr

    lay = F.when(kind == "daily", layout(daily_rules)).when(kind == "historic", layout(historic_rules))
    return landed.select("path", kind.alias("kind"), lay.alias("layout"))


class ConstraintViolation(RuntimeError):
    """Raised when a load would publish rows that break a warehouse constraint."""


def added_violations(before: Tables, after: Mapping[str, DataFrame]) -> DataFrame:
    """Constraint violations in the tables ``after`` that the stored state ``before`` doesn't have.

    Rows as in :func:`check_constraints`; ``n_rows`` counts the added offences of a value, by new and by
    changed rows alike. Violations already stored don't count, so they never block a load. When ``after``
    holds only some years of bars, ``before`` must hold the same years."""
    tables = [name for name in CHECKED_TABLES if name in after]

    def report(t: Tables) -> DataFrame:
        return check_constraints(t.feed_sources, t.file_log, t.exchange_dim, t.symbol_dim, t.bar_history, tables=tables)

    old = report(before).withColumn("n_rows", -F.col("n_rows"))
    both = report(before.replace(**{name: after[name] for name in tables})).unionByName(old)
    return (both.groupBy("table_name", "rule", "column_name", "bad_value").agg(F.sum("n_rows").alias("n_rows"))
            .where(F.col("n_rows") > 0))


def gate(before: Tables) -> Callable[[Mapping[str, DataFrame]], None]:
    """The check of a load over the state ``before``, for :meth:`Warehouse.publish`: stops the publish
    when the written tables add a violation."""
    return lambda written: raise_on_violations(added_violations(before, written))


def raise_on_violations(violations: DataFrame, show: int = 20) -> None:
    """Stops a load when any violation row exists (reads at most ``show`` rows)."""
    rows = violations.limit(show).collect()
    if rows:
        detail = "; ".join(f"{r['table_name']}.{r['column_name']} {r['rule']} {r['bad_value']!r} x{r['n_rows']}"
                           for r in rows)
        raise ConstraintViolation(f"load blocked by constraint violations: {detail}")
