"""Samples documents so that their tokens meet target shares of sources, languages and topics.

Iterative proportional fitting on the table of cells (one per source, language and topic) with
their token counts: each dimension in turn scales its cells to its target shares of the wanted part
of all tokens, until all dimensions hold. A document's probability is its cell's weight, at most 1;
cells that reach 1 stay there, and the scale of the others makes up for it. A value with fewer tokens
than its target is kept whole, and the other values share the rest in proportion to their targets.
A table of few cells is fitted as arrays in a single row, a larger one by windows over its rows.
A hash of the id decides, so a repeated run keeps the same documents.

Everything is DataFrame operations. Only cell sums are shuffled, so a dominant source is no burden.
Nulls are values of their own. A null or empty text has no tokens and its cell's probability.
Targets name shares for a dimension's values; values without one, and dimensions without targets,
get a share in proportion to (their tokens) ** ``temper``, which lifts rare ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.common import saved, table

#: Topic of a text: the first whose pattern it contains, else "prose".
TOPICS = {
    "legal": r"(?i)licensed under|released under|rights reserved|copyright",
    "contact": r"[\w.+-]@[\w-]+\.\w|https?://|\d[\d ()-]{7,}\d",
}
CELLS = 100_000  # cells that one task takes
SMALL = 10_000  # cells up to which all rounds run in one row
DIMENSIONS = ("_source", "_lang", "_topic")


def topic_of(text: Column, topics: dict[str, str] = TOPICS) -> Column:
    named = (F.when(text.rlike(pattern), F.lit(name)) for name, pattern in topics.items())
    return F.coalesce(*named, F.lit("prose"))


def fitted(cells: DataFrame, d: str) -> DataFrame:
    """Scales the weights of each value of ``d`` so that its tokens, none counted more than once, come to ``_want``.

    With the cells above some weight whole, the others need a certain factor; the largest of these factors is the right one."""
    value, upto = Window.partitionBy(d), Window.partitionBy(d).orderBy("weight")
    whole = F.col(f"_own{d}") - F.sum("tokens").over(upto)
    need = (F.col(f"_want{d}") - whole) / F.nullif(F.sum(F.col("weight") * F.col("tokens")).over(upto), F.lit(0.0))
    out = cells.withColumn("_need", need)
    return out.withColumn("weight", F.least(F.lit(1e100), F.col("weight") * F.coalesce(F.max("_need").over(value), F.lit(1.0)))).drop("_need")


def factor(value: Column, weight: Column) -> Column:
    """By how much the weights of a value's members grow, as in :func:`fitted`."""
    members = F.array_sort(F.transform(value["members"], lambda m: F.struct(weight[m["i"]].alias("w"), m["tokens"].alias("t"))))
    none = F.struct(F.lit(0.0).alias("upto"), F.lit(0.0).alias("mass"), F.lit(None).cast("double").alias("most"))

    def add(s: Column, x: Column) -> Column:
        upto, mass = s["upto"] + x["t"], s["mass"] + x["w"] * x["t"]
        need = (value["want"] - value["own"] + upto) / F.nullif(mass, F.lit(0.0))
        return F.struct(upto.alias("upto"), mass.alias("mass"), F.greatest(s["most"], need).alias("most"))

    return F.aggregate(members, none, add, lambda s: F.coalesce(s["most"], F.lit(1.0)))


def fitted_in_one_row(cells: DataFrame, rounds: int) -> DataFrame:
    """``cells`` with their weights after so many rounds of :func:`fitted` over all dimensions."""
    placed = saved(cells.withColumn("i", F.row_number().over(Window.orderBy(*DIMENSIONS)) - 1)).coalesce(1)
    member = F.struct("i", F.col("tokens").cast("double").alias("tokens"))
    values = [placed.groupBy(d).agg(F.lit(k).alias("d"), F.first(f"_want{d}").cast("double").alias("want"), F.first(f"_own{d}").cast("double").alias("own"),
                                    F.collect_list(member).alias("members")).drop(d) for k, d in enumerate(DIMENSIONS)]
    row = reduce(DataFrame.union, values).agg(F.collect_list(F.struct("d", "want", "own", "members")).alias("values"), F.max(F.array_max("members.i")).alias("last"))

    def scaled(value: Column, weight: Column) -> Column:
        return F.flatten(F.transform(F.array(factor(value, weight)), lambda f: F.transform(
            value["members"], lambda m: F.struct(m["i"].alias("i"), F.least(F.lit(1e100), weight[m["i"]] * f).alias("w")))))

    def step(weight: Column, k: Column) -> Column:
        own = F.filter("values", lambda v: v["d"] == k % len(DIMENSIONS))
        return F.transform(F.array_sort(F.flatten(F.transform(own, lambda v: scaled(v, weight)))), lambda x: x["w"])

    start = F.transform(F.sequence(F.lit(0), "last"), lambda _: F.lit(1.0))
    weights = row.select(F.posexplode(F.aggregate(F.sequence(F.lit(0), F.lit(rounds * len(DIMENSIONS) - 1)), start, step)).alias("i", "weight"))
    return placed.drop("weight").join(weights, "i")


def rake(cells: DataFrame, targets: dict[str, dict[str, float]], temper: float, part: float, within: float = 1e-4, rounds: int = 50, tasks: int = 1,
         small: bool = False) -> DataFrame:
    """``cells``: DIMENSIONS and tokens; adds ``probability``, by which ``part`` of the tokens meets the target shares.

    ``small`` tables are fitted in one row. In one task no marginal needs a shuffle. A checkpoint forgets how its rows are dealt, so they are brought together again after each."""
    settled = lambda df: saved(df).coalesce(tasks)
    out = cells.withColumn("weight", F.lit(1.0))
    for d in DIMENSIONS:
        own = F.sum("tokens").over(Window.partitionBy(d))
        share = F.pow(own.cast("double"), F.lit(temper))
        stated = [F.when(F.col(d) == F.lit(value), F.lit(float(x))) for value, x in targets.get(d, {}).items()]
        out = out.withColumn(f"_free{d}", F.lit(not stated) if not stated else F.coalesce(*stated).isNull())
        out = out.withColumn(f"_want{d}", F.coalesce(*stated, share)).withColumn(f"_own{d}", own)
    out = settled(out)
    for d in DIMENSIONS:  # what the stated shares leave is dealt to the other values
        values = out.where("tokens > 0").groupBy(d, f"_free{d}").agg(F.first(f"_want{d}").alias("want"))
        sums = {r[0]: r[1] for r in values.groupBy(f"_free{d}").agg(F.sum("want")).collect()}
        stated, free = sums.get(False, 0.0), sums.get(True, 0.0)
        left = max(1 - stated, 0.0) if free else 0.0
        whole = stated + left or 1.0
        want = F.col(f"_want{d}") * F.when(F.col(f"_free{d}"), left / (free or 1.0)).otherwise(1.0) / whole
        values = out.where("tokens > 0").groupBy(d).agg(F.first(want / F.col(f"_own{d}")).alias("weight"), F.sum("tokens").alias("tokens"))
        out = out.withColumn(f"_want{d}", F.least(F.col(f"_own{d}"), want * common_scale(values, part)))
    out = settled(out.drop(*(f"_free{d}" for d in DIMENSIONS)))
    if small:
        return fitted_in_one_row(out, 4 * rounds).select(*DIMENSIONS, F.least(F.lit(1.0), F.col("weight")).alias("probability"))
    everything = out.agg(F.sum("tokens")).first()[0] or 0
    mass = F.least(F.lit(1.0), F.col("weight")) * F.col("tokens")
    for _ in range(rounds if everything else 0):
        for d in DIMENSIONS:
            out = fitted(out, d)
        out = settled(out)
        off = [F.abs(F.sum(mass).over(Window.partitionBy(d)) - F.col(f"_want{d}")) / (part * everything) for d in DIMENSIONS[:-1]]
        if (out.where("tokens > 0").select(F.greatest(*off).alias("off")).agg(F.max("off")).first()[0] or 0) < within:
            break
    return out.select(*DIMENSIONS, F.least(F.lit(1.0), F.col("weight")).alias("probability"))


def common_scale(cells: DataFrame, part: float) -> float:
    """The factor on all weights by which probabilities, cut at 1, keep ``part`` of the tokens."""
    scale, whole = 0.0, cells.agg(F.sum("tokens")).first()[0] or 0
    while True:
        cut = F.col("weight") * scale >= 1
        r = cells.agg(F.sum(F.when(cut, F.col("tokens"))).alias("sure"), F.sum(F.when(~cut, F.col("tokens") * F.col("weight"))).alias("open")).first()
        new = (part * whole - (r.sure or 0)) / r.open if r.open else scale or 1.0
        if new <= scale * (1 + 1e-9):
            return scale or new
        scale = new


def probabilities(docs: DataFrame, text: str = "text", source: str = "source", lang: str = "lang", topics: dict[str, str] = TOPICS,
                  targets: dict[str, dict[str, float]] | None = None, part: float = 0.6, temper: float = 0.7) -> DataFrame:
    """(row, probability): each row of ``docs`` as a struct, with its chance to be sampled.

    ``targets``: shares by value for "source", "lang" or "topic"."""
    keyed = docs.select(F.struct(*docs.columns).alias("row"), F.col(source).cast("string").alias("_source"), F.col(lang).cast("string").alias("_lang"),
                        topic_of(F.col(text), topics).alias("_topic"))
    tokens = F.coalesce(F.regexp_count(F.col(f"row.{text}"), F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0))
    cells = saved(keyed.groupBy(*DIMENSIONS).agg(F.sum(tokens).alias("tokens")))
    n = cells.count()
    tasks = 1 + n // CELLS
    rates = rake(cells.coalesce(tasks), {f"_{k}": v for k, v in (targets or {}).items()}, temper, part, tasks=tasks, small=n <= SMALL)
    rates = rates.select(*(F.col(d).alias(f"cell{d}") for d in DIMENSIONS), "probability")
    same = reduce(lambda a, b: a & b, (F.col(d).eqNullSafe(F.col(f"cell{d}")) for d in DIMENSIONS))
    return keyed.join(rates, same).select("row", "_topic", "probability")


def chosen(id_col: Column) -> Column:
    """Whether the id's hash, as a number from 0 to 1, lies below the row's probability."""
    return F.pmod(F.xxhash64(id_col, F.lit("mixing")), F.lit(1 << 40)) / float(1 << 40) < F.col("probability")


def sample_documents(docs: DataFrame, id_col: str, **options) -> DataFrame:
    """The sampled rows of ``docs``, unchanged."""
    return probabilities(docs, **options).where(chosen(F.col(f"row.{id_col}"))).select("row.*")


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its topic, its calibrated probability and whether it is in the sample."""
    docs = table(spark, root, "documents").select("doc_id", "text", "source", "lang")
    return probabilities(docs).select("row.doc_id", "row.source", "row.lang", F.col("_topic").alias("topic"), "probability",
                                      chosen(F.col("row.doc_id")).alias("kept"))
