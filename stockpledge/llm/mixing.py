"""Mixing documents of several sources to target shares of the words."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .storage import stored

CELLS = 1024
CELL_ROWS = 1024


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has ``source`` and ``size`` of every document. Sources in
    code-point order, null last, weigh ``weights`` in turn and share all words
    accordingly; none gets more than ``most`` times its own words, and the
    others share what it leaves. Returns ``source``, ``source_size``, ``target``
    and ``documents``. Work after the first aggregate is on one row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((rank - 1) % len(weights) + 1).cast("int"))
    sources = sources.withColumn("weight", weight).withColumn("ceiling", F.col("source_size") * most)
    everything = Window.partitionBy()
    filled = Window.orderBy(F.col("ceiling") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("ceiling").over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - before) / open_weight
    sources = sources.withColumn("level", level)
    reached = F.max(F.when(F.col("level") * F.col("weight") <= F.col("ceiling"), F.col("level"))).over(everything)
    return sources.withColumn("reached", reached).select(
        "source", "source_size", "documents",
        F.least(F.col("ceiling").cast("double"), F.coalesce("reached", F.lit(0.0)) * F.col("weight")).alias("target"))


def context_importance(size: Column) -> Column:
    """A document's weight in the sample by its number of words: long texts teach more context, with diminishing returns."""
    return F.log2(size + 2)


def _rank(importance: Column, seed: int) -> Column:
    """Pareto order sampling's rank, squeezed into (0, 1): a document's random odds over its inclusion odds."""
    draw = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    odds = F.col("part") / (F.col("source_size") - F.col("part")) * importance
    over = draw / (1 - draw) / odds
    return F.when(F.col("part") > 0, F.least(over / (1 + over), F.lit(1 - 2.0**-53))).otherwise(0.0)


def mixing_plan(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3, seed: int = 1) -> DataFrame:
    """Per source, what decides how many copies each of its documents gets.

    ``sizes`` has ``doc_id``, ``source``, ``size`` and ``importance``. Each
    document gets the whole copies that its source's target allows for all of
    them. The words still missing, ``part``, come from a sample without
    repeats: documents in the order of their Pareto ranks until the target is
    met. Histograms of ranks narrow the place where that happens down to a cell
    of about ``CELL_ROWS`` documents; there, documents that still fit are
    ``picked`` in order, and one that doesn't if that comes nearer.
    """
    targets = source_targets(sizes, weights, most)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    part = F.col("target") - F.col("whole") * F.col("source_size")
    plan = stored(targets.withColumn("whole", whole).withColumn("part", part).select(
        "source", "source_size", "target", "whole", "part", F.when(part > 0, F.col("documents")).otherwise(0).alias("documents"), F.lit(0.0).alias("low"), F.lit(1.0).alias("high"), F.lit(0).cast("long").alias("before")))
    ranked = stored(_with_plan(sizes, plan).select("source", "size", _rank(F.col("importance"), seed).alias("rank")))
    width = 1.0
    while width > 1e-12 and not plan.where(F.col("documents") > CELL_ROWS).isEmpty():
        width /= CELLS
        plan = stored(_narrowed(ranked, plan, width))
    return stored(_picked(ranked, plan))


def _with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    return rows.join(plan.withColumnRenamed("source", "of_source"), F.col("source").eqNullSafe(F.col("of_source")), "left").drop("of_source")


def _in_cell() -> Column:
    return (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high"))


def _narrowed(ranked: DataFrame, plan: DataFrame, width: float) -> DataFrame:
    """The plan with every cell of too many documents replaced by the part of it in which the target is met."""
    crowded = plan.where(F.col("documents") > CELL_ROWS)
    cells = _with_plan(ranked, crowded).where(_in_cell()).groupBy("source", F.floor(F.col("rank") / width).alias("cell")).agg(
        F.sum("size").alias("words"), F.count(F.lit(1)).alias("rows"))
    order = Window.partitionBy("source").orderBy("cell")
    cells = _with_plan(cells.withColumn("upto", F.sum("words").over(order)), crowded)
    met = F.col("before") + F.col("upto") > F.col("part")
    last = Window.partitionBy("source").orderBy(F.when(met, 0).otherwise(1), F.when(met, F.col("cell")).otherwise(-F.col("cell")))
    kept = [c for c in plan.columns if c not in ("documents", "low", "high", "before")]
    found = cells.withColumn("nth", F.row_number().over(last)).where("nth = 1").select(
        *kept, F.col("rows").alias("documents"), (F.col("cell") * width).alias("low"), ((F.col("cell") + 1) * width).alias("high"),
        (F.col("before") + F.col("upto") - F.col("words")).alias("before"))
    return plan.where(F.col("documents") <= CELL_ROWS).unionByName(found)


def _picked(ranked: DataFrame, plan: DataFrame) -> DataFrame:
    """Adds ``picked``, the ranks taken within each source's last cell."""
    last = _with_plan(ranked, plan).where(_in_cell() & (F.col("part") > 0)).groupBy("source", "rank").agg(F.sum("size").alias("size"))
    last = last.groupBy("source").agg(F.sort_array(F.collect_list(F.struct("rank", "size"))).alias("nearest"))
    both = _with_plan(plan, last)
    both = both.withColumn("room", F.col("part") - F.col("before")).withColumn("fitting", F.expr("""
        aggregate(nearest, named_struct('room', room, 'ranks', cast(array() as array<double>)),
                  (done, x) -> if(x.size <= done.room,
                                  named_struct('room', done.room - x.size, 'ranks', array_append(done.ranks, x.rank)), done))"""))
    both = both.withColumn("over", F.expr("""
        array_min(transform(filter(nearest, x -> NOT array_contains(fitting.ranks, x.rank) AND x.size < 2 * fitting.room),
                            x -> named_struct('size', x.size, 'rank', x.rank)))"""))
    return both.select(*plan.columns, F.expr("""
        coalesce(if(over IS NULL, fitting.ranks, array_append(fitting.ranks, over.rank)), cast(array() as array<double>))""").alias("picked"))


def mixed(docs: DataFrame, plan: DataFrame, seed: int = 1) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``copies``, the number of times that the mix takes each document.

    ``docs`` needs ``doc_id``, ``source``, ``size`` and ``importance`` as the
    plan saw them, and no columns named like the plan's. Repeated rows share
    their draw. Documents without words get whole copies only.
    """
    rank = _rank(F.col("importance"), seed)
    rows = _with_plan(docs, plan).withColumn("rank", rank)
    more = (F.col("part") > 0) & (F.col("size") > 0) & ((F.col("rank") < F.col("low")) | F.array_contains("picked", F.col("rank")))
    return rows.withColumn("copies", (F.col("whole") + F.coalesce(more, F.lit(False)).cast("int")).cast("int")).select(
        *docs.columns, "source_size", "target", "copies")
