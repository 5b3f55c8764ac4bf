"""Mixing text sources to target shares by systematic sampling.

Every source gets a word target by weight, at most a multiple of its own size.
A document is then expected in the mix ``target / source size`` times.  Running
totals of these expectations are laid out per source, shifted by one random
offset, and a document is taken once for every whole number its stretch
crosses.  The taken count of any run of documents is so within one of its
expectation.

How near the words taken come to the target depends on where long documents fall.  Some dozens
of orders and offsets are therefore tried per source, most with expectations a little higher or
lower to make up for a long document more or less, and the nearest is drawn.

Running totals are built in two levels, so that a source holding most of the
corpus is spread over many tasks: documents are ranked inside small cells of a
source (a size band and a hash lane), and an order is an order of the cells.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.llm.common import read, same

WORD = r"[^\x20\x09-\x0D]+"
LANES = 32
#: Bands per doubling of the size.
BANDS = 8
#: Orders, each with its own offset, of which every source takes the best.
TRIES = 64


def source_targets(
    sizes: DataFrame, share: float = 1.5, cap: float = 2.0, weights: Sequence[int] = (5, 2, 1)
) -> DataFrame:
    """Word targets for ``sizes`` (source, source_size): adds weight and target.

    Sources in code-point order, null last, weigh ``weights`` in turn and split
    ``share`` times the total.  No target exceeds ``cap`` times the source; what
    is cut off goes to the others by weight.  That fills all sources to one level
    per unit of weight, found here from running sums over the sources ordered by
    the level at which each is full.  The table has one row per source.
    """
    turn = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(
        F.array(*map(F.lit, weights)), (F.row_number().over(turn) - 1) % len(weights) + 1
    )
    full = cap * F.col("source_size") / F.col("weight")
    filling = Window.orderBy("full", F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onwards = filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (
        share * F.sum("source_size").over(everything)
        - cap * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    ) / F.sum("weight").over(onwards)
    return (
        sizes.withColumn("weight", weight)
        .withColumn("full", full)
        .withColumn("level", level)
        .withColumn(
            "level",
            F.max(F.when(F.col("level") <= F.col("full"), F.col("level"))).over(everything),
        )
        .withColumn(
            "target",
            F.least(cap * F.col("source_size"), F.col("level") * F.col("weight")).cast("double"),
        )
        .select("source", "source_size", "weight", "target")
    )


def sample_copies(
    docs: DataFrame,
    share: float = 1.5,
    cap: float = 2.0,
    weights: Sequence[int] = (5, 2, 1),
    seed: int = 17,
) -> DataFrame:
    """How often each document enters the mix: doc_id, size, source_size, target, copies, taken.

    ``docs`` has doc_id, source and text; other columns are not looked at.  A
    null text has size 0, a null source is a source of its own, and repeated
    rows are sampled one by one.  The same table and seed give the same mix.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    cell = ["source", "band", "lane"]
    in_cell = Window.partitionBy(*cell).orderBy(F.desc("size"), "doc_id")
    ranked = (
        docs.select("doc_id", "source", size.alias("size"))
        .withColumn("band", F.floor(BANDS * F.log2(F.col("size") + 1)).cast("int"))
        .withColumn("lane", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(LANES)).cast("int"))
        .withColumn("rank", F.row_number().over(in_cell))
        .checkpoint()  # ids and sizes only: the texts are read once
    )
    cells = ranked.groupBy(*cell).agg(F.count("*").alias("docs"), F.sum("size").alias("size"))
    sizes = cells.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, share, cap, weights).withColumn(
        "rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    )
    # In the first order, and every fourth after it, cells go by size; in the others by chance.
    by_size = -(F.col("band") * LANES + F.col("lane")).cast("long")
    by_chance = F.xxhash64("band", "lane", "try", F.lit(seed))
    order = Window.partitionBy("source", "try").orderBy(
        F.when(F.col("try") % 4 == 0, by_size).otherwise(by_chance), "band", "lane"
    )
    # A multiple of 1/1024 keeps whole-number rates exact.
    offset = F.pmod(F.xxhash64("source", "try", F.lit(seed)), F.lit(1024)) / 1024
    # From half to one and a half times the expectation, mostly near it; the first order leaves it as it is.
    spread = F.pmod(F.xxhash64("try", "source", F.lit(seed)), F.lit(2001)) / 1000 - 1
    factor = F.when(F.col("try") == 0, 1.0).otherwise(1 + spread * spread * spread / 2)
    orders = (
        cells.select(*cell, "docs", F.explode(F.sequence(F.lit(0), F.lit(TRIES - 1))).alias("try"))
        .withColumn("before", F.sum("docs").over(order) - F.col("docs"))
        .select(*cell, "try", "before", offset.alias("offset"), factor.alias("factor"))
        .checkpoint()  # at most TRIES rows a cell
    )
    starts = orders.groupBy(*cell).agg(F.collect_list(F.struct("try", "before", "offset", "factor")).alias("starts"))
    tried = (
        _at(ranked, _at(starts, targets, ["source"]), cell)
        .select("source", "size", "rank", "rate", "target", F.inline("starts"))
        .groupBy("source", "try")
        .agg(F.sum(F.col("size") * _copies(cap)).alias("taken"), F.first("target").alias("target"))
        .groupBy("source")
        .agg(F.min_by("try", F.struct(F.abs(F.col("taken") - F.col("target")), "try")).alias("try"))
    )
    chosen = _at(_at(orders, tried, ["source", "try"]), targets, ["source"])
    return (
        _at(ranked, chosen, cell)
        .withColumn("copies", _copies(cap))
        .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
    )


def _copies(cap: float) -> Column:
    """Whole numbers that a document's stretch crosses."""
    end, rate = F.col("before") + F.col("rank"), F.least(F.lit(cap), F.col("rate") * F.col("factor"))
    crossed = F.floor(end * rate + F.col("offset")) - F.floor((end - 1) * rate + F.col("offset"))
    return crossed.cast("long")


def _at(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """An inner join on ``keys``, under which nulls are equal."""
    renamed = right.withColumnsRenamed({k: f"__{k}" for k in keys})
    fits = [same(left[k], renamed[f"__{k}"]) for k in keys]
    return left.join(renamed, fits).drop(*[f"__{k}" for k in keys])


def mix_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as it is taken, with all its columns.

    Rows that share a doc_id are taken equally often.  ``settings`` go to ``sample_copies``.
    """
    copies = (
        sample_copies(docs, **settings)
        .groupBy(F.col("doc_id").alias("__taken_id"))
        .agg(F.max("copies").cast("int").alias("__copies"))
        .where("__copies > 0")
        .hint("shuffle_hash")
    )
    taken = docs.join(copies, same(docs["doc_id"], copies["__taken_id"]))
    return taken.withColumn("__copies", F.explode(F.sequence(F.lit(1), "__copies"))).select(
        *[docs[c] for c in docs.columns]
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken from every stored document when sources are mixed 5 : 2 : 1."""
    return sample_copies(read(spark, tables_dir, "documents"))
