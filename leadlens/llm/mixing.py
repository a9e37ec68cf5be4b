"""Mixing sources to target weights by pivotal dependent rounding.

Every source gets a share of the mix by its weight. A document of a source
whose target is 2.4 times its words appears twice, and a third time with
probability 0.4. Independent draws would scatter around the target, so the
fractions are rounded together: two documents at a time, words of probability
move from one to the other, in a random direction that keeps both
expectations, until one of them is 0 or 1. The sum of words never changes, so
a source ends within one document of its target.

The pairing runs as a reduction tree. Documents fall into blocks of about
BLOCK rows by a hash, each block is folded to a single open document, and the
open ones of BLOCK blocks form a block of the next level, until each source has
one left, which is drawn alone. All steps are DataFrame expressions, so a
source that holds most rows is spread over many blocks.

Draws hang on a hash of the row, so reruns agree. Null and empty texts have
size 0 and are never taken. Repeated rows are drawn one by one. A null source is
a source of its own and comes last.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlens.functions.session import materialize

BLOCK = 256
MOST_COPIES = 3
_WORD = r"[^\x20\x09-\x0D]++"


def cycled_weights(position: Column) -> Column:
    """Weights 1, 2, 3, 1, 2, 3, ... for sources in their order."""
    return ((position - 1) % 3 + 1).cast("double")


def source_targets(sizes: DataFrame, weight=cycled_weights, most: float = MOST_COPIES) -> DataFrame:
    """Words each source should supply: source, source_size, target.

    The mix has as many words as the input. A source supplies at most `most`
    times its own words; what it can't supply is shared by the others. Sources
    fill up in the order of their limit for each unit of weight, so one pass
    over that order finds the level at which the rest share evenly. One row a
    source goes into the windows.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    by_limit = Window.orderBy("limit", "position")
    sources = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("position", F.row_number().over(by_name))
        .withColumn("weight", weight(F.col("position")))
        .withColumn("limit", most * F.col("source_size") / F.col("weight"))
        .withColumn("before", most * (F.sum("source_size").over(by_limit) - F.col("source_size")))
        .withColumn("open_weight", F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", (F.sum("source_size").over(Window.partitionBy()) - F.col("before")) / F.col("open_weight"))
        .withColumn("share", F.min(F.when(F.col("level") <= F.col("limit"), F.struct("limit", "position", "level"))).over(Window.partitionBy())["level"])
    )
    return sources.select("source", "source_size", F.least(F.col("share") * F.col("weight"), most * F.col("source_size").cast("double")).alias("target"))


def _fold(units: Column) -> Column:
    """Round the fractions of an array of units but for one: struct of `open` (that one) and `done` (the others, part 0 or 1)."""

    def with_part(unit: Column, part: Column) -> Column:
        return F.struct(unit["doc_id"].alias("doc_id"), unit["copy"].alias("copy"), unit["size"].alias("size"), unit["draw"].alias("draw"), part.cast("double").alias("part"))

    def step(state: Column, b: Column) -> Column:
        a = state["open"]
        up_a, down_a = (1 - a["part"]) * a["size"], a["part"] * a["size"]
        up_b, down_b = (1 - b["part"]) * b["size"], b["part"] * b["size"]
        to_a, to_b = F.least(up_a, down_b), F.least(down_a, up_b)

        def settled(done: Column, part: float, rest: Column, rest_part: Column) -> Column:
            return F.struct(with_part(rest, rest_part).alias("open"), F.concat(state["done"], F.array(with_part(done, F.lit(part)))).alias("done"))

        return F.when(
            b["draw"] * (to_a + to_b) < to_b,
            F.when(up_a <= down_b, settled(a, 1.0, b, b["part"] - up_a / b["size"])).otherwise(settled(b, 0.0, a, a["part"] + down_b / a["size"])),
        ).otherwise(
            F.when(down_a <= up_b, settled(a, 0.0, b, b["part"] + down_a / b["size"])).otherwise(settled(b, 1.0, a, a["part"] - up_b / a["size"]))
        )

    first = F.get(units, F.lit(0))
    none = F.filter(F.array(with_part(first, first["part"])), lambda _: F.lit(False))
    return F.aggregate(F.slice(units, 2, F.greatest(F.size(units) - 1, F.lit(0))), F.struct(with_part(first, first["part"]).alias("open"), none.alias("done")), step)


def _with_targets(rows: DataFrame, targets: DataFrame) -> DataFrame:
    named = targets.withColumnRenamed("source", "target_source")
    return rows.join(named, F.col("source").eqNullSafe(F.col("target_source"))).drop("target_source")


def mix_sources(docs: DataFrame, weight=cycled_weights, seed: int = 0, block: int = BLOCK) -> DataFrame:
    """How often the mix takes each document.

    Returns one row for each row of `docs`: doc_id, source, size (words),
    source_size, target (the source's), copies and taken (words taken, repeats
    counted).
    """
    sizes = materialize(
        docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long").alias("size"))
        .groupBy("doc_id", "source", "size").agg(F.count("*").alias("rows"))
        .select("doc_id", "source", "size", F.explode(F.sequence(F.lit(1).cast("long"), F.col("rows"))).alias("copy"))
    )
    rate = F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))
    targets = materialize(source_targets(sizes, weight).withColumn("rate", rate))
    largest = sizes.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    blocks = max(1, -(-largest // block))

    key = F.xxhash64("doc_id", "copy", "size", F.lit(seed))
    draw = F.shiftrightunsigned(F.xxhash64(key, F.lit("draw")), 11) / float(1 << 53)
    unit = F.struct("doc_id", "copy", "size", draw.alias("draw"), (F.col("rate") - F.floor("rate")).alias("part"))
    level = _with_targets(sizes.filter("size > 0"), targets).select("source", F.pmod(key, F.lit(blocks)).alias("block"), unit.alias("unit"))
    drawn = []
    while True:
        folded = materialize(level.groupBy("source", "block").agg(_fold(F.array_sort(F.collect_list("unit"))).alias("fold")))
        drawn.append(folded.select("source", F.explode("fold.done").alias("unit")).select("source", "unit.doc_id", "unit.size", "unit.part"))
        if blocks == 1:
            break
        blocks = -(-blocks // block)
        level = folded.select("source", F.pmod("block", F.lit(blocks)).alias("block"), F.col("fold.open").alias("unit"))
    last = F.when(F.col("open.draw") < F.col("open.part"), 1.0).otherwise(0.0)
    drawn.append(folded.select("source", "fold.open").select("source", "open.doc_id", "open.size", last.alias("part")))
    drawn.append(sizes.filter("size = 0").select("source", "doc_id", "size", F.lit(0.0).alias("part")))

    copies = F.when(F.col("size") > 0, F.floor("rate") + F.col("part")).otherwise(0).cast("long")
    return (
        _with_targets(reduce(DataFrame.unionByName, drawn), targets)
        .withColumn("copies", copies)
        .select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )
