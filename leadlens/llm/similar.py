"""Documents with similar word sets: an exact Jaccard join in the metric space of shingle sets.

A document is the set of its five-word shingles. Two documents link when their
sets' intersection is at least 80 % of the union; components of links share the
least document id. Distances to reference sets bound distances between
documents, so few pairs are ever compared:

1. Documents with equal sets are one point of the space.
2. A set of n shingles can lack at most n / 5 of a partner's. Of the first
   quarter of its shingles, in the order of their hashes, some must therefore
   occur elsewhere. Points that fail this have no partner and leave early.
3. Each shingle is a region of the points around it. Shingles of one point
   only are distance from everything; a point with over n / 5 of them leaves.
   The others stand in the regions of their rarest shared shingles, as many
   as make sure that partners meet: that replication covers the boundaries.
4. In each region the point with the fewest shingles of its own is the pivot.
   All others are compared with it, which settles most links.
5. Regions that still hold several components are joined recursively. Points
   of equal size and distance to the pivot form a ring. Two rings are joined only
   if these distances, by the triangle inequality on the parts inside and outside
   of the pivot, leave room for a link, so a line that very many documents share
   brings no pairs about. Two points of such rings are compared only if the
   parities of their shingles, which differ in at most as many places as the sets
   do, allow a link.

No step pairs up a group of copies: they are one point, or linked through a
pivot. Sets are compared by 64-bit codes of shingles. Documents without words,
null texts included, link with nothing. Rows with a null id count as the largest
id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.functions.components import connected_components
from leadlens.functions.session import materialize
from leadlens.llm import wordcodes as W
from leadlens.llm.keys import ROW_KEY, KeyFilter, texts_of, with_row_key

SHINGLE = 5
#: 64-bit words of a set's parities: the bit of a slot tells whether an odd number of shingles falls into it.
_PARITY_WORDS = 8
#: Shingles that a set of n may lack of a partner's.
_LACKING = "cast(floor(n / 5) as int)"


def _sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted codes of the distinct shingles of each text; a shorter text is one shingle."""
    words = W.words_of(texts, W.SPACED_LOWER)
    n = len(words.codes)
    codes = W.run_codes(words.codes, np.arange(max(0, n - size + 1)), np.arange(size, max(size, n + 1)))
    sets = []
    for first, last in zip(words.first[:-1], words.first[1:]):
        if last - first >= size:
            sets.append(np.unique(codes[first : last - size + 1]))
        else:
            sets.append(W.run_codes(words.codes[first:last], np.zeros(min(1, last - first), np.int64), np.array([last - first] * min(1, last - first), np.int64)))
    return sets


def _list_array(sets: list[np.ndarray]) -> pa.Array:
    offsets = np.append(0, np.cumsum([len(s) for s in sets])).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([*sets, np.zeros(0, np.uint64)]).view(np.int64))


def _outline_column(size: int) -> Column:
    """n: shingles of the text. point: code of the whole set. near: its first shingles, a quarter of them."""

    def outline_of(chunk: pa.RecordBatch) -> pa.Array:
        sets = _sets(chunk.column(0), size)
        n = np.array([len(s) for s in sets], np.int64)
        sums = np.array([s.sum(dtype=np.uint64) ^ (W.mix(s).sum(dtype=np.uint64) << np.uint64(1)) for s in sets], np.uint64)
        near = [s[: len(s) // 5 + len(s) // 20 + 1] for s in sets]
        return pa.StructArray.from_arrays([pa.array(n.astype(np.int32)), pa.array(W.mix(sums + n.astype(np.uint64)).view(np.int64)), _list_array(near)], ["n", "point", "near"])

    @F.arrow_udf("n int, point bigint, near array<bigint>")
    def outline(texts: pa.Array) -> pa.Array:
        return W.by_chunk(outline_of, texts)

    return outline("text")


def _parities(codes: np.ndarray) -> np.ndarray:
    slots = (codes & np.uint64(64 * _PARITY_WORDS - 1)).astype(np.int64)
    return np.packbits((np.bincount(slots, minlength=64 * _PARITY_WORDS) & 1).astype(np.uint8)).view(np.uint64)


def _set_column(size: int) -> Column:
    """shingles: codes of the text's shingles. parity: their parities."""

    def set_of(chunk: pa.RecordBatch) -> pa.Array:
        sets = _sets(chunk.column(0), size)
        return pa.StructArray.from_arrays([_list_array(sets), _list_array([_parities(s) for s in sets])], ["shingles", "parity"])

    @F.arrow_udf("shingles array<bigint>, parity array<bigint>")
    def shingle_set(texts: pa.Array) -> pa.Array:
        return W.by_chunk(set_of, texts)

    return shingle_set("text")


def _with_company(points: DataFrame, shared: DataFrame) -> DataFrame:
    """Points of whose first shingles enough may occur elsewhere."""
    maybe = KeyFilter(shared, "shingle", 26)

    @F.arrow_udf("int")
    def count(near: pa.Array) -> pa.Array:
        hits = np.append(0, np.cumsum(maybe(near.flatten().to_numpy())))
        ends = np.cumsum(near.value_lengths().to_numpy(zero_copy_only=False))
        return pa.array(np.diff(hits[np.append(0, ends)]).astype(np.int32))

    return points.filter(count("near") > F.floor(F.col("n") / 20))


def _compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) with the size of their intersection, and whether they link."""
    a, b = (sets.select(F.col("point").alias(x), F.col("n").alias(f"n_{x}"), F.col("shingles").alias(f"set_{x}")) for x in "ab")
    return (
        pairs.join(b, "b").join(a, "a")
        .withColumn("common", F.size(F.array_intersect("set_a", "set_b")))
        .select("a", "b", "common", (100 * F.col("common") >= 80 * (F.col("n_a") + F.col("n_b") - F.col("common"))).alias("links"))
    )


def _rings_with_room(rows: DataFrame) -> DataFrame:
    """Pairs of rings (region, ring_x, ring_y) whose points can link and aren't all in one component yet."""
    rings = rows.groupBy("region", "ring").agg(
        *[F.first(c).alias(c) for c in ("n", "within", "outside")], F.min("group").alias("least"), F.max("group").alias("most")
    )
    x, y = rings.alias("x"), rings.alias("y")
    room = F.least("x.within", "y.within") + F.greatest(F.lit(0), F.least("x.outside", "y.outside"))
    several = ~((F.col("x.least") == F.col("x.most")) & (F.col("y.least") == F.col("y.most")) & (F.col("x.least") == F.col("y.least")))
    return x.join(
        y, (F.col("x.region") == F.col("y.region")) & (F.col("x.ring") <= F.col("y.ring")) & several & (180 * room >= 80 * (F.col("x.n") + F.col("y.n")))
    ).select("x.region", F.col("x.ring").alias("ring_x"), F.col("y.ring").alias("ring_y"))


def similar_points(docs: DataFrame, outlines: DataFrame, size: int = SHINGLE) -> DataFrame:
    """Links (a, b) between points that connect the same components as all links do."""
    shared = outlines.select(F.explode("near").alias("shingle"), "point").groupBy("shingle").agg(F.min("point").alias("p"), F.max("point").alias("q")).filter("p <> q")
    points = materialize(_with_company(outlines.filter("n > 0"), materialize(shared.select("shingle"))).drop("near").dropDuplicates(["point"]))
    sets = materialize(texts_of(docs, points).select("point", "n", _set_column(size).alias("s")).select("point", "n", "s.*"))

    rows = sets.select("point", "n", F.explode("shingles").alias("shingle"))
    counts = rows.groupBy("shingle").agg(F.count("*").alias("points")).filter("points > 1")
    standing = (
        rows.join(counts, "shingle").groupBy("point", "n").agg(F.array_sort(F.collect_list(F.struct("points", "shingle"))).alias("shared"))
        .withColumn("own", F.col("n") - F.size("shared")).filter(f"own <= {_LACKING}")
        .select("point", "n", "own", F.explode(F.slice("shared", 1, F.expr(f"{_LACKING} - own + 1"))).alias("s"))
        .select("point", "n", "own", F.col("s.shingle").alias("region"))
    )
    standing = materialize(standing)
    pivots = standing.groupBy("region").agg(F.min(F.struct(F.col("own") / F.col("n"), "point")).alias("least"), F.count("*").alias("points")).filter("points > 1")
    placed = materialize(standing.join(pivots, "region").select("region", "point", "n", "own", F.col("least.point").alias("pivot")))

    around = materialize(_compare(placed.filter("point <> pivot").select(F.col("pivot").alias("a"), F.col("point").alias("b")).distinct(), sets))
    linked = around.filter("links").select("a", "b")
    groups = connected_components(linked)

    inside = around.select(F.col("a").alias("pivot"), F.col("b").alias("point"), "common")
    group = F.coalesce("component", "point").alias("group")
    open_rows = (
        placed.join(inside, ["pivot", "point"], "left").join(groups.withColumnRenamed("node", "point"), "point", "left")
        .select("region", "point", "n", group, F.coalesce("common", "n").alias("within"), (F.col("n") - F.coalesce("common", "n") - F.col("own")).alias("outside"))
    )
    mixed = open_rows.groupBy("region").agg(F.min("group").alias("g"), F.max("group").alias("h")).filter("g <> h").select("region")
    open_rows = materialize(open_rows.join(mixed, "region").withColumn("ring", F.xxhash64("n", "within", "outside")))
    met = materialize(_rings_with_room(open_rows))
    # Points whose ring meets no other leave before the parities of their sets are fetched.
    rings = met.select("region", F.explode(F.array("ring_x", "ring_y")).alias("ring")).distinct()
    near = materialize(open_rows.join(rings, ["region", "ring"], "left_semi").select("region", "ring", "point", "n", "group").join(sets.select("point", "parity"), "point"))
    x, y = near.withColumnRenamed("ring", "ring_x").alias("x"), near.withColumnRenamed("ring", "ring_y").alias("y")
    apart = sum(F.bit_count(F.col("x.parity")[i].bitwiseXOR(F.col("y.parity")[i])) for i in range(_PARITY_WORDS))
    pairs = x.join(met, ["region", "ring_x"]).join(y, ["region", "ring_y"]).filter(
        (F.col("x.group") != F.col("y.group")) & ((F.col("ring_x") != F.col("ring_y")) | (F.col("x.point") < F.col("y.point")))
        & (9 * apart <= F.col("x.n") + F.col("y.n"))
    )
    rest = pairs.select(F.least("x.point", "y.point").alias("a"), F.greatest("x.point", "y.point").alias("b")).distinct()
    return linked.unionByName(_compare(rest, sets).filter("links").select("a", "b"))


def similar_documents(docs: DataFrame, size: int = SHINGLE) -> DataFrame:
    """Every document's row key, n_shingles, component_id (the least id that links lead to) and group, which tells components apart; null without words."""
    outlines = materialize(with_row_key(docs, "doc_id", _outline_column(size).alias("o")).select(*ROW_KEY, "doc_id", "o.*"))
    groups = connected_components(similar_points(docs, outlines, size)).withColumnRenamed("node", "point")
    placed = outlines.filter("n > 0").groupBy("point").agg(F.min("row_id").alias("least_id")).join(groups, "point", "left").withColumn("group", F.coalesce("component", "point"))
    placed = materialize(placed)
    least = placed.groupBy("group").agg(F.min("least_id").alias("component_id"))
    named = placed.join(least, "group").select("point", "component_id", "group")
    return outlines.join(named, "point", "left").select(
        *ROW_KEY, "doc_id", F.col("n").cast("long").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("row_id")).alias("component_id"), "group"
    )
