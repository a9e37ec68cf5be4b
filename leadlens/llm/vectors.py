"""Near copies among embeddings through a pivot-permutation index.

A few reference vectors, the pivots, are taken from a bounded sample. Every
vector is described by its nearest pivots in order, and stands in the inverted
list of each. Vectors that point the same way have nearly the same description,
so those that share at least two pivots are candidates, and candidates are
verified by their cosine in double precision. All vectors are indexed; only the
choice of pivots rests on the sample. Their number grows with the table, up to
MOST_PIVOTS, so that lists keep their length.

Lists are read side by side, and a pair counts where its two lowest shared
pivots meet, so each is counted once and no pair leaves the task. A list longer
than BLOCK is split by the second shared pivot, which copies a vector a few times
however long the list is. Only parts that are still longer, such as large groups
of near copies, are cut into blocks, and every two blocks meet in a task of their
own. Equal vectors are one point with a weight.

Vectors link with those of their own length only. To be described by pivots of
another length they are folded or filled up with zeros. Vectors that are null or
zero or hold null or non-finite components link with nothing. A null vec_id
counts as the largest id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.functions.components import connected_components
from leadlens.functions.session import materialize

#: Least and largest number of pivots.
PIVOTS, MOST_PIVOTS = 128, 8_192
NEAREST = 8
#: Vectors among which the pivots are chosen: this many, or two for each pivot where that is more.
SAMPLE = 4_000
BLOCK = 4_096
LEAST_COSINE = 0.9


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True, initial=1e-300)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1e-300)


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return _unit(vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)) if len(vectors) else np.zeros((0, 1))


def choose_pivots(points: DataFrame, count: int = PIVOTS, sample: int = SAMPLE, apart: float = LEAST_COSINE) -> np.ndarray:
    """Up to `count` unit vectors of the most common length, no two of them near copies; one alone stands twice."""
    vectors = points.select("vector").orderBy(F.xxhash64("vector"), "vector").limit(max(sample, 2 * count)).toArrow()["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    length = max(zip(*np.unique(lengths, return_counts=True)), key=lambda found: found[::-1], default=(1, 0))[0]
    pivots, chosen = np.zeros((count, length)), 0
    for vector in _matrix(vectors.filter(pa.array(lengths == length))):
        if chosen < count and not (pivots[:chosen] @ vector >= apart).any():
            pivots[chosen] = vector
            chosen += 1
    # A lone pivot counts twice, so that all vectors share two.
    return np.repeat(pivots[:1], 2, axis=0) if chosen == 1 else pivots[:chosen]


def _folded(vectors: np.ndarray, length: int) -> np.ndarray:
    """Vectors brought to another length: stretches of that length are added up, the last one filled up with zeros."""
    filled = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % length)))
    return _unit(filled.reshape(len(vectors), -1, length).sum(axis=1))


def nearest_pivots(pivots: np.ndarray, nearest: int = NEAREST) -> Column:
    """Numbers of the nearest pivots of `vector`, the nearest first."""
    nearest = min(nearest, len(pivots))

    @F.arrow_udf("array<int>")
    def describe(vectors: pa.Array) -> pa.Array:
        lengths = vectors.value_lengths().to_numpy()
        order = np.zeros((len(vectors), nearest), np.int32)
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            for start in range(0, len(rows), 512):
                part = rows[start : start + 512]
                far = -(_folded(_matrix(vectors.take(pa.array(part))), pivots.shape[1]) @ pivots.T)
                found = np.sort(np.argpartition(far, nearest - 1, axis=1)[:, :nearest], axis=1)
                order[part] = np.take_along_axis(found, np.argsort(np.take_along_axis(far, found, axis=1), axis=1, kind="stable"), axis=1)
        return pa.ListArray.from_arrays(np.arange(len(order) + 1, dtype=np.int32) * nearest, order.ravel())

    return describe("vector")


def _tiles(indexed: DataFrame, block: int) -> DataFrame:
    """Points by the lists that they meet in: those of a length and a pivot, long ones split by the second pivot, then into pairs of blocks."""
    lists = indexed.select("*", F.size("vector").alias("length"), F.explode("near").alias("pivot"))
    long_lists = lists.groupBy("length", "pivot").agg((F.count("*") > block).alias("long"))  # one row for a length and pivot
    later = F.filter("near", lambda second: second > F.col("pivot"))
    parts = lists.join(F.broadcast(long_lists), ["length", "pivot"]).withColumn("second", F.explode(F.when(F.col("long"), later).otherwise(F.array(F.lit(-1)))))
    key = ["length", "pivot", "second"]
    # Without a hint: Spark broadcasts the few long parts only if they are small.
    long_parts = materialize(parts.filter("long").groupBy(key).agg(F.ceil(F.count("*") / block).alias("blocks")).filter("blocks > 1"))
    return (
        parts.join(long_parts, key, "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("block", F.pmod(F.xxhash64("point"), "blocks"))
        .withColumn("with", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
        .select(*key, F.least("block", "with").alias("block_a"), F.greatest("block", "with").alias("block_b"), "block", "point", "weight", "vector", "near")
    )


def _links(table: pa.Table, least_cosine: float) -> pa.Table:
    """Weighted number of links of each point of two blocks of a list, and the least point it reaches in them."""
    pivot, only, one, other = (table.column(c)[0].as_py() for c in ("pivot", "second", "block_a", "block_b"))
    point, weight, block = (table.column(c).to_numpy() for c in ("point", "weight", "block"))
    unit, near = _matrix(table.column("vector")), table.column("near").combine_chunks()
    met, place = np.unique(near.flatten().to_numpy(), return_inverse=True)
    stands = np.zeros((len(point), len(met)), bool)
    stands[np.repeat(np.arange(len(point)), near.value_lengths().to_numpy()), place] = True
    links, pairs = np.zeros(len(point)), []
    for second in np.flatnonzero(met > pivot if only < 0 else met == only):
        rows = np.flatnonzero(stands[:, second])
        a, b = rows[block[rows] == one], rows[block[rows] == other]
        for start in range(0, len(a), 1024):
            part = a[start : start + 1024]
            i, j = np.nonzero(unit[part] @ unit[b].T >= least_cosine)
            i, j = part[i], b[j]
            keep = ((i < j) if one == other else np.full(len(i), True)) & ((stands[i, :second] & stands[j, :second]).sum(axis=1) == 1)
            i, j = i[keep], j[keep]
            links += np.bincount(i, weight[j], len(point)) + np.bincount(j, weight[i], len(point))
            if len(i):
                pairs.append(_to_least(point, i, j))
    a, b = np.unique(np.concatenate(pairs), axis=0).T if pairs else np.zeros((2, 0), np.int64)
    found = np.flatnonzero(links)
    rows = {"point": np.concatenate([point[found], a]), "links": np.concatenate([links[found], np.zeros(len(a))]).astype(np.int64)}
    return pa.table(rows | {"near_point": pa.array(np.concatenate([point[found], b]))})


def _to_least(point: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Pairs of each linked point and the least point of its component."""
    least = point.copy()
    while True:
        low = np.minimum(least[i], least[j])
        before = least.copy()
        np.minimum.at(least, i, low)
        np.minimum.at(least, j, low)
        if (before == least).all():
            linked = np.unique(np.concatenate([i, j]))
            return np.column_stack([point[linked], least[linked]])


def near_copies(embeddings: DataFrame, least_cosine: float = LEAST_COSINE, pivots: int = PIVOTS, nearest: int = NEAREST, block: int = BLOCK, most_pivots: int = MOST_PIVOTS) -> DataFrame:
    """Every vector with its links: vec_id, n_links, component_id (least id that links lead to), kept (whether that is its own)."""
    vector = F.col("embedding").cast("array<double>")
    sound = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists(vector, lambda x: x != 0)
    row_id = F.coalesce(F.col("vec_id").cast("bigint"), F.lit((1 << 63) - 1))
    rows = materialize(embeddings.select("vec_id", row_id.alias("row_id"), F.when(sound, vector).alias("vector")).withColumn("point", F.when(F.col("vector").isNotNull(), F.xxhash64("vector"))))
    points = materialize(rows.filter("vector is not null").groupBy("point").agg(F.first("vector").alias("vector"), F.count("*").alias("weight"), F.min("row_id").alias("least_id")))

    # With twice as many pivots as it takes, the usual list fills half a block.
    chosen = choose_pivots(points, min(most_pivots, max(pivots, 2 * nearest * points.count() // block)))
    if len(chosen):
        indexed = materialize(points.select("point", "weight", "vector", nearest_pivots(chosen, nearest).alias("near")))
    else:
        indexed = points.select("*", F.array(F.lit(0)).alias("near"))

    def links(table: pa.Table) -> pa.Table:
        return _links(table, least_cosine)

    found = materialize(_tiles(indexed, block).groupBy("length", "pivot", "second", "block_a", "block_b").applyInArrow(links, "point bigint, links bigint, near_point bigint"))
    groups = connected_components(found.filter("point <> near_point").select(F.col("point").alias("a"), F.col("near_point").alias("b")))
    counted = points.join(found.groupBy("point").agg(F.sum("links").alias("links")), "point", "left").join(groups.withColumnRenamed("node", "point"), "point", "left")
    counted = materialize(counted.select("point", (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "least_id", F.coalesce("component", "point").alias("group")))
    named = counted.join(counted.groupBy("group").agg(F.min("least_id").alias("component_id")), "group").select("point", "n_links", "component_id")
    component = F.coalesce("component_id", "row_id")
    return rows.join(named, "point", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("row_id")).alias("kept")
    )
