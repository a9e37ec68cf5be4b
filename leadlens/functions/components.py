"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.functions.joins import look_up
from leadlens.functions.session import materialize


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _least_near(around: DataFrame) -> DataFrame:
    """(node, least, near): the least of every node a and its neighbours b, and how many neighbours it has."""
    return around.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m"), F.count("*").alias("near")).select(
        "node", F.least("node", "m").alias("least"), "near"
    )


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (columns a, b), component being its least reachable node.

    Rounds of large stars (a node hangs its larger neighbours on the least one
    it sees) and small stars (it hangs itself and its smaller neighbours there)
    keep components apart and whole and shrink them to stars around their
    least nodes, in a number of rounds that grows slowly even for long chains.
    Grouped minimums are aggregated before the shuffle, and the links of a node
    that very many others hang on stay spread over all tasks. Every round is
    checkpointed. Links with a null end are dropped; a link to itself keeps a
    node in the result.
    """
    links = links.select("a", "b").filter("a is not null and b is not null")
    nodes = materialize(links.select(F.col("a").alias("node")).union(links.select("b")).distinct())
    links = materialize(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    shape = None
    while True:
        # Links go from the larger node a to the smaller b. In the large star of b, a is hung on the least node b sees.
        large = look_up(links.withColumnRenamed("b", "node"), _least_near(_both_ways(links)), "node", "least", "near")
        large = large.select("a", F.col("least").alias("b")).distinct()
        # The large stars keep every node linked: those without larger neighbours are linked from their smaller ones.
        small = look_up(large.withColumnRenamed("a", "node"), _least_near(large), "node", "least", "near")
        links = materialize(
            small.select(F.explode(F.array("node", "b")).alias("a"), F.col("least").alias("b")).filter("a <> b").distinct()
        )
        found = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if found == shape:
            break
        shape = found
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.join(roots, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
