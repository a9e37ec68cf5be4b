"""Joins that stay spread over all tasks however many rows share a key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key with more rows than this is looked up where its rows are. There is at most one such key for as many rows.
CROWDED = 100_000


def look_up(rows: DataFrame, table: DataFrame, key: str, value: str, size: str) -> DataFrame:
    """`rows` with the `value` that `table` has for their `key`; rows without one are dropped.

    `table` has one row a key, and in `size` at least the number of `rows` with
    that key. Values of crowded keys are few and go to every task; their rows
    are dealt out by all their columns, the others by key.
    """
    crowded = table.filter(F.col(size) > CROWDED).select(key, F.col(value).alias("_known"))
    # The slot is computed, though always 0 here: Spark doesn't deal rows by a constant.
    slot = (F.col(size) > CROWDED).cast("long").alias("_slot")
    others = table.filter(F.col(size) <= CROWDED).select(key, F.col(value).alias("_met"), slot)
    spread = rows.join(F.broadcast(crowded), key, "left").withColumn(
        "_slot", F.when(F.col("_known").isNull(), F.lit(0)).otherwise(F.xxhash64(*[rows[c] for c in rows.columns]))
    )
    found = F.coalesce("_known", "_met")
    return spread.join(others, [key, "_slot"], "left").filter(found.isNotNull()).select(*rows.columns, found.alias(value))
