"""Look-ups by keys that many rows share."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from leadlens.functions import joins
from leadlens.functions.components import connected_components
from test_components import plain


def test_crowded_keys_stay_spread(spark, by_key, monkeypatch):
    monkeypatch.setattr(joins, "CROWDED", 100)
    keys = [1] * 4000 + [2] * 100 + [3] * 101 + [4, None]
    rows = spark.createDataFrame(list(enumerate(keys)), "id long, key long")
    table = spark.createDataFrame([(1, "a", 4000), (2, "b", 100), (3, "c", 101), (5, "d", 200)], "key long, value string, n long")
    got = joins.look_up(rows, table, "key", "value", "n").withColumn("task", F.spark_partition_id()).collect()
    assert sorted((r.id, r.value) for r in got) == [(i, "abc"[k - 1]) for i, k in enumerate(keys) if k in (1, 2, 3)]
    assert max(Counter(r.task for r in got).values()) < 1000


def test_components_around_crowded_nodes(spark, monkeypatch):
    """Two nodes with 300 neighbours each, one of them not the least of its component."""
    monkeypatch.setattr(joins, "CROWDED", 20)
    links = [(500, x) for x in range(501, 801)] + [(1000, x) for x in range(1001, 1301)] + [(3, 1000), (1300, 1400), (7, 8)]
    assert {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()} == plain(links)
