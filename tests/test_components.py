"""Connected components against a plain search."""

from __future__ import annotations

import random

import pytest

from leadlens.functions.components import connected_components


def plain(links):
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = root(a), root(b)
        parent[max(ra, rb)] = min(ra, rb)
    return {x: root(x) for x in list(parent)}


def found(spark, links):
    return {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}


def test_random_graphs(spark):
    rng = random.Random(4)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)] + [(7, 7), (900, 900), (-5, 3)]
    links += [(1000, x) for x in range(1001, 1400)]
    assert found(spark, links + [(None, 1), (1, None)]) == plain(links)


@pytest.mark.parametrize("order", ["down", "up", "mixed"])
def test_long_chain(spark, order):
    """A chain of 1,000 nodes, also in the order 1, n, n - 1, ..., 2 that slows plain label passing down."""
    chain = {"down": [1, *range(1000, 1, -1)], "up": list(range(1, 1001)), "mixed": random.Random(2).sample(range(1, 1001), 1000)}[order]
    assert set(found(spark, list(zip(chain, chain[1:]))).values()) == {1}


def test_no_links(spark):
    assert found(spark, []) == {}
