"""Near copies of vectors against a comparison of all pairs, and the index's recall."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from leadlens.llm.vectors import near_copies

ROWS = "vec_id long, embedding array<float>, label int, point string"


def expected(rows):
    """All links by brute force."""
    ids = [(1 << 63) - 1 if r[0] is None else r[0] for r in rows]
    sound = [bool(r[1]) and all(x is not None and math.isfinite(x) for x in r[1]) and any(r[1]) and len(r[1]) == 24 for r in rows]
    vectors = np.array([r[1] if ok else [0] * 23 + [1] for r, ok in zip(rows, sound)], np.float32).astype(np.float64)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (vectors @ vectors.T >= 0.9) & np.outer(sound, sound)
    np.fill_diagonal(links, False)
    least = np.array(ids)
    for _ in rows:
        new = np.array([min(least[i], least[near].min(initial=least[i])) for i, near in enumerate(links)])
        if (new == least).all():
            break
        least = new
    return sorted((ids[i], int(links[i].sum()), int(least[i]), bool(least[i] == ids[i])) for i in range(len(rows)))


def generated(seed):
    rng = random.Random(seed)
    rows = []
    for _ in range(150):
        base = [rng.gauss(0, 1) for _ in range(24)]
        for _ in range(rng.choice([1, 1, 2, 5, 40])):
            rows.append([x + rng.gauss(0, rng.choice([0, 0.01, 0.2])) for x in base])
    rng.shuffle(rows)
    rows = [(i, v, 0, "p") for i, v in enumerate(rows)]
    odd = [None, [], [0.0] * 24, [math.nan] + [1.0] * 23, [math.inf] + [1.0] * 23, [None] + [1.0] * 23, [1.0, 2.0], [x * 1e30 for x in rows[0][1]]]
    return rows + [(10_000 + i, v, None, "p") for i, v in enumerate(odd)] + [(None, rows[3][1], 1, "p"), rows[5], rows[5]]


@pytest.mark.parametrize("block", [32, 4096])
def test_links_and_components(spark, block):
    rows = generated(block)
    found = near_copies(spark.createDataFrame(rows, ROWS).repartition(3), block=block).collect()
    found = sorted(((1 << 63) - 1 if r.vec_id is None else r.vec_id, r.n_links, r.component_id, r.kept) for r in found)
    truth = expected(rows)
    assert [r[0] for r in found] == [r[0] for r in truth]
    assert all(n <= m for (_, n, _, _), (_, m, _, _) in zip(found, truth))
    assert sum(r[1] for r in found) >= 0.97 * sum(r[1] for r in truth)
    assert sum(a == b for a, b in zip(found, truth)) >= 0.9 * len(truth)


@pytest.mark.parametrize("most_pivots", [4, 16])
def test_long_lists(spark, most_pivots):
    """Few pivots for many vectors: lists are split by the second pivot and then into blocks, and nothing counts twice."""
    rows = generated(7)
    found = near_copies(spark.createDataFrame(rows, ROWS).repartition(3), block=20, most_pivots=most_pivots).collect()
    found = sorted(((1 << 63) - 1 if r.vec_id is None else r.vec_id, r.n_links, r.component_id, r.kept) for r in found)
    truth = expected(rows)
    assert all(n <= m for (_, n, _, _), (_, m, _, _) in zip(found, truth))
    assert sum(r[1] for r in found) >= 0.97 * sum(r[1] for r in truth)


def test_every_length_is_indexed(spark):
    rng = random.Random(4)
    rows = []
    for length in (3, 24, 50):
        for _ in range(40):
            base = [rng.gauss(0, 1) for _ in range(length)]
            rows += [(len(rows), base, 0, "p"), (len(rows) + 1, [x * 2 + rng.gauss(0, 0.01) for x in base], 0, "p")]
    found = {r.vec_id: r for r in near_copies(spark.createDataFrame(rows, ROWS)).collect()}
    assert all(found[i].n_links >= 1 and found[i].component_id <= i - i % 2 for i in found)
    assert all(len(rows[i][1]) == len(rows[r.component_id][1]) for i, r in found.items())


@pytest.mark.parametrize("size", [1, 2, 300])
def test_one_group_of_near_copies(spark, size):
    rng = random.Random(size)
    rows = [(i, [10.0] + [rng.gauss(0, 0.3) for _ in range(23)], 0, "p") for i in range(size)]
    found = near_copies(spark.createDataFrame(rows, ROWS), block=128).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id, r.kept) for r in found) == [(i, size - 1, 0, i == 0) for i in range(size)]


def test_stored_embeddings(spark, sf01):
    embeddings = spark.read.parquet(f"{sf01}/embeddings.parquet")
    rows = embeddings.collect()
    vectors = np.array([r.embedding for r in rows], np.float64)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    links = dict(zip([r.vec_id for r in rows], (vectors @ vectors.T >= 0.9).sum(axis=1) - 1))
    found = {r.vec_id: r.n_links for r in near_copies(embeddings).collect()}
    assert sum(found.values()) >= 0.99 * sum(links.values())
    assert all(found[i] <= n for i, n in links.items())


def test_no_vectors(spark):
    assert near_copies(spark.createDataFrame([], ROWS)).count() == 0
    assert near_copies(spark.createDataFrame([(1, None, 0, "p")], ROWS).filter("vec_id = 1")).first().kept
