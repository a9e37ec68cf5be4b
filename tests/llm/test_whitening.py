"""Whitened embeddings against a full eigendecomposition of the covariance."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadlens.llm import whitening


def usable(rows):
    return [(i, v) for i, v in rows if v and all(c is not None and math.isfinite(c) for c in v)]


def check(rows, got, components=8, error=1e-8):
    kept = usable(rows)
    width = max(len(v) for _, v in kept)
    x = np.array([[math.floor(1024 * c) + 100_000 for c in v] + [100_000] * (width - len(v)) for _, v in kept])
    n, sums = len(x), x.sum(0)
    centred = x - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    count = int((values[:components] > 1e-10 * values[0]).sum())
    by_id = {}
    for r in got:
        assert (r.n, r.identity_error <= error) == (n, True)
        by_id.setdefault(r[0], {})[r.component] = r
    assert len(got) == n * count
    plain = centred @ vectors[:, :count] / np.sqrt(values[:count])
    found = np.array([[by_id[i][c].whitened for c in range(1, count + 1)] for i, _ in kept])
    signs = np.sign((plain * found).sum(0))
    assert np.abs(found - plain * signs).max() < error
    for (i, _), row in zip(kept, x.tolist()):
        exact = sum((n * c - s) ** 2 for c, s in zip(row, sums.tolist()))
        assert by_id[i][1].deviation == (exact if exact < 2**63 else None)
    assert np.allclose([by_id[kept[0][0]][c].explained for c in range(1, count + 1)], values[:count] / values.sum(), rtol=1e-10)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_given_vectors(spark, request, folder):
    vectors = spark.read.parquet(f"{request.getfixturevalue(folder)}/embeddings.parquet").withColumn("x", F.lit("a column of the same name"))
    rows = [(r.vec_id, r.embedding) for r in vectors.select("vec_id", "embedding").dropDuplicates(["vec_id"]).collect()]
    check(rows, whitening.whiten(vectors.dropDuplicates(["vec_id"])).collect())


def test_odd_vectors(spark):
    rng = np.random.default_rng(4)
    rows = [(i, rng.standard_normal(5).tolist()) for i in range(40)]
    rows += [(50, None), (51, []), (52, [1.0, None, 1.0]), (53, [math.nan] * 5), (54, [math.inf, 0.0]), (55, [1.0, 2.0])]
    rows += [(60 + i, rows[0][1]) for i in range(5)] + [(56, [1e5, -1e5, 0.0, 1.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    # One vector has a hundred million times the variance of the others, which costs them digits.
    check(rows, whitening.whiten(vectors).collect(), error=1e-5)
    check(rows[:-1], whitening.whiten(vectors.filter("vec_id <> 56"), 3).collect(), 3)


def test_without_variance(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert whitening.whiten(spark.createDataFrame(rows, schema)).collect() == []


@pytest.mark.parametrize("values", [0.9 ** np.arange(200), np.ones(100), np.r_[np.linspace(1, 0.9, 100), np.linspace(0.1, 0, 100)], np.r_[1, np.full(99, 1e-6)], np.r_[3.0, 2, np.zeros(98)]])
def test_components_of_any_spectrum(values):
    basis = np.linalg.qr(np.random.default_rng(2).standard_normal((len(values), len(values))))[0]
    matrix = (basis * values) @ basis.T
    found, vectors, product = whitening.main_components(lambda block: matrix @ block, len(values))
    positive = values[:8][values[:8] > 0]
    assert np.allclose(found, positive, rtol=1e-8)
    assert np.abs(vectors.T @ vectors - np.eye(len(positive))).max() < 1e-12
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12 * found[0]
