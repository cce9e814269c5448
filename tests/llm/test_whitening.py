"""Whitening of small vectors made up for the tests, against plain formulas."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from hosiery.llm.contour import Inertia, largest_eigenpairs
from hosiery.llm.whitening import in_steps, whiten

SHAPE = "vec_id long, embedding array<double>, n long, component string"


@pytest.mark.parametrize("values", [[1.0], [3, 3, 3, 3], [5, 4, 4, 4, 1, 0, 0], list(10.0 ** -np.arange(9)), [2.0] * 20 + [1.0] * 20, [0, 0]])
def test_eigenpairs(values):
    turned = np.linalg.qr(np.random.default_rng(3).standard_normal((len(values), len(values))))[0]
    matrix = (turned * values) @ turned.T
    found, vectors = largest_eigenpairs((matrix + matrix.T) / 2, 6)
    assert np.allclose(found, sorted(values, reverse=True)[: min(6, np.count_nonzero(values))], atol=1e-13)
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12)
    if any(values):
        assert Inertia(matrix).below(np.array([2.5]))[0] == sum(v < 2.5 for v in values)


def test_whitens_and_skips_odd_rows(spark):
    draw = np.random.default_rng(4)
    vectors = (draw.standard_normal((300, 5)) @ draw.standard_normal((5, 5)) * 50).round() + 1e6
    rows = [(i, list(map(float, v)), 0, "x") for i, v in enumerate(vectors)] * 2
    odd = [(1000, None), (1001, [1.0, None, 3.0, 4.0, 5.0]), (1002, [float("nan")] * 5), (1003, [float("inf")] * 5), (1004, []), (1005, [1.0]), (None, rows[0][1])]
    frame = spark.createDataFrame(rows + [(i, v, 0, "x") for i, v in odd], SHAPE).withColumn("embedding", in_steps(F.col("embedding"), 1)).repartition(7)
    found = whiten(frame, 3).toPandas()
    assert len(found) == 601 * 3 and set(found.n) == {300} and found.identity_error.max() < 1e-9
    own = found[found.vec_id.notna()].drop_duplicates(["vec_id", "component"]).pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    values, turned = np.linalg.eigh(np.cov(vectors.T, bias=True))
    plain = (vectors - vectors.mean(axis=0)) @ turned[:, :-4:-1] / np.sqrt(values[:-4:-1])
    assert np.allclose(own, plain * np.sign((own * plain).sum(axis=0)), atol=1e-9)
    whole = vectors.astype(int)
    assert found[found.vec_id == 7].deviation.tolist() == [((300 * whole[7] - whole.sum(axis=0)) ** 2).sum()] * 6


def test_nothing_to_whiten(spark):
    frame = spark.createDataFrame([(1, [1.0, 2.0], 0, ""), (2, [1.0, 2.0], 0, "")], SHAPE)
    assert whiten(frame).collect() == whiten(frame.limit(0)).collect() == []
    assert whiten(frame).columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
