"""Whitening against NumPy's covariance, and exact sums where numbers are large."""

import numpy as np
import pytest

from tillrecon.llm.whitening import covariance, squares, whiten

DDL = "vec_id bigint, embedding array<float>, n string, component int"


def rows_of(vectors) -> list[tuple]:
    return [(i, None if v is None else [None if c is None else float(c) for c in v], "x", 1) for i, v in enumerate(vectors)]


def test_rows_are_whitened_by_their_covariance(spark):
    draw = np.random.default_rng(3)
    vectors = (draw.normal(size=(400, 10)) @ draw.normal(size=(10, 10)) + 3).astype(np.float32)
    bad = [None, [], [None] * 10, [float("nan")] * 10, [float("inf")] + [0] * 9, [1.0] * 4]
    found = whiten(spark.createDataFrame(rows_of([*vectors, *bad, vectors[0]]), DDL), 6).toPandas()

    x = np.floor(np.vstack((vectors, vectors[:1])).astype(float) * 64).astype(np.int64) + 1_000_000
    n, total = len(x), x.sum(axis=0)
    centred = x - total / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    want = (centred @ vectors / np.sqrt(values))[:, ::-1][:, :6]
    found = found.sort_values(["vec_id", "component"])
    assert found["vec_id"].nunique() == n and (found["n"] == n).all() and found["identity_error"].max() < 1e-9
    got = found["whitened"].to_numpy().reshape(n, 6)
    assert np.allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-9)
    assert (found["deviation"].to_numpy().reshape(n, 6) == ((n * x - total) ** 2).sum(axis=1)[:, None]).all()
    assert np.allclose(found["explained"][:6], values[::-1][:6] / values.sum())


def test_large_numbers_stay_exact():
    x = np.array([[1 << 40, 3], [-(1 << 41), 5], [7, -(1 << 40)]], np.int64)
    plain = [[int(v) for v in row] for row in x]
    for i in range(2):
        for j in range(i, 2):
            assert squares(x)[i, j] == sum((r[i] + (r[j] if i < j else 0)) ** 2 for r in plain)
    assert np.allclose(covariance(3, x.sum(axis=0).astype(object), squares(x)), np.cov(x.astype(float).T, bias=True))


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 3])
def test_vectors_without_variance_have_no_components(spark, vectors):
    assert whiten(spark.createDataFrame(rows_of(vectors), DDL)).count() == 0


def test_equal_dimensions_make_one_component(spark):
    found = whiten(spark.createDataFrame(rows_of([[i, i, 1] for i in range(9)]), DDL)).collect()
    assert len(found) == 9 and {r.component for r in found} == {1} and abs(found[0].explained - 1) < 1e-12
