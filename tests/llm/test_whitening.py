"""Whitening against a plain eigendecomposition, on vectors made up for the tests."""

import numpy as np
import pytest

from strata.llm import whitening


def triangle(kind):
    rng = np.random.default_rng(5)
    if kind == "graded":  # variances over twelve orders of magnitude
        return np.triu(rng.standard_normal((12, 12))) @ np.diag(10.0 ** -np.arange(12))
    if kind == "ties":
        return np.diag([3.0, 3.0, 3.0, 1.0, 1.0, 0.0])
    if kind == "single":
        return np.array([[2.0]])
    return np.linalg.qr(rng.standard_normal((500, 40)) * np.linspace(3, 1, 40), mode="r")


@pytest.mark.parametrize("kind", ["graded", "ties", "single", "dense"])
def test_principal_directions(kind):
    r = triangle(kind)
    values, vectors, total = whitening.principal(r, 4)
    exact = np.linalg.svd(r, compute_uv=False) ** 2
    assert values == pytest.approx(exact[: len(values)], rel=1e-10)
    assert total == pytest.approx(exact.sum(), rel=1e-10)
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-10
    assert np.abs(r.T @ (r @ vectors) - vectors * values).max() < 1e-9 * exact[0]


def test_small_singular_values_are_accurate():
    q, e = np.array([1.0, 1e-8, 1e-16]), np.array([1e-4, 1e-12])
    b = np.diag(np.sqrt(q)) + np.diag(np.sqrt(e), 1)
    found = whitening.squared_singular_values(q, e)
    assert np.prod(found) == pytest.approx(np.prod(q), rel=1e-10)
    assert found[0] == pytest.approx(np.linalg.svd(b, compute_uv=False)[0] ** 2, rel=1e-12)


def expected(rows, k):
    x = np.floor(np.array(rows) * 256).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True).reshape(len(sums), -1))
    order = np.argsort(values)[::-1][:k]
    white = (x - sums / n) @ vectors[:, order] / np.sqrt(values[order])
    return n, ((n * x - sums) ** 2).sum(axis=1), white, values[order] / values.sum()


def test_rows_equal_a_plain_eigendecomposition(spark):
    rng = np.random.default_rng(3)
    rows = (rng.standard_normal((300, 6)) * [3, 2, 1, 0.5, 0.3, 0.2]).tolist()
    rows += rows[:40]
    odd = [(900, None, 1), (901, [1.0, None, 1.0], 1), (902, [float("nan")] * 6, 1), (903, [float("inf")] * 6, 1), (904, [], 1), (905, [1.0], 1)]
    # One row has no id; an id beyond 2^53 must come back unchanged.
    ids = [None, (1 << 60) + 1, *range(len(rows) - 2)]
    table = spark.createDataFrame([(i, r, 0) for i, r in zip(ids, rows)] + odd, "vec_id long, embedding array<double>, whitened int").repartition(5)
    found = whitening.whiten(table).toPandas()
    n, deviation, white, explained = expected(rows, 4)
    assert len(found) == 4 * len(rows) and set(found["n"]) == {n} and found["identity_error"].max() < 1e-10
    assert (1 << 60) + 1 in {r["vec_id"] for r in whitening.whiten(table).select("vec_id").distinct().collect()}
    assert found.groupby("component")["explained"].first().tolist() == pytest.approx(explained.tolist(), rel=1e-9)
    for component in range(4):
        part = found[found["component"] == component + 1].dropna().sort_values(["vec_id"])
        want = dict(zip(ids, white[:, component]))
        got = part[part["vec_id"] < 1000]
        signs = got["whitened"].to_numpy() * np.array([want[int(i)] for i in got["vec_id"]])
        assert (signs > 0).all() or (signs < 0).all()
        assert np.abs(got["whitened"]).tolist() == pytest.approx([abs(want[int(i)]) for i in got["vec_id"]], rel=1e-8)
        by_id = dict(zip(ids, deviation))
        assert got["deviation"].tolist() == [by_id[int(i)] for i in got["vec_id"]]


@pytest.mark.parametrize("rows", [[], [(1, [0.5, 0.5]), (2, [0.5, 0.5])], [(1, None)]])
def test_nothing_to_whiten(spark, rows):
    assert whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).count() == 0


def test_deviation_is_exact_or_an_error():
    model = whitening.Whitening(3, np.array([10**9, -5]), np.eye(2), np.ones(2), 2.0)
    assert model.deviation(np.array([[10**8, 7]])).tolist() == [(3 * 10**8 - 10**9) ** 2 + 26**2]
    with pytest.raises(OverflowError):
        model.deviation(np.array([[10**12, 0]]))
