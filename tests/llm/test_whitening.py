import numpy as np
import pytest

from riskbook.llm import whitening

VECTORS = "vec_id long, embedding array<float>, label int"


def table(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [None if c is None else float(c) for c in v], 0) for i, v in enumerate(vectors)], VECTORS)


def integers(vectors):
    good = [(i, v) for i, v in enumerate(vectors) if v is not None and all(c is not None and np.isfinite(c) for c in v)]
    return [i for i, _ in good], np.array([[int(np.floor(256 * float(np.float32(c)))) for c in v] for _, v in good])


@pytest.mark.parametrize("d", [1, 2, 5, 12])
def test_polynomial_and_roots_of_known_matrices(spark, d):
    rng = np.random.default_rng(d)
    a = rng.integers(-10**6, 10**6, (d + 2, d)).astype(object)
    m = (a.T @ a).tolist()
    polynomial = whitening.characteristic_polynomial(spark, m)
    assert polynomial[0] == 1 and polynomial[1] == -sum(m[i][i] for i in range(d))
    for x in (0, 1, 12345678901):  # det(x - m), by elimination without fractions
        b, last, sign = np.array([[x * (i == j) - m[i][j] for j in range(d)] for i in range(d)], object), 1, 1
        for k in range(d - 1):
            b[k + 1:, k + 1:], last = (b[k + 1:, k + 1:] * b[k, k] - b[k + 1:, k:k + 1] * b[k, k + 1:]) // last, b[k, k]
        assert sum(c * x ** (d - i) for i, c in enumerate(polynomial)) == b[-1, -1]
    roots = whitening.largest_roots(polynomial, d, 200)
    want = np.linalg.eigvalsh(np.array(m, float))[::-1]
    assert np.allclose([r / 2**200 for r, times in roots for _ in range(times)], want, rtol=1e-9, atol=want[0] * 1e-12)


def test_repeated_roots_get_orthogonal_components(spark):
    matrix = [[5, 0, 0, 0], [0, 3, 0, 0], [0, 0, 5, 0], [0, 0, 0, 5]]
    roots = whitening.largest_roots(whitening.characteristic_polynomial(spark, matrix), 4, 64)
    assert [(r / 2**64, times) for r, times in roots] == [(5, 3), (3, 1)]
    axes = whitening.null_vectors(matrix, *roots[0], 64)
    assert np.allclose(axes @ axes.T, np.eye(3)) and np.allclose(axes[:, 1], 0)


@pytest.mark.parametrize("kind", ["mixed", "close", "large"])
def test_report_equals_dense_algebra(spark, kind):
    rng = np.random.default_rng(3)
    vectors = list(rng.normal(0.1, 0.2, (400, 8)) * (1 if kind == "close" else np.arange(8, 0, -1)))
    if kind == "large":
        vectors = [v * 1e5 + 3e6 for v in vectors]
    vectors += [vectors[0]] * 150 + [None, [None] * 8, [*vectors[1][:7], float("nan")], [float("inf"), *vectors[1][1:]]]
    ids, x = integers(vectors)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.astype(object).sum(0)
    covariance = np.cov(fit.T.astype(float), bias=True)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:4], axes.T[::-1][:4]
    want = (x - fit.mean(0)) @ axes.T / np.sqrt(values)

    rows = whitening.whitening_report(table(spark, vectors).selectExpr("*", "1 AS x", "2 AS whitened").repartition(5)).collect()
    assert len(rows) == 4 * len(ids)
    got = {(r["vec_id"], r["component"]): r for r in rows}
    for c in range(4):
        own = np.array([got[i, c + 1]["whitened"] for i in ids])
        assert np.allclose(own * np.sign(own @ want[:, c]), want[:, c], atol=1e-6)
        r = got[ids[0], c + 1]
        assert r["n"] == n and r["explained"] == pytest.approx(values[c] / np.trace(covariance), rel=1e-9) and r["identity_error"] < 1e-9
    for i, v in zip(ids, x.astype(object)):
        exact = int(((n * v - sums) ** 2).sum())
        assert got[i, 1]["deviation"] == (exact if exact < 2**63 else None)


def test_few_or_equal_vectors(spark):
    count = lambda vectors: whitening.whitening_report(table(spark, vectors)).count()
    assert count([]) == 0
    assert count([None, [1.0, 2.0], [1.0, 2.0]]) == 0
    assert count([[1.0, 2.0], [3.0, 2.0], [3.0, 2.0]]) == 3
    assert count([[], [0.5], [1.0, 2.0], [0.0, 0.25, 1.0]]) == 4 * 3
