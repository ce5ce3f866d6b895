import numpy as np
import pytest
from pyspark.sql import functions as F

from bootlace.operators import linear as lin


def _gram(spark, X, y, w=None, groups=None):
    n, p = X.shape
    names = [f"x{j}" for j in range(p)]
    rows = [tuple(float(v) for v in X[i]) + (float(y[i]), float(1 if w is None else w[i]), int(0 if groups is None else groups[i])) for i in range(n)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in names) + ", y double, w double, g int")
    cx = lin.column_means(df, names)
    cy = lin.column_means(df, ["y"])[0]
    agg = lin.aggregate_gram(df, names, "y", ["g"], weight=F.col("w"), cx=cx, cy=cy)
    return lin.collect_grams(agg, p, ["g"], cx, cy), names


def test_ols_matches_numpy(spark):
    rng = np.random.default_rng(0)
    X = rng.normal(size=(300, 3)) * [1, 100, 0.01] + [5, 1000, -3]
    y = 2 + X @ np.array([1.5, -0.02, 40.0]) + rng.normal(size=300)
    w = rng.poisson(1.0, 300).astype(float)
    grams, _ = _gram(spark, X, y, w)
    fit = lin.ols(grams[(0,)])
    A = np.column_stack([np.ones(300), X]) * np.sqrt(w)[:, None]
    ref = np.linalg.lstsq(A, y * np.sqrt(w), rcond=None)[0]
    assert fit.intercept == pytest.approx(ref[0], rel=1e-8)
    assert fit.coef == pytest.approx(list(ref[1:]), rel=1e-8)
    assert lin.sse(grams[(0,)], fit) == pytest.approx(float(((y - np.column_stack([np.ones(300), X]) @ ref) ** 2 * w).sum()), rel=1e-6)


def test_constant_and_collinear_predictors_get_no_estimate(spark):
    rng = np.random.default_rng(1)
    a = rng.normal(size=200)
    X = np.column_stack([a, np.full(200, 3.0), 2 * a, rng.normal(size=200)])
    y = 1 + a + X[:, 3] + rng.normal(size=200) * 0.1
    grams, _ = _gram(spark, X, y)
    fit = lin.ols(grams[(0,)])
    assert fit.coef[1] is None and fit.coef[2] is None
    assert fit.coef[0] == pytest.approx(1.0, abs=0.05) and fit.coef[3] == pytest.approx(1.0, abs=0.05)


def test_single_row_gives_mean_intercept(spark):
    grams, _ = _gram(spark, np.array([[4.0]]), np.array([7.0]))
    fit = lin.ols(grams[(0,)])
    assert fit.coef == [None] and fit.intercept == pytest.approx(7.0)


def test_group_fits_and_fold_differences(spark):
    rng = np.random.default_rng(2)
    X = rng.normal(size=(600, 2))
    y = X @ [1.0, -2.0] + rng.normal(size=600)
    g = rng.integers(0, 3, 600)
    grams, _ = _gram(spark, X, y, groups=g)
    total = grams[(0,)] + grams[(1,)] + grams[(2,)]
    for f in range(3):
        fit = lin.ols(total - grams[(f,)])
        m = g != f
        ref = np.linalg.lstsq(np.column_stack([np.ones(m.sum()), X[m]]), y[m], rcond=None)[0]
        assert fit.coef == pytest.approx(list(ref[1:]), rel=1e-8)


def test_elastic_net_optimality(spark):
    rng = np.random.default_rng(3)
    X = rng.normal(size=(400, 4)) * [1, 2, 3, 4]
    y = 5 + X @ [1.0, 0.0, -0.5, 0.2] + rng.normal(size=400)
    grams, _ = _gram(spark, X, y)
    g = grams[(0,)]
    assert lin.elastic_net(g, 0.0, 0.5).coef == pytest.approx(lin.ols(g).coef)
    reg, mix = 0.3, 0.5
    fit = lin.elastic_net(g, reg, mix)
    beta = np.array(fit.coef)
    sd = X.std(axis=0)
    resid = y - fit.intercept - X @ beta
    assert abs(resid.mean()) < 1e-8
    grad = -(X * resid[:, None]).mean(axis=0) * (1 / sd)
    bt = beta * sd
    for j in range(4):
        if abs(bt[j]) > 1e-10:
            assert grad[j] + reg * (mix * np.sign(bt[j]) + (1 - mix) * bt[j]) == pytest.approx(0.0, abs=1e-6)
        else:
            assert abs(grad[j]) <= reg * mix + 1e-6
    big = lin.elastic_net(g, 100.0, 0.5)
    assert all(abs(c) < 1e-12 for c in big.coef)
