"""Weighted least squares from grouped cross-product sums.

A linear fit needs only the weighted sums n, X'1, X'X, X'y and y'y, so the
fits of B replicates (or k folds, or two splits) are one grouped aggregation
over one scan: each task reduces its rows to one small row per group before
the shuffle.  Only those p x p summaries reach the driver, where each group
is solved in NumPy.  Work is rows x groups x p^2 and nothing row-sized is
collected.

Predictors and label are shifted by their overall means before the products
are summed, which keeps the sums well conditioned.  Aliased predictors
(constant, or an exact combination of earlier ones) get no estimate, as in a
pivoted Cholesky solve.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class Gram:
    """Weighted sums of one group, in shifted coordinates x - cx, y - cy."""

    n: float
    sx: np.ndarray
    sxx: np.ndarray
    sy: float
    sxy: np.ndarray
    syy: float
    cx: np.ndarray
    cy: float
    rows: int = 0

    def __add__(self, other: "Gram") -> "Gram":
        return Gram(
            self.n + other.n,
            self.sx + other.sx,
            self.sxx + other.sxx,
            self.sy + other.sy,
            self.sxy + other.sxy,
            self.syy + other.syy,
            self.cx,
            self.cy,
            self.rows + other.rows,
        )

    def __sub__(self, other: "Gram") -> "Gram":
        return Gram(
            self.n - other.n,
            self.sx - other.sx,
            self.sxx - other.sxx,
            self.sy - other.sy,
            self.sxy - other.sxy,
            self.syy - other.syy,
            self.cx,
            self.cy,
            self.rows - other.rows,
        )


def _pairs(p: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(p) for j in range(i, p)]


def column_means(df: DataFrame, cols: Sequence[str], weight: Column | None = None) -> list[float]:
    """(Weighted) means of columns, one small aggregation; 0 for empty input."""
    w = weight if weight is not None else F.lit(1.0)
    row = df.agg(*[F.try_divide(F.sum(w * F.col(c)), F.sum(w).cast("double")).alias(c) for c in cols]).first()
    return [float(row[c]) if row is not None and row[c] is not None else 0.0 for c in cols]


def gram_terms(features: Sequence[str], label: str, cx: Sequence[float], cy: float) -> list[Column]:
    """Per-row products whose sums make a :class:`Gram` (weight excluded)."""
    xs = [F.col(f).cast("double") - F.lit(float(c)) for f, c in zip(features, cx)]
    y = F.col(label).cast("double") - F.lit(float(cy))
    p = len(xs)
    terms = [F.lit(1.0).alias("g_n")]
    terms += [xs[i].alias(f"g_x{i}") for i in range(p)]
    terms += [(xs[i] * xs[j]).alias(f"g_xx{i}_{j}") for i, j in _pairs(p)]
    terms += [y.alias("g_y"), (y * y).alias("g_yy")]
    terms += [(xs[i] * y).alias(f"g_xy{i}") for i in range(p)]
    return terms


def term_names(p: int) -> list[str]:
    return (
        ["g_n"]
        + [f"g_x{i}" for i in range(p)]
        + [f"g_xx{i}_{j}" for i, j in _pairs(p)]
        + ["g_y", "g_yy"]
        + [f"g_xy{i}" for i in range(p)]
    )


def aggregate_gram(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    group_cols: Sequence[str],
    *,
    weight: Column | None = None,
    cx: Sequence[float] | None = None,
    cy: float | None = None,
) -> DataFrame:
    """Grouped weighted sums of the cross-products: one row per group."""
    cx = [0.0] * len(features) if cx is None else cx
    cy = 0.0 if cy is None else cy
    w = weight if weight is not None else F.lit(1.0)
    products = df.select(*group_cols, w.cast("double").alias("_w"), *gram_terms(features, label, cx, cy))
    names = term_names(len(features))
    return products.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("g_rows"), *[F.sum(F.col("_w") * F.col(t)).alias(t) for t in names]
    )


def reaggregate_gram(df: DataFrame, p: int, group_cols: Sequence[str], weight: Column) -> DataFrame:
    """Weighted sums of per-unit Gram rows (e.g. per cluster) into groups."""
    names = term_names(p)
    return df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("g_rows"), *[F.sum(weight.cast("double") * F.col(t)).alias(t) for t in names]
    )


def to_gram(row, p: int, cx: Sequence[float], cy: float) -> Gram:
    sxx = np.zeros((p, p))
    for i, j in _pairs(p):
        v = row[f"g_xx{i}_{j}"] or 0.0
        sxx[i, j] = sxx[j, i] = v
    return Gram(
        n=float(row["g_n"] or 0.0),
        sx=np.array([float(row[f"g_x{i}"] or 0.0) for i in range(p)]),
        sxx=sxx,
        sy=float(row["g_y"] or 0.0),
        sxy=np.array([float(row[f"g_xy{i}"] or 0.0) for i in range(p)]),
        syy=float(row["g_yy"] or 0.0),
        cx=np.asarray(cx, dtype=float),
        cy=float(cy),
        rows=int(row["g_rows"] or 0),
    )


def collect_grams(
    df: DataFrame, p: int, group_cols: Sequence[str], cx: Sequence[float], cy: float
) -> dict[tuple, Gram]:
    """Group key -> Gram.  One small row per group reaches the driver."""
    out = {}
    for row in df.collect():
        out[tuple(row[c] for c in group_cols)] = to_gram(row, p, cx, cy)
    return out


@dataclass
class LinearFit:
    intercept: float | None
    coef: list[float | None]
    n: float
    rows: int


def _centred(g: Gram) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    mx = g.sx / g.n
    my = g.sy / g.n
    s = g.sxx - g.n * np.outer(mx, mx)
    sxy = g.sxy - g.n * mx * my
    return s, sxy, mx, my


def _kept_columns(s: np.ndarray, raw_diag: np.ndarray, tol: float) -> list[int]:
    """Predictors that are not aliased, taken in order (a Cholesky without
    pivoting): a column is dropped when its variance is negligible against
    its raw sum of squares, or when the part of it not explained by the
    earlier kept columns is negligible against its variance."""
    p = s.shape[0]
    kept: list[int] = []
    for j in range(p):
        if not s[j, j] > tol * raw_diag[j]:
            continue
        resid = s[j, j]
        if kept:
            a = s[np.ix_(kept, kept)]
            b = s[kept, j]
            try:
                resid = s[j, j] - b @ np.linalg.solve(a, b)
            except np.linalg.LinAlgError:
                continue
        if resid > tol * s[j, j]:
            kept.append(j)
    return kept


def ols(g: Gram, *, tol: float = 1e-9) -> LinearFit:
    """Weighted least squares with an intercept.

    With no weight the intercept is undefined; with a constant or aliased
    predictor that predictor's estimate is None and the rest are fitted
    without it (with none left, the intercept is the mean label).
    """
    p = len(g.sx)
    if g.n <= 0:
        return LinearFit(None, [None] * p, g.n, g.rows)
    s, sxy, mx, my = _centred(g)
    kept = _kept_columns(s, np.diag(g.sxx), tol)
    beta = np.zeros(p)
    if kept:
        beta[kept] = np.linalg.solve(s[np.ix_(kept, kept)], sxy[kept])
    intercept = my - float(mx @ beta) + g.cy - float(g.cx @ beta)
    coef: list[float | None] = [float(beta[j]) if j in kept else None for j in range(p)]
    return LinearFit(float(intercept), coef, g.n, g.rows)


def elastic_net(
    g: Gram, reg: float, mix: float, *, max_iter: int = 10000, tol: float = 1e-12
) -> LinearFit:
    """Elastic-net least squares by coordinate descent on the Gram matrix.

    Minimises  1/(2n) sum w (y - b0 - x b)^2 + reg * (mix * |b~|_1 + (1 - mix)/2 * |b~|^2)
    where b~ are the coefficients of the standardised predictors (b~_j = b_j
    * sd_j), as with ``standardization=True`` in Spark's LinearRegression.
    reg = 0 is ordinary least squares.
    """
    p = len(g.sx)
    if reg <= 0:
        return ols(g)
    if g.n <= 0:
        return LinearFit(None, [None] * p, g.n, g.rows)
    s, sxy, mx, my = _centred(g)
    var = np.diag(s) / g.n
    sd = np.sqrt(np.where(var > 0, var, 0.0))
    active = sd > 0
    scale = np.where(active, sd, 1.0)
    c = s / g.n / np.outer(scale, scale)
    r = sxy / g.n / scale
    b = np.zeros(p)
    l1, l2 = reg * mix, reg * (1 - mix)
    for _ in range(max_iter):
        delta = 0.0
        for j in range(p):
            if not active[j]:
                continue
            rho = r[j] - c[j] @ b + c[j, j] * b[j]
            new = np.sign(rho) * max(abs(rho) - l1, 0.0) / (c[j, j] + l2)
            delta = max(delta, abs(new - b[j]))
            b[j] = new
        if delta < tol:
            break
    beta = np.where(active, b / scale, 0.0)
    intercept = my - float(mx @ beta) + g.cy - float(g.cx @ beta)
    coef: list[float | None] = [float(beta[j]) if active[j] else None for j in range(p)]
    return LinearFit(float(intercept), coef, g.n, g.rows)


def sse(g: Gram, fit: LinearFit) -> float:
    """Weighted residual sum of squares of a fit over a group's rows."""
    if fit.intercept is None:
        return float("nan")
    beta = np.array([b if b is not None else 0.0 for b in fit.coef])
    b0 = fit.intercept - g.cy + float(g.cx @ beta)
    val = (
        g.syy
        - 2 * b0 * g.sy
        - 2 * float(beta @ g.sxy)
        + g.n * b0 * b0
        + 2 * b0 * float(beta @ g.sx)
        + float(beta @ g.sxx @ beta)
    )
    return max(val, 0.0)


def coefficient_rows(fit: LinearFit, features: Sequence[str]) -> list[tuple[str, float | None]]:
    """(term, estimate) pairs, intercept first."""
    return [("intercept", fit.intercept)] + list(zip(features, fit.coef))
