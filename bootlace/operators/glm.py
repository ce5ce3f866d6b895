"""Generalised linear models fitted on many replicates at once.

Iteratively reweighted least squares (IRLS) with every step a Spark job:
the current coefficients of all replicates travel to the executors as a
broadcast table of B rows keyed by ``rep``, each row computes its linear
predictor, working response and working weight, and one grouped aggregation
returns the weighted cross-products of every replicate (see
:mod:`bootlace.operators.linear`).  The driver solves B small systems and
starts the next step.  Replicates that have converged drop out of later
steps.  The replicated input is never materialised: weights are recomputed
from the cached narrow table on every pass.

Families: ``tweedie`` with variance power p (log link), ``gaussian``
(identity link, one step).  For 1 < p < 2 each step is a full Newton step
(the observed information is positive there), which converges in a handful
of passes; other powers use Fisher scoring.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bootlace.operators import linear as lin

REP = "rep"
WEIGHT = "weight"


def tweedie_unit_deviance(y: Column, mu: Column, power: float) -> Column:
    """Unit deviance of the Tweedie family for power p outside {0, 1, 2}.

    d(y, mu) = 2 * (y^(2-p) / ((1-p)(2-p)) - y mu^(1-p) / (1-p) + mu^(2-p) / (2-p))
    """
    p = float(power)
    if p in (1.0, 2.0) or p == 0.0:
        if p == 0.0:
            return (y - mu) * (y - mu)
        if p == 1.0:
            return 2 * (F.when(y > 0, y * F.log(y / mu)).otherwise(F.lit(0.0)) - (y - mu))
        return 2 * (-F.log(F.when(y > 0, y / mu)) + (y - mu) / mu)
    return 2 * (
        F.pow(y, 2 - p) / ((1 - p) * (2 - p)) - y * F.pow(mu, 1 - p) / (1 - p) + F.pow(mu, 2 - p) / (2 - p)
    )


@dataclass
class GlmFit:
    rep: int
    intercept: float | None
    coef: list[float | None]
    iterations: int = 0
    converged: bool = False
    n: float = 0.0
    mean_label: float | None = None
    history: list[float] = field(default_factory=list)

    def vector(self) -> list[float]:
        return [self.intercept or 0.0] + [c if c is not None else 0.0 for c in self.coef]


def with_coefficients(replicated: DataFrame, fits: dict[int, GlmFit]) -> DataFrame:
    """Attach each replicate's current coefficients (``_b``) and mean label
    (``_ybar``), keeping only replicates in ``fits``.

    The coefficients are a B-row table joined by broadcast, not literals in
    the expressions, so every pass runs the same generated code.
    """
    spark = replicated.sparkSession
    rows = [(int(r), [float(v) for v in f.vector()], float(f.mean_label or 0.0)) for r, f in fits.items()]
    table = spark.createDataFrame(rows, f"{REP} int, _b array<double>, _ybar double")
    return replicated.join(F.broadcast(table), REP, "inner")


def linear_predictor(coef: Column, features: Sequence[str]) -> Column:
    eta = coef[0]
    for j, f in enumerate(features):
        eta = eta + coef[j + 1] * F.col(f).cast("double")
    return eta


def _label_means(replicated: DataFrame, label: str) -> dict[int, tuple[float, float]]:
    w = F.col(WEIGHT).cast("double")
    rows = replicated.groupBy(REP).agg(F.sum(w).alias("n"), F.sum(w * F.col(label)).alias("s")).collect()
    return {int(r[REP]): (float(r["n"] or 0.0), float(r["s"] or 0.0)) for r in rows}


def fit_replicates(
    replicated: DataFrame,
    features: Sequence[str],
    label: str,
    *,
    family: str = "tweedie",
    power: float = 1.8,
    max_iter: int = 100,
    tol: float = 1e-9,
    reps: Sequence[int] | None = None,
) -> dict[int, GlmFit]:
    """Fit one GLM per ``rep`` of a (rep, weight, features, label) table.

    The caller should cache the narrow input that ``replicated`` is derived
    from; each step rereads it.  Returns rep -> fit, with the iterations
    used and whether the coefficients settled within ``tol``.
    """
    p = len(features)
    means = _label_means(replicated, label)
    if reps is not None:
        means = {r: means.get(r, (0.0, 0.0)) for r in reps}
    cx = lin.column_means(replicated, list(features), F.col(WEIGHT).cast("double"))
    fits: dict[int, GlmFit] = {}
    for rep, (n, s) in means.items():
        ybar = s / n if n > 0 else None
        start = math.log(ybar) if family == "tweedie" and ybar and ybar > 0 else (ybar or 0.0)
        fits[rep] = GlmFit(rep, start if n > 0 else None, [0.0] * p, 0, False, n, ybar)
    active = {
        r: f
        for r, f in fits.items()
        if f.n > 0 and f.mean_label is not None and (family == "gaussian" or f.mean_label > 0)
    }
    for rep, fit in fits.items():
        if rep not in active:
            fit.coef = [None] * p
    steps = 1 if family == "gaussian" else max_iter
    cy = float(sum(f.intercept or 0.0 for f in active.values()) / len(active)) if active else 0.0
    for _ in range(steps):
        if not active:
            break
        eta = linear_predictor(F.col("_b"), features)
        w = F.col(WEIGHT).cast("double")
        y = F.col(label).cast("double")
        if family == "gaussian":
            z, ww = y, w
        elif 1.0 < power < 2.0:
            # Newton step: for 1 < p < 2 the observed information weight
            # (2-p) mu^(2-p) - (1-p) y mu^(1-p) is positive on every row.
            mu = F.exp(eta)
            m1, m2 = F.pow(mu, 1 - power), F.pow(mu, 2 - power)
            h = (2 - power) * m2 - (1 - power) * y * m1
            z = eta + (y * m1 - m2) / h
            ww = w * h
        else:
            # Fisher scoring (expected information).
            mu = F.exp(eta)
            z = eta + (y - mu) / mu
            ww = w * F.pow(mu, 2 - power)
        step_df = with_coefficients(replicated, active).select(
            REP, ww.alias("_ww"), z.alias("_z"), *[F.col(f).cast("double").alias(f) for f in features]
        )
        grams = lin.collect_grams(
            lin.aggregate_gram(step_df, features, "_z", [REP], weight=F.col("_ww"), cx=cx, cy=cy), p, [REP], cx, cy
        )
        settled = []
        for rep, fit in active.items():
            g = grams.get((rep,))
            if g is None or g.n <= 0:
                settled.append(rep)
                continue
            new = lin.ols(g)
            old = fit.vector()
            fit.intercept, fit.coef = new.intercept, new.coef
            fit.iterations += 1
            change = max(abs(a - b_) / max(1.0, abs(a)) for a, b_ in zip(fit.vector(), old))
            if not all(math.isfinite(v) for v in fit.vector()):
                settled.append(rep)
                continue
            if family == "gaussian" or change < tol:
                fit.converged = True
                settled.append(rep)
        for rep in settled:
            active.pop(rep, None)
    return fits


def fit_metrics(
    replicated: DataFrame,
    fits: dict[int, GlmFit],
    features: Sequence[str],
    label: str,
    *,
    family: str = "tweedie",
    power: float = 1.8,
) -> DataFrame:
    """Per-replicate training metrics in one pass: n_rows (weighted), mean
    deviance at the fitted means and at the mean label, RMSE, R^2."""
    usable = {r: f for r, f in fits.items() if f.intercept is not None}
    if not usable:
        return replicated.sparkSession.createDataFrame(
            [], "rep int, n_rows long, mean_deviance double, null_mean_deviance double, rmse double, r2 double"
        )
    eta = linear_predictor(F.col("_b"), features)
    mu = F.exp(eta) if family == "tweedie" else eta
    ybar = F.col("_ybar")
    y = F.col(label).cast("double")
    w = F.col(WEIGHT).cast("double")
    dev = tweedie_unit_deviance(y, mu, power) if family == "tweedie" else (y - mu) * (y - mu)
    dev0 = tweedie_unit_deviance(y, ybar, power) if family == "tweedie" else (y - ybar) * (y - ybar)
    agg = (
        with_coefficients(replicated, usable)
        .groupBy(REP)
        .agg(
            F.sum(w).alias("_n"),
            F.sum(w * dev).alias("_dev"),
            F.sum(w * dev0).alias("_dev0"),
            F.sum(w * (y - mu) * (y - mu)).alias("_sse"),
            F.sum(w * (y - ybar) * (y - ybar)).alias("_sst"),
        )
    )
    return agg.select(
        F.col(REP).cast("int").alias(REP),
        F.col("_n").cast("long").alias("n_rows"),
        F.try_divide(F.col("_dev"), F.col("_n")).alias("mean_deviance"),
        F.try_divide(F.col("_dev0"), F.col("_n")).alias("null_mean_deviance"),
        F.sqrt(F.try_divide(F.col("_sse"), F.col("_n"))).alias("rmse"),
        (F.lit(1.0) - F.try_divide(F.col("_sse"), F.col("_sst"))).alias("r2"),
    )
