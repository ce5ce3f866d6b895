import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import functions as F

from bootlace.operators import glm


def _tweedie_data(spark, n=3000, seed=0):
    rng = np.random.default_rng(seed)
    x1, x2 = rng.normal(size=n), rng.uniform(0, 2, n)
    mu = np.exp(0.3 + 0.5 * x1 - 0.4 * x2)
    counts = rng.poisson(mu / 1.5)
    y = np.array([rng.gamma(2.0, 0.75, c).sum() if c else 0.0 for c in counts])
    rows = [(i, float(y[i]), float(x1[i]), float(x2[i])) for i in range(n)]
    return spark.createDataFrame(rows, "k long, y double, x1 double, x2 double")


def test_tweedie_matches_mllib(spark):
    df = _tweedie_data(spark)
    one = df.withColumn("rep", F.lit(0)).withColumn("weight", F.lit(1))
    fit = glm.fit_replicates(one, ["x1", "x2"], "y", power=1.8)[0]
    assert fit.converged
    va = VectorAssembler(inputCols=["x1", "x2"], outputCol="f")
    ref = GeneralizedLinearRegression(
        family="tweedie", variancePower=1.8, linkPower=0.0, featuresCol="f", labelCol="y", maxIter=100, tol=1e-12
    ).fit(va.transform(df))
    assert fit.intercept == pytest.approx(ref.intercept, rel=1e-6)
    assert fit.coef == pytest.approx(list(ref.coefficients), rel=1e-6)


def test_label_scaling_moves_only_the_intercept(spark):
    df = _tweedie_data(spark, 1500, 1).withColumn("rep", F.lit(0)).withColumn("weight", F.lit(1))
    a = glm.fit_replicates(df, ["x1", "x2"], "y", power=1.8)[0]
    b = glm.fit_replicates(df.withColumn("y", F.col("y") * 10), ["x1", "x2"], "y", power=1.8)[0]
    assert b.intercept == pytest.approx(a.intercept + np.log(10), rel=1e-7)
    assert b.coef == pytest.approx(a.coef, rel=1e-6)


def test_replicates_fit_independently(spark):
    df = _tweedie_data(spark, 1200, 2)
    two = df.withColumn("rep", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn(
        "weight", F.when((F.col("rep") == 1) & (F.col("k") % 2 == 0), F.lit(0)).otherwise(F.lit(1))
    )
    fits = glm.fit_replicates(two, ["x1", "x2"], "y", power=1.8)
    odd = df.where(F.col("k") % 2 == 1).withColumn("rep", F.lit(1)).withColumn("weight", F.lit(1))
    alone = glm.fit_replicates(odd, ["x1", "x2"], "y", power=1.8)[1]
    assert fits[1].coef == pytest.approx(alone.coef, rel=1e-7)
    metrics = {r.rep: r for r in glm.fit_metrics(two, fits, ["x1", "x2"], "y", power=1.8).collect()}
    assert metrics[0].mean_deviance < metrics[0].null_mean_deviance


def test_deviance_formula_matches_definition(spark):
    df = spark.createDataFrame([(0.0, 2.0), (3.0, 1.5)], "y double, mu double")
    p = 1.5
    got = [r.d for r in df.select(glm.tweedie_unit_deviance(F.col("y"), F.col("mu"), p).alias("d")).collect()]
    for (y, mu), d in zip([(0.0, 2.0), (3.0, 1.5)], got):
        ref = 2 * (y ** (2 - p) / ((1 - p) * (2 - p)) - y * mu ** (1 - p) / (1 - p) + mu ** (2 - p) / (2 - p))
        assert d == pytest.approx(ref)
