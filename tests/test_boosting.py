import numpy as np
import pytest
from pyspark.sql import functions as F
from bootlace.operators import resample as rs
from bootlace.plans import claims_models


def test_every_age_is_a_cell(spark):
    """However many ages there are, none are merged."""
    df = spark.createDataFrame([(a, float(a)) for a in range(200) for _ in range(3)], "age int, values double")
    _, _, preds = claims_models.gbm_full(df)
    assert preds.select("age").distinct().count() == 200


def test_subsamples_boosted_from_policy_sums_equal_those_of_their_claims(spark, small_dir):
    df = claims_models.claims_fit_rows(spark, small_dir, non_negative=True)
    claims = rs.bernoulli_keep(df, claims_models.CLUSTER, 3, 42, 0.8).withColumn(rs.WEIGHT, F.lit(1))
    want = {r.rep: r for r in claims_models.gbm_on_replicates(df, claims)[1].collect()}
    got = {r.rep: r for r in claims_models.gbm_subsample_metrics(df, replicates=3).collect()}
    assert got.keys() == want.keys() and len(got) == 3
    for rep, row in got.items():
        assert row.n_rows == want[rep].n_rows
        assert row.mean_deviance == pytest.approx(want[rep].mean_deviance)
        assert row.rmse == pytest.approx(want[rep].rmse)
