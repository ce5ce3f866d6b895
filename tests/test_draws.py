from pyspark.sql import functions as F

from bootlace.functions import draws
from bootlace.operators import resample as rs

from helpers import poisson_weight, uniform


def test_poisson_thresholds_cover_the_grid():
    t = draws.poisson_thresholds(1.0)
    assert t[:3] == [1580030168, 3160060337, 3950075421]
    assert t[-1] == draws.TWO32
    assert t == sorted(t)
    assert draws.poisson_thresholds(0.0) == [draws.TWO32]


def test_bernoulli_edges():
    assert draws.bernoulli_threshold(0.0) == 0
    assert draws.bernoulli_threshold(1.0) == draws.TWO32


def test_uniform_matches_independent_hash(spark):
    df = spark.range(50).select(F.col("id").alias("k"))
    out = df.select(
        "k",
        F.explode(F.sequence(F.lit(0), F.lit(5))).alias("rep"),
    ).select("k", "rep", draws.uniform32(draws.key_hash(7, "row", ["k"]), F.col("rep")).alias("u"))
    for r in out.collect():
        assert r.u == uniform(7, "row", r.k, r.rep)


def test_weights_match_brute_force_and_ignore_partitioning(spark):
    df = spark.range(300).select(F.col("id").alias("k"))
    a = rs.poisson_weights(df, "k", 6, 11).collect()
    b = rs.poisson_weights(df.repartition(7).orderBy(F.desc("k")), "k", 6, 11).collect()
    wa = {(r.k, r.rep): r.weight for r in a}
    wb = {(r.k, r.rep): r.weight for r in b}
    assert wa == wb
    for (k, rep), w in list(wa.items())[:200]:
        assert w == poisson_weight(11, "row", k, rep)


def test_poisson_mean_and_variance(spark):
    df = spark.range(20000).select(F.col("id").alias("k"))
    s = rs.poisson_weights(df, "k", 2, 3).agg(F.avg("weight").alias("m"), F.var_samp("weight").alias("v")).first()
    assert abs(s.m - 1.0) < 0.03
    assert abs(s.v - 1.0) < 0.05


def test_split_and_fold_are_disjoint_complete_and_balanced(spark):
    df = spark.range(10000).select(F.col("id").alias("k"))
    split = rs.assign_split(df, "k", 10, (0.7, 0.3)).groupBy("split").count().collect()
    counts = {r.split: r["count"] for r in split}
    assert sum(counts.values()) == 10000
    assert abs(counts["train"] - 7000) < 4 * (10000 * 0.21) ** 0.5
    folds = rs.assign_fold(df, "k", 42, 3).groupBy("fold").count().collect()
    assert sorted(r.fold for r in folds) == [0, 1, 2]
    assert all(abs(r["count"] - 10000 / 3) < 4 * (10000 * 2) ** 0.5 / 3 for r in folds)


def test_normalised_split_weights(spark):
    df = spark.range(2000).select(F.col("id").alias("k"))
    a = rs.assign_split(df, "k", 10, (7, 3)).collect()
    b = rs.assign_split(df, "k", 10, (0.7, 0.3)).collect()
    assert {(r.k, r.split) for r in a} == {(r.k, r.split) for r in b}
