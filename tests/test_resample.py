from pyspark.sql import functions as F

from bootlace.operators import resample as rs


def test_clusters_stay_whole(spark):
    rows = [(i, i % 13) for i in range(520)]
    df = spark.createDataFrame(rows, "k long, c long")
    kept = rs.bernoulli_keep(df, "c", 10, 3, 0.5)
    per = kept.groupBy("rep", "c").count().collect()
    assert all(r["count"] == 40 for r in per)
    boot = rs.poisson_weights(df, "c", 10, 3, stream="cluster", drop_zero=True)
    w = boot.groupBy("rep", "c").agg(F.countDistinct("weight").alias("d"), F.count("*").alias("n")).collect()
    assert all(r.d == 1 and r.n == 40 for r in w)


def test_fraction_edges(spark):
    df = spark.range(100).select(F.col("id").alias("k"), (F.col("id") % 4).alias("c"))
    assert rs.sample_without_replacement(df, "c", 1, 1.0).count() == 100
    assert rs.sample_without_replacement(df, "c", 1, 0.0).count() == 0


def test_stratified_folds_balance_every_label(spark):
    rows = [(i, i % 5) for i in range(503)] + [(1000, 9), (1001, 9), (1002, 8)]
    df = spark.createDataFrame(rows, "k long, label int")
    out = rs.assign_stratified_fold(df, "k", "label", 4, 3, buckets=7)
    assert out.count() == len(rows)
    counts = {}
    for r in out.groupBy("label", "fold").count().collect():
        counts.setdefault(r.label, {})[r.fold] = r["count"]
    for label, per in counts.items():
        full = [per.get(f, 0) for f in range(3)]
        assert max(full) - min(full) <= 1, (label, full)
    assert sorted(counts[9]) == sorted(set(counts[9])) and len(counts[9]) == 2


def test_stratified_folds_repeatable(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(300)], "k long, label int")
    a = {(r.k, r.fold) for r in rs.assign_stratified_fold(df, "k", "label", 1).collect()}
    b = {(r.k, r.fold) for r in rs.assign_stratified_fold(df.repartition(5), "k", "label", 1).collect()}
    assert a == b
