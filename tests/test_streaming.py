import os

import pytest
from pyspark.sql import functions as F
from bootlace.plans import claims, streams
from bootlace.streaming import claims as sc


def _arrive(df, stage, folder, name):
    """Write ``df`` as one Parquet file and move it into the watched folder."""
    df.coalesce(1).write.parquet(f"{stage}/{name}")
    for f in os.listdir(f"{stage}/{name}"):
        if f.endswith(".parquet"):
            os.replace(f"{stage}/{name}/{f}", f"{folder}/{name}.parquet")


def _land_in_batches(spark, small_dir, folder, parts):
    """Split the claims table into files that arrive one per micro-batch."""
    df = claims.claims(spark, small_dir).withColumn("_part", (F.col("row_id") % parts).cast("int"))
    for i in range(parts):
        _arrive(df.where(F.col("_part") == i).drop("_part"), f"{folder}-stage", folder, f"part{i:03d}")


def test_stream_dedup_equals_batch(spark, small_dir, scratch):
    src = f"{scratch}/src"
    os.makedirs(src)
    _land_in_batches(spark, small_dir, src, 4)
    got = streams.stream_distinct_claims(spark, small_dir, source=src)
    ref = claims.claims_dedup(spark, small_dir)
    assert got.count() == ref.count() == got.select("row_id").distinct().count()
    assert got.exceptAll(ref).count() == 0


def test_restart_neither_loses_nor_repeats(spark, small_dir, scratch):
    src, sink, ckpt = f"{scratch}/src", f"{scratch}/sink", f"{scratch}/ckpt"
    os.makedirs(src)
    full = claims.claims(spark, small_dir)
    _arrive(full.where(F.col("row_id") % 2 == 0), f"{scratch}/stage", src, "a")
    sc.running_cluster_sizes(sc.claim_stream(spark, src, files_per_batch=1), sink, ckpt)
    _arrive(full.where(F.col("row_id") % 2 == 1), f"{scratch}/stage", src, "b")
    sc.running_cluster_sizes(sc.claim_stream(spark, src, files_per_batch=1), sink, ckpt)
    got = {r.policyid: r.n_rows for r in sc.latest_rows(spark, sink, ["policyid"], "policyid long, n_rows long").collect()}
    ref = {r.policyid: r.n_rows for r in claims.policy_sizes(spark, small_dir).collect()}
    assert got == ref


def test_daily_stats_match_batch_aggregate(spark, small_dir):
    got = streams.stream_daily_stats(spark, small_dir)
    usable = claims.valued_claims(spark, small_dir).join(
        claims.distinct_claims(spark, small_dir).select("row_id", "recorded_at"), "row_id"
    ).where(F.col("policyid").isNotNull())
    ref = usable.groupBy("policyid", F.to_date("recorded_at").alias("day")).agg(
        F.count("*").alias("n"), F.sum("values").alias("s")
    )
    joined = ref.join(got, ["policyid", "day"], "left")
    bad = joined.where(F.col("n_rows").isNull() | (F.col("n_rows") != F.col("n")) | (F.abs(F.col("sum_values") - F.col("s")) > 1e-6))
    # Rows later than the 31-day allowance may be dropped; the rest must match.
    assert bad.count() <= 0.01 * ref.count()
    for r in got.collect():
        assert r.sum_values == pytest.approx(r.n_rows * r.mean_values)


def test_table_of_several_files_and_other_time_zone(spark, small_dir, scratch):
    """A table saved as a folder gives the same result as one file; days are UTC days."""
    want = {(r.policyid, r.day): r.n_rows for r in streams.stream_daily_stats(spark, small_dir).collect()}
    claims.claims(spark, small_dir).repartition(3).write.parquet(f"{scratch}/policy_claims.parquet")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = {(r.policyid, r.day): r.n_rows for r in streams.stream_daily_stats(spark, scratch).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert want and got == want
    assert streams.stream_distinct_claims(spark, scratch).count() == claims.claims_dedup(spark, small_dir).count()
