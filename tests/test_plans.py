"""Plan shape: one scan, pruned and filtered at the source, no Python in the
per-row path, and a replicate count that does not add jobs."""
from bootlace.plans import claims, claims_models


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _jobs(spark, action, group) -> int:
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup(group, "count jobs")
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(tracker.getJobIdsForGroup(group))


def test_bootstrap_interval_reads_once_without_python(spark, small_dir):
    df = claims.claim_value_interval(spark, small_dir)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    physical = _plan(df)
    assert physical.count("FileScan parquet") == 1 or plan.count("Relation") == 1
    assert "Python" not in physical and "ArrowEval" not in physical
    scan = [line for line in df._jdf.queryExecution().executedPlan().toString().split("\n") if "FileScan" in line][0]
    assert "ReadSchema: struct<row_id:bigint,values:double>" in scan
    assert "IsNotNull(values)" in scan


def test_building_an_interval_reads_nothing(spark, small_dir):
    assert _jobs(spark, lambda: claims.claim_value_interval(spark, small_dir), "build-interval") == 0


def test_cluster_bootstrap_has_no_join(spark, small_dir):
    physical = _plan(claims.policy_bootstrap_interval(spark, small_dir))
    assert "Join" not in physical


def test_subsample_fits_scale_with_clusters_not_rows(spark, small_dir):
    df = claims_models.claims_fit_rows(spark, small_dir)
    cx, cy = claims_models._shift(df)
    units = claims_models.policy_grams(df, cx, cy)
    assert units.count() == df.select("policyid").distinct().count()
