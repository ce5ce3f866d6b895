import os

import pytest
from pyspark.sql import functions as F

from bootlace.operators import replicate_fit
from bootlace.plans import claims_models as cm
from bootlace.plans import jobs
from bootlace.sources.tables import table_path


def test_wrong_argument_count_fails_and_writes_nothing(scratch):
    out = f"{scratch}/out"
    assert jobs.run_job("policy_linear_bootstrap", ["only-one"]) == 1
    assert jobs.run_job("policy_linear_bootstrap", ["a", out, "extra"]) == 1
    assert jobs.main([]) == 1
    assert not os.path.exists(out)


def test_resume_fits_only_missing_replicates(spark, small_dir, scratch):
    inp = table_path(small_dir, "policy_claims")
    full_out, part_out = f"{scratch}/full", f"{scratch}/part"
    jobs.policy_linear_bootstrap(spark, inp, full_out)
    ref = cm.read_fits(spark, f"{full_out}/coefficients")
    df = cm.usable_fit_rows(jobs.read_input(spark, inp, "policy_claims"))
    first = cm.subsample_fits(spark, df, reps=range(6))
    replicate_fit.write_replicates(first.where((F.col("rep") < 5) | (F.col("term") == "age")), f"{part_out}/coefficients", "rep")
    done = replicate_fit.completed_replicates(spark, f"{part_out}/coefficients", "rep", ["term"], 2)
    assert done == set(range(5))
    written = cm.write_subsample_fits(spark, df, f"{part_out}/coefficients")
    assert written == list(range(5, 20))
    got = cm.read_fits(spark, f"{part_out}/coefficients")
    assert got.count() == 40 and got.select("rep", "term").distinct().count() == 40
    assert got.exceptAll(ref).count() == 0
    assert cm.write_subsample_fits(spark, df, f"{part_out}/coefficients") == []


def test_concurrent_fits_equal_serial(spark, small_dir):
    serial = cm.concurrent_subsample_fits(spark, small_dir, parallelism=1).collect()
    for p in (3, 20):
        par = cm.concurrent_subsample_fits(spark, small_dir, parallelism=p).collect()
        assert [(r.rep, r.term, r.n_clusters, r.n_rows) for r in par] == [(r.rep, r.term, r.n_clusters, r.n_rows) for r in serial]
        for a, b in zip(par, serial):
            assert (a.estimate is None and b.estimate is None) or a.estimate == pytest.approx(b.estimate, rel=1e-9)


def test_grouped_and_concurrent_fits_agree(spark, small_dir):
    df = cm.claims_fit_rows(spark, small_dir)
    grouped = {(r.rep, r.term): r for r in cm.subsample_fits(spark, df).collect()}
    conc = {(r.rep, r.term): r for r in cm.concurrent_subsample_fits(spark, small_dir, parallelism=4).collect()}
    assert grouped.keys() == conc.keys()
    for k in grouped:
        assert grouped[k].n_rows == conc[k].n_rows
        if grouped[k].estimate is not None:
            assert grouped[k].estimate == pytest.approx(conc[k].estimate, rel=1e-9)


@pytest.mark.parametrize("job", sorted(jobs.JOBS))
def test_every_job_writes_its_table(spark, small_dir, scratch, job):
    out = f"{scratch}/{job}"
    df = jobs.run_on_dir(spark, small_dir, job, out)
    rows = df.collect()
    assert rows
    if job == "sim_tweedie_glm_bootstrap":
        assert [r.rep for r in sorted(rows, key=lambda r: r.rep)] == list(range(10))
        assert all(r.converged and r.mean_deviance < r.null_mean_deviance for r in rows)
        assert spark.read.parquet(f"{out}/quarantine_counts").count() >= 1
    if job == "policy_tweedie_gbm_bootstrap":
        assert len(rows) == 10 and len({r.n_rows for r in rows}) == 1 and all(r.r2 >= 0 for r in rows)
    if job == "skew_mean_interval":
        assert rows[0].n_replicates == 1000 and rows[0].lower <= rows[0].upper
