"""Batch jobs: ``main(<input>, <output>)`` entry points over one table.

Every job takes exactly an input location (the table's Parquet path) and an
output folder, reads the input with its declared schema and writes its
result table under the output folder.  Any other argument count fails with
exit status 1 before anything is written.

Run one with ``spark-submit`` or ``python -m bootlace.plans.jobs <job> <input> <output>``.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bootlace.operators import intervals as iv
from bootlace.plans import claims_models as cm
from bootlace.plans import sim
from bootlace.session import new_path
from bootlace.sources import quality
from bootlace.sources.tables import SCHEMAS, distinct_rows, is_number, table_path


def read_input(spark: SparkSession, path: str, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def skew_mean_interval(spark: SparkSession, input_path: str, output: str, *, replicates: int = 1000, seed: int = 42) -> str:
    """95% bootstrap percentile interval of the mean of the skewed measure."""
    df = read_input(spark, input_path, "skewdata").where(is_number("values"))
    df = distinct_rows(df, "row_id")
    s = iv.row_bootstrap_interval(df, "values", "row_id", replicates, seed)
    out = s.select("n_rows", "mean", F.lit(replicates).alias("n_replicates"), "lower", "upper")
    out.write.mode("overwrite").parquet(f"{output}/interval")
    return f"{output}/interval"


def policy_linear_bootstrap(
    spark: SparkSession, input_path: str, output: str, *, replicates: int = 20, fraction: float = 0.8, seed: int = 42
) -> str:
    """OLS of value on age on each clustered subsample, one folder per
    replicate under ``output``/coefficients.  Replicates already complete
    there are kept, so a stopped run resumes where it stopped."""
    df = cm.usable_fit_rows(read_input(spark, input_path, "policy_claims"))
    target = f"{output}/coefficients"
    cm.write_subsample_fits(spark, df, target, replicates=replicates, fraction=fraction, seed=seed)
    return target


def sim_tweedie_glm_bootstrap(
    spark: SparkSession, input_path: str, output: str, *, replicates: int = 10, seed: int = 42
) -> str:
    """Tweedie GLM (p = 1.8, log link) on each row bootstrap; writes the
    quarantined rows, their count, and per-replicate training metrics."""
    raw = read_input(spark, input_path, "simdata")
    quarantine, _ = quality.split_quarantine(raw, sim.KEY, sim.sim_checks())
    quarantine.select(sim.KEY, "reason").write.mode("overwrite").parquet(f"{output}/quarantine")
    spark.read.parquet(f"{output}/quarantine").groupBy("reason").count().write.mode("overwrite").parquet(
        f"{output}/quarantine_counts"
    )
    metrics = sim.tweedie_bootstrap_metrics(spark, sim.usable_rows(raw), replicates=replicates, seed=seed)
    metrics.write.mode("overwrite").parquet(f"{output}/metrics")
    return f"{output}/metrics"


def gbm_checks() -> list:
    """Checks in order, as (reason, failing condition)."""
    return [
        ("null_key", F.col("policyid").isNull()),
        ("null_predictor", F.col("age").isNull()),
        ("null_label", F.col("values").isNull() | F.isnan("values")),
        ("negative_label", F.col("values") < 0),
    ]


def policy_tweedie_gbm_bootstrap(
    spark: SparkSession, input_path: str, output: str, *, replicates: int = 10, fraction: float = 1.0, seed: int = 42
) -> str:
    """50-tree Tweedie boosting of value on age on each clustered sample;
    writes the quarantined rows and per-replicate training metrics."""
    raw = read_input(spark, input_path, "policy_claims")
    quarantine, _ = quality.split_quarantine(raw, "row_id", gbm_checks())
    quarantine.select("row_id", "reason").write.mode("overwrite").parquet(f"{output}/quarantine")
    df = cm.usable_fit_rows(raw, non_negative=True)
    fitted = cm.gbm_subsample_metrics(df, replicates=replicates, fraction=fraction, seed=seed)
    fitted.select(F.col("rep").cast("int"), "n_rows", "mean_deviance", "rmse", "r2").write.mode("overwrite").parquet(
        f"{output}/metrics"
    )
    return f"{output}/metrics"


JOBS = {
    "skew_mean_interval": (skew_mean_interval, "skewdata"),
    "policy_linear_bootstrap": (policy_linear_bootstrap, "policy_claims"),
    "sim_tweedie_glm_bootstrap": (sim_tweedie_glm_bootstrap, "simdata"),
    "policy_tweedie_gbm_bootstrap": (policy_tweedie_gbm_bootstrap, "policy_claims"),
}


def run_job(job: str, argv: list[str]) -> int:
    """Run ``job`` on exactly ``[input, output]``; otherwise write nothing
    and return exit status 1."""
    if job not in JOBS or len(argv) != 2:
        print(f"usage: {job} <input> <output>", file=sys.stderr)
        return 1
    spark = SparkSession.builder.getOrCreate()
    JOBS[job][0](spark, argv[0], argv[1])
    return 0


def main(argv: list[str] | None = None) -> int:
    """Command line: ``<job> <input> <output>``."""
    argv = sys.argv[1:] if argv is None else argv
    if not argv or argv[0] not in JOBS:
        print(f"usage: <{'|'.join(JOBS)}> <input> <output>", file=sys.stderr)
        return 1
    return run_job(argv[0], argv[1:])


def run_on_dir(spark: SparkSession, data_dir: str, job: str, output: str | None = None) -> DataFrame:
    """Run a job on a table in ``data_dir`` into a fresh output folder and
    read its result back."""
    fn, table = JOBS[job]
    output = output or new_path(spark, job)
    return spark.read.parquet(fn(spark, table_path(data_dir, table), output))


def skew_mean_interval_on_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """The interval job on ``data_dir``/skewdata.parquet."""
    return run_on_dir(spark, data_dir, "skew_mean_interval")


def policy_linear_bootstrap_on_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clustered least-squares job on ``data_dir``/policy_claims.parquet."""
    return cm.read_fits(spark, policy_linear_bootstrap(spark, table_path(data_dir, "policy_claims"), new_path(spark, "policy_linear_bootstrap")))


def sim_tweedie_glm_bootstrap_on_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bootstrapped Tweedie GLM job on ``data_dir``/simdata.parquet."""
    return run_on_dir(spark, data_dir, "sim_tweedie_glm_bootstrap")


def policy_tweedie_gbm_bootstrap_on_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clustered Tweedie boosting job on ``data_dir``/policy_claims.parquet."""
    return run_on_dir(spark, data_dir, "policy_tweedie_gbm_bootstrap")


if __name__ == "__main__":
    sys.exit(main())
