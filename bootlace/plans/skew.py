"""Queries over the skewed measure: the interval of a mean, step by step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bootlace.operators import intervals as iv
from bootlace.sources.tables import distinct_rows, is_number, read_table

SEED = 42
KEY = "row_id"


def usable_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows with a usable measure (non-NULL, not NaN)."""
    df = read_table(spark, data_dir, "skewdata").where(is_number("values"))
    return distinct_rows(df, KEY)


def skew_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """n_rows, mean and sample standard deviation of the measure."""
    return iv.column_summary(usable_skew(spark, data_dir), "values")


def skew_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact interpolated percentiles at 2.5%, 50% and 97.5%."""
    return iv.exact_percentiles(usable_skew(spark, data_dir), "values", [0.025, 0.5, 0.975])


def skew_bootstrap_means(spark: SparkSession, data_dir: str, *, replicates: int = 1000, seed: int = SEED) -> DataFrame:
    """(rep, n_rows, statistic) for B Poisson(1) row bootstraps."""
    return iv.bootstrap_means(spark, usable_skew(spark, data_dir), "values", KEY, replicates, seed)


def skew_sorted_means(spark: SparkSession, data_dir: str, *, replicates: int = 1000, seed: int = SEED) -> DataFrame:
    """Replicate means in ascending order with their rank (ties by rep).

    The window has no partition, but it ranks B replicate rows, not data
    rows, so its size is set by the replicate count alone.
    """
    means = skew_bootstrap_means(spark, data_dir, replicates=replicates, seed=seed).where(
        F.col("statistic").isNotNull()
    )
    order = Window.orderBy(F.col("statistic"), F.col("rep"))
    return means.select(F.row_number().over(order).cast("int").alias("rank"), "rep", "statistic").orderBy("rank")


def skew_truncated_interval(spark: SparkSession, data_dir: str, *, replicates: int = 1000, seed: int = SEED) -> DataFrame:
    """The interval with each replicate mean truncated to a whole number
    toward zero before the percentiles are taken, as integer reports do."""
    s = iv.row_bootstrap_interval(usable_skew(spark, data_dir), "values", KEY, replicates, seed, truncate=True)
    return s.select("n_replicates", "lower", "upper")


def skew_interval(spark: SparkSession, data_dir: str, *, replicates: int = 1000, seed: int = SEED) -> DataFrame:
    """Full-precision 95% bootstrap interval of the mean."""
    s = iv.row_bootstrap_interval(usable_skew(spark, data_dir), "values", KEY, replicates, seed)
    return s.select("n_rows", "mean", "n_replicates", "lower", "upper")


# Summary and exact percentiles of the usable measure, as SQL (DuckDB dialect).
SKEW_SUMMARY_SQL = """
WITH u AS (SELECT DISTINCT row_id, "values" AS v FROM skewdata WHERE "values" IS NOT NULL AND NOT isnan("values"))
SELECT count(*) AS n_rows, avg(v) AS mean, stddev_samp(v) AS sd FROM u
"""

SKEW_PERCENTILES_SQL = """
WITH u AS (SELECT DISTINCT row_id, "values" AS v FROM skewdata WHERE "values" IS NOT NULL AND NOT isnan("values"))
SELECT 0.025 :: DOUBLE AS p, quantile_cont(v, 0.025) AS value FROM u
UNION ALL SELECT 0.5 :: DOUBLE, quantile_cont(v, 0.5) FROM u
UNION ALL SELECT 0.975 :: DOUBLE, quantile_cont(v, 0.975) FROM u
"""
