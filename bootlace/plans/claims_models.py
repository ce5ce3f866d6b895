"""Models of claim value on policyholder age, over policy-level replicates.

Least squares: every policy is first reduced to one row of cross-product
sums, and replicates weight whole policies, so the B-fold work is over
policies and a hot policy is a single row.  Boosting: one aggregation gives
per (replicate, age) sums, and each replicate is boosted over its ages.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bootlace.functions import draws
from bootlace.operators import boosting as gb
from bootlace.operators import linear as lin
from bootlace.operators import replicate_fit as rf
from bootlace.operators import resample as rs
from bootlace.session import cached
from bootlace.sources.tables import distinct_rows, is_number, read_table

SEED = 42
KEY = "row_id"
CLUSTER = "policyid"
X = "age"
Y = "values"
TERMS = ["intercept", X]


def usable_fit_rows(df: DataFrame, *, non_negative: bool = False) -> DataFrame:
    """Distinct claims with a policy, an age and a usable value."""
    cond = F.col(CLUSTER).isNotNull() & F.col(X).isNotNull() & is_number(Y)
    if non_negative:
        cond = cond & (F.col(Y) >= 0)
    return distinct_rows(df.select(KEY, CLUSTER, X, Y).where(cond), KEY)


def claims_fit_rows(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return usable_fit_rows(read_table(spark, data_dir, "policy_claims"), **kw)


# ---- least squares -------------------------------------------------------


def full_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """OLS of value on age with intercept over claims with age and value.

    Rows need age and a usable value only (policy not required).
    """
    df = read_table(spark, data_dir, "policy_claims").select(KEY, X, Y).where(F.col(X).isNotNull() & is_number(Y))
    with cached(distinct_rows(df, KEY)) as df:
        cx, cy = _shift(df)
        agg = lin.aggregate_gram(df.withColumn("_g", F.lit(0)), [X], Y, ["_g"], cx=cx, cy=cy)
        g = lin.collect_grams(agg, 1, ["_g"], cx, cy)
    gram = g.get((0,))
    fit = lin.ols(gram) if gram is not None else lin.LinearFit(None, [None], 0.0, 0)
    n = int(round(fit.n))
    rows = [(term, est, n) for term, est in lin.coefficient_rows(fit, [X])]
    return spark.createDataFrame(rows, "term string, estimate double, n_rows long")


def _shift(df: DataFrame) -> tuple[list[float], float]:
    means = lin.column_means(df, [X, Y])
    return [means[0]], means[1]


def policy_grams(df: DataFrame, cx: list[float], cy: float) -> DataFrame:
    """One row of shifted cross-product sums per policy (map-side combined)."""
    from bootlace.sources.tables import spread

    return spread(lin.aggregate_gram(df, [X], Y, [CLUSTER], cx=cx, cy=cy), CLUSTER)


def _fit_rows(grams: dict, reps, cx, cy, *, with_clusters: bool = True) -> list[tuple]:
    rows = []
    for rep in reps:
        g = grams.get((rep,))
        if g is None:
            g = lin.Gram(0.0, lin.np.zeros(1), lin.np.zeros((1, 1)), 0.0, lin.np.zeros(1), 0.0, lin.np.asarray(cx), cy, 0)
        fit = lin.ols(g) if g.n > 0 else lin.LinearFit(None, [None], 0.0, 0)
        for term, est in lin.coefficient_rows(fit, [X]):
            row = (int(rep), term, est)
            rows.append(row + ((int(g.rows), int(round(g.n))) if with_clusters else (int(round(g.n)),)))
    return rows


COEF_SCHEMA = "rep int, term string, estimate double, n_clusters long, n_rows long"


def subsample_fits(
    spark: SparkSession,
    df: DataFrame,
    *,
    replicates: int = 20,
    fraction: float = 0.8,
    seed: int = SEED,
    reps=None,
) -> DataFrame:
    """OLS on each clustered subsample (policies kept whole with probability
    ``fraction``): (rep, term, estimate, n_clusters, n_rows)."""
    reps = list(range(replicates)) if reps is None else list(reps)
    cx, cy = _shift(df)
    units = policy_grams(df, cx, cy)
    kept = rs.bernoulli_keep(units, CLUSTER, replicates, seed, fraction).where(F.col(rs.REP).isin(reps))
    grams = lin.collect_grams(lin.reaggregate_gram(kept, 1, [rs.REP], F.lit(1.0)), 1, [rs.REP], cx, cy)
    return spark.createDataFrame(_fit_rows(grams, reps, cx, cy), COEF_SCHEMA)


def cluster_bootstrap_fits(spark: SparkSession, data_dir: str, *, replicates: int = 20, seed: int = SEED) -> DataFrame:
    """Weighted OLS on clustered bootstrap replicates (Poisson policy weights):
    (rep, term, estimate, n_rows)."""
    with cached(claims_fit_rows(spark, data_dir)) as df:
        cx, cy = _shift(df)
        units = policy_grams(df, cx, cy)
        weighted = rs.poisson_weights(units, CLUSTER, replicates, seed, stream=draws.STREAM_CLUSTER)
        grams = lin.collect_grams(lin.reaggregate_gram(weighted, 1, [rs.REP], F.col(rs.WEIGHT)), 1, [rs.REP], cx, cy)
    rows = _fit_rows(grams, range(replicates), cx, cy, with_clusters=False)
    return spark.createDataFrame(rows, "rep int, term string, estimate double, n_rows long")


def linear_coef_intervals(
    spark: SparkSession, data_dir: str, *, replicates: int = 20, fraction: float = 0.8, seed: int = SEED
) -> DataFrame:
    """Percentile interval of each coefficient over the clustered subsample
    fits, beside the full-data estimate."""
    df = claims_fit_rows(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fits = subsample_fits(spark, df, replicates=replicates, fraction=fraction, seed=seed)
        cx, cy = _shift(df)
        g = lin.collect_grams(lin.aggregate_gram(df.withColumn("_g", F.lit(0)), [X], Y, ["_g"], cx=cx, cy=cy), 1, ["_g"], cx, cy)
        full = lin.ols(g[(0,)]) if (0,) in g else lin.LinearFit(None, [None], 0.0, 0)
    finally:
        df.unpersist()
    full_rows = spark.createDataFrame(lin.coefficient_rows(full, [X]), "term string, full_estimate double")
    est = F.col("estimate")
    summary = fits.groupBy("term").agg(
        F.count(est).cast("int").alias("n_replicates"),
        F.avg(est).alias("mean_estimate"),
        F.stddev_samp(est).alias("sd_estimate"),
        F.percentile(est, F.array(F.lit(0.025), F.lit(0.975))).alias("_q"),
    )
    return full_rows.join(summary, "term", "left").select(
        "term",
        "full_estimate",
        F.coalesce("n_replicates", F.lit(0)).alias("n_replicates"),
        "mean_estimate",
        "sd_estimate",
        F.col("_q")[0].alias("lower"),
        F.col("_q")[1].alias("upper"),
    )


def concurrent_subsample_fits(
    spark: SparkSession,
    data_dir: str,
    *,
    replicates: int = 20,
    fraction: float = 0.8,
    seed: int = SEED,
    parallelism: int = 4,
) -> DataFrame:
    """The clustered subsample fits, one Spark job per replicate, at most
    ``parallelism`` at a time; equal to the serial run for every parallelism."""
    with cached(claims_fit_rows(spark, data_dir)) as df:
        cx, cy = _shift(df)
        units = policy_grams(df, cx, cy).persist(StorageLevel.MEMORY_AND_DISK)
        units.count()

    def fit_one(rep: int) -> list[tuple]:
        kept = rs.sample_without_replacement(units, CLUSTER, seed, fraction, rep=rep)
        g = lin.collect_grams(
            lin.reaggregate_gram(kept.withColumn(rs.REP, F.lit(rep)), 1, [rs.REP], F.lit(1.0)), 1, [rs.REP], cx, cy
        )
        return _fit_rows(g, [rep], cx, cy)

    try:
        rows = rf.fit_concurrently(spark, fit_one, range(replicates), parallelism)
    finally:
        units.unpersist()
    return spark.createDataFrame(rows, COEF_SCHEMA)


def write_subsample_fits(
    spark: SparkSession,
    df: DataFrame,
    output: str,
    *,
    replicates: int = 20,
    fraction: float = 0.8,
    seed: int = SEED,
    reps=None,
) -> list[int]:
    """Fit the replicates not yet complete at ``output`` and write them, one
    folder per replicate; returns the replicates written."""
    done = rf.completed_replicates(spark, output, "rep", ["term"], len(TERMS))
    todo = [r for r in (range(replicates) if reps is None else reps) if r not in done]
    if todo:
        with cached(df):
            table = subsample_fits(spark, df, replicates=replicates, fraction=fraction, seed=seed, reps=todo)
        rf.write_replicates(table, output, "rep")
    return todo


def read_fits(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output).select(
        F.col("rep").cast("int"), "term", "estimate", "n_clusters", "n_rows"
    )


# ---- Tweedie boosting ----------------------------------------------------


GBM = gb.BoostSettings(trees=50, power=1.5)


def gbm_on_replicates(df: DataFrame, replicated: DataFrame, settings: gb.BoostSettings = GBM):
    """Boost every replicate of ``replicated`` (rows of ``df`` with rep and
    weight) on age, each age a cell of its own, and predict every age of ``df``."""
    stats = gb.cell_statistics(replicated, [X], Y, settings.power)
    return gb.boost_replicates(stats, [X], settings, gb.cell_values(df, [X]))


def gbm_full(df: DataFrame, settings: gb.BoostSettings = GBM):
    replicated = df.withColumn(rs.REP, F.lit(0)).withColumn(rs.WEIGHT, F.lit(1))
    return gbm_on_replicates(df, replicated, settings)


def gbm_age_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct age: rows, mean value and the 50-tree model's prediction."""
    df = claims_fit_rows(spark, data_dir, non_negative=True).persist(StorageLevel.MEMORY_AND_DISK)
    _, _, preds = gbm_full(df)
    by_age = df.groupBy(X).agg(F.count(F.lit(1)).cast("long").alias("n_rows"), F.avg(Y).alias("mean_value"))
    pred = preds.select(F.col(X).cast("int").alias(X), "prediction")
    out = by_age.join(pred, X, "left").select(F.col(X).cast("int"), "n_rows", "mean_value", "prediction")
    rows = out.collect()
    df.unpersist()
    return spark.createDataFrame(rows, out.schema)


def gbm_deviance_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean training deviance after each boosting round 0..50."""
    df = claims_fit_rows(spark, data_dir, non_negative=True)
    path, _, _ = gbm_full(df)
    return path.select(F.col("round").cast("int"), "mean_deviance").orderBy("round")


def gbm_on_subsamples(df: DataFrame, replicates: int, fraction: float, seed: int, settings: gb.BoostSettings = GBM):
    """Boost each clustered subsample.  Claims are summed per policy and age
    first, so what is copied per replicate is one row per policy and age."""
    sums = gb.cell_statistics(df.withColumn(rs.WEIGHT, F.lit(1)), [X], Y, settings.power, group_cols=(CLUSTER,))
    kept = rs.bernoulli_keep(sums, CLUSTER, replicates, seed, fraction)
    stats = kept.groupBy(rs.REP, X).agg(*[F.sum(c).alias(c) for c in ("sw", "swy", "swyy", "swy2p", "rows")])
    return gb.boost_replicates(stats, [X], settings, gb.cell_values(df, [X]))


def gbm_subsample_metrics(df: DataFrame, *, replicates: int = 10, fraction: float = 0.8, seed: int = SEED) -> DataFrame:
    """Training metrics of the boosted model on each clustered subsample."""
    _, fitted, _ = gbm_on_subsamples(df, replicates, fraction, seed)
    return fitted


def gbm_metric_intervals(
    spark: SparkSession, data_dir: str, *, replicates: int = 10, fraction: float = 0.8, seed: int = SEED
) -> DataFrame:
    """Mean, smallest and largest of each training metric over replicates."""
    df = claims_fit_rows(spark, data_dir, non_negative=True)
    fitted = gbm_subsample_metrics(df, replicates=replicates, fraction=fraction, seed=seed)
    long = fitted.select(
        F.explode(
            F.array(
                F.struct(F.lit("mean_deviance").alias("metric"), F.col("mean_deviance").alias("v")),
                F.struct(F.lit("rmse").alias("metric"), F.col("rmse").alias("v")),
                F.struct(F.lit("r2").alias("metric"), F.col("r2").alias("v")),
            )
        ).alias("m")
    ).select("m.metric", "m.v")
    return long.groupBy("metric").agg(
        F.count("v").cast("int").alias("n_replicates"),
        F.avg("v").alias("mean"),
        F.min("v").alias("min_value"),
        F.max("v").alias("max_value"),
    )


def gbm_prediction_intervals(
    spark: SparkSession, data_dir: str, *, replicates: int = 10, fraction: float = 0.8, seed: int = SEED
) -> DataFrame:
    """Per usable age, the spread of predictions over the replicate models."""
    df = claims_fit_rows(spark, data_dir, non_negative=True)
    _, _, preds = gbm_on_subsamples(df, replicates, fraction, seed)
    return preds.groupBy(F.col(X).cast("int").alias(X)).agg(
        F.count("prediction").cast("int").alias("n_replicates"),
        F.avg("prediction").alias("mean_prediction"),
        F.min("prediction").alias("lower"),
        F.max("prediction").alias("upper"),
    )


# Ordinary least squares of value on age, as SQL (DuckDB dialect).
LINEAR_FIT_SQL = """
WITH d AS (SELECT DISTINCT row_id, age, "values" AS v FROM policy_claims
           WHERE age IS NOT NULL AND "values" IS NOT NULL AND NOT isnan("values"))
SELECT 'intercept' AS term, regr_intercept(v, age) AS estimate, count(*) AS n_rows FROM d
UNION ALL
SELECT 'age' AS term, regr_slope(v, age) AS estimate, count(*) AS n_rows FROM d
"""
