"""Queries over the simulated policies: Tweedie claim-cost regression.

The model: label
``y_tweedie1``, predictors ind1, x1, x2, x4, x5, log_ga1, log_ga2 and the
interaction log_ga1_x2 = log_ga1 * x2, variance power 1.8, log link, no
penalty.  Replicates are Poisson(1) row bootstraps keyed by ``sim_id``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bootlace.operators import glm
from bootlace.operators import intervals as iv
from bootlace.operators import linear as lin
from bootlace.operators import resample as rs
from bootlace.session import cached, new_path
from bootlace.sources import quality
from bootlace.sources.tables import distinct_rows, is_number, read_table

SEED = 42
KEY = "sim_id"
LABEL = "y_tweedie1"
BASE_PREDICTORS = ["ind1", "x1", "x2", "x4", "x5", "log_ga1", "log_ga2"]
PREDICTORS = BASE_PREDICTORS + ["log_ga1_x2"]
DESIGN_CANDIDATES = ["ind1", "ind2", "x1", "x2", "x3", "x4", "x5", "x6", "x7", "x8", "log_ga1", "log_ga2"]
POWER = 1.8

def sim_checks() -> list:
    """Checks in order, as (reason, failing condition)."""
    return [
        ("null_label", F.col(LABEL).isNull()),
        ("nan_label", F.isnan(F.col(LABEL))),
        ("negative_label", F.col(LABEL) < 0),
        ("null_predictor", quality.any_of([quality.null_or_nan(c) for c in BASE_PREDICTORS])),
    ]


def simdata(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "simdata")


def with_interaction(df: DataFrame) -> DataFrame:
    """Add log_ga1_x2 = log_ga1 * x2 (NULL if either is NULL)."""
    return df.withColumn("log_ga1_x2", F.col("log_ga1") * F.col("x2"))


def modelling_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight modelling columns plus the interaction, every row kept."""
    df = simdata(spark, data_dir).select(LABEL, *BASE_PREDICTORS)
    return with_interaction(df)


def usable_rows(df: DataFrame) -> DataFrame:
    """Distinct policies with a non-negative label and every predictor."""
    cond = is_number(LABEL) & (F.col(LABEL) >= 0)
    for c in BASE_PREDICTORS:
        cond = cond & is_number(c)
    narrow = df.select(KEY, LABEL, *BASE_PREDICTORS).where(cond)
    return with_interaction(distinct_rows(narrow, KEY))


def usable_sim(spark: SparkSession, data_dir: str) -> DataFrame:
    return usable_rows(simdata(spark, data_dir))


def full_replicate(df: DataFrame) -> DataFrame:
    """The data as one replicate (rep -1, weight 1)."""
    return df.withColumn(rs.REP, F.lit(-1)).withColumn(rs.WEIGHT, F.lit(1))


def bootstrap_replicated(df: DataFrame, replicates: int, seed: int) -> DataFrame:
    return rs.poisson_weights(df, KEY, replicates, seed)


def fit_tweedie(df: DataFrame, replicated: DataFrame, **kw) -> dict[int, glm.GlmFit]:
    return glm.fit_replicates(replicated, PREDICTORS, LABEL, family=kw.pop("family", "tweedie"), power=POWER, **kw)


def _coefficient_table(spark: SparkSession, fits: dict[int, glm.GlmFit]) -> DataFrame:
    rows = []
    for rep, fit in sorted(fits.items()):
        for term, est in [("intercept", fit.intercept)] + list(zip(PREDICTORS, fit.coef)):
            rows.append((int(rep), term, None if est is None else float(est), int(fit.iterations), bool(fit.converged), float(fit.n)))
    return spark.createDataFrame(
        rows, "rep int, term string, estimate double, iterations int, converged boolean, n double"
    )


def tweedie_full_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tweedie (p = 1.8, log link) fit on all usable rows: one row per term
    with the IRLS iterations used and whether it converged."""
    df = usable_sim(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fits = fit_tweedie(df, full_replicate(df))
        return _coefficient_table(spark, fits).select("term", "estimate", "iterations", "converged")
    finally:
        df.unpersist()


def gaussian_bootstrap_fits(spark: SparkSession, data_dir: str, *, replicates: int = 10, seed: int = SEED) -> DataFrame:
    """Plain weighted least squares of the label on the eight predictors on
    each row bootstrap: (rep, term, estimate, n_rows)."""
    df = usable_sim(spark, data_dir)
    replicated = bootstrap_replicated(df, replicates, seed)
    cx = [0.0] * len(PREDICTORS)
    grams = lin.collect_grams(
        lin.aggregate_gram(replicated, PREDICTORS, LABEL, [rs.REP], weight=F.col(rs.WEIGHT), cx=cx, cy=0.0),
        len(PREDICTORS),
        [rs.REP],
        cx,
        0.0,
    )
    rows = []
    for rep in range(replicates):
        g = grams.get((rep,))
        fit = lin.ols(g) if g is not None else lin.LinearFit(None, [None] * len(PREDICTORS), 0.0, 0)
        for term, est in lin.coefficient_rows(fit, PREDICTORS):
            rows.append((rep, term, est, int(round(fit.n))))
    return spark.createDataFrame(rows, "rep int, term string, estimate double, n_rows long")


def tweedie_bootstrap_metrics(
    spark: SparkSession, df: DataFrame, *, replicates: int = 10, seed: int = SEED
) -> DataFrame:
    """Per-replicate training metrics of the Tweedie fit on row bootstraps of
    the usable rows ``df``."""
    narrow = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        replicated = bootstrap_replicated(narrow, replicates, seed)
        fits = fit_tweedie(narrow, replicated)
        metrics = glm.fit_metrics(replicated, fits, PREDICTORS, LABEL, power=POWER).collect()
    finally:
        narrow.unpersist()
    by_rep = {int(m["rep"]): m for m in metrics}
    rows = []
    for rep in range(replicates):
        fit = fits.get(rep)
        m = by_rep.get(rep)
        rows.append(
            (
                rep,
                int(m["n_rows"]) if m else 0,
                int(fit.iterations) if fit else 0,
                bool(fit.converged) if fit else False,
                m["mean_deviance"] if m else None,
                m["null_mean_deviance"] if m else None,
                m["rmse"] if m else None,
            )
        )
    return spark.createDataFrame(
        rows,
        "rep int, n_rows long, iterations int, converged boolean, mean_deviance double, "
        "null_mean_deviance double, rmse double",
    )


def _full_and_bootstrap_fits(spark: SparkSession, data_dir: str, replicates: int, seed: int) -> dict[int, glm.GlmFit]:
    """The full-data fit (rep -1) and the B bootstrap fits, grown together:
    every IRLS pass serves all of them."""
    df = usable_sim(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return fit_tweedie(df, rs.poisson_weights(df, KEY, replicates, seed, include_full=True))
    finally:
        df.unpersist()


def tweedie_coef_intervals(spark: SparkSession, data_dir: str, *, replicates: int = 10, seed: int = SEED) -> DataFrame:
    """Per term: full-data estimate, and over converged bootstrap fits the
    mean, standard error and interpolated 2.5% / 97.5% percentiles."""
    fits = _full_and_bootstrap_fits(spark, data_dir, replicates, seed)
    table = _coefficient_table(spark, fits)
    order = F.create_map(*[v for i, t in enumerate(["intercept"] + PREDICTORS) for v in (F.lit(t), F.lit(i))])
    is_full = F.col("rep") < 0
    rep_est = F.when(~is_full & F.col("converged") & F.col("estimate").isNotNull(), F.col("estimate"))
    out = table.groupBy("term").agg(
        F.max(F.when(is_full, F.col("estimate"))).alias("full_estimate"),
        F.count(rep_est).cast("int").alias("n_replicates"),
        F.avg(rep_est).alias("mean_estimate"),
        F.stddev_samp(rep_est).alias("std_error"),
        F.percentile(rep_est, F.array(F.lit(0.025), F.lit(0.975))).alias("_q"),
    )
    return out.select(
        "term",
        "full_estimate",
        "n_replicates",
        "mean_estimate",
        "std_error",
        F.col("_q")[0].alias("lower"),
        F.col("_q")[1].alias("upper"),
    ).orderBy(F.element_at(order, F.col("term")))


def tweedie_prediction_intervals(
    spark: SparkSession, data_dir: str, *, replicates: int = 10, seed: int = SEED
) -> DataFrame:
    """Every usable policy's fitted mean from the full fit, with the smallest
    and largest fitted mean over the bootstrap fits."""
    fits = _full_and_bootstrap_fits(spark, data_dir, replicates, seed)

    def mean_of(fit: glm.GlmFit):
        coef = F.array(*[F.lit(float(v)) for v in fit.vector()])
        return F.exp(glm.linear_predictor(coef, PREDICTORS))

    reps = [f for r, f in sorted(fits.items()) if r >= 0 and f.converged and f.intercept is not None]
    fitted = mean_of(fits[-1]) if -1 in fits else F.lit(None).cast("double")
    if reps:
        means = [mean_of(f) for f in reps]
        lower = F.least(*means) if len(means) > 1 else means[0]
        upper = F.greatest(*means) if len(means) > 1 else means[0]
    else:
        lower = upper = F.lit(None).cast("double")
    return usable_sim(spark, data_dir).select(KEY, fitted.alias("fitted"), lower.alias("lower"), upper.alias("upper"))


def zero_share_interval(spark: SparkSession, data_dir: str, *, replicates: int = 1000, seed: int = SEED) -> DataFrame:
    """Bootstrap interval of the share of policies with zero claim cost."""
    df = simdata(spark, data_dir).select(KEY, LABEL).where(is_number(LABEL) & (F.col(LABEL) >= 0))
    df = distinct_rows(df, KEY)
    s = iv.row_bootstrap_interval(df, LABEL, KEY, replicates, seed, indicator=(F.col(LABEL) == 0))
    return s.select("n_rows", F.col("mean").alias("zero_share"), "n_replicates", "lower", "upper")


def bootstrap_weight_table(spark: SparkSession, data_dir: str, *, replicates: int = 10, seed: int = SEED) -> DataFrame:
    """B row bootstraps as weights: (rep, sim_id, weight >= 1)."""
    df = distinct_rows(simdata(spark, data_dir).select(KEY), KEY)
    out = rs.poisson_weights(df, KEY, replicates, seed, drop_zero=True)
    return out.select(F.col(rs.REP).cast("int").alias("rep"), KEY, F.col(rs.WEIGHT).cast("int").alias("weight"))


def sim_quarantine(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write quarantined simulated rows with reasons and the clean rows."""
    output = output or new_path(spark, "simdata_validation")
    q_path, _ = quality.write_quarantine(simdata(spark, data_dir), KEY, sim_checks(), output)
    return spark.read.parquet(q_path)


def predictor_design_check(spark: SparkSession, data_dir: str, *, rel_tol: float = 1e-9) -> DataFrame:
    """Flag constant predictors and predictors that are an exact nonzero
    multiple of an earlier one, over rows where every candidate is present.

    Distinct values are counted over narrow (predictor, value) rows. One plain
    aggregation gives, for every ordered pair (earlier c, later x), the range of
    x / c where c != 0 and the largest |x| where c == 0.  x is a multiple of c when the ratio range is within the
    relative tolerance and x vanishes wherever c does.
    """
    cands = DESIGN_CANDIDATES
    cond = F.lit(True)
    for c in cands:
        cond = cond & F.col(c).isNotNull()
    df = distinct_rows(simdata(spark, data_dir).select(KEY, *cands).where(cond), KEY)
    aggs = [F.count(F.lit(1)).alias("n")]
    for j, x in enumerate(cands):
        for i in range(j):
            c = cands[i]
            ratio = F.when(F.col(c) != 0, F.col(x).cast("double") / F.col(c).cast("double"))
            aggs += [
                F.min(ratio).alias(f"lo_{i}_{j}"),
                F.max(ratio).alias(f"hi_{i}_{j}"),
                F.max(F.when(F.col(c) == 0, F.abs(F.col(x).cast("double")))).alias(f"z_{i}_{j}"),
            ]
    each = F.array(*[F.struct(F.lit(c).alias("predictor"), F.col(c).cast("double").alias("value")) for c in cands])
    with cached(df):
        row = df.agg(*aggs).first()
        counts = df.select(F.inline(each)).groupBy("predictor").agg(F.count_distinct("value").alias("n"))
        distinct = {r["predictor"]: r["n"] for r in counts.collect()}
    out = []
    for j, x in enumerate(cands):
        nd = distinct.get(x, 0)
        multiple = None
        for i in range(j):
            lo, hi, z = row[f"lo_{i}_{j}"], row[f"hi_{i}_{j}"], row[f"z_{i}_{j}"]
            zero_ok = z is None or z == 0.0
            if lo is None:
                ok = zero_ok and int(row["n"]) > 0
            else:
                ok = zero_ok and lo != 0.0 and abs(hi - lo) <= rel_tol * max(abs(lo), abs(hi))
            if ok:
                multiple = cands[i]
                break
        out.append((x, nd, nd <= 1, multiple))
    return spark.createDataFrame(out, "predictor string, n_distinct long, is_constant boolean, multiple_of string")


# Deterministic simulated-policy queries as SQL (DuckDB dialect).
SIM_QUARANTINE_SQL = """
SELECT sim_id, reason FROM (
  SELECT DISTINCT sim_id,
    CASE WHEN y_tweedie1 IS NULL THEN 'null_label'
         WHEN isnan(y_tweedie1) THEN 'nan_label'
         WHEN y_tweedie1 < 0 THEN 'negative_label'
         WHEN ind1 IS NULL OR x1 IS NULL OR isnan(x1) OR x2 IS NULL OR isnan(x2)
           OR x4 IS NULL OR isnan(x4) OR x5 IS NULL OR isnan(x5)
           OR log_ga1 IS NULL OR isnan(log_ga1) OR log_ga2 IS NULL OR isnan(log_ga2)
         THEN 'null_predictor' END AS reason
  FROM simdata)
WHERE reason IS NOT NULL
"""

MODELLING_COLUMNS_SQL = """
SELECT y_tweedie1, ind1, x1, x2, x4, x5, log_ga1, log_ga2, log_ga1 * x2 AS log_ga1_x2 FROM simdata
"""
