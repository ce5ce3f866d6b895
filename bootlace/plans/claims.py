"""Queries over the policy claims table: a skewed claim amount in clusters.

``policyid`` is the cluster: clustered resampling keeps or drops a policy's
claims together.  Policy sizes are heavy-tailed and one policy may hold a
large share of all rows, so every per-policy step aggregates map-side before
its shuffle and cluster draws are hashed from the key on each row.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bootlace.functions import draws
from bootlace.functions.ranking import with_global_position
from bootlace.operators import intervals as iv
from bootlace.operators import resample as rs
from bootlace.session import cached, new_path
from bootlace.sources import quality
from bootlace.sources.tables import distinct_rows, is_number, read_table

SEED = 42
KEY = "row_id"
CLUSTER = "policyid"


def claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "policy_claims")


def distinct_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each claim once (rows sharing a row_id are copies)."""
    return distinct_rows(claims(spark, data_dir), KEY)


def valued_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct claims with a usable amount (non-NULL, not NaN)."""
    df = claims(spark, data_dir).select(KEY, CLUSTER, "age", "values").where(is_number("values"))
    return distinct_rows(df, KEY)


def clustered_valued_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct claims with a policy and a usable amount.  Filters and
    projections come before the dedup, so only needed rows and columns are
    shuffled (copies are identical, so the order does not change the rows)."""
    df = claims(spark, data_dir).select(KEY, CLUSTER, "age", "values")
    return distinct_rows(df.where(is_number("values") & F.col(CLUSTER).isNotNull()), KEY)


def _distinct(spark: SparkSession, data_dir: str, cols: list[str], where=None) -> DataFrame:
    """Distinct claims restricted to ``cols`` (and ``where``) before the dedup."""
    df = claims(spark, data_dir).select(*cols)
    return distinct_rows(df if where is None else df.where(where), KEY)


# ---- bootstrap intervals -------------------------------------------------


def claim_value_interval(spark: SparkSession, data_dir: str, *, replicates: int = 1000, seed: int = SEED) -> DataFrame:
    """95% row-bootstrap percentile interval of the mean claim amount."""
    s = iv.row_bootstrap_interval(valued_claims(spark, data_dir), "values", KEY, replicates, seed)
    return s.select("n_rows", "mean", "n_replicates", "lower", "upper")


def claim_value_interval_approx(
    spark: SparkSession, data_dir: str, *, replicates: int = 10000, seed: int = SEED
) -> DataFrame:
    """Bootstrap interval with approximate percentiles of the replicate means,
    for very many replicates (rank error below 0.001 of B)."""
    s = iv.row_bootstrap_interval(
        valued_claims(spark, data_dir), "values", KEY, replicates, seed, approximate=True, accuracy=4000
    )
    return s.select("n_rows", "mean", "n_replicates", "lower", "upper")


def claim_value_standard_error(
    spark: SparkSession, data_dir: str, *, replicates: int = 1000, seed: int = SEED
) -> DataFrame:
    """Bootstrap standard error of the mean amount next to s/sqrt(n)."""
    return iv.bootstrap_standard_error(valued_claims(spark, data_dir), "values", KEY, replicates, seed)


def policy_bootstrap_interval(
    spark: SparkSession, data_dir: str, *, replicates: int = 1000, seed: int = SEED
) -> DataFrame:
    """Interval of the mean when whole policies are resampled with replacement."""
    s = iv.cluster_bootstrap_interval(clustered_valued_claims(spark, data_dir), "values", CLUSTER, replicates, seed)
    return s.drop("boot_se")


def policy_design_effect(spark: SparkSession, data_dir: str, *, replicates: int = 1000, seed: int = SEED) -> DataFrame:
    """How much policy clustering widens the standard error of the mean
    claim amount: the bootstrap standard error when whole policies are
    resampled against the one when single claims are, on the same claims
    (those with a policy), and their squared ratio, the design effect."""
    df = clustered_valued_claims(spark, data_dir)
    rows = iv.row_bootstrap_interval(df, "values", KEY, replicates, seed).select("n_rows", "boot_se").first()
    clus = iv.cluster_bootstrap_interval(df, "values", CLUSTER, replicates, seed).select("n_policies", "boot_se").first()
    row_se, cluster_se = rows["boot_se"], clus["boot_se"]
    effect = (cluster_se / row_se) ** 2 if row_se and cluster_se is not None else None
    return spark.createDataFrame(
        [(int(rows["n_rows"]), int(clus["n_policies"]), row_se, cluster_se, effect)],
        "n_rows long, n_policies long, row_se double, cluster_se double, design_effect double",
    )


def policy_subsample_means(
    spark: SparkSession, data_dir: str, *, replicates: int = 20, fraction: float = 0.8, seed: int = SEED
) -> DataFrame:
    """Mean amount over B subsamples keeping each policy whole with
    probability ``fraction`` (subsampling, not a bootstrap)."""
    return iv.cluster_subsample_means(
        spark, clustered_valued_claims(spark, data_dir), "values", CLUSTER, replicates, seed, fraction
    )


def per_policy_value_intervals(
    spark: SparkSession, data_dir: str, *, replicates: int = 200, seed: int = SEED
) -> DataFrame:
    """Each policy's own bootstrap interval of its mean amount, in one job."""
    return iv.per_cluster_intervals(clustered_valued_claims(spark, data_dir), "values", KEY, CLUSTER, replicates, seed)


def finite_claims(spark: SparkSession, data_dir: str, *columns: str | Column) -> DataFrame:
    """Distinct claims with a finite amount, and some more columns."""
    df = claims(spark, data_dir).where(is_number("values") & (F.abs("values") < math.inf))
    return distinct_rows(df.select(KEY, "values", *columns), KEY)


def plain_names(df: DataFrame, column: str) -> DataFrame:
    """``df`` with a text column trimmed, case-folded and in composed Unicode form; null is empty.

    Only the distinct spellings are rewritten, in Python, and then joined back."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            plain = [unicodedata.normalize("NFC", unicodedata.normalize("NFC", name).strip().casefold()) for name in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(plain, pa.string())], ["_as_written", "_plain"])

    as_written = F.coalesce(column, F.lit(""))
    spellings = df.select(as_written.alias("_as_written")).distinct().mapInArrow(run, "_as_written string, _plain string")
    named = df.withColumn("_as_written", as_written).join(spellings, "_as_written")
    return named.withColumn(column, F.col("_plain")).drop("_as_written", "_plain")


def channel_value_intervals(spark: SparkSession, data_dir: str, *, replicates: int = 1000, seed: int = SEED) -> DataFrame:
    """Mean claim amount and its 95% bootstrap interval for each intake channel, however it is written."""
    with cached(finite_claims(spark, data_dir, "channel")) as df:
        path = new_path(spark, "channel_value_intervals")
        iv.group_bootstrap_intervals(plain_names(df, "channel"), "channel", "values", KEY, replicates, seed).write.parquet(path)
    return spark.read.parquet(path)


def yearly_value_change(spark: SparkSession, data_dir: str, output: str | None = None, *, replicates: int = 1000, seed: int = SEED) -> DataFrame:
    """Write and return how the mean claim amount changed from year to year, with a 95%
    interval from resampled policies."""
    path = f"{output or new_path(spark, 'yearly_value_change')}/changes"
    year = F.year(F.to_utc_timestamp("recorded_at", F.current_timezone())).alias("year")
    df = finite_claims(spark, data_dir, CLUSTER, year).where(F.col(CLUSTER).isNotNull())
    changes = iv.change_interval(df, "year", "values", CLUSTER, replicates, seed)
    changes.withColumnRenamed("n_clusters", "n_policies").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def value_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentiles of the claim amount within 0.001 rank error."""
    probs = [0.01, 0.025, 0.25, 0.5, 0.75, 0.975, 0.99]
    return iv.approx_percentiles(valued_claims(spark, data_dir), "values", probs, rank_error=0.001)


def policy_count_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct policies from a HyperLogLog++ sketch (0.5% relative
    standard deviation), without an exact distinct count."""
    return claims(spark, data_dir).agg(F.approx_count_distinct(CLUSTER, rsd=0.005).cast("long").alias("approx_policies"))


# ---- table hygiene and profiles -----------------------------------------


def claim_checks() -> list:
    """Checks in order, as (reason, failing condition)."""
    return [
        ("null_policyid", F.col(CLUSTER).isNull()),
        ("null_age", F.col("age").isNull()),
        ("null_value", F.col("values").isNull()),
        ("nan_value", F.isnan(F.col("values"))),
        ("negative_value", F.col("values") < 0),
    ]


def claims_quarantine(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the quarantine table (row_id, reason) and the clean claims, each
    row_id once; return the quarantine table."""
    output = output or new_path(spark, "policy_claims_validation")
    q_path, _ = quality.write_quarantine(claims(spark, data_dir), KEY, claim_checks(), output)
    return spark.read.parquet(q_path)


def claims_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every claim once with all its columns unchanged."""
    return distinct_claims(spark, data_dir)


def claims_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` claims by row_id: their keys are found first, so that
    only their rows are read whole."""
    df = claims(spark, data_dir)
    first = df.select(KEY).distinct().orderBy(KEY).limit(n)
    return df.join(F.broadcast(first), KEY, "left_semi").dropDuplicates([KEY]).orderBy(KEY)


def distinct_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct non-NULL policy keys: the units clustered sampling draws."""
    return claims(spark, data_dir).select(CLUSTER).where(F.col(CLUSTER).isNotNull()).distinct()


def policy_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct claims per policy."""
    df = _distinct(spark, data_dir, [KEY, CLUSTER], F.col(CLUSTER).isNotNull())
    return df.groupBy(CLUSTER).agg(F.count(F.lit(1)).cast("long").alias("n_rows"))


def cluster_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims per policy with its share of all claims and its size rank."""
    with cached(policy_sizes(spark, data_dir)) as sizes:
        total = sizes.agg(F.sum("n_rows").cast("double")).first()[0]
        shared = sizes.withColumn("share", F.col("n_rows") / total)
        ranked = with_global_position(shared, [F.col("n_rows").desc(), F.col(CLUSTER).asc()], "size_rank")
    return ranked.select(CLUSTER, "n_rows", "share", F.col("size_rank").cast("int"))


def policy_age_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policies whose claims disagree on the holder's age, with the modal age
    (ties to the smaller) and how many rows differ from it."""
    df = _distinct(spark, data_dir, [KEY, CLUSTER, "age"], F.col(CLUSTER).isNotNull() & F.col("age").isNotNull())
    per_age = df.groupBy(CLUSTER, "age").agg(F.count(F.lit(1)).alias("cnt"))
    modal = F.max(F.struct(F.col("cnt"), (-F.col("age")).alias("neg_age")))
    out = per_age.groupBy(CLUSTER).agg(
        F.count(F.lit(1)).cast("int").alias("n_ages"),
        F.min("age").cast("int").alias("min_age"),
        F.max("age").cast("int").alias("max_age"),
        modal.alias("_m"),
        F.sum("cnt").alias("_total"),
    )
    return out.where(F.col("n_ages") >= 2).select(
        CLUSTER,
        "n_ages",
        "min_age",
        "max_age",
        (-F.col("_m.neg_age")).cast("int").alias("modal_age"),
        (F.col("_total") - F.col("_m.cnt")).cast("long").alias("n_off"),
    )


# ---- resampled tables ----------------------------------------------------


def claims_bootstrap_sample(spark: SparkSession, data_dir: str, *, fraction: float = 1.0, seed: int = SEED) -> DataFrame:
    """One Poisson bootstrap sample: (row_id, values, weight >= 1)."""
    df = _distinct(spark, data_dir, [KEY, "values"])
    out = rs.sample_with_replacement(df, KEY, seed, fraction)
    return out.select(KEY, "values", F.col(rs.WEIGHT).cast("int").alias("weight"))


def policy_subsample(spark: SparkSession, data_dir: str, *, fraction: float = 0.8, seed: int = SEED) -> DataFrame:
    """Claims of a random ``fraction`` of policies, each policy whole."""
    df = _distinct(spark, data_dir, [KEY, CLUSTER], F.col(CLUSTER).isNotNull())
    return rs.sample_without_replacement(df, CLUSTER, seed, fraction)


def claims_by_keys(spark: SparkSession, data_dir: str, keys: DataFrame | None = None, *, fraction: float = 0.8, seed: int = SEED) -> DataFrame:
    """The claims of the policies in a table of keys, in both join forms.

    ``keys`` is the caller's own table of distinct policy ids in a column
    ``policyid``; without it, the policies that :func:`policy_subsample` keeps.  Form
    'using' has one key column, form 'expression' also keeps the key table's as
    ``sampled_policyid``.  Adaptive execution splits the hot policy's side of the join.
    """
    if keys is None:
        keys = rs.sample_without_replacement(distinct_policies(spark, data_dir), CLUSTER, seed, fraction)
    df = _distinct(spark, data_dir, [KEY, CLUSTER, "age", "values"])
    using = df.join(keys.select(CLUSTER), CLUSTER).withColumn("sampled_policyid", F.lit(None).cast("long"))
    named = keys.select(F.col(CLUSTER).alias("sampled_policyid"))
    expression = df.join(named, F.col(CLUSTER) == F.col("sampled_policyid"))
    columns = [KEY, CLUSTER, "sampled_policyid", "age", "values"]
    forms = {"using": using, "expression": expression}
    return reduce(DataFrame.unionAll, [t.select(F.lit(name).alias("form"), *columns) for name, t in forms.items()])


def policy_subsample_replicates(
    spark: SparkSession, data_dir: str, *, replicates: int = 20, fraction: float = 0.8, seed: int = SEED
) -> DataFrame:
    """B clustered subsamples as one table (rep, row_id, policyid)."""
    df = _distinct(spark, data_dir, [KEY, CLUSTER], F.col(CLUSTER).isNotNull())
    out = rs.bernoulli_keep(df, CLUSTER, replicates, seed, fraction)
    return out.select(F.col(rs.REP).cast("int").alias("rep"), KEY, CLUSTER)


def policy_bootstrap_replicates(spark: SparkSession, data_dir: str, *, replicates: int = 20, seed: int = SEED) -> DataFrame:
    """Clustered bootstrap as policy weights: (rep, policyid, weight, n_rows)."""
    sizes = policy_sizes(spark, data_dir)
    out = rs.poisson_weights(sizes, CLUSTER, replicates, seed, stream=draws.STREAM_CLUSTER, drop_zero=True)
    return out.select(
        F.col(rs.REP).cast("int").alias("rep"), CLUSTER, F.col(rs.WEIGHT).cast("int").alias("weight"), "n_rows"
    )


def full_fraction_identity(
    spark: SparkSession, data_dir: str, *, replicates: int = 10, seed: int = SEED
) -> DataFrame:
    """Clustered sampling at fraction 1.0 without replacement, per replicate:
    every replicate is the whole table."""
    df = _distinct(spark, data_dir, [KEY, CLUSTER, "values"], F.col(CLUSTER).isNotNull())
    per_policy = df.groupBy(CLUSTER).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.when(is_number("values"), F.col("values"))).alias("_s")
    )
    kept = rs.bernoulli_keep(per_policy, CLUSTER, replicates, seed, 1.0)
    stats = kept.groupBy(rs.REP).agg(
        F.count(F.lit(1)).cast("long").alias("n_policies"),
        F.sum("_n").cast("long").alias("n_rows"),
        F.coalesce(F.sum("_s"), F.lit(0.0)).alias("values_sum"),
    )
    out = iv.complete_replicates(spark, stats, replicates)
    return out.select(
        F.col(rs.REP).cast("int").alias("rep"),
        F.coalesce("n_policies", F.lit(0).cast("long")).alias("n_policies"),
        "n_rows",
        F.coalesce("values_sum", F.lit(0.0)).alias("values_sum"),
    ).orderBy("rep")


def median_interval(spark: SparkSession, data_dir: str, *, replicates: int = 200, seed: int = SEED) -> DataFrame:
    """95% bootstrap percentile interval of the median claim amount."""
    return iv.median_bootstrap_interval(valued_claims(spark, data_dir), "values", KEY, replicates, seed)


# ---- SQL statements of the deterministic claim queries (DuckDB dialect) ----

DISTINCT_POLICIES_SQL = """
SELECT DISTINCT policyid FROM policy_claims WHERE policyid IS NOT NULL
"""

CLUSTER_SIZE_PROFILE_SQL = """
WITH d AS (SELECT DISTINCT row_id, policyid FROM policy_claims WHERE policyid IS NOT NULL),
s AS (SELECT policyid, count(*) AS n_rows FROM d GROUP BY policyid)
SELECT policyid,
       n_rows,
       CAST(n_rows AS DOUBLE) / CAST(sum(n_rows) OVER () AS DOUBLE) AS share,
       CAST(row_number() OVER (ORDER BY n_rows DESC, policyid ASC) AS INTEGER) AS size_rank
FROM s
"""

POLICY_AGE_CONFLICTS_SQL = """
WITH d AS (SELECT DISTINCT row_id, policyid, age FROM policy_claims
           WHERE policyid IS NOT NULL AND age IS NOT NULL),
a AS (SELECT policyid, age, count(*) AS cnt FROM d GROUP BY policyid, age)
SELECT policyid,
       CAST(count(*) AS INTEGER) AS n_ages,
       min(age) AS min_age,
       max(age) AS max_age,
       first(age ORDER BY cnt DESC, age ASC) AS modal_age,
       CAST(sum(cnt) - max(cnt) AS BIGINT) AS n_off
FROM a GROUP BY policyid HAVING count(*) >= 2
"""

CLAIMS_QUARANTINE_SQL = """
SELECT row_id, reason FROM (
  SELECT DISTINCT row_id,
    CASE WHEN policyid IS NULL THEN 'null_policyid'
         WHEN age IS NULL THEN 'null_age'
         WHEN "values" IS NULL THEN 'null_value'
         WHEN isnan("values") THEN 'nan_value'
         WHEN "values" < 0 THEN 'negative_value' END AS reason
  FROM policy_claims)
WHERE reason IS NOT NULL
"""

FULL_FRACTION_TOTALS_SQL = """
WITH d AS (SELECT DISTINCT row_id, policyid, "values" AS v FROM policy_claims WHERE policyid IS NOT NULL)
SELECT CAST(rep AS INTEGER) AS rep,
       (SELECT count(DISTINCT policyid) FROM d) AS n_policies,
       (SELECT count(*) FROM d) AS n_rows,
       (SELECT coalesce(sum(v) FILTER (WHERE v IS NOT NULL AND NOT isnan(v)), 0.0) FROM d) AS values_sum
FROM range(10) t(rep)
"""
