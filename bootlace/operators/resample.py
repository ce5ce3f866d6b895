"""Resampling as columns: a replicate is a value of ``rep``, not a DataFrame.

B samples of a table are one lazy DataFrame with ``rep`` and ``weight``
columns, so B statistics cost one grouped aggregation over one scan.  Weights
come from :mod:`bootlace.functions.draws`, so they depend only on the seed,
the replicate and the row's (or cluster's) key.

Cluster draws hash the cluster key on every row, which keeps a cluster's rows
together without a join back to a table of sampled keys, and without a
shuffle on the (possibly very hot) cluster key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bootlace.functions import draws

REP = "rep"
WEIGHT = "weight"
_HASH = "_draw_hash"
_U = "_draw_u"


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def with_replicates(df: DataFrame, num_replicates: int, *, include_full: bool = False) -> DataFrame:
    """Repeat every row once per replicate, numbered 0..B-1 in ``rep``.

    With ``include_full`` an extra replicate -1 stands for the unresampled
    table, so full-data statistics come out of the same aggregation.
    """
    start = -1 if include_full else 0
    if num_replicates < 1:
        raise ValueError(f"need at least one replicate, got {num_replicates}")
    return df.withColumn(REP, F.explode(F.sequence(F.lit(start), F.lit(int(num_replicates) - 1))))


def poisson_weights(
    df: DataFrame,
    key: str | Sequence[str],
    num_replicates: int,
    seed: int,
    *,
    mean: float = 1.0,
    stream: str = draws.STREAM_ROW,
    include_full: bool = False,
    drop_zero: bool = False,
) -> DataFrame:
    """Poisson(mean) bootstrap weights per (replicate, key): the repeatable
    form of ``df.sample(withReplacement=True, fraction=mean)`` run B times.

    Replicate -1 (with ``include_full``) has weight 1 on every row.  Rows
    drawn zero times stay in (they add nothing to weighted sums, and a filter
    on the weight would be evaluated apart from the projection that computes
    it); ``drop_zero`` removes them, for replicate tables that list draws.
    """
    keyed = df.withColumn(_HASH, draws.key_hash(seed, stream, _keys(key)))
    out = with_replicates(keyed, num_replicates, include_full=include_full)
    # The uniform draw gets its own projection: the Poisson CASE chain reads
    # it many times, and the optimizer keeps a non-cheap expression that is
    # read more than once in its own projection, so it is hashed once.
    out = out.withColumn(_U, draws.uniform32(F.col(_HASH), F.col(REP)))
    w = draws.poisson(F.col(_U), mean)
    if include_full:
        w = F.when(F.col(REP) < 0, F.lit(1)).otherwise(w)
    out = out.withColumn(WEIGHT, w).drop(_HASH, _U)
    return out.where(F.col(WEIGHT) > 0) if drop_zero else out


def bernoulli_keep(
    df: DataFrame,
    key: str | Sequence[str],
    num_replicates: int,
    seed: int,
    fraction: float,
    *,
    stream: str = draws.STREAM_CLUSTER,
    include_full: bool = False,
) -> DataFrame:
    """Keep each key independently with probability ``fraction`` in every
    replicate: the repeatable form of ``df.sample(False, fraction)``.

    Hashing a cluster key keeps or drops all of a cluster's rows together.
    """
    keyed = df.withColumn(_HASH, draws.key_hash(seed, stream, _keys(key)))
    out = with_replicates(keyed, num_replicates, include_full=include_full)
    keep = draws.bernoulli(draws.uniform32(F.col(_HASH), F.col(REP)), fraction)
    if include_full:
        keep = (F.col(REP) < 0) | keep
    return out.where(keep).drop(_HASH)


def sample_with_replacement(
    df: DataFrame, key: str | Sequence[str], seed: int, fraction: float = 1.0, *, rep: int = 0
) -> DataFrame:
    """One Poisson bootstrap sample: each key gets a Poisson(fraction) copy
    count in ``weight``; keys drawn zero times are left out."""
    keyed = df.withColumn(_U, draws.uniform32(draws.key_hash(seed, draws.STREAM_ROW, _keys(key)), rep))
    w = draws.poisson(F.col(_U), fraction)
    return keyed.withColumn(WEIGHT, w).drop(_U).where(F.col(WEIGHT) > 0)


def sample_without_replacement(
    df: DataFrame, key: str | Sequence[str], seed: int, fraction: float, *, rep: int = 0
) -> DataFrame:
    """Keep each key (a row or a whole cluster) with probability ``fraction``."""
    keyed = df.withColumn(_HASH, draws.key_hash(seed, draws.STREAM_CLUSTER, _keys(key)))
    return keyed.where(draws.bernoulli(draws.uniform32(F.col(_HASH), rep), fraction)).drop(_HASH)


def assign_split(
    df: DataFrame,
    key: str | Sequence[str],
    seed: int,
    weights: Sequence[float] = (0.7, 0.3),
    names: Sequence[str] = ("train", "test"),
    *,
    split_col: str = "split",
) -> DataFrame:
    """Label every row with one of ``names``, each row independently with
    probability proportional to ``weights``: the repeatable ``randomSplit``."""
    if len(weights) != len(names):
        raise ValueError("weights and names must have the same length")
    u = draws.uniform32(draws.key_hash(seed, draws.STREAM_SPLIT, _keys(key)))
    idx = draws.split_index(u, list(weights))
    name = F.element_at(F.array(*[F.lit(n) for n in names]), idx + 1)
    return df.withColumn(split_col, name)


def assign_fold(
    df: DataFrame, key: str | Sequence[str], seed: int, k: int = 3, *, fold_col: str = "fold"
) -> DataFrame:
    """Put every row in one of k validation folds, uniformly and independently."""
    u = draws.uniform32(draws.key_hash(seed, draws.STREAM_FOLD, _keys(key)))
    return df.withColumn(fold_col, draws.fold_index(u, k))


def assign_stratified_fold(
    df: DataFrame,
    key: str,
    label: str,
    seed: int,
    k: int = 3,
    *,
    fold_col: str = "fold",
    buckets: int | None = None,
) -> DataFrame:
    """Folds whose per-label counts differ by at most one.

    Rows of a label are ranked in a seeded hash order and dealt round-robin
    to the folds.  The rank is computed without putting a whole label in one
    task: the leading bits of the hash cut a label into about ``buckets``
    sub-groups, which are ranked within and offset by the sizes of the earlier
    ones (a table of labels x buckets counts).  The rank, and so the fold, is
    the same for any number of sub-groups; by default it grows with the number
    of input partitions.
    """
    if k < 2:
        raise ValueError(f"need at least 2 folds, got {k}")
    if buckets is None:
        buckets = max(64, 4 * df.rdd.getNumPartitions())
    h = draws.key_hash(seed, draws.STREAM_FOLD, [key])
    keyed = df.withColumn("_order", h).withColumn(
        "_bucket", F.shiftrightunsigned("_order", 64 - max(1, int(buckets - 1).bit_length())).cast("int")
    )
    sizes = keyed.groupBy(label, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    by_label = Window.partitionBy(label).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(by_label), F.lit(0))).drop("_size")
    local = Window.partitionBy(label, "_bucket").orderBy("_order", key)
    ranked = keyed.withColumn("_local", F.row_number().over(local) - 1)
    joined = ranked.join(offsets, [label, "_bucket"], "inner")
    return joined.withColumn(fold_col, F.pmod(F.col("_offset") + F.col("_local"), F.lit(int(k))).cast("int")).drop(
        "_order", "_bucket", "_offset", "_local"
    )


def replicate_sums(
    df: DataFrame,
    key: str | Sequence[str],
    num_replicates: int,
    seed: int,
    sums: dict[str, Column],
    *,
    group_cols: Sequence[str] = (),
    mean: float = 1.0,
    stream: str = draws.STREAM_ROW,
    include_full: bool = False,
    bounds: str | None = None,
    deviation: str | None = None,
) -> DataFrame:
    """Poisson-weighted sums per replicate (and group), two replicates per row.

    Gives, per ``group_cols`` and ``rep``, ``n`` = sum of weights and, for
    each ``name -> expr`` of ``sums``, ``name`` = sum(weight * expr).  The
    draws are those of :func:`poisson_weights`: replicates 2j and 2j+1 take
    the two halves of one hash, so here each row is repeated once per *pair*
    of replicates, hashed once, and both halves are summed side by side; the
    pairs are unfolded into replicates after the aggregation, when only a few
    rows per group are left.  With ``include_full`` replicate -1 (weight 1 on
    every row) carries the full-data sums.  ``bounds`` names one of the sums
    whose expression's smallest and largest value over the group's rows are
    returned as ``lo`` and ``hi``; ``deviation`` names one whose sample standard
    deviation over the full data is returned as ``sd`` in replicate -1.
    """
    pairs = (int(num_replicates) + 1) // 2
    start = -1 if include_full else 0
    keyed = df.select(*group_cols, *[e.alias(n) for n, e in sums.items()], draws.key_hash(seed, stream, _keys(key)).alias(_HASH))
    exploded = keyed.withColumn("_pair", F.explode(F.sequence(F.lit(start), F.lit(pairs - 1))))
    h = F.xxhash64(F.col(_HASH), F.col("_pair"))
    exploded = exploded.withColumn("_u0", h.bitwiseAND(F.lit(draws.MASK32))).withColumn(
        "_u1", F.shiftrightunsigned(h, 32)
    )
    full = F.col("_pair") < 0
    w0 = F.when(full, F.lit(1)).otherwise(draws.poisson(F.col("_u0"), mean))
    w1 = F.when(full, F.lit(0)).otherwise(draws.poisson(F.col("_u1"), mean))
    weighted = exploded.select(*group_cols, "_pair", *sums.keys(), w0.alias("_w0"), w1.alias("_w1"))
    aggs = []
    for i in (0, 1):
        w = F.col(f"_w{i}")
        aggs.append(F.sum(w).alias(f"n_{i}"))
        aggs += [F.sum(w * F.col(n)).alias(f"{n}_{i}") for n in sums]
    extremes = [F.min(bounds).alias("lo"), F.max(bounds).alias("hi")] if bounds else []
    if deviation:
        extremes.append(F.stddev_samp(F.when(full, F.col(deviation))).alias("sd"))
    per_pair = weighted.groupBy(*group_cols, "_pair").agg(*aggs, *extremes)
    # Pair -1 is the full data: its first half is replicate -1, its second
    # half (all weights 0) becomes -2 and is dropped, as is replicate B when
    # B is odd.
    halves = F.array(
        *[
            F.struct(
                F.when(full, F.lit(-1 - i)).otherwise(F.col("_pair") * 2 + i).alias(REP),
                F.col(f"n_{i}").alias("n"),
                *[F.col(f"{n}_{i}").alias(n) for n in sums],
            )
            for i in (0, 1)
        ]
    )
    kept = (["lo", "hi"] if bounds else []) + (["sd"] if deviation else [])
    unfolded = per_pair.select(*group_cols, *kept, F.explode(halves).alias("_h")).select(*group_cols, *kept, "_h.*")
    return unfolded.where((F.col(REP) >= -1) & (F.col(REP) < F.lit(int(num_replicates))))
