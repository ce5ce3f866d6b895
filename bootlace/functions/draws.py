"""Repeatable random draws as column expressions.

Every draw is a function of (seed, stream, replicate, key) only, so a row
gets the same draw however the table is ordered or partitioned, and a task
that is re-run after an executor loss reproduces it exactly.  Seeded
``rand()``, ``df.sample`` and ``randomSplit`` do not have that property: their
result changes with the partitioning.

The 64-bit ``xxhash64`` of the inputs is split into two independent 32-bit
halves, so one hash serves two replicates.  A 32-bit half ``u`` is read as a
uniform integer in [0, 2**32); Bernoulli and Poisson draws compare it with
integer thresholds computed once on the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO32 = 1 << 32
MASK32 = TWO32 - 1

STREAM_ROW = "row"
STREAM_CLUSTER = "cluster"
STREAM_SPLIT = "split"
STREAM_FOLD = "fold"


def _as_cols(keys: Sequence[str | Column]) -> list[Column]:
    return [F.col(k) if isinstance(k, str) else k for k in keys]


def key_hash(seed: int, stream: str, keys: Sequence[str | Column]) -> Column:
    """64-bit hash of the seed, the stream name and the key columns.

    Computed once per row; per-replicate draws mix it with the replicate
    number, which is cheaper than hashing the whole key again.
    """
    return F.xxhash64(F.lit(int(seed)).cast("long"), F.lit(stream), *_as_cols(keys))


def uniform32(base_hash: Column, rep: Column | int | None = None) -> Column:
    """Uniform integer in [0, 2**32) for one replicate.

    Replicates 2j and 2j+1 take the low and high halves of
    ``xxhash64(base_hash, j)``; without a replicate the low half of the base
    hash is used.
    """
    if rep is None:
        return base_hash.bitwiseAND(F.lit(MASK32))
    rep_col = F.lit(int(rep)) if isinstance(rep, int) else rep
    pair = F.xxhash64(base_hash, F.shiftright(rep_col, 1).cast("int"))
    low = pair.bitwiseAND(F.lit(MASK32))
    high = F.shiftrightunsigned(pair, 32)
    return F.when(rep_col.bitwiseAND(F.lit(1)) == 0, low).otherwise(high)


def bernoulli_threshold(fraction: float) -> int:
    """Integer threshold t with P(u < t) = fraction for u uniform on 2**32."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError(f"fraction must lie in [0, 1], got {fraction}")
    return int(math.floor(fraction * TWO32))


def bernoulli(u: Column, fraction: float) -> Column:
    """True with probability ``fraction``."""
    return u < F.lit(bernoulli_threshold(fraction))


def poisson_thresholds(mean: float) -> list[int]:
    """Integer CDF thresholds of Poisson(mean) on the 2**32 grid.

    The weight is the smallest k with u < thresholds[k]; the list ends once the
    CDF rounds to one on the grid, so every u maps to a finite weight.
    """
    if mean < 0:
        raise ValueError(f"Poisson mean must be >= 0, got {mean}")
    if mean == 0:
        return [TWO32]
    thresholds: list[int] = []
    log_pmf = -mean
    cdf = 0.0
    k = 0
    while True:
        cdf += math.exp(log_pmf)
        t = min(TWO32, int(math.floor(cdf * TWO32)))
        thresholds.append(t)
        if t >= TWO32 or 1.0 - cdf < 0.5 / TWO32:
            thresholds[-1] = TWO32
            return thresholds
        k += 1
        log_pmf += math.log(mean) - math.log(k)


def poisson(u: Column, mean: float = 1.0) -> Column:
    """Poisson(mean) count from a uniform 32-bit integer, as an INT column."""
    thresholds = poisson_thresholds(mean)
    expr = None
    for k, t in enumerate(thresholds[:-1]):
        expr = F.when(u < F.lit(t), F.lit(k)) if expr is None else expr.when(u < F.lit(t), F.lit(k))
    last = F.lit(len(thresholds) - 1)
    return last if expr is None else expr.otherwise(last)


def split_index(u: Column, weights: Sequence[float]) -> Column:
    """Index of the split a row falls in, for normalised cumulative weights."""
    if not weights or any(w < 0 for w in weights) or sum(weights) <= 0:
        raise ValueError(f"split weights must be non-negative with a positive sum: {weights}")
    total = float(sum(weights))
    cum = 0.0
    expr = None
    for i, w in enumerate(weights[:-1]):
        cum += w / total
        t = F.lit(int(math.floor(cum * TWO32)))
        expr = F.when(u < t, F.lit(i)) if expr is None else expr.when(u < t, F.lit(i))
    last = F.lit(len(weights) - 1)
    return last if expr is None else expr.otherwise(last)


def fold_index(u: Column, k: int) -> Column:
    """Fold 0..k-1, uniform over the folds."""
    if k < 2:
        raise ValueError(f"need at least 2 folds, got {k}")
    return F.shiftright(u * F.lit(int(k)), 32).cast("int")


def replicate_ids(num_replicates: int) -> Column:
    """Array of replicate numbers 0..B-1, to be exploded."""
    if num_replicates < 1:
        raise ValueError(f"need at least one replicate, got {num_replicates}")
    return F.sequence(F.lit(0), F.lit(int(num_replicates) - 1))
