import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from bootlace.llm.search import _Queries, _scan, top_products

SCHEMA = "vec_id long, embedding array<double>, label int, rank string, score string"


def brute_force(rows, every, k=5, scale=256):
    usable = [(i, [math.floor(scale * x) for x in v]) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q, own in {i: v for i, v in usable if i % every == 0}.items():
        scores = sorted((-sum(a * b for a, b in zip(own, v)), i) for i, v in usable if i != q)[:k]
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    return sorted(out)


def found(spark, rows, every, **settings):
    df = spark.createDataFrame([(i, v, None, "x", "y") for i, v in rows], SCHEMA)
    return sorted(map(tuple, top_products(df, F.col("vec_id") % every == 0, **settings).collect()))


@pytest.mark.parametrize("spread", [0.0, 2.0])
def test_equals_all_products(spark, spread):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(700, 12)) * np.exp(spread * rng.normal(size=(700, 1)))
    vectors[100:180] = vectors[100]  # many ties
    rows = list(enumerate(vectors.tolist()))
    assert found(spark, rows, 7, block=64, seeds=10) == brute_force(rows, 7)
    assert found(spark, rows, 7, head=3) == brute_force(rows, 7)


def test_odd_vectors(spark):
    rows = [(0, [1.0, 2.0]), (1, None), (2, [None, 1.0]), (3, [float("nan"), 1.0]), (4, [float("inf"), 0.0]), (5, [0.0, 0.0]), (6, [-1.0, -2.0]), (8, [-1.0, -2.0])]
    assert found(spark, rows, 2) == brute_force(rows, 2)
    assert found(spark, rows[:1], 2) == []
    assert found(spark, [], 2) == []


def test_long_vectors_are_exact(spark):
    rows = [(i, [float(2**21 + i), float(2**21 - i)]) for i in range(20)]
    assert found(spark, rows, 5) == brute_force(rows, 5)


def test_lengths_have_no_limit(spark):
    rows = [(i, [2.0**i, 0.0, float(i)]) for i in range(0, 50, 2)] + [(i, [0.0, 3.0, 1.0 - i]) for i in range(1, 50, 2)]
    short = [(i, v) for i, v in rows if i < 26 or i % 2]
    assert found(spark, short, 24) == brute_force(short, 24)
    apart = [(0, [2.0**50, 0.0]), (1, [0.0, 2.0**50]), (2, [2.0**-8, 1.0]), (3, [2.0**-7, -1.0]), (5, [0.0, 0.0])]
    assert found(spark, apart, 7, k=2) == brute_force(apart, 7, k=2)


@pytest.mark.parametrize("sign", [1, -1])
def test_scores_beyond_a_long_are_an_error(spark, sign):
    with pytest.raises(Exception, match="does not fit a long"):
        found(spark, [(0, [2.0**40]), (1, [sign * 2.0**40])], 5)


def test_scan_returns_only_rows_that_reach_the_floor():
    rng = np.random.default_rng(3)
    rows = np.floor(256 * rng.normal(size=(3000, 12)))
    rows = rows[np.argsort(-(rows**2).sum(1))]
    rows[1000:1100] = rows[1000]  # ties, decided by id
    ids, products = rng.permutation(3000), rows[:40] @ rows.T
    products[np.arange(40), np.arange(40)] = -np.inf  # no query meets itself
    floor = np.sort(products, axis=1)[:, -3].astype(np.int64)  # two others are higher
    rotation = np.linalg.eigh(rows.T @ rows)[1][:, ::-1]
    query, vec, score = _scan(_Queries(ids[:40], ids[:40], rows[:40], floor, rotation, 4), ids, rows, rotation, 4, k=5)
    for q in range(40):
        reach = np.flatnonzero(products[q] >= floor[q])
        best = sorted((-int(products[q, n]), int(ids[n])) for n in reach)[:5]
        assert [(-int(s), int(v)) for v, s in zip(vec[query == q], score[query == q], strict=True)] == best
