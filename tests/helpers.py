"""Independent re-implementations used as test oracles."""

import math
import struct

import numpy as np
import xxhash

TWO32 = 1 << 32


def _signed(h: int) -> int:
    return h - (1 << 64) if h >= 1 << 63 else h


def spark_xxhash64(values, seed: int = 42) -> int:
    """Spark's xxhash64 over a sequence of (kind, value) pairs."""
    h = seed
    for kind, v in values:
        if kind == "long":
            data = struct.pack("<q", v)
        elif kind == "int":
            data = struct.pack("<i", v)
        else:
            data = v.encode("utf-8")
        h = xxhash.xxh64_intdigest(data, seed=h)
    return _signed(h)


def uniform(seed: int, stream: str, key: int, rep: int) -> int:
    base = spark_xxhash64([("long", seed), ("str", stream), ("long", key)])
    pair = spark_xxhash64([("long", base), ("int", rep >> 1)])
    pair &= (1 << 64) - 1
    return pair & 0xFFFFFFFF if rep % 2 == 0 else pair >> 32


def poisson_from_uniform(u: int, mean: float = 1.0) -> int:
    cdf, k, pmf = 0.0, 0, math.exp(-mean)
    while True:
        cdf += pmf
        if u < min(TWO32, math.floor(cdf * TWO32)) or 1.0 - cdf < 0.5 / TWO32:
            return k
        k += 1
        pmf *= mean / k


def poisson_weight(seed: int, stream: str, key: int, rep: int, mean: float = 1.0) -> int:
    return poisson_from_uniform(uniform(seed, stream, key, rep), mean)


def interpolated_percentile(values, p):
    x = np.sort(np.asarray(values, dtype=float))
    h = p * (len(x) - 1)
    i = int(math.floor(h))
    if i + 1 >= len(x):
        return float(x[-1])
    return float(x[i] + (h - i) * (x[i + 1] - x[i]))
