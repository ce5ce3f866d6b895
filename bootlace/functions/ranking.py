"""Global row positions after a distributed sort.

A window with an ORDER BY but no PARTITION BY moves every row to one task.
Here the sort is the usual range-partitioned one. Each row keeps the number
of its partition and its place there as a column; the rows of each partition
are counted (one number per partition reaches the driver), and the counts of
the earlier partitions are added.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bootlace.session import ensure_checkpoint_dir

#: ``monotonically_increasing_id`` has the partition above, the row's place below this bit.
PLACE_BITS = 33


def with_global_position(df: DataFrame, order: Sequence[Column], out_col: str = "position") -> DataFrame:
    """Add ``out_col``, the 1-based position of each row in ``order``.

    The result keeps the sort order within and across partitions.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*order).withColumn("_row", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright("_row", PLACE_BITS)
    counts = sorted(ordered.groupBy(part.alias("part")).count().collect())
    before = [0, *accumulate(n for _, n in counts)]
    offsets = df.sparkSession.createDataFrame([(p, b) for (p, _), b in zip(counts, before)], "_part long, _before long")
    place = F.col("_row").bitwiseAND((1 << PLACE_BITS) - 1)
    joined = ordered.join(F.broadcast(offsets), part == F.col("_part"))  # one row per partition
    return joined.withColumn(out_col, F.col("_before") + place + 1).drop("_row", "_part", "_before")
