"""Connected components of a link table, and whole groups of sorted rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bootlace.llm.stored import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and its ``root``, the smallest node reached by links ``a``, ``b``.

    Every node of a link to another node is returned. Each round hangs a node's
    larger neighbours, then its smaller ones, on its smallest neighbour, until
    nothing changes; a round is two joins, and the neighbours of one node are
    never gathered in one place.
    """
    low, high = F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")
    edges = stored(links.where("a <> b").select(high, low).distinct(), "links")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root")).unionAll(
                edges.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
            )
        state = now
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).unionAll(edges.select("low", "high"))
        least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
        large = both.join(least, "node").where("other > node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high").where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        edges = stored(small.unionAll(least.select("high", F.col("least").alias("low"))).distinct(), "links")


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int = 5000) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Join batches sorted by ``key`` into tables that hold whole groups, about
    ``rows`` rows or one larger group, with the groups' bounds."""
    held: list[pa.RecordBatch] = []

    def bounds(table: pa.Table) -> np.ndarray:
        keys = table.column(key).to_numpy()
        return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])

    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if sum(b.num_rows for b in held) < rows:
            continue
        table = pa.Table.from_batches(held)
        last = int(bounds(table)[-2])
        if last:
            yield table.slice(0, last), bounds(table)[:-1]
            held = table.slice(last).to_batches()
    if held:
        table = pa.Table.from_batches(held)
        yield table, bounds(table)
