"""Texts that share most of their word shingles."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bootlace.llm.components import components, whole_groups
from bootlace.llm.stored import stored
from bootlace.llm.text import mixed, shingles, slices, words

SHINGLE = 5


def runs_needed(threshold: float, depth: int, recall: float) -> int:
    """Runs after which a pair at the threshold has met in a bucket of the given depth."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold**depth))


def _sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, and where each text's begin."""
    values, row = shingles(words(column), SHINGLE)
    order = np.lexsort((values, row))
    values, row = values[order], row[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (row[1:] != row[:-1])
    values, row = values[new], row[new]
    return values, np.searchsorted(row, np.arange(len(column) + 1))


def _paths(values: np.ndarray, first: np.ndarray, runs: int, depth: int) -> np.ndarray:
    """Bucket of each set in every run and level: a hash of the shingles sampled so far."""
    out = np.empty((len(first) - 1, runs, depth), np.int64)
    for run in range(runs):
        path = np.full(len(first) - 1, run + 1, np.uint64)
        for level in range(depth):
            salt = mixed(np.array([run * depth + level + 1], np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            path = mixed(path * np.uint64(0xD6E8FEB86659FD93) + np.minimum.reduceat(mixed(values ^ salt), first[:-1]))
            out[:, run, level] = path.view(np.int64)
    return out


def _sketch(docs: DataFrame, runs: int, depth: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values, first = _sets(batch.column("text"))
            own = np.flatnonzero(np.diff(first))
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(values * np.uint64(3)))])
            set_id = mixed(total[first[1:]] - total[first[:-1]]).view(np.int64)
            keep = pa.array(own)
            paths = _paths(values, np.append(first[own], len(values)), runs, depth) if len(own) else np.zeros((0, runs, depth), np.int64)
            flat = pa.ListArray.from_arrays(np.arange(len(own) + 1, dtype=np.int32) * runs * depth, pa.array(paths.ravel()))
            columns = [batch.column("doc_id").take(keep), batch.column("row_key").take(keep), pa.array(set_id[own]), flat]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row_key", "set_id", "paths"])

    return docs.mapInArrow(run, "doc_id long, row_key long, set_id long, paths array<long>")


def _compare(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Links between the sets of each bucket."""
    for table, bounds in whole_groups(batches, "part_key"):
        set_ids, copies = table.column("set_id").to_numpy(), table.column("copies").to_numpy()
        bucket, side, split = (table.column(c).to_numpy() for c in ("bucket", "side", "split"))
        leaves = np.array(table.column("leaves").to_pylist(), np.int64)
        sets = [np.frombuffer(s, np.uint32) for s in table.column("shingles").to_pylist()]
        out: list[tuple[int, int, int]] = []
        for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            at = low + np.unique(set_ids[low:high], return_index=True)[1]
            if len(at) < 2:
                continue
            size = np.array([len(sets[i]) for i in at])
            flat = np.concatenate([sets[i] for i in at])
            _, local = np.unique(flat, return_inverse=True)
            start = np.cumsum(size) - size
            marked = np.zeros(local.max() + 1, np.int32)
            own_leaves, own_copies, own_side = leaves[at], copies[at], side[at]
            links, root = np.zeros(len(at), np.int64), np.arange(len(at))
            for i in range(len(at) - 1):
                # each pair is compared in one of the buckets that it shares
                shared_leaf = np.where(own_leaves[i + 1 :] == own_leaves[i], own_leaves[i], np.iinfo(np.int64).max).min(axis=1)
                due = (shared_leaf == bucket[low]) & (np.minimum(size[i], size[i + 1 :]) >= threshold * np.maximum(size[i], size[i + 1 :]) - 1e-9)
                if split[at[i]]:
                    due &= own_side[i + 1 :] != own_side[i]
                other = i + 1 + np.flatnonzero(due)
                if not len(other):
                    continue
                mine = local[start[i] : start[i] + size[i]]
                marked[mine] = 1
                before = np.cumsum(size[other]) - size[other]
                place = np.arange(before[-1] + size[other[-1]]) + np.repeat(start[other] - before, size[other])
                shared = np.add.reduceat(marked[local[place]], before)
                marked[mine] = 0
                other = other[shared >= threshold * (size[i] + size[other] - shared) - 1e-9]
                if not len(other):
                    continue
                joined = np.unique(root[np.append(other, i)])
                if len(joined) > 1:
                    root[np.isin(root, joined)] = joined[0]
                links[i] += own_copies[other].sum()
                links[other] += own_copies[i]
            linked = np.flatnonzero((root != np.arange(len(at))) | (links > 0))
            out += zip(set_ids[at[linked]].tolist(), set_ids[at[root[linked]]].tolist(), links[linked].tolist(), strict=True)
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out, strict=True)], ["a", "b", "links"])


def similar_groups(
    docs: DataFrame, threshold: float = 0.8, recall: float = 0.999, depth: int = 3, small: int = 128, part: int = 1500
) -> DataFrame:
    """Group documents whose sets of five-word shingles have a Jaccard similarity
    of at least ``threshold``.

    One row per row of ``docs``: ``doc_id``, ``class_id`` (the smallest doc_id of all
    documents reached by links) and ``n_links``, the number of other documents that
    the document is linked to, copies included. Words are lower-cased runs of
    letters and digits; a text of one to four words has one shingle of all its
    words, and a text without words is alone in its class. Rows whose doc_id is null or
    repeated are told apart by their texts. Other columns are ignored.

    Texts with equal sets are compared as one. In each run, a set goes to the bucket
    of a randomly sampled shingle, which similar sets mostly share; buckets
    of more than ``small`` sets are split by further samples, ``depth`` in all.
    All pairs within a bucket are compared exactly. Runs are repeated until a pair at the
    threshold is found with probability ``recall`` even at full depth. A bucket that
    stays large is compared in parts, every pair of parts in a task of its own.
    """
    runs = runs_needed(threshold, depth, recall)
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    sketches = stored(_sketch(docs, runs, depth), "shingle-sketches")
    members = stored(
        sketches.groupBy("set_id").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_doc"), F.min("row_key").alias("row_key"), F.min("paths").alias("paths")),
        "shingle-sets",
    )
    nodes = members.select("set_id", F.posexplode("paths").alias("place", "node"))
    sizes = (
        nodes.groupBy("node")
        .agg(F.count("*").alias("n"), F.sum(F.xxhash64("set_id").bitwiseAND((1 << 40) - 1)).alias("sum"))
        .where("n > 1")
        .select("node", "n", F.xxhash64("n", "sum").alias("bucket"))
    )
    level = F.col("place") % depth
    fits = F.struct(F.when(F.col("n") <= small, level).otherwise(2 * depth - level).alias("order"), "bucket", "n")
    leaves = (
        nodes.join(sizes, "node")
        .groupBy("set_id", (F.col("place") / depth).cast("int").alias("run"))
        .agg(F.min(fits).alias("leaf"))
        .groupBy("set_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("run", "leaf"))).alias("by_run"))
    )
    alone = F.xxhash64("set_id", F.lit("alone"))
    leaves = leaves.join(members.select("set_id", "copies", "row_key"), "set_id").select(
        "set_id",
        "copies",
        "row_key",
        F.array(*[F.coalesce(F.col("by_run")[r]["bucket"], alone) for r in range(runs)]).alias("leaves"),
        F.array_distinct(F.transform(F.map_values("by_run"), lambda x: F.struct(x["bucket"].alias("bucket"), x["n"].alias("n")))).alias("buckets"),
    )

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values, first = _sets(batch.column("text"))
            short = values.astype(np.uint32)
            packed = pa.array([short[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("row_key"), packed], ["row_key", "shingles"])

    # one row stands for all texts of a set
    texts = docs.select("row_key", "text").join(members.select("row_key"), "row_key", "left_semi")
    filled = leaves.join(texts.mapInArrow(sets, "row_key long, shingles binary"), "row_key").drop("row_key")
    placed = filled.select("*", F.inline("buckets")).drop("buckets")
    parts = F.ceil(F.col("n") / part).cast("int")
    side = F.pmod(F.xxhash64("set_id", "bucket"), parts).cast("int")
    dealt = placed.withColumns({"side": side, "parts": parts}).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    keyed = dealt.withColumn("part_key", F.xxhash64("bucket", F.least("side", "other"), F.greatest("side", "other")))
    # a part is compared with itself in one task, and with each other part in a task that holds both
    pairs = keyed.select("part_key", "bucket", "side", (F.col("side") != F.col("other")).alias("split"), "set_id", "copies", "leaves", "shingles")
    linked = stored(
        pairs.repartition("part_key")
        .sortWithinPartitions("part_key")
        .mapInArrow(lambda batches: _compare(batches, threshold), "a long, b long, links long"),
        "similar-links",
    )
    counted = linked.groupBy(F.col("a").alias("set_id")).agg(F.sum("links").alias("links"))
    roots = components(linked.select("a", "b")).withColumnRenamed("node", "set_id")
    classed = members.select("set_id", "copies", "first_doc").join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    class_ids = classed.groupBy("root").agg(F.min("first_doc").alias("class_id"))
    classed = classed.join(class_ids, "root").join(counted, "set_id", "left")
    classed = classed.select("set_id", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    grouped = sketches.select("doc_id", "set_id").join(classed, "set_id").drop("set_id")
    wordless = docs.select("doc_id", "text").where(~F.coalesce("text", F.lit("")).rlike("[0-9A-Za-z\\x{80}-\\x{10ffff}]"))
    return grouped.unionAll(wordless.select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links")))
