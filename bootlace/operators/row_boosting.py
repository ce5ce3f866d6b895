"""Gradient-boosted trees with Tweedie loss over rows with many predictors.

The predictors of a row are bins (:func:`bootlace.operators.boosting.predictor_bins`).
All replicates are boosted together: for each level of a tree, every task sums the
weights and gradients of its rows by (replicate, tree node, predictor, bin), and
only these histograms are shuffled and reach the driver, which chooses the splits.
Their size depends on the settings, not on the number of rows. A row keeps one
fitted value per replicate, brought up to date every few trees and written to the
shared work folder, so that a lost executor costs no more than its own tasks.

Model and splits are those of :mod:`bootlace.operators.boosting`, with which this
agrees where a single predictor makes every value a cell.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bootlace.operators.boosting import BoostSettings
from bootlace.session import written

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Tree(NamedTuple):
    """One tree per replicate. Node i has the children 2i and 2i + 1; the root is node 1."""

    #: (replicate, node): the predictor that splits the node, or -1.
    feature: np.ndarray
    #: (replicate, node): the last bin that goes left.
    cut: np.ndarray
    #: (replicate, node): what the node adds to the fitted value of its rows if it is a leaf.
    step: np.ndarray


def _new_tree(replicates: int, depth: int) -> Tree:
    shape = replicates, 2 ** (depth + 1)
    return Tree(np.full(shape, -1), np.zeros(shape, np.int64), np.zeros(shape))


def _nodes(tree: Tree, rep: int, bins: np.ndarray, depth: int) -> np.ndarray:
    """The node that each row reaches."""
    node, row = np.ones(len(bins), np.int64), np.arange(len(bins))
    for _ in range(depth):
        feature = tree.feature[rep][node]
        right = bins[row, np.maximum(feature, 0)] > tree.cut[rep][node]
        node = np.where(feature >= 0, 2 * node + right, node)
    return node


def _matrix(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(name).flatten().to_numpy().reshape(batch.num_rows, -1)


def _fitted(batch: pa.RecordBatch, trees: list[Tree], depth: int) -> np.ndarray:
    """Fitted log means (row, replicate) after some more trees."""
    fitted, bins = _matrix(batch, "fitted").copy(), _matrix(batch, "bins")
    for tree in trees:
        for rep in range(fitted.shape[1]):
            fitted[:, rep] += tree.step[rep][_nodes(tree, rep, bins, depth)]
    return fitted


def _histograms(rows: DataFrame, trees: list[Tree], tree: Tree, level: int, shape: tuple[int, int], s: BoostSettings) -> np.ndarray:
    """Sums (replicate, node of the level, predictor, bin) of weight and of the two parts of the
    gradient. ``shape`` has the numbers of predictors and bins."""
    reps, first = tree.feature.shape[0], 2**level
    n_features, n_bins = shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if not batch.num_rows:
                continue
            bins, weights, y = _matrix(batch, "bins"), _matrix(batch, "weights"), batch.column("y").to_numpy()
            fitted = _fitted(batch, trees, s.max_depth)
            total = np.zeros((3, reps * first * n_features * n_bins)) if total is None else total
            for rep in range(reps):
                node = _nodes(tree, rep, bins, level) - first
                own = np.flatnonzero((node >= 0) & (weights[:, rep] > 0))
                w, f = weights[own, rep], fitted[own, rep]
                sums = w, w * y[own] * np.exp((1 - s.power) * f), w * np.exp((2 - s.power) * f)
                for feature in range(n_features):
                    slot = ((rep * first + node[own]) * n_features + feature) * n_bins + bins[own, feature]
                    for part, values in enumerate(sums):
                        total[part] += np.bincount(slot, values, total.shape[1])
        if total is not None:
            slots = np.flatnonzero(total[0])
            yield pa.RecordBatch.from_arrays([pa.array(slots), *map(pa.array, total[:, slots])], ["slot", "w", "a", "b"])

    parts = rows.mapInArrow(run, "slot long, w double, a double, b double")
    found = parts.groupBy("slot").agg(F.sum("w"), F.sum("a"), F.sum("b")).toPandas().to_numpy()
    out = np.zeros((reps * first * n_features * n_bins, 3))
    out[found[:, 0].astype(np.int64)] = found[:, 1:]
    return out.reshape(reps, first, n_features, n_bins, 3)


def _split(tree: Tree, rep: int, node: int, sums: np.ndarray, s: BoostSettings) -> None:
    """Split a node where squared error falls most, and give its children their steps."""
    w, a, b = np.moveaxis(np.cumsum(sums, axis=1), -1, 0)
    total = w[0, -1], a[0, -1], b[0, -1]
    left, g = w[:, :-1], (a - b)[:, :-1]
    right, rest = total[0] - left, total[1] - total[2] - g
    fits = (left >= s.min_leaf_weight) & (right >= s.min_leaf_weight)
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = np.where(fits, g**2 / left + rest**2 / right - (total[1] - total[2]) ** 2 / total[0], 0.0)
    if not gain.size or gain.max() <= 1e-12:
        return
    feature, cut = np.unravel_index(np.argmax(gain), gain.shape)
    tree.feature[rep, node], tree.cut[rep, node] = feature, cut
    for child, (x, y) in enumerate([(a[feature, cut], b[feature, cut]), (total[1] - a[feature, cut], total[2] - b[feature, cut])]):
        tree.step[rep, 2 * node + child] = _step(x, y, s)


def _step(a: float, b: float, s: BoostSettings) -> float:
    step = np.log(a / b) if a > 1e-300 and b > 0 else -s.max_step
    return float(np.clip(step, -s.max_step, s.max_step)) * s.learning_rate


def boost_rows(rows: DataFrame, n_bins: int, settings: BoostSettings, trees_per_table: int = 10) -> DataFrame:
    """Boost every replicate over its weighted rows.

    ``rows`` has the label ``y`` >= 0, ``bins`` (one number from 0 to ``n_bins`` - 1 per
    predictor) and ``weights`` (one per replicate), and may have other columns. Returns
    them with ``fitted``, the log of the fitted mean by replicate: null
    where a replicate has no weight on a positive label. Rows of weight 0 are
    fitted, but do not take part in the fit.
    """
    s = settings
    weighted = rows.select(F.posexplode("weights").alias("rep", "w"), "y").groupBy("rep").agg(F.sum("w").alias("w"), F.sum(F.col("w") * F.col("y")).alias("wy"))
    start = {r["rep"]: float(np.log(r["wy"] / r["w"])) for r in weighted.collect() if r["w"] and r["wy"] > 0}
    if not start:
        return rows.withColumn("fitted", F.transform("weights", lambda _: F.lit(None).cast("double")))
    one = rows.select("weights", "bins").first()
    reps, shape = len(one["weights"]), (len(one["bins"]), n_bins)
    first = F.array(*[F.lit(start.get(rep, 0.0)) for rep in range(reps)])
    schema = rows.withColumn("fitted", first).schema
    table, trees = written(rows.withColumn("fitted", first), "boosting"), []

    def advance(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                fitted = pa.array(list(_fitted(batch, trees, s.max_depth)), pa.list_(pa.float64()))
                yield batch.set_column(batch.schema.get_field_index("fitted"), "fitted", fitted)

    for number in range(1, s.trees + 1):
        tree = _new_tree(reps, s.max_depth)
        for level in range(s.max_depth):
            sums = _histograms(table, trees, tree, level, shape, s)
            for rep in start:
                if level == 0:
                    tree.step[rep, 1] = _step(*sums[rep, 0, 0].sum(axis=0)[1:], s)
                for node in np.flatnonzero(sums[rep, :, 0, :, 0].sum(axis=1) > 0):
                    _split(tree, rep, 2**level + node, sums[rep, node], s)
        trees.append(tree)
        if number % trees_per_table == 0 or number == s.trees:
            table, trees = written(table.mapInArrow(advance, schema), "boosting"), []
    known = F.array(*[F.lit(rep in start) for rep in range(reps)])
    return table.withColumn("fitted", F.zip_with("fitted", known, lambda f, k: F.when(k, f)))
