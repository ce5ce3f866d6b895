"""Finding benchmark items inside documents."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bootlace.llm.stored import stored
from bootlace.llm.text import run_hashes, slices, words

LEAK_SCHEMA = "doc_id long, item_id long, similarity double, start_word long, n_words long"
SHINGLE = 5
BLOCKS = 4
#: Bits of the table that marks the shingles of all items.
MARKS = 1 << 26


def fingerprints(windows: np.ndarray) -> np.ndarray:
    """SimHash of each row of word hashes: bit b is set if most words have it."""
    n, size = windows.shape
    bits = np.unpackbits(np.ascontiguousarray(windows).view(np.uint8).reshape(n, size, 8), axis=2)
    return np.packbits(2 * bits.sum(1, dtype=np.int32) > size, axis=1).view(np.uint64).ravel()


class ItemIndex:
    """Fingerprints of one pass of items, found through any of four 16-bit blocks.

    Two fingerprints at most ``radius`` bits apart differ by ``radius // 4`` bits or
    fewer in one block, so listing each item under all such block values
    misses none of them.
    """

    def __init__(self, items: list[tuple[int, str]], radius: int):
        self.radius = radius
        found = words(pa.array([text for _, text in items], pa.string()))
        self.items: dict[int, list[tuple[int, Counter]]] = {}
        self.lengths: dict[int, tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]] = {}
        every, grouped = [], {}
        for i, (item_id, _) in enumerate(items):
            own = found.hash[found.first[i] : found.first[i + 1]]
            if len(own) >= SHINGLE:
                runs = run_hashes(own, SHINGLE)
                every.append(runs)
                grouped.setdefault(len(own), []).append((item_id, own, Counter(runs.tolist())))
        self.shingles = np.unique(np.concatenate(every)) if every else np.zeros(0, np.uint64)
        self.seen = np.zeros(1 << 20, bool)
        self.seen[(self.shingles & np.uint64((1 << 20) - 1)).astype(np.int64)] = True
        flips = np.array([sum(1 << b for b in c) for n in range(radius // BLOCKS + 1) for c in combinations(range(16), n)])
        for size, group in grouped.items():
            prints = fingerprints(np.stack([own for _, own, _ in group]))
            values, members = [], []
            for block in range(BLOCKS):
                near = ((prints >> np.uint64(16 * block)) & np.uint64(0xFFFF)).astype(np.int64)[:, None] ^ flips
                order = np.argsort(near.ravel(), kind="stable")
                values.append(near.ravel()[order])
                members.append(np.repeat(np.arange(len(group)), len(flips))[order])
            self.lengths[size] = prints, values, members
            self.items[size] = [(item_id, counts) for item_id, _, counts in group]

    def known(self, runs: np.ndarray) -> np.ndarray:
        """Which shingles occur in any item."""
        out = self.seen[(runs & np.uint64((1 << 20) - 1)).astype(np.int64)]
        maybe = np.flatnonzero(out)
        at = np.minimum(np.searchsorted(self.shingles, runs[maybe]), len(self.shingles) - 1)
        out[maybe] = self.shingles[at] == runs[maybe]
        return out

    def near(self, size: int, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of window and item number with fingerprints within the radius."""
        prints, values, members = self.lengths[size]
        own = fingerprints(windows)
        pairs = []
        for block in range(BLOCKS):
            part = ((own >> np.uint64(16 * block)) & np.uint64(0xFFFF)).astype(np.int64)
            low, high = np.searchsorted(values[block], part), np.searchsorted(values[block], part, side="right")
            count = high - low
            at = np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)
            pairs.append(np.repeat(np.arange(len(own)), count) * len(prints) + members[block][at])
        window, item = np.divmod(np.unique(np.concatenate(pairs)), len(prints))
        close = np.bitwise_count(own[window] ^ prints[item]) <= self.radius
        return window[close], item[close]


def _weighted_jaccard(a: Counter, b: Counter) -> float:
    both = (a & b).total()
    return both / (a.total() + b.total() - both)


def _starts(before: np.ndarray, first: int, last: int, sizes: Iterable[int], threshold: float) -> Iterator[tuple[int, int, np.ndarray]]:
    """For each item length, that of the windows among words first:last, and where those begin
    that have enough known shingles; ``before`` counts these up to each word."""
    for size in sizes:
        length = min(size, last - first)
        starts = np.arange(first, last - length + 1)
        yield size, length, starts[before[starts + length - SHINGLE + 1] - before[starts] >= threshold * (size - SHINGLE + 1)]


def _leaks(index: ItemIndex, batch: pa.RecordBatch, threshold: float) -> list[tuple]:
    found = words(batch.column("text"))
    runs = run_hashes(found.hash, SHINGLE)
    hit = np.zeros(len(found.hash) + 1, bool)
    hit[: len(runs)] = index.known(runs) & (found.row[: len(runs)] == found.row[SHINGLE - 1 :])
    before = np.concatenate([[0], np.cumsum(hit)])
    best: dict[tuple[int, int], tuple] = {}
    for row in np.flatnonzero(before[found.first[1:]] > before[found.first[:-1]]).tolist():
        first, last = int(found.first[row]), int(found.first[row + 1])
        for size, length, starts in _starts(before, first, last, index.lengths, threshold):
            if not len(starts):
                continue
            for window, item in zip(*(x.tolist() for x in index.near(size, found.hash[starts[:, None] + np.arange(length)])), strict=True):
                item_id, counts = index.items[size][item]
                start = int(starts[window])
                similarity = _weighted_jaccard(Counter(runs[start : start + length - SHINGLE + 1].tolist()), counts)
                if similarity >= threshold and similarity > best.get((row, item_id), (0.0,))[0]:
                    best[row, item_id] = similarity, start - first, length
    ids = batch.column("doc_id")
    return [(ids[row].as_py(), item_id, *found) for (row, item_id), found in best.items()]


def _suspects(docs: DataFrame, items: DataFrame, threshold: float) -> DataFrame:
    """``doc_id`` and ``text`` of rows that may hold an item: some window of an item's length
    has enough shingles that occur in any item.

    The shingles of all items are marked in a table of 2**26 bits, so that what tasks
    get does not grow with the items. Shingles that share a bit let more rows through and
    lose none.
    """

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = words(batch.column("text"))
            runs = run_hashes(found.hash, SHINGLE)
            runs = runs[found.row[: len(runs)] == found.row[SHINGLE - 1 :]] if len(runs) else runs
            place = np.unique(runs & np.uint64(MARKS - 1)).astype(np.int64)
            size = np.unique(np.diff(found.first))
            size = size[size >= SHINGLE]
            # items' lengths go along as cells below 0
            cell = np.concatenate([place >> 5, -size])
            bits = np.concatenate([1 << (place & 31), np.zeros(len(size), np.int64)])
            yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(bits)], ["cell", "bits"])

    marks = items.select("text").mapInArrow(mark, "cell long, bits long").groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
    cell, bits = marks.column("cell").to_numpy(), marks.column("bits").to_numpy()
    table = np.zeros(MARKS >> 5, np.uint32)
    table[cell[cell >= 0]] = bits[cell >= 0]
    shared = docs.sparkSession.sparkContext.broadcast((table, np.sort(-cell[cell < 0])))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, sizes = shared.value
        for batch in slices(batches):
            found = words(batch.column("text"))
            runs = run_hashes(found.hash, SHINGLE)
            place = runs & np.uint64(MARKS - 1)
            hit = np.zeros(len(found.hash) + 1, bool)
            hit[: len(runs)] = (table[(place >> np.uint64(5)).astype(np.int64)] >> (place & np.uint64(31)).astype(np.uint32)) & 1
            hit[: len(runs)] &= found.row[: len(runs)] == found.row[SHINGLE - 1 :]
            before = np.concatenate([[0], np.cumsum(hit)])
            rows = np.flatnonzero(before[found.first[1:]] > before[found.first[:-1]]).tolist()
            kept = [row for row in rows if any(len(s) for _, _, s in _starts(before, int(found.first[row]), int(found.first[row + 1]), sizes, threshold))]
            if kept:
                yield batch.take(pa.array(kept))

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, text string")


def find_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.8, radius: int = 15, items_per_pass: int = 2000) -> DataFrame:
    """Benchmark items that occur in documents, whole or nearly so.

    One row per document row and item whose best window reaches ``threshold``:
    ``similarity``, and where the window lies in the document's words. Words are
    lower-cased runs of letters and digits. A window has as many words as the
    item, or is the whole text if that is shorter. Windows whose SimHash lies within
    ``radius`` bits of the item's are compared by five-word shingles, weighted by
    how often each occurs. Windows with too few shingles of any item cannot
    reach the threshold and get no fingerprint.

    Documents are read once and not shuffled. The index of the items goes to all tasks,
    ``items_per_pass`` or so at a time; if that takes several passes, a first one keeps
    the few documents that may hold any item for the others. Items of fewer than five words
    and null texts match nothing. Copies of an item match each, and so do repeated
    documents. Other columns are ignored.
    """
    source = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text IS NOT NULL")
    passes = max(1, -(-source.count() // items_per_pass))
    if passes > 1:
        docs = stored(_suspects(docs, source, threshold), "benchmark-suspects")
    found = []
    for number in range(passes):
        own = source.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == number).collect()
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex([tuple(r) for r in own], radius))

        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            kinds = pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()
            names = [part.split()[0] for part in LEAK_SCHEMA.split(", ")]
            for batch in slices(batches):
                rows = _leaks(index.value, batch, threshold) if index.value.lengths else []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

        leaks = docs.select("doc_id", "text").mapInArrow(run, LEAK_SCHEMA)
        if passes > 1:
            leaks = stored(leaks, "benchmark-leaks")
            index.unpersist()
        found.append(leaks)
    return reduce(DataFrame.unionAll, found)
