"""Long passages that different documents share, found with a sparse suffix array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bootlace.llm.components import whole_groups
from bootlace.llm.stored import stored
from bootlace.llm.text import mixed, run_hashes, slices, words

SUFFIX_SCHEMA = "seed long, around binary, doc_id long, doc_key long, place int"
MATCH_SCHEMA = "doc_id long, doc_key long, start int, end int, later boolean, window long"
#: Suffixes before and after each one that it is compared with word by word.
NEIGHBOURS = 4


def _sliding(values: np.ndarray, width: int, best) -> np.ndarray:
    """Best of the ``width`` values from each position on."""
    have, out = 1, values
    while have < width:
        step = min(have, width - have)
        out = best(out[: len(out) - step], out[step:])
        have += step
    return out


def _suffixes(batch: pa.RecordBatch, min_words: int, seed: int) -> pa.RecordBatch:
    """Suffixes at positions where the hash of the next ``seed`` words is the least
    within some run of ``min_words`` words, the first such position of the run if it repeats.
    Equal runs have it at the same place.

    ``around`` has four-byte marks of the words after the seed, then of those before
    it, the nearest first. Words outside all the runs that chose the position are 0."""
    found = words(batch.column("text"))
    reach = min_words - seed
    hashes = run_hashes(found.hash, seed)
    place, chosen = np.zeros(0, np.int64), np.zeros((0, reach + 1), bool)
    if len(hashes) > reach:
        least = _sliding(hashes, reach + 1, np.minimum)
        least[found.row[: len(least)] != found.row[min_words - 1 :]] = 0
        edge = np.zeros(reach, np.uint64)
        least = np.concatenate([edge, least, edge])
        place = np.flatnonzero(_sliding(least, reach + 1, np.maximum) == hashes)
        chosen = np.lib.stride_tricks.sliding_window_view(least, reach + 1)[place] == hashes[place, None]
        by_hash = np.lexsort((place, hashes[place]))
        again = np.flatnonzero(hashes[place[by_hash[1:]]] == hashes[place[by_hash[:-1]]])
        before = np.full(len(place), -1)
        before[by_hash[again + 1]] = place[by_hash[again]]
        chosen &= place[:, None] - reach + np.arange(reach + 1) > before[:, None]
        place, chosen = place[chosen.any(axis=1)], chosen[chosen.any(axis=1)]
    first, last = chosen.argmax(axis=1), reach - chosen[:, ::-1].argmax(axis=1)
    near = np.arange(2 * reach)
    at = place[:, None] - reach + near + np.where(near < reach, 0, seed)
    inside = (near >= first[:, None]) & (near < last[:, None] + reach)
    mark = np.maximum(found.hash >> np.uint64(32), np.uint64(1)).astype("<u4")
    text = np.zeros(at.shape, "<u4")
    text[inside] = mark[at[inside]]
    around = np.concatenate([text[:, reach:], text[:, :reach][:, ::-1]], axis=1)
    offsets = np.arange(len(place) + 1, dtype=np.int32) * (8 * reach)
    row = found.row[place]
    take = pa.array(row)
    columns = [
        pa.array(hashes[place].view(np.int64)),
        pa.Array.from_buffers(pa.binary(), len(place), [None, pa.py_buffer(offsets), pa.py_buffer(around)]),
        batch.column("doc_id").take(take),
        batch.column("doc_key").take(take),
        pa.array((place - found.first[row]).astype(np.int32)),
    ]
    return pa.RecordBatch.from_arrays(columns, ["seed", "around", "doc_id", "doc_key", "place"])


def _extent(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Words that agree from the first on."""
    differ = (a != b) | (a == 0)
    return np.where(differ.any(axis=1), differ.argmax(axis=1), a.shape[1])


def _extended(row: np.ndarray, key: np.ndarray, rank: np.ndarray, around: np.ndarray, min_words: int, seed: int) -> tuple[np.ndarray, ...]:
    """Compare sorted suffixes with their neighbours of the same seed, and extend matches
    to both sides: row, words to the left and right, and whether the other document comes first."""
    reach = min_words - seed
    parts = []
    for shift in range(1, NEIGHBOURS + 1):
        a, b = row[:-shift], row[shift:]
        same = (key[a] == key[b]) & (rank[a] != rank[b])
        a, b = a[same], b[same]
        right, left = _extent(around[a, :reach], around[b, :reach]), _extent(around[a, reach:], around[b, reach:])
        long = left + right >= reach
        a, b, left, right = a[long], b[long], left[long], right[long]
        parts += [(a, left, right, rank[a] > rank[b]), (b, left, right, rank[b] > rank[a])]
    return tuple(np.concatenate(x) for x in zip(*parts, strict=True))


def _windows(key: np.ndarray, around: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every way to take ``reach`` words on the two sides of each seed: suffix, words
    left out on the left, and a hash of the seed and these words."""
    text = np.concatenate([around[:, reach:][:, ::-1], around[:, :reach]], axis=1)
    row, skipped = np.nonzero((text[:, : reach + 1] != 0) & (text[:, reach - 1 :] != 0))
    near = run_hashes(mixed(text.astype(np.uint64).ravel()), reach)[row * 2 * reach + skipped]
    return row, skipped, (near ^ mixed(key.view(np.uint64)[row] + skipped.astype(np.uint64))).view(np.int64)


def _compared(batches: Iterator[pa.RecordBatch], min_words: int, seed: int) -> Iterator[pa.RecordBatch]:
    """Spans that several documents of a batch share, from sorted suffixes.

    Suffixes of a seed with few of them are all neighbours, and matches are extended
    word by word. Of a seed with more, two that share a passage may lie
    apart, as the sorting looks at the words on the right first. These are grouped by
    every split of the missing words between left and right.

    The first and last seed of a batch may go on in others. Their splits are also
    returned one by one, each for the document with the smallest id in the batch
    alone: all others are known to repeat it. Overlapping repeats within that document are one."""
    reach = min_words - seed
    names = [part.split()[0] for part in MATCH_SCHEMA.split(", ")]
    for batch in batches:
        if not batch.num_rows:
            continue
        key, doc, place = (batch.column(c).to_numpy() for c in ("seed", "doc_key", "place"))
        ids = pc.fill_null(batch.column("doc_id"), 2**63 - 1).to_numpy()
        around = np.frombuffer(b"".join(batch.column("around").to_pylist()), "<u4").reshape(-1, 2 * reach)

        def spans(row: np.ndarray, start: np.ndarray, end: np.ndarray, later: np.ndarray, window: np.ndarray | None = None, batch=batch) -> pa.RecordBatch:
            own = pa.array(row)
            columns = [
                batch.column("doc_id").take(own),
                batch.column("doc_key").take(own),
                pa.array(start, pa.int32()),
                pa.array(end, pa.int32()),
                pa.array(later),
                pa.nulls(len(row), pa.int64()) if window is None else pa.array(window),
            ]
            return pa.RecordBatch.from_arrays(columns, names)

        by_id = np.lexsort((doc, ids))
        rank = np.zeros(len(ids), np.int64)
        rank[by_id[1:]] = np.cumsum((ids[by_id[1:]] != ids[by_id[:-1]]) | (doc[by_id[1:]] != doc[by_id[:-1]]))
        head = np.concatenate([[0], np.flatnonzero(key[1:] != key[:-1]) + 1])
        size = np.diff(np.append(head, len(key)))
        several = np.repeat(np.minimum.reduceat(rank, head) != np.maximum.reduceat(rank, head), size)
        goes_on = (key == key[0]) | (key == key[-1])
        many = np.repeat(size, size) > NEIGHBOURS + 1

        row, left, right, later = _extended(np.flatnonzero(several & ~many & ~goes_on), key, rank, around, min_words, seed)
        yield spans(row, place[row] - left, place[row] + seed + right, later)

        row = np.flatnonzero(several & many | goes_on)
        own, skipped, window = _windows(key[row], around[row], reach)
        row = row[own]
        start = place[row] - reach + skipped
        order = np.lexsort((rank[row], window))
        owner, same = rank[row[order]], window[order]
        bounds = np.concatenate([[0], np.flatnonzero(same[1:] != same[:-1]) + 1, [len(same)]])
        first, last = (np.repeat(owner[x], np.diff(bounds)) for x in (bounds[:-1], bounds[1:] - 1))
        shared, later = np.zeros(len(window), bool), np.zeros(len(window), bool)
        shared[order], later[order] = first != last, owner != first

        new = np.ones(len(window), bool)
        new[1:] = (own[1:] != own[:-1]) | (shared[1:] != shared[:-1]) | (later[1:] != later[:-1])
        begin = np.flatnonzero(new)
        end = np.append(begin[1:], len(window)) - 1
        begin, end = begin[shared[begin]], end[shared[begin]]
        yield spans(row[begin], start[begin], start[end] + min_words, later[begin])
        alone = np.flatnonzero(goes_on[row] & ~later)
        alone = alone[np.lexsort((start[alone], rank[row[alone]], window[alone]))]
        new = np.ones(len(alone), bool)
        new[1:] = (window[alone[1:]] != window[alone[:-1]]) | (rank[row[alone[1:]]] != rank[row[alone[:-1]]]) | (start[alone[1:]] > start[alone[:-1]] + min_words)
        begin, end = alone[new], alone[np.append(new[1:], True)[: len(alone)]]
        yield spans(row[begin], start[begin], start[end] + min_words, np.zeros(len(begin), bool), window[begin])


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join overlapping spans of each document."""
    passage = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def union(spans: list[tuple[int, int]]) -> list[dict]:
        out: list[dict] = []
        for start, end in spans:
            if out and start <= out[-1]["end"]:
                out[-1]["end"] = max(end, out[-1]["end"])
            else:
                out.append({"start": start, "end": end})
        return out

    for table, bounds in whole_groups(batches, "doc_key"):
        ids, key, start, end, later = (table.column(c).to_pylist() for c in ("doc_id", "doc_key", "start", "end", "later"))
        rows = []
        for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            spans = list(zip(start[low:high], end[low:high], strict=True))
            repeats = [s for s, x in zip(spans, later[low:high], strict=True) if x]
            rows.append((ids[low], key[low], union(spans), union(repeats)))
        columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), passage, passage), strict=True)]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "doc_key", "passages", "repeats"])


def shared_passages(docs: DataFrame, min_words: int = 50, seed: int = 21) -> DataFrame:
    """Passages of at least ``min_words`` words that occur in more than one document.

    One row per document with such passages: ``doc_id``, ``doc_key`` (a hash of id
    and text), all its ``passages`` and those that are ``repeats`` of a document with a
    smaller id, each from word ``start`` up to ``end``. Words are lower-cased runs
    of letters and digits. What only one document repeats within itself is not
    shared. Repeated rows are one document. Null ids count as larger than all others.
    Null texts and shorter texts share nothing. Other columns are ignored.

    Suffixes are kept at content-selected positions, about one in 15 words, each under
    its seed, the hash of its first ``seed`` words. They are sorted over all documents, so that a
    passage with many copies spreads over many tasks. Each is compared with its neighbours,
    and matches are extended to both sides. Only seeds that go on in another batch of
    sorted suffixes are compared once more, with one document for each run of words and batch.
    """
    keyed = docs.where("text IS NOT NULL").select("doc_id", "text", F.xxhash64("doc_id", "text").alias("doc_key"))

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield _suffixes(batch, min_words, seed)

    order = "seed", "around", "doc_key"
    ordered = keyed.mapInArrow(suffixes, SUFFIX_SCHEMA).repartitionByRange(*order).sortWithinPartitions(*order)
    found = stored(ordered.mapInArrow(lambda x: _compared(x, min_words, seed), MATCH_SCHEMA), "passage-matches")
    doc = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "doc_key")
    single = found.where("window IS NOT NULL")
    owners = single.groupBy("window").agg(F.min(doc).alias("first"), F.max(doc).alias("last")).where("NOT first <=> last")
    across = single.join(owners, "window").select("doc_id", "doc_key", "start", "end", (~doc.eqNullSafe(F.col("first"))).alias("later"))
    spans = found.where("window IS NULL").select(across.columns).unionAll(across)
    merged = spans.repartition("doc_key").sortWithinPartitions("doc_key", "start", "end")
    pair = "array<struct<start:int,end:int>>"
    return merged.mapInArrow(_merged, f"doc_id long, doc_key long, passages {pair}, repeats {pair}")


def remove_repeats(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Cut every shared passage out of all documents but the one with the smallest id.

    Documents that keep no word are dropped, unless they had none before. All columns
    stay as they are, but ``n_chars``, if there is one, follows the new text.
    """
    repeats = shared_passages(docs, min_words).where(F.size("repeats") > 0).select(F.col("doc_key").alias("__key"), F.col("repeats").alias("__repeats"))
    joined = docs.withColumn("__key", F.xxhash64("doc_id", "text")).join(repeats, "__key", "left").drop("__key")
    names = docs.columns
    text_at = names.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            spans = batch.column("__repeats").to_pylist()
            texts = batch.column("text").to_pylist()
            keep = np.ones(len(texts), bool)
            own = [i for i, s in enumerate(spans) if s]
            found = words(batch.column("text").take(pa.array(own, pa.int64())))
            for k, i in enumerate(own):
                raw, at, parts = texts[i].encode(), 0, []
                start = np.append(found.start[found.first[k] : found.first[k + 1]], len(raw)).tolist()
                for span in spans[i]:
                    parts.append(raw[at : start[span["start"]]])
                    at = start[span["end"]]
                texts[i] = b"".join([*parts, raw[at:]]).decode(errors="ignore").strip()
                keep[i] = any(c.isalnum() for c in texts[i])
            columns = [batch.column(name) for name in names]
            columns[text_at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names).filter(pa.array(keep))

    kinds = ", ".join(f"`{name}` {kind}" for name, kind in docs.dtypes)
    out = joined.mapInArrow(cut, kinds)
    return out.withColumn("n_chars", F.char_length("text").cast(dict(docs.dtypes)["n_chars"])) if "n_chars" in names else out
